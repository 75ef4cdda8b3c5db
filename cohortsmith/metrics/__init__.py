"""Built-in metrics and example calls, computed per expert from raw warehouse tables.

Each has two forms. `<metric>(tables, scope)` computes the result for one client and window.
`<metric>_by_window(tables, scopes)` computes any number of scopes with shared table scans and
adds `window_start` and `window_end` columns.
"""
