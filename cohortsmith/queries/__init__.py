"""Predefined queries over a directory of warehouse tables.

Each query takes `(spark, data_dir)`, where `data_dir` contains one `<table>.parquet` per table,
and returns a DataFrame. The queries use the settings in `standard` and serve as usage examples
for the library. Queries that write also take `output_dir`, which defaults to a new scratch
directory.

Each module has a matching `<module>_sql` with equivalent DuckDB SQL, which the tests use as the
reference implementation.
"""
