"""Readers for warehouse tables, SQL templates, cohort files and parameter lists."""
