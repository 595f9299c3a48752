"""Readers that turn stored inputs into DataFrames: tables, inbox files,
portal result pages and part-request sheets."""
