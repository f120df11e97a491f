"""Batch jobs, one package per subject area.

In each package, the topic modules contain the DataFrame transformations. ``queries`` runs them on a directory of
Parquet tables, and ``duckdb_sql`` provides independent reference SQL that the tests compare against.
"""
