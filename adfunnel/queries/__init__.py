"""All jobs and reports, wrapped as queries that run on a snapshot of the tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries with exact results have a DuckDB SQL
reference implementation in the matching ``*_sql`` module, and the tests compare the two.
"""
