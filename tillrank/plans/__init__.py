"""Predefined queries over a folder of tables, each a function of ``(spark, data_dir)``.

A plan applies operators and jobs to the tables in :mod:`tillrank.sources.tables`. It writes any
output to a new scratch folder, so plans can be run repeatedly and in any order.

Each module has a companion ``*_sql`` module with equivalent reference queries in DuckDB SQL. The
tests compare their results.
"""
