"""Predefined queries over a folder of study tables, each a function taking ``(spark, tables_dir)``.

The ``*_SQL`` constant next to a query is its DuckDB SQL equivalent; the tests compare their results.
"""
