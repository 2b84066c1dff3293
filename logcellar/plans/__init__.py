"""Predefined jobs that run on a folder of tables (see `sources.tables`).

Each job is a function `(spark, folder) -> DataFrame`. Jobs that write output take and log a `target`
path, which defaults to a new path in the shared work folder. Most jobs have an accompanying constant
with the equivalent DuckDB SQL query, which serves as the specification and test oracle.
"""
