"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

They call the operators and jobs with the desk's standard parameters. A query that runs a full job
writes to a new directory under ``spark.checkpoint.dir``; call the job directly to set the output path.
Each ``*_sql`` module implements the matching module's queries in DuckDB SQL as a reference for tests.
"""
