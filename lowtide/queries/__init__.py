"""Predefined queries over a data directory that holds the standard tables as ``<name>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``; call the job in ``plans`` or ``streaming`` to set the output path.
A module's ``*_sql`` counterpart holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
