"""Predefined queries over the furniture-listing and weather tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables, models
or reports put them in a new folder under ``spark.checkpoint.dir`` and log its path.
The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use as a reference.
"""
