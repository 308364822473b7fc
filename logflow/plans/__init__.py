"""Predefined queries over a directory of collector tables.

Each query is a function of ``(spark, data_dir)`` that configures operators or a job and returns the result.
Jobs write to a new directory under ``spark.checkpoint.dir``. A ``<QUERY_NAME>_SQL`` constant holds a
reference implementation in plain DuckDB SQL, which is not designed to scale; the tests compare the two.
"""
