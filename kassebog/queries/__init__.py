"""Predefined queries over a data folder of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
output use a new folder under ``spark.checkpoint.dir``; to keep the output, call the underlying job
with your own folders.
"""
