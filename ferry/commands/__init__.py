"""Runnable jobs over a folder of tables: ``fn(spark, tables_dir) -> DataFrame``.

Each function reads the control and source tables it needs from
``tables_dir`` (one ``<name>.parquet`` per table), runs one ferry operation
and returns its result as a DataFrame. Jobs that write create a fresh
warehouse under the session's shared checkpoint folder and return data read
back from it.
"""
