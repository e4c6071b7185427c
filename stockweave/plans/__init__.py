"""Named jobs over a folder of tables.

Each job has the signature ``job(spark, data_dir, **params)`` and returns a
lazy DataFrame. ``data_dir`` holds one ``<table>.parquet`` per table. Jobs
whose result can be stated in SQL ship that SQL beside them (``sql/``) as a
reference, written for DuckDB over views named like the tables.
"""
