"""Built-in jobs. Each is a function ``job(spark, data_dir, *, options...) -> DataFrame``.

``data_dir`` contains the input tables as ``<name>.parquet``. Jobs that write stores, models or
reports accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each job module has a matching ``*_sql`` module with DuckDB reference queries that are not optimized
for scale. The tests validate job output against those queries.
"""
