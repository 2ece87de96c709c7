"""Built-in jobs and reports over a folder of input tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Those that write output
also take ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
