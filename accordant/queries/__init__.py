"""Built-in jobs that run on a data folder. See :mod:`accordant.sources.tables` for the input tables.

Each job takes a SparkSession and the folder path and returns a DataFrame. Jobs that write data also accept an
``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
