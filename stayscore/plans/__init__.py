"""Batch jobs.

Each job takes ``(spark, data_dir)``, reads its tables from that directory and returns a DataFrame.
Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
