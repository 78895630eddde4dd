"""Built-in jobs for a diet and activity survey.

Each job takes a SparkSession and the directory of input tables, and returns a DataFrame. Jobs that
write output also accept an ``output_dir``, which defaults to a new directory under the
cluster's ``spark.checkpoint.dir``.
"""
