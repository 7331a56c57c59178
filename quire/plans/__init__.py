"""End-to-end jobs over a folder of the five input tables, one per reported result.

Each job takes ``(spark, base_dir)`` (plus optional parameters and output folders), reads the tables it
needs from ``base_dir``, and returns its result as a DataFrame. Jobs that save reports write them under
``out_dir``, by default a fresh folder under the session's ``spark.checkpoint.dir``.
"""
