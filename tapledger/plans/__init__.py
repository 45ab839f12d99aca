"""Batch queries and jobs.

Each takes a Spark session and a data directory and returns a DataFrame. Jobs that write output also
take an ``output_dir``; without one they do a trial run that writes to a new directory under
``spark.checkpoint.dir``. The data directory is never written to.
"""
