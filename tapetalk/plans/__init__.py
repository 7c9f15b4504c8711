"""End-to-end queries. Each takes a SparkSession and a capture directory, and returns a DataFrame.

Queries that write tables do so in a new subdirectory of ``spark.checkpoint.dir``.
"""
