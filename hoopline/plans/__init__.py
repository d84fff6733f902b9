"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory holds one Parquet dataset per table in ``hoopline.schemas`` and is read-only: jobs
write to a ``workspace.Workspace`` on shared storage. Queries that can be expressed in SQL have a
reference definition in ``sql/<query>.sql``, which the tests validate their results against.
"""
