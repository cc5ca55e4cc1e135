"""Whole jobs: each reads a folder of tables and returns its result.

Every job takes a ``SparkSession`` and the folder holding the tables (one
``<name>.parquet`` per table). Jobs that write tables, models or stream
state put them in a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``) unless a location is passed.
"""
