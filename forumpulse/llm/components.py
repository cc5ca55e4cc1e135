"""Intermediate tables, and connected components of links between keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.sources.tables import new_workspace


def written(df: DataFrame, step: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then neither repeat its work nor depend on the executors that
    did it.
    """
    path = new_workspace(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b); the root is the component's smallest node.

    Links are redirected to ever smaller neighbours until each component is a
    star around its root. Links that form stars already take no further pass.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        inner = links.join(links.select(F.col("b").alias("a")), "a", "left_semi").select("a")
        twice = links.groupBy("a").count().where("count > 1").select("a")
        if inner.union(twice).isEmpty():
            stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return stars.union(stars.select("root", "root").distinct())
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select("b", "m").union(least)
        links = written(small.toDF("a", "b").distinct(), "links")
