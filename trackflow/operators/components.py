"""Connected components of large graphs, and the scratch storage they need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.config import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written to the cluster's shared folder and read back.

    It cuts the lineage: an executor lost later costs a read of these files, not
    a second run of the steps before. Adaptive execution sizes
    the files by their data.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of an undirected graph with the smallest node each can reach.

    links has the long columns a and b. Each pass hangs every node's larger
    neighbours, then its smaller ones, on the smallest of them, until only stars
    are left; the passes grow with the logarithm of the longest path. Returns
    node and component for each node that has a link to another.
    """
    edges = stored(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct(),
        "links",
    )

    def state(rows: DataFrame):
        found = F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))
        return rows.agg(F.count("*"), found).first()

    before = state(edges)
    while True:
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        large = (
            both.where("component > node")
            .join(least, "node")
            .select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
            .distinct()
        )
        large = stored(large, "large-star")
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").where("component != least")
        edges = stored(
            small.select(F.col("component").alias("node"), F.col("least").alias("component"))
            .union(least)
            .distinct(),
            "small-star",
        )
        after = state(edges)
        if after == before:
            return edges
        before = after
