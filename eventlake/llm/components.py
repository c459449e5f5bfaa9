"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import run_folder


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """``(node, root)`` for every node of ``links`` ``(a, b)``; the root is the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its larger neighbours
    to the smallest one, then its smaller neighbours. Both only need the smallest
    neighbour per node, so a node with very many links is no problem. Each round is
    written to the session's shared folder, which keeps plans short and survives lost
    executors. Links with a NULL end or to the node itself are ignored.
    """
    spark, folder, before = links.sparkSession, run_folder(links.sparkSession, job), None
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    for turn in count():
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        small.where("a <> b").distinct().write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
