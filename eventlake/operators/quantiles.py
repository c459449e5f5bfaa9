"""Exact group quantiles over integer values without gathering a group in one task.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
into one buffer, so one hot group (say a third of all rows) lands in a single
task. This module finds the values at given ranks by a two-level radix select:

1. count rows per (group, high bits of the value) and accumulate those counts
   per group in bucket order; the table has one row per occupied bucket, so its
   size is bounded by the value range, not by the row count;
2. for the buckets holding a wanted rank, count rows per exact value (at most
   ``2 ** LOW_BITS`` distinct values per bucket) and accumulate again.

Both steps are aggregations with map-side partial combine, followed by windows
over those small aggregates. Groups are matched null-safely, so a NULL group is
a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


LOW_BITS = 20


def _cumulative(counts: DataFrame, partition: Sequence[str], order: str) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("_upto", F.sum("_n").over(w)).withColumn("_before", F.col("_upto") - F.col("_n"))


def exact_quantiles(
    df: DataFrame, group: str, value: str, probabilities: Sequence[float], prefix: str = "p"
) -> DataFrame:
    """Per ``group``: ``n`` and, per probability ``p``, the linear-interpolated value at
    0-based rank ``(n - 1) * p`` of the ascending non-NULL ``value`` (a long)."""
    data = df.select(F.col(group).alias("_g"), F.col(value).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    counts = data.groupBy(F.col("_g").alias("_bg"), F.shiftright("_v", LOW_BITS).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    sizes = counts.groupBy(F.col("_bg").alias("_g")).agg(F.sum("_n").alias("_size"))
    wanted = sizes.select(
        "_g",
        "_size",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_q"),
                        ((F.col("_size") - 1) * F.lit(p)).alias("_pos"),
                    )
                    for i, p in enumerate(probabilities)
                ]
            )
        ).alias("_w"),
    ).select("_g", "_size", "_w._q", "_w._pos")
    ranks = wanted.select(
        "_g", "_q", "_pos", F.explode(F.array_distinct(F.array(F.floor("_pos"), F.ceil("_pos")))).alias("_k")
    ).select("_g", "_q", "_pos", F.col("_k").cast("long").alias("_k"))

    buckets = _cumulative(counts, ["_bg"], "_b")
    hit = ranks.join(
        buckets,
        F.col("_g").eqNullSafe(F.col("_bg")) & (F.col("_before") <= F.col("_k")) & (F.col("_k") < F.col("_upto")),
    ).select("_g", "_q", "_pos", "_k", "_b", F.col("_before").alias("_bucket_before"))

    needed = hit.select(F.col("_g").alias("_ng"), F.col("_b").alias("_nb")).distinct()
    in_needed = data.withColumn("_vb", F.shiftright("_v", LOW_BITS)).join(
        needed, F.col("_g").eqNullSafe(F.col("_ng")) & (F.col("_vb") == F.col("_nb"))
    )
    values = _cumulative(
        in_needed.groupBy(F.col("_ng"), F.col("_nb"), F.col("_v").alias("_x")).agg(F.count(F.lit(1)).alias("_n")),
        ["_ng", "_nb"],
        "_x",
    )
    local = hit.withColumn("_local", F.col("_k") - F.col("_bucket_before"))
    found = local.join(
        values,
        F.col("_g").eqNullSafe(F.col("_ng"))
        & (F.col("_b") == F.col("_nb"))
        & (F.col("_before") <= F.col("_local"))
        & (F.col("_local") < F.col("_upto")),
    ).select("_g", "_q", "_pos", "_k", F.col("_x").alias("_v"))

    per_q = found.groupBy("_g", "_q").agg(
        F.first("_pos").alias("_pos"),
        F.min_by("_v", "_k").alias("_lo"),
        F.max_by("_v", "_k").alias("_hi"),
    )
    interpolated = per_q.select(
        "_g",
        "_q",
        (F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo"))).alias("_x"),
    )
    pivoted = interpolated.groupBy("_g").agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_x"))).alias(f"{prefix}{i}") for i in range(len(probabilities))]
    )
    pivoted = pivoted.withColumnRenamed("_g", "_pg")
    return sizes.join(pivoted, F.col("_g").eqNullSafe(F.col("_pg")), "left").select(
        F.col("_g").alias(group),
        F.col("_size").alias("n"),
        *[F.col(f"{prefix}{i}") for i in range(len(probabilities))],
    )
