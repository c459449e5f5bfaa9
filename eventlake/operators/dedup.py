"""Keep one delivery per event.

Deliveries sharing an ``event_id`` are versions of one event. Both cleaning
profiles keep the latest arrival, then the highest amount, then the smallest
payload text. The winner is found with ``row_number() == 1`` over a window
partitioned by ``event_id``; Catalyst turns this into a ``WindowGroupLimit``
on both sides of the shuffle, so even a hot id (for instance every NULL id in
one group) is cut down to one row per map partition before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.keys import payload_key
from eventlake.functions.revenue import strict_revenue
from eventlake.functions.text import is_test_strict
from eventlake.operators.joins import split_by_hash
from eventlake.operators.numbering import number_rows
from eventlake.schemas import DELIVERY_COLUMNS, PAYLOAD_COLUMNS

_RANK = "_delivery_rank"


def strict_order(df: DataFrame, tie_columns: Sequence[str] = PAYLOAD_COLUMNS) -> list[Column]:
    """Ranking of the SQL-style dedup: arrival desc (NULL first), amount desc (NULL last), payload.

    The payload text writes NULL and empty fields alike, and its separator may also stand
    inside a field. Deliveries with equal text are therefore told apart by their number of
    NULLs, then column by column, so that only identical ones still tie.
    """
    return [
        F.col("ingested_at").desc_nulls_first(),
        strict_revenue(F.col("revenue_usd")).desc_nulls_last(),
        payload_key(df, tie_columns).asc(),
        null_count(tie_columns).asc(),
        *[F.col(c).asc_nulls_last() for c in tie_columns],
    ]


def null_count(columns: Sequence[str]) -> Column:
    """How many of ``columns`` are NULL."""
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def drop_test_strict(deliveries: DataFrame) -> DataFrame:
    """Drop test traffic; NULL flags count as test."""
    return deliveries.where(~is_test_strict(F.col("is_test")))


def keep_first(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group under ``order`` (top-1 per group)."""
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def dedup_latest_strict(
    deliveries: DataFrame, tie_columns: Sequence[str] = PAYLOAD_COLUMNS, per: Sequence[str] = ()
) -> DataFrame:
    """One delivery per ``event_id`` (NULL ids form one group), test rows removed first.

    Returns the eleven delivery columns exactly as delivered. With further columns ``per``, which
    are returned too, each of their values keeps a delivery of its own.
    """
    kept = drop_test_strict(deliveries.select(*per, *DELIVERY_COLUMNS))
    return keep_first(kept, [*per, "event_id"], strict_order(kept, tie_columns))


def dedup_repeated_strict(deliveries: DataFrame) -> DataFrame:
    """The rows of ``dedup_latest_strict``, with only those deliveries moved whose event may have several.

    Most events have one delivery, which needs no ranking. Finding the others takes a further
    read of the ids, and the result is not partitioned by ``event_id``, so this suits tables
    that are written next.
    """
    kept = drop_test_strict(deliveries.select(*DELIVERY_COLUMNS))
    repeated = kept.groupBy(F.xxhash64("event_id").alias("_hash")).count().where("count > 1").select("_hash")
    several, single = split_by_hash(kept, "event_id", repeated)
    return keep_first(several, ["event_id"], strict_order(several)).unionByName(single)


def rank_deliveries_strict(
    deliveries: DataFrame, scratch: str, tie_columns: Sequence[str] = PAYLOAD_COLUMNS
) -> DataFrame:
    """Every non-test delivery with its 1-based rank in its event's dedup order and group size.

    All ranks are wanted here, so a window would sort a whole event in one task, and one
    id (NULL, say) may hold most deliveries. The rows are numbered over range partitions
    instead, which split such an id; ``scratch`` is a new folder for the sorted rows.
    """
    kept = drop_test_strict(deliveries.select(*DELIVERY_COLUMNS))
    ranked = number_rows(kept, strict_order(kept, tie_columns), scratch, "_place", ["event_id"], "group_size")
    return ranked.withColumn("delivery_rank", F.col("_place") + 1).drop("_place")
