"""Revenue and spend aggregates at the report grains.

Money is summed as decimals and cast to double only at the end, so totals do
not depend on partitioning or row order. Each aggregate is a plain ``groupBy``;
Spark runs it as a partial (map-side) and a final aggregation, which keeps hot
apps or days from overloading one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.revenue import REVENUE_TYPE, strict_revenue
from eventlake.functions.time import utc_day
from eventlake.schemas import CAMPAIGN_DAY_KEYS


def with_strict_revenue(events: DataFrame, name: str = "revenue") -> DataFrame:
    """Add the parsed, exact revenue of strict events."""
    return events.withColumn(name, strict_revenue(F.col("revenue_usd")))


def revenue_sum(revenue: Column | None = None) -> Column:
    """Exact sum of ``revenue`` (default: the ``revenue`` column), NULL counted as 0."""
    value = F.col("revenue") if revenue is None else revenue
    return F.sum(F.coalesce(value, F.lit(0).cast(REVENUE_TYPE)))


def daily_app_revenue(events: DataFrame) -> DataFrame:
    """Per ``app_id`` and UTC ``event_date``: ``daily_revenue`` (decimal), over all event names."""
    return (
        with_strict_revenue(events)
        .groupBy("app_id", utc_day(F.col("event_time")).alias("event_date"))
        .agg(revenue_sum().alias("daily_revenue"))
    )


def daily_campaign_revenue(events: DataFrame, day_col: Column | None = None, day_name: str = "date") -> DataFrame:
    """Per day, app, media source and campaign: summed revenue (decimal); NULL keys form groups."""
    day = utc_day(F.col("event_time")) if day_col is None else day_col
    return (
        with_strict_revenue(events)
        .groupBy(day.alias(day_name), "app_id", "media_source", "campaign")
        .agg(revenue_sum().alias("revenue"))
    )


def daily_campaign_cost(
    costs: DataFrame, day_col: Column | None = None, day_name: str = "date", with_delivery: bool = False
) -> DataFrame:
    """Per day, app, media source and campaign: summed ``cost_usd``; every row adds.

    With ``with_delivery`` it also sums impressions and clicks (NULLs skipped).
    """
    day = F.col("date") if day_col is None else day_col
    aggs = [F.sum("cost_usd").alias("cost")]
    if with_delivery:
        aggs += [F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")]
    return costs.groupBy(day.alias(day_name), "app_id", "media_source", "campaign").agg(*aggs)


def to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast money columns to double for reporting."""
    return df.withColumns({c: F.col(c).cast("double") for c in columns})


CAMPAIGN_KEYS = CAMPAIGN_DAY_KEYS
