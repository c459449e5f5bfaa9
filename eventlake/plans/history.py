"""Daily revenue as it was known at earlier points in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.time import utc_day
from eventlake.operators import aggregates as agg
from eventlake.operators.dedup import drop_test_strict, keep_first, strict_order
from eventlake.plans.events import deliveries
from eventlake.schemas import DELIVERY_COLUMNS
from eventlake.session import ensure_utc


def revenue_known_after(received: DataFrame, days: int = 7) -> DataFrame:
    """Revenue per app and event day as known at the close of that day and of the next ``days``.

    Only midnights matter, so of the deliveries of one event that arrive on the same
    UTC day the best one stands for all. That leaves an event at most one version per
    day, even where very many deliveries share an id. Each version counts from the end
    of its arrival day until the next version arrives, under its own app and day. Days
    after the latest arrival of ``received`` have not closed and give no rows.
    """
    latest = received.agg(F.max(utc_day(F.col("ingested_at")))).first()[0]
    arrived = drop_test_strict(received.select(*DELIVERY_COLUMNS)).withColumn("_arrived", utc_day(F.col("ingested_at")))
    arrived = arrived.where(F.col("_arrived").isNotNull())
    versions = keep_first(arrived, ["event_id", "_arrived"], strict_order(arrived))
    following = F.lead("_arrived").over(Window.partitionBy("event_id").orderBy("_arrived"))
    day = F.col("event_date")
    known = (
        agg.with_strict_revenue(versions)
        .withColumn("event_date", utc_day(F.col("event_time")))
        .withColumn("_next", F.least(following, F.lit(latest).cast("date")))
        .where(day.isNotNull())
        .withColumn("_first", F.greatest(F.lit(0), F.datediff("_arrived", day)))
        .withColumn("_last", F.least(F.lit(days), F.datediff("_next", day) - 1))
        .where(F.col("_first") <= F.col("_last"))
        .withColumn("days_after", F.explode(F.sequence("_first", "_last")))
    )
    revenue = known.groupBy("app_id", "event_date", "days_after").agg(agg.revenue_sum().alias("revenue"))
    return agg.to_double(revenue, ["revenue"])


def revenue_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app-day's revenue as known when that day and each of the next seven closed."""
    ensure_utc(spark)
    return revenue_known_after(deliveries(spark, tables_dir))
