"""What the users won by a day's ad spend earn in the weeks after they install."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.time import utc_day
from eventlake.operators import aggregates as agg
from eventlake.operators.dedup import dedup_latest_strict
from eventlake.operators.joins import full_outer_on_keys
from eventlake.plans.events import deliveries
from eventlake.schemas import CAMPAIGN_DAY_KEYS
from eventlake.session import ensure_utc
from eventlake.sources.tables import read_table

#: Days after install within which revenue counts.
COHORT_WINDOWS = (7, 30)


def cohort_revenue(events: DataFrame, windows=COHORT_WINDOWS) -> DataFrame:
    """Installs and their users' later revenue per install day, app, media source and campaign.

    A user of an app belongs to its earliest install; equal times go to the smallest
    event id. Events are first added up per (app, user, day), so a user with very many
    events becomes a few rows before all days of a user meet.
    """
    named = events.where("event_time is not null and user_id <> '' and app_id <> ''")
    install = F.struct("event_time", "event_id", "media_source", "campaign")
    per_day = (
        agg.with_strict_revenue(named)
        .groupBy("app_id", "user_id", utc_day(F.col("event_time")).alias("_day"))
        .agg(F.min(F.when(F.col("event_name") == "install", install)).alias("_install"), agg.revenue_sum().alias("_revenue"))
    )
    first = F.min("_install").over(Window.partitionBy("app_id", "user_id"))
    users = per_day.withColumn("_first", first).where(F.col("_first").isNotNull())
    users = users.withColumn("date", utc_day(F.col("_first.event_time")))
    after = F.datediff("_day", "date")
    return users.groupBy(
        "date", "app_id", F.col("_first.media_source").alias("media_source"), F.col("_first.campaign").alias("campaign")
    ).agg(
        F.count_if(after == 0).alias("installs"),  # every user has one row for the install day
        *[F.sum(F.when(after.between(0, n), F.col("_revenue"))).alias(f"revenue_d{n}") for n in windows],
    )


def cohort_roas(received: DataFrame, costs: DataFrame, windows=COHORT_WINDOWS) -> DataFrame:
    """Spend beside the revenue of the users it brought; a window that has not closed is NULL.

    A window has closed when its last day lies before the day of the latest arrival.
    """
    latest = received.agg(F.max(utc_day(F.col("ingested_at")))).first()[0]
    earned = cohort_revenue(dedup_latest_strict(received), windows)
    joined = full_outer_on_keys(earned, agg.daily_campaign_cost(costs), CAMPAIGN_DAY_KEYS)
    cost = F.coalesce(F.col("cost").cast("double"), F.lit(0.0))
    revenue, roas = [], []
    for n in windows:
        closed = F.date_add("date", n) < F.lit(latest).cast("date")
        total = F.coalesce(F.col(f"revenue_d{n}").cast("double"), F.lit(0.0))
        revenue.append(F.when(closed, total).alias(f"revenue_d{n}"))
        roas.append(F.when(closed & (cost != 0), F.try_divide(total, cost)).alias(f"roas_d{n}"))
    installs = F.coalesce("installs", F.lit(0)).cast("long").alias("installs")
    return joined.select(*CAMPAIGN_DAY_KEYS, installs, cost.alias("cost"), *revenue, *roas)


def campaign_cohort_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign day's spend and what its new users brought within 7 and 30 days."""
    ensure_utc(spark)
    return cohort_roas(deliveries(spark, tables_dir), read_table(spark, tables_dir, "campaign_costs"))
