"""User activity and campaign performance reports over the kept events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.text import normalize_country
from eventlake.functions.time import utc_day
from eventlake.operators import aggregates as agg
from eventlake.plans.events import strict_events, strict_events_sql
from eventlake.plans.reports import daily_campaign_revenue
from eventlake.session import ensure_utc
from eventlake.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.with_strict_revenue(strict_events(spark, tables_dir)).withColumn(
        "event_date", utc_day(F.col("event_time"))
    )


def _real_user() -> F.Column:
    return F.when(F.col("user_id") != "", F.col("user_id"))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct non-empty users per app and UTC day."""
    return _events(spark, tables_dir).groupBy("app_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(_real_user()).alias("active_users")
    )


def approx_daily_active_users(spark: SparkSession, tables_dir: str, log_size: int = 14) -> DataFrame:
    """Estimated distinct users per app and day, in one pass.

    Each group keeps a sketch of ``2 ** log_size`` registers, with a standard error below
    1 %. Sketches of few users hold these users' hashes themselves, which makes small
    counts exact.
    """
    sketch = F.hll_sketch_agg(_real_user(), F.lit(log_size))
    return _events(spark, tables_dir).groupBy("app_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_estimate(sketch).alias("active_users_approx")
    )


def app_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily app scorecard: events, users, installs, purchases, paying users and revenue."""
    e = _events(spark, tables_dir)
    is_purchase = F.col("event_name") == "purchase"
    return e.groupBy("app_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(_real_user()).alias("users"),
        F.count_if(F.col("event_name") == "install").alias("installs"),
        F.count_if(is_purchase).alias("purchases"),
        F.count_distinct(F.when(is_purchase & (F.col("revenue") > 0), _real_user())).alias("paying_users"),
        agg.revenue_sum().cast("double").alias("revenue"),
    )


def user_lifetime_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: first and last activity, events, purchases, apps used and revenue."""
    e = _events(spark, tables_dir).where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    return e.groupBy("user_id").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.count_distinct("app_id").alias("apps"),
        agg.revenue_sum().cast("double").alias("revenue"),
    )


def install_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users and revenue of install cohorts by days since install, per app.

    Events are first reduced to one row per app, user and day, so a user with very many
    events has a row per day in the join with the cohorts.
    """
    e = _events(spark, tables_dir).where(
        F.col("user_id").isNotNull() & (F.col("user_id") != "") & F.col("app_id").isNotNull() & (F.col("app_id") != "")
    )
    days = e.groupBy("app_id", "user_id", "event_date").agg(
        agg.revenue_sum().alias("revenue"), F.count_if(F.col("event_name") == "install").alias("installs")
    )
    cohorts = days.where("installs > 0").groupBy("app_id", "user_id").agg(F.min("event_date").alias("cohort_date"))
    sizes = cohorts.groupBy("app_id", "cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        days.join(cohorts, ["app_id", "user_id"])
        .where(F.col("event_date") >= F.col("cohort_date"))
        .withColumn("day_n", F.datediff("event_date", "cohort_date").cast("int"))
        .groupBy("app_id", "cohort_date", "day_n")
        .agg(F.count("*").alias("active_users"), F.sum("revenue").cast("double").alias("revenue"))
    )
    return activity.join(sizes, ["app_id", "cohort_date"]).select(
        "app_id", "cohort_date", "day_n", "cohort_size", "active_users", "revenue"
    )


def top_campaigns_by_revenue(spark: SparkSession, tables_dir: str, top_n: int = 5) -> DataFrame:
    """Per app, campaigns ranked by whole-period revenue, keeping ranks up to ``top_n``."""
    e = _events(spark, tables_dir).where(F.col("campaign").isNotNull() & (F.col("campaign") != ""))
    per = e.groupBy("app_id", "campaign").agg(agg.revenue_sum().alias("revenue"))
    w = Window.partitionBy("app_id").orderBy(F.col("revenue").desc())
    return (
        per.withColumn("revenue_rank", F.rank().over(w).cast("int"))
        .where(F.col("revenue_rank") <= top_n)
        .select("app_id", "campaign", F.col("revenue").cast("double").alias("revenue"), "revenue_rank")
    )


def spend_without_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign keys that spent money over the period without any positive revenue."""
    ensure_utc(spark)
    keys = ["app_id", "media_source", "campaign"]
    costs = read_table(spark, tables_dir, "campaign_costs")
    spent = F.col("cost_usd") > 0
    spend = costs.groupBy(*keys).agg(
        F.sum("cost_usd").alias("cost"),
        F.min(F.when(spent, F.col("date"))).alias("first_spend_date"),
        F.max(F.when(spent, F.col("date"))).alias("last_spend_date"),
        F.count_distinct(F.when(spent, F.col("date"))).alias("spend_days"),
    )
    earning = _events(spark, tables_dir).where(F.col("revenue") > 0).select(*keys).distinct()
    return (
        spend.where(F.col("cost") > 0)
        .join(earning, keys, "left_anti")
        .select(*keys, F.col("cost").cast("double").alias("cost"), "first_spend_date", "last_spend_date", "spend_days")
    )


def unmatched_revenue_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid-traffic revenue on days with no cost row for the same four keys."""
    keys = ["date", "app_id", "media_source", "campaign"]
    rev = daily_campaign_revenue(spark, tables_dir).where(
        (F.col("revenue") > 0) & ~F.col("media_source").eqNullSafe(F.lit("organic"))
    )
    cost_keys = read_table(spark, tables_dir, "campaign_costs").select(*keys).distinct()
    return rev.join(cost_keys, keys, "left_anti").select(*keys, "revenue")


def country_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and revenue per normalized country code and UTC day."""
    e = _events(spark, tables_dir)
    return e.groupBy("event_date", normalize_country(F.col("country")).alias("country_code")).agg(
        F.count(F.lit(1)).alias("events"), agg.revenue_sum().cast("double").alias("revenue")
    )


def approx_purchase_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of positive purchase amounts per app, in one pass."""
    e = _events(spark, tables_dir).where((F.col("event_name") == "purchase") & (F.col("revenue") > 0))
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return e.groupBy("app_id").agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q")).select(
        "app_id",
        "purchases",
        F.col("_q")[0].alias("p50_revenue"),
        F.col("_q")[1].alias("p90_revenue"),
        F.col("_q")[2].alias("p99_revenue"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the reports above.
# ---------------------------------------------------------------------------

def event_name_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each event name in an app's daily events.

    A tracking break shows as a name whose share falls to nothing from one day
    to the next. Events are counted per (app, day, name) in one aggregation
    with map-side combine; the day totals are a window over that aggregate,
    which has one row per event name of the day, so no event row is shuffled
    twice and a hot app-day is only a handful of rows.
    """
    per = _events(spark, tables_dir).groupBy("app_id", "event_date", "event_name").agg(
        F.count(F.lit(1)).alias("events")
    )
    day = Window.partitionBy("app_id", "event_date")
    return per.select(
        "app_id", "event_date", "event_name", "events", F.sum("events").over(day).alias("day_events")
    ).withColumn("share", F.col("events") / F.col("day_events"))


# Days after install on which retention is reported.
RETENTION_DAYS = (1, 7, 30)


def install_retention_curve(spark: SparkSession, tables_dir: str, days=RETENTION_DAYS) -> DataFrame:
    """Share of each install cohort active again ``days`` days after install.

    A cohort is the (app, media source, UTC install day) of each user's first
    install event in an app; its media source is that install's (ties on time
    go to the smallest source, NULL first). A user counts as active on day N
    when any kept event of the user in that app falls on the install day + N.
    Retention for day N is NULL while install day + N is later than the UTC day
    of the latest arrival: that day has not been fully delivered yet. (Event
    days are no bound, since future-dated events would mark every day observed.)

    Kept events are reduced once to one row per (app, user, day) carrying that
    day's earliest install, with map-side combine, so a user with a huge share
    of events contributes at most one row per day. The cohort of each user is a
    window over those rows, and the day flags an aggregation on the same
    (app, user) partitioning, so only the small per-day table is shuffled again.
    """
    e = _events(spark, tables_dir)
    last_day = e.agg(F.max(utc_day(F.col("ingested_at")))).first()[0]
    named = e.where(
        F.col("user_id").isNotNull()
        & (F.col("user_id") != "")
        & F.col("app_id").isNotNull()
        & (F.col("app_id") != "")
        & F.col("event_date").isNotNull()
    )
    install = F.struct("event_time", F.col("media_source").isNotNull().alias("_has"), "media_source")
    per_day = named.groupBy("app_id", "user_id", "event_date").agg(
        F.min(F.when(F.col("event_name") == "install", install)).alias("_install")
    )
    first = per_day.withColumn("_first", F.min("_install").over(Window.partitionBy("app_id", "user_id")))
    day_n = F.datediff("event_date", utc_day(F.col("_first.event_time")))
    per_user = (
        first.where(F.col("_first").isNotNull())
        .groupBy("app_id", "user_id", "_first")
        .agg(*[F.max((day_n == d).cast("int")).alias(f"_d{d}") for d in days])
    )
    per = per_user.groupBy(
        "app_id",
        F.col("_first.media_source").alias("media_source"),
        utc_day(F.col("_first.event_time")).alias("cohort_date"),
    ).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.sum(f"_d{d}").cast("long").alias(f"day{d}_users") for d in days],
    )
    observed = F.lit(last_day).cast("date")
    return per.select(
        "*",
        *[
            F.when(F.date_add("cohort_date", d) <= observed, F.col(f"day{d}_users") / F.col("cohort_size")).alias(
                f"day{d}_retention"
            )
            for d in days
        ],
    )


_REAL_USER_SQL = "CASE WHEN user_id <> '' THEN user_id END"

DAILY_ACTIVE_USERS_SQL = (
    strict_events_sql()
    + f"""
SELECT app_id, event_date, count(*) AS events, count(DISTINCT {_REAL_USER_SQL}) AS active_users
FROM events GROUP BY ALL"""
)

APP_DAILY_KPIS_SQL = (
    strict_events_sql()
    + f"""
SELECT app_id, event_date, count(*) AS events,
       count(DISTINCT {_REAL_USER_SQL}) AS users,
       count(*) FILTER (WHERE event_name = 'install') AS installs,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       count(DISTINCT CASE WHEN event_name = 'purchase' AND revenue > 0 THEN {_REAL_USER_SQL} END) AS paying_users,
       CAST(sum(coalesce(revenue, 0)) AS DOUBLE) AS revenue
FROM events GROUP BY ALL"""
)

USER_LIFETIME_REVENUE_SQL = (
    strict_events_sql()
    + """
SELECT user_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(*) AS events, count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       count(DISTINCT app_id) AS apps, CAST(sum(coalesce(revenue, 0)) AS DOUBLE) AS revenue
FROM events WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY user_id"""
)

INSTALL_COHORT_REVENUE_SQL = (
    strict_events_sql()
    + """,
e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND user_id <> '' AND app_id IS NOT NULL AND app_id <> ''),
cohorts AS (
    SELECT app_id, user_id, CAST(min(event_time) AT TIME ZONE 'UTC' AS DATE) AS cohort_date
    FROM e WHERE event_name = 'install' GROUP BY app_id, user_id
),
sizes AS (SELECT app_id, cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT e.app_id, c.cohort_date, CAST(e.event_date - c.cohort_date AS INTEGER) AS day_n, s.cohort_size,
       count(DISTINCT e.user_id) AS active_users, CAST(sum(coalesce(e.revenue, 0)) AS DOUBLE) AS revenue
FROM e JOIN cohorts c ON e.app_id = c.app_id AND e.user_id = c.user_id
JOIN sizes s ON s.app_id = c.app_id AND s.cohort_date = c.cohort_date
WHERE e.event_date >= c.cohort_date
GROUP BY e.app_id, c.cohort_date, day_n, s.cohort_size"""
)

TOP_CAMPAIGNS_BY_REVENUE_SQL = (
    strict_events_sql()
    + """,
per AS (
    SELECT app_id, campaign, sum(coalesce(revenue, 0)) AS revenue
    FROM events WHERE campaign IS NOT NULL AND campaign <> '' GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY app_id ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM per
)
SELECT app_id, campaign, CAST(revenue AS DOUBLE) AS revenue, revenue_rank FROM ranked WHERE revenue_rank <= 5"""
)

SPEND_WITHOUT_REVENUE_SQL = (
    strict_events_sql()
    + """,
spend AS (
    SELECT app_id, media_source, campaign, sum(cost_usd) AS cost,
           min(date) FILTER (WHERE cost_usd > 0) AS first_spend_date,
           max(date) FILTER (WHERE cost_usd > 0) AS last_spend_date,
           count(DISTINCT date) FILTER (WHERE cost_usd > 0) AS spend_days
    FROM campaign_costs GROUP BY ALL
)
SELECT s.app_id, s.media_source, s.campaign, CAST(s.cost AS DOUBLE) AS cost,
       s.first_spend_date, s.last_spend_date, s.spend_days
FROM spend s
WHERE s.cost > 0 AND NOT EXISTS (
    SELECT 1 FROM events e WHERE e.revenue > 0 AND e.app_id = s.app_id
      AND e.media_source = s.media_source AND e.campaign = s.campaign)"""
)

UNMATCHED_REVENUE_DAYS_SQL = (
    strict_events_sql()
    + """,
rev AS (
    SELECT event_date AS date, app_id, media_source, campaign, sum(coalesce(revenue, 0)) AS revenue
    FROM events GROUP BY ALL
)
SELECT r.date, r.app_id, r.media_source, r.campaign, CAST(r.revenue AS DOUBLE) AS revenue
FROM rev r
WHERE r.revenue > 0 AND r.media_source IS DISTINCT FROM 'organic' AND NOT EXISTS (
    SELECT 1 FROM campaign_costs c WHERE c.date = r.date AND c.app_id = r.app_id
      AND c.media_source = r.media_source AND c.campaign = r.campaign)"""
)

COUNTRY_DAILY_REVENUE_SQL = (
    strict_events_sql()
    + """
SELECT event_date,
       CASE WHEN regexp_full_match(upper(trim(country, ' ' || chr(9) || chr(10) || chr(13))), '[A-Z]{2}')
            THEN upper(trim(country, ' ' || chr(9) || chr(10) || chr(13))) ELSE 'XX' END AS country_code,
       count(*) AS events, CAST(sum(coalesce(revenue, 0)) AS DOUBLE) AS revenue
FROM events GROUP BY ALL"""
)

EVENT_NAME_MIX_SQL = (
    strict_events_sql()
    + """,
per AS (SELECT app_id, event_date, event_name, count(*) AS events FROM events GROUP BY ALL)
SELECT app_id, event_date, event_name, events,
       CAST(sum(events) OVER (PARTITION BY app_id, event_date) AS BIGINT) AS day_events,
       events / sum(events) OVER (PARTITION BY app_id, event_date) AS share
FROM per"""
)

INSTALL_RETENTION_CURVE_SQL = (
    strict_events_sql()
    + """,
named AS (SELECT * FROM events WHERE user_id IS NOT NULL AND user_id <> '' AND app_id IS NOT NULL AND app_id <> ''),
first_install AS (
    SELECT app_id, user_id, media_source, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS cohort_date,
           row_number() OVER (PARTITION BY app_id, user_id ORDER BY event_time, media_source NULLS FIRST) AS rn
    FROM named WHERE event_name = 'install' AND event_time IS NOT NULL
),
cohorts AS (SELECT app_id, user_id, media_source, cohort_date FROM first_install WHERE rn = 1),
flags AS (
    SELECT c.app_id, c.user_id, c.media_source, c.cohort_date,
           EXISTS (SELECT 1 FROM named n WHERE n.app_id = c.app_id AND n.user_id = c.user_id
                   AND n.event_date = c.cohort_date + 1) AS d1,
           EXISTS (SELECT 1 FROM named n WHERE n.app_id = c.app_id AND n.user_id = c.user_id
                   AND n.event_date = c.cohort_date + 7) AS d7,
           EXISTS (SELECT 1 FROM named n WHERE n.app_id = c.app_id AND n.user_id = c.user_id
                   AND n.event_date = c.cohort_date + 30) AS d30
    FROM cohorts c
),
per AS (
    SELECT app_id, media_source, cohort_date, count(*) AS cohort_size,
           count(*) FILTER (WHERE d1) AS day1_users, count(*) FILTER (WHERE d7) AS day7_users,
           count(*) FILTER (WHERE d30) AS day30_users
    FROM flags GROUP BY ALL
),
last AS (SELECT CAST(max(ingested_at) AT TIME ZONE 'UTC' AS DATE) AS last_day FROM events)
SELECT app_id, media_source, cohort_date, cohort_size, day1_users, day7_users, day30_users,
       CASE WHEN cohort_date + 1 <= last_day THEN day1_users / cohort_size END AS day1_retention,
       CASE WHEN cohort_date + 7 <= last_day THEN day7_users / cohort_size END AS day7_retention,
       CASE WHEN cohort_date + 30 <= last_day THEN day30_users / cohort_size END AS day30_retention
FROM per, last"""
)
