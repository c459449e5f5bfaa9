"""Feed monitoring and pipeline audits: delivery lag, arrivals, corrections, reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.revenue import strict_revenue
from eventlake.functions.time import utc_day
from eventlake.operators import aggregates as agg
from eventlake.operators.dedup import dedup_latest_strict, drop_test_strict, rank_deliveries_strict
from eventlake.operators.quantiles import exact_quantiles
from eventlake.plans.events import deliveries, strict_events, strict_events_sql
from eventlake.schemas import DELIVERY_COLUMNS
from eventlake.session import ensure_utc, run_folder
from eventlake.sources.tables import read_table

CALENDAR_START = dt.date(2026, 3, 1)
CALENDAR_END = dt.date(2026, 4, 29)
LAG_PROBABILITIES = (0.5, 0.9, 0.99)


def all_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries already loaded and those still staged, as one bag."""
    ensure_utc(spark)
    staged = read_table(spark, tables_dir, "staged_deliveries").select(*DELIVERY_COLUMNS)
    return deliveries(spark, tables_dir).select(*DELIVERY_COLUMNS).unionByName(staged)


def lag_micros() -> F.Column:
    return F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("event_time"))


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_deliveries(spark, tables_dir).where(
        F.col("ingested_at").isNotNull() & F.col("event_time").isNotNull()
    )


def ingest_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact delivery-lag percentiles per media source (seconds, interpolated)."""
    timed = _timed(spark, tables_dir).select("media_source", lag_micros().alias("lag"))
    # the largest value is the quantile of probability 1
    return exact_quantiles(timed, "media_source", "lag", [*LAG_PROBABILITIES, 1.0]).select(
        "media_source",
        F.col("n").alias("deliveries"),
        (F.col("p0") / 1e6).alias("p50_lag_seconds"),
        (F.col("p1") / 1e6).alias("p90_lag_seconds"),
        (F.col("p2") / 1e6).alias("p99_lag_seconds"),
        (F.col("p3") / 1e6).alias("max_lag_seconds"),
    )


def ingest_lag_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate lag percentiles per media source in one aggregation pass.

    ``percentile_approx`` returns values of the group whose rank error is at most
    ``1 / accuracy`` of the group size.
    """
    timed = _timed(spark, tables_dir).select("media_source", lag_micros().alias("lag"))
    q = F.percentile_approx("lag", list(LAG_PROBABILITIES), accuracy)
    return timed.groupBy("media_source").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q")).select(
        "media_source",
        "deliveries",
        (F.col("_q")[0] / 1e6).alias("p50_lag_seconds"),
        (F.col("_q")[1] / 1e6).alias("p90_lag_seconds"),
        (F.col("_q")[2] / 1e6).alias("p99_lag_seconds"),
    )


def recently_ingested_events(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = dt.datetime(2026, 4, 24, 23, 59, 59, tzinfo=dt.timezone.utc),
    minutes: int = 180,
) -> DataFrame:
    """Kept events that arrived in ``[as_of - minutes, as_of]``, whatever their event day.

    Earlier arrivals never replace a later one, so they are left out before the choice
    per event and the filter reaches the scan.
    """
    ensure_utc(spark)
    start = as_of - dt.timedelta(minutes=minutes)
    rivals = F.col("ingested_at").isNull() | (F.col("ingested_at") >= F.lit(start))
    events = dedup_latest_strict(deliveries(spark, tables_dir).where(rivals))
    return events.where(F.col("ingested_at").between(F.lit(start), F.lit(as_of))).withColumn(
        "event_date", utc_day(F.col("event_time"))
    )


def late_delivery_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and event day: deliveries, those arriving over a day late, and their share."""
    ensure_utc(spark)
    d = deliveries(spark, tables_dir).where(F.col("ingested_at").isNotNull() & F.col("event_time").isNotNull())
    late = F.col("ingested_at") > F.col("event_time") + F.make_dt_interval(hours=F.lit(24))
    return (
        d.groupBy("app_id", utc_day(F.col("event_time")).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(late).alias("late_deliveries"))
        .withColumn("late_share", F.col("late_deliveries") / F.col("deliveries"))
    )


def arrival_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries and distinct events per UTC arrival hour and media source."""
    d = all_deliveries(spark, tables_dir).where(F.col("ingested_at").isNotNull())
    return d.groupBy(F.date_trunc("hour", "ingested_at").alias("ingest_hour"), "media_source").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("event_id").alias("distinct_events")
    )


def _array_median(sorted_values: F.Column) -> F.Column:
    """Median of a sorted numeric array (mean of the middle two for even sizes); NULL when empty."""
    n = F.size(sorted_values)
    lower = F.element_at(sorted_values, F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at(sorted_values, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lower + upper) / 2)


def fill_silent_hours(hourly: DataFrame, reach_days: int) -> DataFrame:
    """``hourly`` (app, hour, revenue) with the hours between an app's own at zero revenue.

    A wrong device clock may put an event decades too early. Of a long silence only the hours
    within ``reach_days`` of an hour with events are filled in. The others follow that many
    days without events, so their baselines are zero, and no hour with events looks back at them.
    """
    one_hour, reach = F.expr("INTERVAL 1 HOUR"), F.make_dt_interval(days=F.lit(reach_days))
    following = F.lead("hour_start").over(Window.partitionBy("app_id").orderBy("hour_start"))
    start, end = F.col("hour_start"), F.col("_gap_end")
    hours = F.when(end - start <= reach + reach, F.sequence(start, end, one_hour)).otherwise(
        F.concat(F.sequence(start, start + reach, one_hour), F.sequence(end + one_hour - reach, end, one_hour))
    )
    gaps = hourly.select("app_id", "revenue", "hour_start", F.coalesce(following - one_hour, start).alias("_gap_end"))
    filled = gaps.select("app_id", "revenue", F.posexplode(hours).alias("_pos", "hour_start"))
    return filled.select(
        "app_id", "hour_start", F.when(F.col("_pos") == 0, F.col("revenue")).otherwise(F.lit(0.0)).alias("revenue")
    )


def hourly_revenue_anomalies(
    spark: SparkSession, tables_dir: str, drop_ratio: float = 0.5, min_baseline_days: int = 7, weeks: int = 4
) -> DataFrame:
    """App-hours whose revenue falls below ``drop_ratio`` of the same hour's trailing median.

    The baseline of an hour is the median revenue of the same UTC hour of day
    over the ``weeks * 7`` preceding days. Every app gets every hour from its
    first to its last event hour, so an hour without any event counts as zero
    revenue, both as a candidate (a silent feed is the case to alert on) and
    in later baselines. Events dated after the latest arrival come from wrong device
    clocks and are left out. Hours are reported when at least ``min_baseline_days``
    baseline days exist and the baseline median is positive.

    Revenue is summed per (app, hour) with map-side combine; the silent hours
    are filled in from that table by a window over each app's hours, and the
    medians run on the same app partitioning, in partitions (app, hour of day)
    that hold one row per day.
    """
    arrivals = read_table(spark, tables_dir, "event_deliveries").agg(F.max("ingested_at").alias("_latest"))
    events = agg.with_strict_revenue(strict_events(spark, tables_dir))
    events = events.join(F.broadcast(arrivals), F.col("event_time") <= F.col("_latest"))  # one row
    hourly = events.groupBy("app_id", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        agg.revenue_sum().cast("double").alias("revenue")
    )
    filled = fill_silent_hours(hourly, weeks * 7)
    dense = filled.select(
        "app_id",
        "hour_start",
        "revenue",
        F.hour("hour_start").alias("_hod"),
        F.datediff(utc_day(F.col("hour_start")), F.lit("1970-01-01").cast("date")).alias("_day_no"),
    )
    history = (
        Window.partitionBy("app_id", "_hod").orderBy("_day_no").rangeBetween(-weeks * 7, -1)
    )
    # The frame holds at most ``weeks * 7`` values; its median is read off the sorted array.
    past = F.array_sort(F.collect_list("revenue").over(history))
    framed = dense.select("app_id", "hour_start", "revenue", past.alias("_past")).select(
        "app_id",
        "hour_start",
        "revenue",
        _array_median(F.col("_past")).alias("trailing_median"),
        F.size("_past").alias("baseline_days"),
    )
    return framed.where(
        (F.col("baseline_days") >= min_baseline_days)
        & (F.col("trailing_median") > 0)
        & (F.col("revenue") < F.lit(drop_ratio) * F.col("trailing_median"))
    ).withColumn("revenue_ratio", F.col("revenue") / F.col("trailing_median"))


def delivery_ranking_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-test delivery with its rank in its event's dedup order."""
    ensure_utc(spark)
    ranked = rank_deliveries_strict(deliveries(spark, tables_dir), run_folder(spark, "delivery_ranking_audit"))
    return ranked.select(
        "event_id",
        "ingested_at",
        "revenue_usd",
        F.col("delivery_rank").cast("int").alias("delivery_rank"),
        (F.col("delivery_rank") == 1).alias("is_winner"),
        "group_size",
    )


def correction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and media source of the kept row: events, re-delivered and amount-corrected.

    The kept row and the deliveries' counts are found apart, each with map-side
    reduction on ``event_id``, and meet on that same partitioning. An event was corrected
    if its smallest and largest amount differ, or if only some deliveries have one.
    """
    ensure_utc(spark)
    received = deliveries(spark, tables_dir).where(F.col("event_id").isNotNull())
    winners = dedup_latest_strict(received).select("event_id", "app_id", "media_source")
    amount = strict_revenue(F.col("revenue_usd"))
    known = F.count(amount)
    per_event = drop_test_strict(received).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        ((F.min(amount) < F.max(amount)) | ((known > 0) & (known < F.count(F.lit(1))))).alias("corrected"),
    )
    return winners.join(per_event, "event_id").groupBy("app_id", "media_source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered"),
        F.count_if("corrected").alias("amount_corrected"),
    )


def _app_calendar(apps: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    days = F.sequence(F.lit(start), F.lit(end))
    return apps.select("app_id", "launched_on", F.explode(days).alias("event_date"))


def reconcile_revenue_stages(
    spark: SparkSession, tables_dir: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Per listed app and calendar day: raw rows, kept events, revenue and the stage that lost it."""
    ensure_utc(spark)
    apps = read_table(spark, tables_dir, "apps")
    calendar = _app_calendar(apps, start, end).drop("launched_on")
    raw = deliveries(spark, tables_dir).groupBy("app_id", utc_day(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    events = agg.with_strict_revenue(strict_events(spark, tables_dir))
    clean = events.groupBy("app_id", utc_day(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("clean_rows"), agg.revenue_sum().alias("daily_revenue")
    )
    joined = calendar.join(raw, ["app_id", "event_date"], "left").join(clean, ["app_id", "event_date"], "left")
    raw_rows = F.coalesce("raw_rows", F.lit(0)).cast("long")
    clean_rows = F.coalesce("clean_rows", F.lit(0)).cast("long")
    revenue = F.coalesce(F.col("daily_revenue").cast("double"), F.lit(0.0))
    return joined.select(
        "app_id",
        "event_date",
        raw_rows.alias("raw_rows"),
        clean_rows.alias("clean_rows"),
        revenue.alias("daily_revenue"),
        F.when(raw_rows == 0, F.lit("raw"))
        .when(clean_rows == 0, F.lit("clean"))
        .when(revenue == 0, F.lit("aggregate"))
        .alias("lost_at"),
    )


def outage_blast_radius(
    spark: SparkSession, tables_dir: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Per day: live apps, apps at zero revenue and whether one or several were hit."""
    apps = read_table(spark, tables_dir, "apps")
    live = _app_calendar(apps, start, end).where(F.col("event_date") >= F.col("launched_on"))
    daily = agg.daily_app_revenue(strict_events(spark, tables_dir))
    joined = live.join(daily, ["app_id", "event_date"], "left")
    at_zero = F.coalesce(F.col("daily_revenue"), F.lit(0)) == 0
    per_day = joined.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("apps_live"), F.count_if(at_zero).alias("apps_at_zero")
    )
    return per_day.withColumn(
        "scope",
        F.when(F.col("apps_at_zero") == 0, F.lit("none"))
        .when(F.col("apps_at_zero") == 1, F.lit("single_app"))
        .otherwise(F.lit("multiple_apps")),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the reports above.
# ---------------------------------------------------------------------------

_ALL_DELIVERIES_SQL = """(
    SELECT event_id, user_id, app_id, event_name, event_time, ingested_at, country, media_source,
           campaign, revenue_usd, is_test FROM event_deliveries
    UNION ALL
    SELECT event_id, user_id, app_id, event_name, event_time, ingested_at, country, media_source,
           campaign, revenue_usd, is_test FROM staged_deliveries
)"""

_LAG_SQL = "(epoch_us(ingested_at) - epoch_us(event_time)) / 1e6"

INGEST_LAG_PROFILE_SQL = f"""
SELECT media_source, count(*) AS deliveries,
       quantile_cont({_LAG_SQL}, 0.5) AS p50_lag_seconds,
       quantile_cont({_LAG_SQL}, 0.9) AS p90_lag_seconds,
       quantile_cont({_LAG_SQL}, 0.99) AS p99_lag_seconds,
       max({_LAG_SQL}) AS max_lag_seconds
FROM {_ALL_DELIVERIES_SQL} WHERE ingested_at IS NOT NULL AND event_time IS NOT NULL
GROUP BY media_source"""

RECENTLY_INGESTED_EVENTS_SQL = (
    strict_events_sql()
    + """
SELECT event_id, user_id, app_id, event_name, event_time, ingested_at, country, media_source,
       campaign, revenue_usd, is_test, event_date
FROM events
WHERE ingested_at BETWEEN TIMESTAMPTZ '2026-04-24 20:59:59+00' AND TIMESTAMPTZ '2026-04-24 23:59:59+00'"""
)

LATE_DELIVERY_SHARE_SQL = """
SELECT app_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS deliveries,
       count(*) FILTER (WHERE ingested_at > event_time + INTERVAL 24 HOUR) AS late_deliveries,
       count(*) FILTER (WHERE ingested_at > event_time + INTERVAL 24 HOUR) / count(*) AS late_share
FROM event_deliveries WHERE ingested_at IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

ARRIVAL_VOLUME_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', ingested_at) AS ingest_hour, media_source, count(*) AS deliveries,
       count(DISTINCT event_id) AS distinct_events
FROM {_ALL_DELIVERIES_SQL} WHERE ingested_at IS NOT NULL GROUP BY ALL"""

RECONCILE_REVENUE_STAGES_SQL = (
    strict_events_sql()
    + """,
cal AS (
    SELECT app_id, CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-04-29', INTERVAL 1 DAY)) AS DATE) AS event_date
    FROM apps
),
raw AS (
    SELECT app_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS raw_rows
    FROM event_deliveries GROUP BY ALL
),
clean AS (
    SELECT app_id, event_date, count(*) AS clean_rows, sum(coalesce(revenue, 0)) AS daily_revenue
    FROM events GROUP BY ALL
)
SELECT c.app_id, c.event_date, coalesce(r.raw_rows, 0) AS raw_rows, coalesce(k.clean_rows, 0) AS clean_rows,
       CAST(coalesce(k.daily_revenue, 0) AS DOUBLE) AS daily_revenue,
       CASE WHEN coalesce(r.raw_rows, 0) = 0 THEN 'raw' WHEN coalesce(k.clean_rows, 0) = 0 THEN 'clean'
            WHEN coalesce(k.daily_revenue, 0) = 0 THEN 'aggregate' END AS lost_at
FROM cal c
LEFT JOIN raw r ON r.app_id = c.app_id AND r.event_date = c.event_date
LEFT JOIN clean k ON k.app_id = c.app_id AND k.event_date = c.event_date"""
)

OUTAGE_BLAST_RADIUS_SQL = (
    strict_events_sql()
    + """,
cal AS (
    SELECT app_id, launched_on,
           CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-04-29', INTERVAL 1 DAY)) AS DATE) AS event_date
    FROM apps
),
daily AS (SELECT app_id, event_date, sum(coalesce(revenue, 0)) AS daily_revenue FROM events GROUP BY ALL),
per_day AS (
    SELECT c.event_date, count(*) AS apps_live,
           count(*) FILTER (WHERE coalesce(d.daily_revenue, 0) = 0) AS apps_at_zero
    FROM cal c LEFT JOIN daily d ON d.app_id = c.app_id AND d.event_date = c.event_date
    WHERE c.event_date >= c.launched_on GROUP BY c.event_date
)
SELECT event_date, apps_live, apps_at_zero,
       CASE WHEN apps_at_zero = 0 THEN 'none' WHEN apps_at_zero = 1 THEN 'single_app' ELSE 'multiple_apps' END AS scope
FROM per_day"""
)

HOURLY_REVENUE_ANOMALIES_SQL = (
    strict_events_sql()
    + """,
hourly AS (
    SELECT app_id, date_trunc('hour', event_time) AS hour_start, CAST(sum(coalesce(revenue, 0)) AS DOUBLE) AS revenue
    FROM events WHERE event_time <= (SELECT max(ingested_at) FROM event_deliveries) GROUP BY ALL
),
bounds AS (SELECT app_id, min(hour_start) AS lo, max(hour_start) AS hi FROM hourly GROUP BY app_id),
grid AS (SELECT app_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM bounds),
dense AS (
    SELECT g.app_id, g.hour_start, coalesce(h.revenue, 0.0) AS revenue, hour(g.hour_start) AS hod,
           CAST(g.hour_start AT TIME ZONE 'UTC' AS DATE) - DATE '1970-01-01' AS day_no
    FROM grid g LEFT JOIN hourly h ON g.app_id IS NOT DISTINCT FROM h.app_id AND g.hour_start = h.hour_start
),
framed AS (
    SELECT app_id, hour_start, revenue,
           median(revenue) OVER w AS trailing_median,
           CAST(count(*) OVER w AS INTEGER) AS baseline_days
    FROM dense
    WINDOW w AS (PARTITION BY app_id, hod ORDER BY day_no RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT app_id, hour_start, revenue, trailing_median, baseline_days, revenue / trailing_median AS revenue_ratio
FROM framed WHERE baseline_days >= 7 AND trailing_median > 0 AND revenue < 0.5 * trailing_median"""
)

CORRECTION_SUMMARY_SQL = (
    strict_events_sql()
    + """,
received AS (
    SELECT event_id, count(*) AS deliveries, count(DISTINCT revenue) + CAST(count(*) > count(revenue) AS INT) AS amounts
    FROM events_real GROUP BY event_id
)
SELECT app_id, media_source, count(*) AS events, count(*) FILTER (WHERE deliveries > 1) AS redelivered,
       count(*) FILTER (WHERE amounts > 1) AS amount_corrected
FROM events JOIN received USING (event_id) GROUP BY ALL"""
)
