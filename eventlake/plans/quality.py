"""Post-load data-quality checks and data-health reports.

A check returns the violating rows; zero rows means it passes. The gate runs
the three post-load checks, records one result row per check, and stops the job
when a check of severity ``fail`` finds violations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import is_test_flagged
from eventlake.functions.time import utc_day
from eventlake.plans.events import deliveries, strict_events, strict_events_sql
from eventlake.session import ensure_utc
from eventlake.sources.tables import read_table

EPOCH_2000 = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


class QualityGateError(RuntimeError):
    """Raised when a check of severity ``fail`` finds violations."""


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Ids occurring in more than one row; all NULL ids count as one value."""
    return (
        events.groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def test_rows_leaked(events: DataFrame) -> DataFrame:
    """Rows carrying an explicit test flag (NULL and empty flags are not listed)."""
    return events.where(is_test_flagged(F.col("is_test"))).select("event_id", "user_id", "app_id", "is_test")


def orphan_app_events(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Rows whose non-NULL ``app_id`` is not in the app list (exact comparison)."""
    app_ids = apps.select("app_id").distinct()
    return (
        events.where(F.col("app_id").isNotNull())
        .join(app_ids, "app_id", "left_anti")
        .select("event_id", "app_id")
    )


def dq_duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality check (fail): event ids in more than one row of the checked table."""
    ensure_utc(spark)
    return duplicate_event_ids(deliveries(spark, tables_dir))


def dq_test_rows_leaked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality check (fail): rows of the checked table carrying a test flag."""
    ensure_utc(spark)
    return test_rows_leaked(deliveries(spark, tables_dir))


def dq_orphan_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality check (warn): events whose app is missing from the app list."""
    ensure_utc(spark)
    return orphan_app_events(deliveries(spark, tables_dir), read_table(spark, tables_dir, "apps"))


def gate_results(events: DataFrame, apps: DataFrame) -> DataFrame:
    """One row per check: name, severity, number of violations, passed."""
    checks = [
        ("duplicate_event_ids", "fail", duplicate_event_ids(events)),
        ("test_rows_leaked", "fail", test_rows_leaked(events)),
        ("orphan_app_events", "warn", orphan_app_events(events, apps)),
    ]
    rows = None
    for name, severity, violations in checks:
        one = violations.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "violations"
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows.withColumn("passed", F.col("violations") == 0)


def run_quality_gate(spark: SparkSession, events: DataFrame, apps: DataFrame, results_path: str) -> DataFrame:
    """Write the check results to ``results_path``, then fail on any failed ``fail`` check."""
    gate_results(events, apps).write.mode("overwrite").parquet(results_path)
    results = spark.read.parquet(results_path)
    failed = [r.check_name for r in results.where((F.col("severity") == "fail") & ~F.col("passed")).collect()]
    if failed:
        raise QualityGateError(f"quality checks failed: {', '.join(sorted(failed))}")
    return results


def dq_gate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result rows of the three post-load checks on the checked table."""
    ensure_utc(spark)
    return gate_results(deliveries(spark, tables_dir), read_table(spark, tables_dir, "apps"))


def dq_future_dated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries with implausible device clocks: far after arrival, or before 2000."""
    ensure_utc(spark)
    d = deliveries(spark, tables_dir)
    after_arrival = F.col("ingested_at").isNotNull() & (
        F.col("event_time") > F.col("ingested_at") + F.make_dt_interval(hours=F.lit(24))
    )
    problem = F.when(after_arrival, F.lit("after_arrival")).when(
        F.col("event_time") < F.lit(EPOCH_2000), F.lit("before_2000")
    )
    return d.select("event_id", "app_id", "event_time", "ingested_at", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def dq_events_before_launch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality check (warn): kept events dated before their app's launch day."""
    events = strict_events(spark, tables_dir).select("event_id", "app_id", utc_day(F.col("event_time")).alias("event_date"))
    apps = read_table(spark, tables_dir, "apps").select("app_id", "launched_on")
    return events.join(apps, "app_id").where(F.col("event_date") < F.col("launched_on")).select(
        "event_id", "app_id", "event_date", "launched_on"
    )


def duplicate_cost_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost keys delivered in more than one row, with row and distinct-row counts.

    Exact repeats are counted per key with a first aggregation at full-row grain,
    so no key's rows are ever gathered into a list.
    """
    ensure_utc(spark)
    costs = read_table(spark, tables_dir, "campaign_costs")
    keys = ["date", "app_id", "media_source", "campaign"]
    per_row = costs.groupBy(*costs.columns).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cost_usd").alias("_cost")
    )
    return (
        per_row.groupBy(*keys)
        .agg(
            F.sum("_n").alias("cost_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum("_cost").cast("double").alias("cost"),
        )
        .where(F.col("cost_rows") > 1)
    )


def test_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and UTC day: explicitly flagged test rows and rows with a NULL flag."""
    ensure_utc(spark)
    d = deliveries(spark, tables_dir)
    return (
        d.groupBy("app_id", utc_day(F.col("event_time")).alias("event_date"))
        .agg(
            F.count_if(is_test_flagged(F.col("is_test"))).alias("flagged_rows"),
            F.count_if(F.col("is_test").isNull()).alias("null_flag_rows"),
        )
        .where((F.col("flagged_rows") + F.col("null_flag_rows")) > 0)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the checks above.
# ---------------------------------------------------------------------------

_FLAGGED_SQL = "lower(trim(is_test)) IN ('true', 't', '1', 'yes')"

DQ_DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, count(*) AS row_count FROM event_deliveries GROUP BY event_id HAVING count(*) > 1"""

DQ_TEST_ROWS_LEAKED_SQL = f"""
SELECT event_id, user_id, app_id, is_test FROM event_deliveries WHERE {_FLAGGED_SQL}"""

DQ_ORPHAN_APP_EVENTS_SQL = """
SELECT e.event_id, e.app_id FROM event_deliveries e
WHERE e.app_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM apps a WHERE a.app_id = e.app_id)"""

DQ_GATE_SUMMARY_SQL = f"""
SELECT 'duplicate_event_ids' AS check_name, 'fail' AS severity, count(*) AS violations, count(*) = 0 AS passed
FROM ({DQ_DUPLICATE_EVENT_IDS_SQL})
UNION ALL
SELECT 'test_rows_leaked', 'fail', count(*), count(*) = 0 FROM ({DQ_TEST_ROWS_LEAKED_SQL})
UNION ALL
SELECT 'orphan_app_events', 'warn', count(*), count(*) = 0 FROM ({DQ_ORPHAN_APP_EVENTS_SQL})"""

DQ_FUTURE_DATED_EVENTS_SQL = """
SELECT event_id, app_id, event_time, ingested_at, problem FROM (
    SELECT *, CASE
        WHEN ingested_at IS NOT NULL AND event_time > ingested_at + INTERVAL 24 HOUR THEN 'after_arrival'
        WHEN event_time < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'before_2000'
    END AS problem
    FROM event_deliveries
) WHERE problem IS NOT NULL"""

DQ_EVENTS_BEFORE_LAUNCH_SQL = (
    strict_events_sql()
    + """
SELECT e.event_id, e.app_id, e.event_date, a.launched_on
FROM events e JOIN apps a ON e.app_id = a.app_id
WHERE e.event_date < a.launched_on"""
)

DUPLICATE_COST_ROWS_SQL = """
SELECT date, app_id, media_source, campaign, count(*) AS cost_rows,
       count(DISTINCT (date, app_id, media_source, campaign, cost_usd, impressions, clicks)) AS distinct_rows,
       CAST(sum(cost_usd) AS DOUBLE) AS cost
FROM campaign_costs GROUP BY ALL HAVING count(*) > 1"""

TEST_TRAFFIC_SUMMARY_SQL = f"""
SELECT app_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(*) FILTER (WHERE {_FLAGGED_SQL}) AS flagged_rows,
       count(*) FILTER (WHERE is_test IS NULL) AS null_flag_rows
FROM event_deliveries GROUP BY ALL
HAVING count(*) FILTER (WHERE {_FLAGGED_SQL} OR is_test IS NULL) > 0"""
