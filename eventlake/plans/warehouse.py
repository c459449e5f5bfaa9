"""The campaign star schema: dimensions, the daily campaign fact and name lookups.

Surrogate keys are SHA-256 hashes of natural keys, so every rerun produces the
same keys without a key registry. Dimensions are small (apps, sources,
campaign versions, calendar days); adaptive execution broadcasts them by their size
at run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.keys import sha256_hex
from eventlake.functions.time import utc_day
from eventlake.operators.joins import as_of_lookup
from eventlake.plans.events import strict_events, strict_events_sql
from eventlake.plans.reports import CAMPAIGN_ROAS_SQL, campaign_roas_frame
from eventlake.schemas import CAMPAIGN_TIE_COLUMNS
from eventlake.session import ensure_utc, run_folder
from eventlake.sources.tables import read_table
from eventlake.sources.writers import newest_run, replace_partitions_since

DIMENSION_SCHEMA = (
    "campaign_sk string, campaign string, name string, version_no int, valid_from date, valid_to date, is_current boolean"
)


def date_key(day) -> F.Column:
    """``yyyymmdd`` as an integer."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def _event_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strict_events(spark, tables_dir).select(utc_day(F.col("event_time")).alias("d"))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day between the first and last event or spend day, without gaps."""
    costs = read_table(spark, tables_dir, "campaign_costs").select(F.col("date").alias("d"))
    bounds = _event_days(spark, tables_dir).unionByName(costs).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        date_key(F.col("date")).alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day_of_month"),
        F.weekofyear("date").alias("iso_week"),
        (F.weekday("date") + 1).alias("day_of_week"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )


def dim_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every app id seen in the app list, kept events or spend, with its attributes."""
    apps = read_table(spark, tables_dir, "apps")
    ids = (
        apps.select("app_id")
        .unionByName(strict_events(spark, tables_dir).select("app_id"))
        .unionByName(read_table(spark, tables_dir, "campaign_costs").select("app_id"))
        .where(F.col("app_id").isNotNull())
        .distinct()
    )
    listed = (
        apps.select("app_id", "app_name", "platform", "launched_on", F.lit(True).alias("_listed"))
    )
    return ids.join(listed, "app_id", "left").select(
        sha256_hex(F.col("app_id")).alias("app_sk"),
        "app_id",
        "app_name",
        "platform",
        "launched_on",
        F.coalesce("_listed", F.lit(False)).alias("in_app_list"),
    )


def dim_media_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every media source value seen in kept events or spend, exactly as stored."""
    values = (
        strict_events(spark, tables_dir)
        .select("media_source")
        .unionByName(read_table(spark, tables_dir, "campaign_costs").select("media_source"))
        .where(F.col("media_source").isNotNull())
        .distinct()
    )
    return values.select(sha256_hex(F.col("media_source")).alias("media_source_sk"), "media_source")


def name_history(changes: DataFrame) -> DataFrame:
    """Type-2 versions of campaign names from a change log.

    Repeated rows count once; a change to the name already in force opens no
    version. Validity is half-open ``[valid_from, valid_to)``, open-ended for the
    current version.
    """
    return _versions(changes.select("campaign", "name", "changed_on").distinct(), F.lit(1))


def _versions(log: DataFrame, first: Column, also: Sequence[str] = ()) -> DataFrame:
    """Versions from a log of names without repeated rows, numbered from ``first``."""
    w = Window.partitionBy("campaign").orderBy("changed_on")
    real = log.withColumn("_prev", F.lag("name").over(w)).where("_prev is null or _prev <> name")
    versions = real.select(
        "campaign",
        "name",
        (F.row_number().over(w) + first - 1).cast("int").alias("version_no"),
        F.col("changed_on").alias("valid_from"),
        F.lead("changed_on").over(w).alias("valid_to"),
        *also,
    )
    return versions.select(
        sha256_hex(F.col("campaign"), F.date_format("valid_from", "yyyy-MM-dd")).alias("campaign_sk"),
        "campaign",
        "name",
        "version_no",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *also,
    )


def merge_renames(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored campaign dimension after ``changes``, with ``merge_action`` per version.

    Changes dated after the start of a campaign's version in force close it and open new
    versions, numbered on; a change that repeats the name in force opens nothing. Stored
    versions keep their key, name, number and start, so changes dated earlier are left out:
    either they are part of the stored history, or ``late_renames`` lists them.
    ``merge_action`` is ``opened`` for new versions, ``closed`` for stored ones that were in
    force and ended, else ``kept``.
    """
    current = stored.where("is_current").select("campaign", "name", F.col("valid_from").alias("changed_on"), "version_no")
    since = current.select("campaign", F.col("changed_on").alias("since"))
    later = changes.join(since, "campaign", "left").where("since is null or changed_on > since")
    later = later.select("campaign", "name", "changed_on", F.lit(None).cast("int").alias("version_no")).distinct()
    own = Window.partitionBy("campaign")
    first = F.coalesce(F.max("version_no").over(own), F.lit(1))
    log = current.unionByName(later).withColumns({"first": first, "stored": F.col("version_no").isNotNull()})
    versions = _versions(log.drop("version_no"), F.col("first"), ["stored"])
    action = F.when(~F.col("stored"), "opened").when(F.col("is_current"), "kept").otherwise("closed")
    ended = stored.where("not is_current").withColumn("merge_action", F.lit("kept"))
    return ended.unionByName(versions.withColumn("merge_action", action).drop("stored"))


def late_renames(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that cannot be merged: dated before the version in force, and not in the stored history."""
    names = stored.withColumnRenamed("name", "known")
    since = stored.where("is_current").select("campaign", F.col("valid_from").alias("since"))
    early = changes.join(since, "campaign").where("changed_on <= since").drop("since").distinct()
    found = as_of_lookup(early, names, "campaign", "changed_on", payload=["known"])
    return found.where(~F.col("name").eqNullSafe(F.col("known"))).drop("known")


def run_rename_merge(spark: SparkSession, changes: DataFrame, path: str) -> DataFrame:
    """Merge ``changes`` into the dimension stored at ``path`` and return it.

    Every run writes the whole dimension, which is small, to a folder of its own, and the
    newest complete one is in force. A run that broke off is thus simply repeated. Renames
    that came too late to be merged are written beside it under ``late``.
    """
    last, schema = newest_run(spark, path), f"{DIMENSION_SCHEMA}, merge_action string"
    stored = spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(f"{path}/run={last}")
    stored, run = stored.drop("merge_action"), 1 if last is None else last + 1
    late_renames(stored, changes).write.mode("overwrite").parquet(f"{path}/late/run={run}")
    merge_renames(stored, changes).write.mode("overwrite").parquet(f"{path}/run={run}")
    return spark.read.schema(schema).parquet(f"{path}/run={run}")


def campaign_rename_merge(spark: SparkSession, tables_dir: str, since: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    """The campaign dimension after a run that brings the renames from ``since`` on to the earlier ones."""
    ensure_utc(spark)
    changes, path = read_table(spark, tables_dir, "campaign_changes"), run_folder(spark, "campaign_rename_merge")
    run_rename_merge(spark, changes.where(F.col("changed_on") < F.lit(since)), path)
    return run_rename_merge(spark, changes.where(F.col("changed_on") >= F.lit(since)), path)


def campaign_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type-2 campaign dimension built from ``campaign_changes``."""
    ensure_utc(spark)
    return name_history(read_table(spark, tables_dir, "campaign_changes"))


def _roas(spark: SparkSession, tables_dir: str, with_delivery: bool = False) -> DataFrame:
    events = strict_events(spark, tables_dir, CAMPAIGN_TIE_COLUMNS)
    costs = read_table(spark, tables_dir, "campaign_costs")
    return campaign_roas_frame(events, costs, with_delivery=with_delivery)


def fact_campaign_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily campaign fact with keys to the date, app, source and campaign dimensions."""
    roas = _roas(spark, tables_dir, with_delivery=True)
    history = (campaign_name_history(spark, tables_dir).select(
        "campaign", "valid_from", "valid_to", "campaign_sk"
    ))
    labeled = as_of_lookup(roas, history, "campaign", "date", payload=["campaign_sk"])
    return labeled.select(
        "date",
        "app_id",
        "media_source",
        "campaign",
        date_key(F.col("date")).alias("date_key"),
        sha256_hex(F.col("app_id")).alias("app_sk"),
        sha256_hex(F.col("media_source")).alias("media_source_sk"),
        "campaign_sk",
        "revenue",
        "cost",
        "impressions",
        "clicks",
        "roas",
    )


def refresh_fact_campaign_daily(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the campaign fact to ``path``, partitioned by date, in place of what lies there.

    Dates that no longer have rows lose theirs. A rerun repairs a run that broke off.
    """
    fact, scratch = fact_campaign_daily(spark, tables_dir), run_folder(spark, "fact_campaign_daily")
    replace_partitions_since(spark, fact, path, "date", dt.date.min, fact.schema, scratch)
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


def fact_campaign_names_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily campaign results labeled with the name valid on each day."""
    history = (
        campaign_name_history(spark, tables_dir).select("campaign", "valid_from", "valid_to", "name")
    )
    return as_of_lookup(_roas(spark, tables_dir), history, "campaign", "date", payload=["name"])


def current_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        campaign_name_history(spark, tables_dir)
        .where(F.col("is_current"))
        .select(F.col("campaign").alias("_c"), F.col("name"))
    )


def fact_campaign_names_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily campaign results labeled with each campaign's current name."""
    roas = _roas(spark, tables_dir)
    names = current_names(spark, tables_dir)
    return roas.join(names, roas["campaign"] == names["_c"], "left").drop("_c")


def event_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per app, campaign and event name."""
    return (
        strict_events(spark, tables_dir)
        .groupBy("app_id", "campaign", "event_name")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def campaign_cost_per_install(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cost per install and click-through rate per fully keyed campaign."""
    keys = ["date", "app_id", "media_source", "campaign"]
    installs = (
        strict_events(spark, tables_dir)
        .where(F.col("event_name") == "install")
        .select(utc_day(F.col("event_time")).alias("date"), "app_id", "media_source", "campaign")
        .dropna()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("installs"))
    )
    spend = (
        read_table(spark, tables_dir, "campaign_costs")
        .where(F.col("campaign").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum("cost_usd").alias("cost"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
        )
    )
    joined = installs.join(spend, keys, "full")
    installs_n = F.coalesce("installs", F.lit(0)).cast("long")
    cost = F.coalesce(F.col("cost"), F.lit(0)).cast("double")
    return joined.select(
        *keys,
        installs_n.alias("installs"),
        cost.alias("cost"),
        "impressions",
        "clicks",
        F.when(installs_n != 0, cost / installs_n).alias("cpi"),
        F.when(F.col("impressions") != 0, F.col("clicks").cast("double") / F.col("impressions")).alias("ctr"),
    )


def campaign_lifetime_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period revenue, spend and ROAS per campaign with its current name."""
    roas = _roas(spark, tables_dir).where(F.col("campaign").isNotNull())
    exact = "decimal(38,2)"
    per_campaign = roas.groupBy("campaign").agg(
        F.sum(F.col("revenue").cast(exact)).alias("revenue"),
        F.sum(F.col("cost").cast(exact)).alias("cost"),
        F.count_distinct(F.when(F.col("cost") > 0, F.col("date"))).alias("days_with_cost"),
    )
    names = current_names(spark, tables_dir)
    labeled = per_campaign.join(names, per_campaign["campaign"] == names["_c"], "left")
    revenue = F.col("revenue").cast("double")
    cost = F.col("cost").cast("double")
    return labeled.select(
        "campaign",
        F.col("name").alias("current_name"),
        revenue.alias("revenue"),
        cost.alias("cost"),
        F.when(cost != 0, revenue / cost).alias("roas"),
        "days_with_cost",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the dimensions and lookups above.
# ---------------------------------------------------------------------------

DIM_MEDIA_SOURCE_SQL = (
    strict_events_sql()
    + """
SELECT sha256(media_source) AS media_source_sk, media_source FROM (
    SELECT media_source FROM events UNION SELECT media_source FROM campaign_costs
) WHERE media_source IS NOT NULL"""
)

DIM_APP_SQL = (
    strict_events_sql()
    + """,
ids AS (
    SELECT app_id FROM apps UNION SELECT app_id FROM events UNION SELECT app_id FROM campaign_costs
)
SELECT sha256(i.app_id) AS app_sk, i.app_id, a.app_name, a.platform, a.launched_on,
       a.app_id IS NOT NULL AS in_app_list
FROM ids i LEFT JOIN apps a ON a.app_id = i.app_id WHERE i.app_id IS NOT NULL"""
)

DIM_DATE_SQL = (
    strict_events_sql()
    + """,
days AS (SELECT event_date AS d FROM events UNION ALL SELECT date FROM campaign_costs),
cal AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date FROM days
)
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day_of_month, CAST(weekofyear(date) AS INTEGER) AS iso_week,
       CAST(isodow(date) AS INTEGER) AS day_of_week, isodow(date) >= 6 AS is_weekend
FROM cal"""
)

CAMPAIGN_NAME_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT campaign, name, changed_on FROM campaign_changes),
real AS (
    SELECT * FROM (
        SELECT *, lag(name) OVER (PARTITION BY campaign ORDER BY changed_on) AS prev FROM c
    ) WHERE prev IS NULL OR prev <> name
),
v AS (
    SELECT campaign, name,
           CAST(row_number() OVER (PARTITION BY campaign ORDER BY changed_on) AS INTEGER) AS version_no,
           changed_on AS valid_from,
           lead(changed_on) OVER (PARTITION BY campaign ORDER BY changed_on) AS valid_to
    FROM real
)
SELECT sha256(campaign || chr(31) || strftime(valid_from, '%Y-%m-%d')) AS campaign_sk,
       campaign, name, version_no, valid_from, valid_to, valid_to IS NULL AS is_current
FROM v"""

EVENT_FUNNEL_COUNTS_SQL = (
    strict_events_sql()
    + """
SELECT app_id, campaign, event_name, count(*) AS events, count(DISTINCT user_id) AS users
FROM events GROUP BY ALL"""
)

_VERSION_ON_DATE_SQL = (
    f"LEFT JOIN ({CAMPAIGN_NAME_HISTORY_SQL}) h ON h.campaign = r.campaign"
    " AND r.date >= h.valid_from AND (h.valid_to IS NULL OR r.date < h.valid_to)"
)

FACT_CAMPAIGN_DAILY_SQL = (
    strict_events_sql(CAMPAIGN_TIE_COLUMNS)
    + f""",
earned AS (
    SELECT event_date AS date, app_id, media_source, campaign, CAST(sum(coalesce(revenue, 0)) AS DOUBLE) AS revenue
    FROM events GROUP BY ALL
),
spent AS (
    SELECT date, app_id, media_source, campaign, CAST(sum(cost_usd) AS DOUBLE) AS cost,
           CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks
    FROM campaign_costs GROUP BY ALL
)
SELECT r.date, r.app_id, r.media_source, r.campaign, CAST(strftime(r.date, '%Y%m%d') AS INTEGER) AS date_key,
       sha256(r.app_id) AS app_sk, sha256(r.media_source) AS media_source_sk, h.campaign_sk,
       coalesce(r.revenue, 0) AS revenue, coalesce(r.cost, 0) AS cost, r.impressions, r.clicks,
       coalesce(r.revenue, 0) / nullif(r.cost, 0) AS roas
FROM (SELECT * FROM earned FULL JOIN spent USING (date, app_id, media_source, campaign)) r
{_VERSION_ON_DATE_SQL}"""
)

FACT_CAMPAIGN_NAMES_AS_OF_SQL = f"SELECT r.*, h.name FROM ({CAMPAIGN_ROAS_SQL}) r {_VERSION_ON_DATE_SQL}"

FACT_CAMPAIGN_NAMES_CURRENT_SQL = f"""
SELECT r.*, h.name FROM ({CAMPAIGN_ROAS_SQL}) r
LEFT JOIN ({CAMPAIGN_NAME_HISTORY_SQL}) h ON h.campaign = r.campaign AND h.is_current"""

CAMPAIGN_LIFETIME_ROAS_SQL = f"""
SELECT r.campaign, any_value(h.name) AS current_name, sum(r.revenue) AS revenue, sum(r.cost) AS cost,
       sum(r.revenue) / nullif(sum(r.cost), 0) AS roas, count(DISTINCT r.date) FILTER (WHERE r.cost > 0) AS days_with_cost
FROM ({CAMPAIGN_ROAS_SQL}) r
LEFT JOIN ({CAMPAIGN_NAME_HISTORY_SQL}) h ON h.campaign = r.campaign AND h.is_current
WHERE r.campaign IS NOT NULL GROUP BY r.campaign"""

CAMPAIGN_COST_PER_INSTALL_SQL = (
    strict_events_sql()
    + """,
feeds AS (
    SELECT event_date AS date, app_id, media_source, campaign, 1 AS install, 0 AS cost_usd, NULL AS impressions, NULL AS clicks
    FROM events WHERE event_name = 'install'
    UNION ALL
    SELECT date, app_id, media_source, campaign, 0, cost_usd, impressions, clicks FROM campaign_costs
)
SELECT date, app_id, media_source, campaign, CAST(sum(install) AS BIGINT) AS installs, CAST(sum(cost_usd) AS DOUBLE) AS cost,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(cost_usd) AS DOUBLE) / nullif(sum(install), 0) AS cpi, sum(clicks) / nullif(sum(impressions), 0) AS ctr
FROM feeds
WHERE date IS NOT NULL AND app_id IS NOT NULL AND media_source IS NOT NULL AND campaign IS NOT NULL
GROUP BY ALL"""
)
