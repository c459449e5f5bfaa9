"""Strict event views shared by the reports: raw deliveries deduplicated per event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.dedup import dedup_latest_strict as dedup_op
from eventlake.operators.dedup import dedup_repeated_strict
from eventlake.schemas import DELIVERY_COLUMNS, PAYLOAD_COLUMNS
from eventlake.session import ensure_utc
from eventlake.sources.tables import read_table


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw landing table of deliveries already received."""
    return read_table(spark, tables_dir, "event_deliveries")


def strict_events(
    spark: SparkSession, tables_dir: str, tie_columns: Sequence[str] = PAYLOAD_COLUMNS
) -> DataFrame:
    """Kept events: ``event_deliveries`` without test rows, one latest delivery per event."""
    ensure_utc(spark)
    return dedup_op(deliveries(spark, tables_dir), tie_columns)


def events_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``strict_events``, worked out in a way that suits writing the whole table."""
    ensure_utc(spark)
    return dedup_repeated_strict(deliveries(spark, tables_dir))


def dedup_latest_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One delivery per event from the raw landing table, values exactly as delivered.

    Latest arrival wins (a NULL arrival counts as latest), then the highest amount,
    then the smallest payload text; test rows (NULL flags included) go first.
    """
    return strict_events(spark, tables_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the strict views return. Tests
# compare the DataFrame jobs with it over the same tables registered as views.
# ---------------------------------------------------------------------------

_SQL_TIMESTAMP_COLUMNS = {"event_time", "ingested_at"}


def _sql_text(column: str) -> str:
    if column in _SQL_TIMESTAMP_COLUMNS:
        return f"coalesce(strftime({column} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '')"
    return f"coalesce(CAST({column} AS VARCHAR), '')"


STRICT_REVENUE_SQL = "TRY_CAST(NULLIF(replace(revenue_usd, ',', '.'), '') AS DECIMAL(36,2))"
STRICT_TEST_FILTER_SQL = "is_test IS NOT NULL AND lower(trim(is_test)) NOT IN ('true', 't', '1', 'yes')"


def strict_events_sql(tie_columns=PAYLOAD_COLUMNS, source: str = "event_deliveries", name: str = "events") -> str:
    """A ``WITH`` clause defining ``name`` as the kept events of ``source``, plus ``revenue``.

    Narrows the deliveries step by step: the latest arrivals of each event, among these
    the highest amounts, among these the smallest payload.
    """
    key = ", ".join(_sql_text(c) for c in tie_columns)
    nulls = " + ".join(f"CAST({c} IS NULL AS INT)" for c in tie_columns)
    fields = ", ".join(f"{{'missing': {c} IS NULL, 'text': {_sql_text(c)}}}" for c in tie_columns)
    return f"""WITH {name}_real AS (
    SELECT {", ".join(DELIVERY_COLUMNS)}, {STRICT_REVENUE_SQL} AS revenue,
           CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
           coalesce(ingested_at, TIMESTAMPTZ 'infinity') AS arrival,
           {{'text': concat_ws(chr(31), {key}), 'nulls': {nulls}, 'fields': [{fields}]}} AS payload
    FROM {source} WHERE {STRICT_TEST_FILTER_SQL}
),
{name}_newest AS (
    SELECT * FROM {name}_real QUALIFY arrival = max(arrival) OVER (PARTITION BY event_id)
),
{name}_highest AS (
    SELECT * FROM {name}_newest QUALIFY revenue IS NOT DISTINCT FROM max(revenue) OVER (PARTITION BY event_id)
),
{name} AS (
    SELECT unnest(kept) FROM (SELECT arg_min(h, h.payload) AS kept FROM {name}_highest h GROUP BY h.event_id)
)"""


DEDUP_LATEST_STRICT_SQL = (
    strict_events_sql()
    + """
SELECT event_id, user_id, app_id, event_name, event_time, ingested_at, country,
       media_source, campaign, revenue_usd, is_test
FROM events"""
)
