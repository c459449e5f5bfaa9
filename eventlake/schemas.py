"""Column lists and schemas of the delivery data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of one event delivery, in their usual order.
DELIVERY_COLUMNS = [
    "event_id",
    "user_id",
    "app_id",
    "event_name",
    "event_time",
    "ingested_at",
    "country",
    "media_source",
    "campaign",
    "revenue_usd",
    "is_test",
]

# Fields after event_id that make up the full payload tie-break key.
PAYLOAD_COLUMNS = DELIVERY_COLUMNS[1:]

# Shorter tie-break keys used by the revenue trend and campaign reports.
TREND_TIE_COLUMNS = ["app_id", "event_time", "ingested_at", "revenue_usd"]
CAMPAIGN_TIE_COLUMNS = ["app_id", "event_time", "ingested_at", "media_source", "campaign", "revenue_usd"]

# Keys of the daily campaign grain shared by revenue, cost and the fact table.
CAMPAIGN_DAY_KEYS = ["date", "app_id", "media_source", "campaign"]

# Values of is_test (trimmed, lower-cased) that mark test traffic.
TEST_FLAG_TOKENS = ["true", "t", "1", "yes"]

# Replay grace of the incremental load, in minutes.
REPLAY_GRACE_MINUTES = 90

STRICT_DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("media_source", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("revenue_usd", T.StringType()),
        T.StructField("is_test", T.StringType()),
    ]
)

CLEAN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("media_source", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("revenue_usd", T.DoubleType()),
        T.StructField("is_test", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("quarantine_reason", T.StringType()),
        T.StructField("raw_row", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in DELIVERY_COLUMNS]
)
