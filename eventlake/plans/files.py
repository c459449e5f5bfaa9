"""Jobs over the vendor CSV files: parsing, lenient cleaning, quarantine and publishing.

The raw files live in the ``delivery_lines`` table (one row per text line). The
jobs bind each file by its header, classify every line once
(``eventlake.operators.cleaning``) and derive the clean table, the quarantine
and the counters from that single classification.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.revenue import lenient_revenue_is_number
from eventlake.functions.text import normalize_country
from eventlake.functions.time import utc_day
from eventlake.operators import cleaning
from eventlake.operators.dedup import keep_first
from eventlake.operators.numbering import number_rows
from eventlake.schemas import CLEAN_EVENT_SCHEMA
from eventlake.session import ensure_utc, run_folder
from eventlake.sources import delivery_csv
from eventlake.sources.tables import read_table
from eventlake.sources.writers import replace_partitions_since

DEFAULT_REPORT_DAY = dt.date(2026, 4, 10)
DEFAULT_SINCE = dt.date(2026, 4, 1)


def delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "delivery_lines")


def clean_csv_files(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Clean every vendor CSV file below ``folder`` into one row per event.

    ``source_file`` tells which file the kept delivery came from, the first by name if
    several files hold it. Fails, naming the files, if any lacks a required column.
    Rejected rows replace what lies at ``quarantine``.
    """
    ensure_utc(spark)
    lines = delivery_csv.read_csv_folder(spark, folder, run_folder(spark, "clean_csv_files"))
    classified = cleaning.classify_lines(lines)
    cleaning.quarantine(classified).write.mode("overwrite").parquet(quarantine)
    survivors = cleaning.typed_survivors(classified, also=["file_name"])
    order = [*cleaning.lenient_order(survivors), F.col("file_name").asc()]
    return keep_first(survivors, ["event_id"], order).withColumnRenamed("file_name", "source_file")


def export_in_time_order(events: DataFrame, path: str, scratch: str) -> None:
    """Write clean ``events`` to ``path`` by time and event id, with their ``row_no`` from 0.

    Each file holds a range of row numbers of its own, sorted, so a reader opens only the
    files of the range or time span it wants. ``scratch`` is a new folder for the sorted
    rows, whose number has to be known before the first one can be given out.
    """
    numbered = number_rows(events, [F.col("event_time"), F.col("event_id")], scratch, "row_no")
    numbered = numbered.select("row_no", *events.columns)
    numbered.repartitionByRange("row_no").sortWithinPartitions("row_no").write.mode("overwrite").parquet(path)


def sorted_event_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All clean events in time order with running row numbers, as exported."""
    folder = run_folder(spark, "sorted_event_export")
    export_in_time_order(clean_delivery_files(spark, tables_dir), f"{folder}/export", f"{folder}/sorted")
    return spark.read.parquet(f"{folder}/export")


def vendor_drop_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and landing day, whether usable files arrived, after re-sent files replaced old ones."""
    resent = read_table(spark, tables_dir, "resent_lines")
    return drop_calendar(delivery_csv.with_resent_files(delivery_lines(spark, tables_dir), resent))


def drop_calendar(lines: DataFrame) -> DataFrame:
    """Files, data rows and usable rows per vendor and day, days without files included.

    Vendor and day come from names like ``landing/2026-03-05/vendor_b/...``; other files do
    not count. The days run from the first to the last landing day of any vendor. A file
    that lacks a required column has no usable rows.
    """
    classified = cleaning.classify_lines(lines, check_columns=False)
    rows = classified.groupBy("file_name").agg(
        F.count("*").alias("data_rows"), F.count_if(F.col("row_class") == cleaning.CLASS_KEPT).alias("usable_rows")
    )
    parts = F.split("file_name", "/")
    day = F.when(parts[1].rlike(r"\A\d{4}-\d{2}-\d{2}\z") & (F.size(parts) >= 4), parts[1].try_cast("date"))
    landed = lines.select("file_name").distinct().join(rows, "file_name", "left").select(
        F.get(parts, F.lit(2)).alias("vendor"), day.alias("landing_date"), "data_rows", "usable_rows"
    )
    landed = landed.where("landing_date is not null").groupBy("vendor", "landing_date").agg(
        F.count("*").alias("files"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("data_rows", "usable_rows")]
    )
    first, last = landed.agg(F.min("landing_date"), F.max("landing_date")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("landing_date")
    counts = ["files", "data_rows", "usable_rows"]
    every = landed.select("vendor").distinct().select("vendor", days).join(landed, ["vendor", "landing_date"], "left")
    status = F.when(F.col("files") == 0, "missing").when(F.col("data_rows") == 0, "empty")
    return every.fillna(0, counts).withColumn(
        "status", status.when(F.col("usable_rows") == 0, "unusable").otherwise("delivered")
    )


def read_delivery_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vendor CSV data line as all-string columns bound by header name.

    Fails, naming the sorted missing columns, when a file lacks a required column.
    """
    return delivery_csv.read_delivery_csv(delivery_lines(spark, tables_dir))


def malformed_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines with more fields than their file's header."""
    return delivery_csv.malformed_csv_lines(delivery_lines(spark, tables_dir))


def required_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: required columns missing from the header, extra header names, pass flag."""
    return delivery_csv.required_column_check(delivery_lines(spark, tables_dir))


def classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.classify_lines(delivery_lines(spark, tables_dir))


def clean_delivery_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient clean table: typed, normalized, test rows dropped, one row per event."""
    return cleaning.clean_events(classified_lines(spark, tables_dir))


def quarantine_bad_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected CSV line with its reason and original text."""
    return cleaning.quarantine(classified_lines(spark, tables_dir))


def cleaning_run_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six counters of one cleaning run, as one row."""
    return cleaning.run_counters(classified_lines(spark, tables_dir))


def daily_app_source_revenue(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_REPORT_DAY
) -> DataFrame:
    """One UTC day's clean revenue per app and media source, largest first.

    The day filter follows the dedup, so a superseded delivery never returns.
    Amounts are summed as doubles, which hold every amount the cleaning can read.
    """
    clean = clean_delivery_files(spark, tables_dir)
    return (
        clean.where(utc_day(F.col("event_time")) == F.lit(day))
        .groupBy("app_id", "media_source")
        .agg(F.sum("revenue_usd").alias("revenue"))
        .select(F.concat("app_id", F.lit("-"), "media_source").alias("key"), "revenue")
        .orderBy(F.col("revenue").desc(), F.col("key").asc_nulls_last())
    )


def quarantine_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per file and reason."""
    return (
        quarantine_bad_deliveries(spark, tables_dir)
        .groupBy("file_name", "quarantine_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


def revenue_parse_errors_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw revenue texts the lenient parser cannot read, with their row counts."""
    rows = read_delivery_csv(spark, tables_dir)
    return (
        rows.where(~lenient_revenue_is_number(F.col("revenue_usd")))
        .groupBy("revenue_usd")
        .agg(F.count(F.lit(1)).alias("error_rows"))
    )


def country_normalization_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw country text, its normalized code and how often it occurs."""
    rows = read_delivery_csv(spark, tables_dir)
    return (
        rows.groupBy("country")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("country", normalize_country(F.col("country")).alias("country_normalized"), "row_count")
    )


PUBLISHED_SCHEMA = T.StructType(CLEAN_EVENT_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


@dataclass
class PublishResult:
    """What one publishing run produced: the published table and its summary."""

    table: DataFrame
    summary: DataFrame
    quarantine_path: str


def run_publish(
    spark: SparkSession,
    input_path: str,
    output: str,
    since: dt.date = DEFAULT_SINCE,
) -> PublishResult:
    """Rerunnable load of vendor CSV lines into event-date partitioned clean Parquet.

    ``input_path`` is a ``delivery_lines`` Parquet dataset. The clean rows on or
    after ``since`` replace those days under ``output/clean``; days on or after
    ``since`` that this run no longer produces are removed and earlier days stay.
    The quarantine under ``output/quarantine`` is overwritten with this run's
    rejects (zero rows when nothing was rejected). Rerunning with the same input
    gives the same result and repairs a failed run.
    """
    ensure_utc(spark)
    lines = spark.read.parquet(input_path)
    classified = cleaning.classify_lines(lines).persist()
    try:
        clean = cleaning.clean_events(classified)
        dated = clean.withColumn("event_date", utc_day(F.col("event_time"))).where(
            F.col("event_date") >= F.lit(since)
        )
        clean_path = f"{output.rstrip('/')}/clean"
        new = replace_partitions_since(
            spark, dated, clean_path, "event_date", since, PUBLISHED_SCHEMA, run_folder(spark, "publish")
        )
        quarantine_path = f"{output.rstrip('/')}/quarantine"
        cleaning.quarantine(classified).write.mode("overwrite").parquet(quarantine_path)
        counters = cleaning.run_counters(classified).first()
        published = spark.read.schema(PUBLISHED_SCHEMA).parquet(clean_path)
        rows_out = new.count()
    finally:
        classified.unpersist()
    summary = spark.createDataFrame(
        [(counters.rows_in, rows_out, counters.duplicates_removed, counters.rows_quarantined)],
        "rows_in bigint, rows_out bigint, duplicates_removed bigint, rows_quarantined bigint",
    )
    return PublishResult(published, summary, quarantine_path)


def publish_clean_partitions(
    spark: SparkSession, tables_dir: str, since: dt.date = DEFAULT_SINCE
) -> DataFrame:
    """Publish the vendor files of ``tables_dir`` into a fresh output folder; return the table."""
    output = run_folder(spark, "publish_clean_partitions")
    return run_publish(spark, f"{tables_dir.rstrip('/')}/delivery_lines.parquet", output, since).table
