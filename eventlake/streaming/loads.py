"""Structured Streaming versions of the incremental jobs.

New delivery drops land as files; each stream reads them with the file source,
keeps its progress in a checkpoint, and applies every micro-batch with
``foreachBatch``. The state of these jobs is the target table itself, so no
state store and no event-time watermark are used: late events must be applied,
not dropped. A micro-batch holds all files that wait. Inside it the drops are applied
in ascending ``load_batch`` order. Progress is kept per micro-batch and drop, so a
replayed micro-batch changes nothing and later rows of a known drop are still applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.operators import aggregates as agg
from eventlake.operators import cleaning
from eventlake.operators.dedup import keep_first
from eventlake.plans.events import events_to_store
from eventlake.plans.loads import BatchStore, apply_batches
from eventlake.plans.restatement import DAILY_SCHEMA, daily_figures, follow_daily_revenue, refresh_daily_revenue
from eventlake.schemas import CLEAN_EVENT_SCHEMA
from eventlake.session import ensure_utc, run_folder
from eventlake.sources.delivery_csv import raise_on_missing_columns, required_column_check
from eventlake.sources.tables import read_table
from eventlake.sources.writers import dealt_by, hadoop_path, is_complete, overwrite_partitions, partition_values

#: Partitions of the streamed clean table. A bucket should hold a few files, so very large
#: tables need more of them.
CLEAN_BUCKETS = 64
BUCKET = "event_bucket"


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A file stream over table ``name``: a folder that drops land in, or a single file.

    The path is given as a one-name glob, which the file source accepts for a
    lone file as well as for a folder of files.
    """
    schema = read_table(spark, tables_dir, name).schema
    return (
        spark.readStream.schema(schema)
        .parquet(f"{tables_dir.rstrip('/')}/{{{name}}}.parquet")
    )


def _run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_stream_incremental_load(
    spark: SparkSession, staged_stream: DataFrame, initial_target: DataFrame, root: str, daily: bool = False
) -> BatchStore:
    """Apply every arriving drop to the target kept under ``root``.

    With ``daily`` it also maintains daily app revenue under ``root/daily``,
    recomputing only the days each drop touched.
    """
    store, follow = BatchStore(spark, f"{root}/store"), None
    if daily:
        daily_path, figures_path = f"{root}/daily", f"{root}/figures"
        if store.start(initial_target)["last"] is None:
            refresh_daily_revenue(daily_path, daily_figures(store, figures_path))
        follow = follow_daily_revenue(store, daily_path, figures_path)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        apply_batches(store, initial_target, batch_df, follow, source=batch_id)

    _run_available(staged_stream, handle, f"{root}/checkpoint")
    return store


def stream_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table after streaming every staged drop through the incremental load."""
    ensure_utc(spark)
    initial = events_to_store(spark, tables_dir)
    root = run_folder(spark, "stream_incremental_load")
    store = run_stream_incremental_load(spark, _stream(spark, tables_dir, "staged_deliveries"), initial, root)
    return initial if store.progress() is None else store.events()


def stream_daily_app_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily app revenue kept current while staged drops stream into the clean table."""
    ensure_utc(spark)
    initial = events_to_store(spark, tables_dir)
    root = run_folder(spark, "stream_daily_app_revenue")
    run_stream_incremental_load(spark, _stream(spark, tables_dir, "staged_deliveries"), initial, root, daily=True)
    daily = spark.read.schema(DAILY_SCHEMA).parquet(f"{root}/daily")
    return agg.to_double(daily.select("app_id", "event_date", "daily_revenue"), ["daily_revenue"])


def run_stream_clean_files(
    spark: SparkSession, lines_stream: DataFrame, root: str, buckets: int = CLEAN_BUCKETS
) -> tuple[str, str]:
    """Clean vendor files as they land; returns the clean table and quarantine folders.

    The clean table is partitioned by a hash of the event id into ``buckets``, which must
    stay the same for a ``root``. A micro-batch reads and rewrites only the buckets that its
    events fall into. Its survivors compete with the stored rows there under the cleaning
    order, which is a total order, so the stored table always equals the batch cleaning of
    every file seen so far. The new buckets are written aside before the table is touched,
    and a repeated micro-batch puts them in place again.

    Lines whose file's header has not arrived yet are held back until it does, so a
    file may be spread over any micro-batches. Rejected rows are appended to the
    quarantine. A file lacking a required column fails the batch, and the stream stops
    before recording it.
    """
    clean, quarantine_path = f"{root}/clean", f"{root}/quarantine"

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        merged_path = f"{root}/merged/batch={batch_id}"
        if not is_complete(spark, merged_path):
            ready = _complete_lines(spark, batch_df, batch_id, root)
            classified = cleaning.classify_lines(ready).persist()
            try:
                overwrite_partitions(
                    cleaning.quarantine(classified).withColumn("batch_id", F.lit(batch_id)), quarantine_path, "batch_id"
                )
                survivors = cleaning.typed_survivors(classified)
                bucket = F.pmod(F.xxhash64("event_id"), F.lit(buckets)).cast("int")
                new = survivors.withColumn(BUCKET, bucket)
                met = [r[0] for r in new.select(BUCKET).distinct().collect()]  # at most ``buckets`` numbers
                stored = _stored_buckets(spark, clean).where(F.col(BUCKET).isin(met)) if met else new.limit(0)
                best = keep_first(stored.unionByName(new), [BUCKET, "event_id"], cleaning.lenient_order(survivors))
                dealt_by(best, BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(merged_path)
            finally:
                classified.unpersist()
        overwrite_partitions(_stored_buckets(spark, merged_path), clean, BUCKET)

    _run_available(lines_stream, handle, f"{root}/checkpoint")
    return clean, quarantine_path


def _stored_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The clean rows at ``path`` with their bucket; none if nothing was written yet."""
    schema = T.StructType([*CLEAN_EVENT_SCHEMA.fields, T.StructField(BUCKET, T.IntegerType())])
    folder, fs = hadoop_path(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(folder) else spark.createDataFrame([], schema)


def _complete_lines(spark: SparkSession, batch_df: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The lines of this and earlier micro-batches whose file's header is known by now.

    Headers seen so far and lines still without one are kept per micro-batch.
    """
    headers, held = f"{root}/headers", f"{root}/held"
    if batch_id > 0:
        for folder in (held, headers):
            earlier = spark.read.schema(batch_df.schema).parquet(f"{folder}/batch={batch_id - 1}")
            batch_df = batch_df.unionByName(earlier)
    batch_df.where("line_no = 1").distinct().write.mode("overwrite").parquet(f"{headers}/batch={batch_id}")
    known = spark.read.schema(batch_df.schema).parquet(f"{headers}/batch={batch_id}")
    data = batch_df.where("line_no > 1")
    data.join(known, "file_name", "left_anti").write.mode("overwrite").parquet(f"{held}/batch={batch_id}")
    return data.join(known, "file_name", "left_semi").select(batch_df.columns).unionByName(known)


def stream_clean_delivery_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table after streaming all vendor files through the lenient cleaning."""
    ensure_utc(spark)
    root = run_folder(spark, "stream_clean_delivery_files")
    clean, _ = run_stream_clean_files(spark, _stream(spark, tables_dir, "delivery_lines"), root)
    batches = [int(v) for v in partition_values(spark, f"{root}/held", "batch")]
    if batches:  # lines whose file never got a header
        held = spark.read.schema("file_name string, line_no long, line string").parquet(f"{root}/held/batch={max(batches)}")
        raise_on_missing_columns(required_column_check(held))
    return _stored_buckets(spark, clean).drop(BUCKET)
