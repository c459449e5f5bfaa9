"""Daily revenue figures that a load changed: the new figures, an audit and a lasting ledger.

A load is compared with the table before it by one aggregation per app and event day. It
adds up what the events were worth on either side, so neither table is aggregated on its
own and no join of figures is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.revenue import lenient_amount_text, strict_revenue
from eventlake.functions.time import utc_day
from eventlake.operators import aggregates as agg
from eventlake.operators import cleaning, upsert
from eventlake.operators.dedup import keep_first
from eventlake.plans.events import events_to_store
from eventlake.plans.files import delivery_lines
from eventlake.plans.loads import BatchStore, LoadResult, apply_batches, apply_drop, one_load, staged, step_name
from eventlake.schemas import DELIVERY_COLUMNS
from eventlake.session import run_folder
from eventlake.sources.writers import (
    NULL_PARTITION,
    dealt_by,
    hadoop_path,
    is_complete,
    overwrite_partitions,
    partition_values,
)

DAILY_SCHEMA = "app_id string, daily_revenue decimal(38,2), event_date date"
ENTRY_SCHEMA = (
    "app_id string, event_date date, original_revenue double, corrected_revenue double, corrected_at timestamp"
)


def _share(event: Column, before: int, after: int, changed: Column | None = None, new: Column | None = None) -> Column:
    """What one event row adds to its app-day: so many events before and after the load.

    ``changed`` is the arrival of the correction, where the event changed. ``new`` tells, for
    the new row of a changed event, whether the load inserted it.
    """
    none = F.lit(0)
    revenue = F.coalesce(strict_revenue(event["revenue_usd"]), F.lit(0))
    return F.struct(
        event["app_id"].alias("app_id"),
        utc_day(event["event_time"]).alias("event_date"),
        F.lit(before).alias("events_before"),
        F.lit(after).alias("events_after"),
        (revenue * before).cast("decimal(38,2)").alias("before"),
        (revenue * after).cast("decimal(38,2)").alias("after"),
        F.lit(changed is not None).alias("touched"),
        (F.lit(None).cast("timestamp") if changed is None else changed).alias("at"),
        (none if new is None else new.cast("int")).alias("inserted"),
        (none if new is None else (~new).cast("int")).alias("overwritten"),
    )


def _figures(shares: DataFrame) -> DataFrame:
    """Per app and day the exact revenue before and after the load, NULL on a side without events.

    ``touched`` tells whether a changed event lies or lay there, ``corrected_at`` when the
    latest of these arrived. Inserted and overwritten events count where their new row lies.
    """
    per_day = shares.groupBy("share.app_id", "share.event_date").agg(
        *[F.sum(f"share.{c}").alias(c) for c in ("events_before", "events_after", "before", "after", "inserted", "overwritten")],
        F.max("share.touched").alias("touched"),
        F.max("share.at").alias("corrected_at"),
    )
    return per_day.select(
        "app_id",
        "event_date",
        F.when(F.col("events_before") > 0, F.col("before")).alias("original"),
        F.when(F.col("events_after") > 0, F.col("after")).alias("corrected"),
        "touched",
        "corrected_at",
        "inserted",
        "overwritten",
        F.col("events_after").alias("events"),
    )


def load_figures(merged: DataFrame) -> DataFrame:
    """Daily figures on both sides of a load, from the merge of the stored with the incoming rows."""
    stored, new = F.col("_t"), F.col("_s")
    taken, at = F.col("action").isin(upsert.ACTION_INSERT, upsert.ACTION_UPDATE), new["ingested_at"]
    shares = (
        F.when(taken & stored.isNotNull(), F.array(_share(stored, 1, 0, at), _share(new, 0, 1, at, stored.isNull())))
        .when(taken, F.array(_share(new, 0, 1, at, stored.isNull())))
        .otherwise(F.array(_share(stored, 1, 1)))
    )
    return _figures(merged.select(F.explode(shares).alias("share")))


def drop_figures(days: DataFrame, changed: DataFrame) -> DataFrame:
    """Daily figures on both sides of one drop, for the days that it touched.

    ``days`` is the new content of these days. What they held before follows from it by
    taking back the drop's ``changed`` events, so the stored table is not read.
    """
    before, after = F.col("before"), F.col("after")
    now = days.select(_share(F.struct("app_id", "event_time", "revenue_usd"), 1, 1).alias("share"))
    added = changed.select(_share(after, -1, 0, after["ingested_at"], before.isNull()).alias("share"))
    taken = changed.where(before.isNotNull()).select(_share(before, 1, 0, after["ingested_at"]).alias("share"))
    return _figures(now.unionByName(added).unionByName(taken))


def daily_figures(store: BatchStore, root: str) -> DataFrame:
    """The daily figures of the stored table: exact ``revenue`` and number of ``events`` per app and day.

    Taken from what ``figures_in_turn`` left under ``root`` if that ended with the last applied
    drop, and counted from the table otherwise.
    """
    last = store.progress()["last"]
    path = f"{root}/after={'start' if last is None else step_name(last)}"
    if not is_complete(store.spark, path):
        revenue = F.coalesce(strict_revenue(F.col("revenue_usd")), F.lit(0)).cast("decimal(38,2)")
        rows = store.events().select("app_id", utc_day(F.col("event_time")).alias("event_date"), revenue.alias("revenue"))
        counted = rows.groupBy("app_id", "event_date").agg(F.sum("revenue").alias("revenue"), F.count("*").alias("events"))
        counted.withColumn("load_batch", F.lit(None).cast("long")).write.mode("overwrite").parquet(path)
    newest = keep_first(store.spark.read.parquet(path), ["app_id", "event_date"], [F.col("load_batch").desc_nulls_last()])
    return newest.select("app_id", "event_date", "revenue", "events")


def figures_in_turn(store: BatchStore, changes: DataFrame, root: str, last: str) -> DataFrame:
    """The daily figures of the stored table, and those after each drop for the app-days that it touched.

    ``changes`` are the changed events of drops up to ``last`` that are not applied yet. Amounts are
    exact, so adding a drop's events and taking back their former rows gives what a recount of
    whole days would. ``load_batch`` is NULL for the figures before the first drop; ``original`` is
    the revenue before the drop and ``corrected`` that after it, NULL without events.
    """
    before, after = F.col("before"), F.col("after")
    added = changes.select("load_batch", _share(after, 0, 1, after["ingested_at"]).alias("share"))
    taken = changes.where(before.isNotNull()).select("load_batch", _share(before, 0, -1, after["ingested_at"]).alias("share"))
    moved = added.unionByName(taken).groupBy("load_batch", "share.app_id", "share.event_date").agg(
        F.sum("share.after").alias("revenue"), F.sum("share.events_after").alias("events"), F.max("share.at").alias("corrected_at")
    )
    figures = moved.unionByName(daily_figures(store, root), allowMissingColumns=True)
    in_turn = Window.partitionBy("app_id", "event_date").orderBy(F.col("load_batch").asc_nulls_first())
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = figures.select(
        "load_batch", "app_id", "event_date", "corrected_at", *[F.sum(c).over(so_far).alias(c) for c in ("revenue", "events")]
    )
    corrected = F.when(F.col("events") > 0, F.col("revenue"))
    totals = totals.withColumn("corrected", corrected).withColumn("original", F.lag("corrected").over(in_turn))
    totals.write.mode("overwrite").parquet(f"{root}/after={last}")
    return store.spark.read.parquet(f"{root}/after={last}")


def restated(figures: DataFrame, *also: str) -> DataFrame:
    """The app-days whose figures differ, in the layout of the audit and the ledger, with the columns ``also``."""
    return figures.where(~F.col("original").eqNullSafe(F.col("corrected"))).select(
        *also,
        "app_id",
        "event_date",
        F.col("original").cast("double").alias("original_revenue"),
        F.col("corrected").cast("double").alias("corrected_revenue"),
        "corrected_at",
    )


def restate_late_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue after one incremental load, only for app-days that it touched.

    Touched app-days left without events yield no row. ``refresh_daily_revenue`` is the
    job that updates stored figures.
    """
    figures = load_figures(one_load(spark, tables_dir).merged)
    return figures.where("touched and corrected is not null").select(
        "app_id", "event_date", F.col("corrected").cast("double").alias("daily_revenue")
    )


def refresh_daily_revenue(path: str, figures: DataFrame, emptied: Iterable[str] = ()) -> None:
    """Replace in the stored daily revenue at ``path`` the days that ``figures`` has; safe to repeat.

    The table is partitioned by event day, and all other days stay as they are. Days ``emptied``,
    named like their folders, lose their rows. A day has a row per app, so opening the many small
    files takes most of the time; the days are therefore spread over all cores.
    """
    rows = figures.where("events > 0").select("app_id", F.col("revenue").alias("daily_revenue"), "event_date")
    spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "event_date")
    overwrite_partitions(spread, path, "event_date", emptied, dealt=True)


def follow_daily_revenue(store: BatchStore, path: str, root: str) -> Callable:
    """Keeps the daily revenue at ``path`` current while ``apply_batches`` loads drops into ``store``.

    Each drop overwrites the days that its events touched. Their content after each drop is worked
    out for all drops at once, in a new folder.
    """

    def follow(changes: DataFrame, last: str) -> Callable[[str, int], None]:
        figures, scratch = figures_in_turn(store, changes, root, last), run_folder(store.spark, "daily_revenue")
        in_turn = Window.partitionBy("app_id", "event_date").orderBy(F.col("load_batch").asc_nulls_first())
        figures = figures.withColumn("_next", F.lead("load_batch").over(in_turn))
        touched = figures.where("load_batch is not null").groupBy(F.col("event_date").alias("_day"))
        touched = F.broadcast(touched.agg(F.collect_set("load_batch").alias("_drops")))  # a row per calendar day

        def valid(drop: Column) -> Column:
            return (drop >= F.coalesce("load_batch", drop)) & (F.col("_next").isNull() | (drop < F.col("_next")))

        days = figures.join(touched, F.col("event_date").eqNullSafe(F.col("_day"))).select(
            F.explode(F.filter("_drops", valid)).alias("load_batch"), "app_id", "event_date", "revenue", "events"
        )
        dealt_by(days, "load_batch").write.partitionBy("load_batch").parquet(scratch)
        days = store.spark.read.parquet(scratch)
        schema = days.drop("load_batch").schema
        emptied: dict[int, list[str]] = {}
        for r in days.groupBy("load_batch", "event_date").agg(F.max("events").alias("n")).where("n = 0").collect():
            emptied.setdefault(r.load_batch, []).append(NULL_PARTITION if r.event_date is None else r.event_date.isoformat())

        def refresh(batch: str, number: int) -> None:
            own = store.read(f"{scratch}/load_batch={number}", schema)
            refresh_daily_revenue(path, own, emptied.get(number, ()))

        return refresh

    return follow


def record_restatement(entries: DataFrame, ledger: str, load: str) -> None:
    """Append what one ``load`` restated to the ``ledger``.

    Each load has a folder of its own, so earlier entries are never touched, and a load that
    is repeated writes the same entries to the same place.
    """
    entries.write.mode("overwrite").parquet(f"{ledger}/load={load}")


def read_ledger(spark: SparkSession, ledger: str, schema: str = ENTRY_SCHEMA) -> DataFrame:
    """All entries of a ledger; none before the first load."""
    folder, fs = hadoop_path(spark, ledger)
    if not fs.exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(ledger).drop("load")


def audit_of(result: LoadResult) -> DataFrame:
    """Daily figures that a load changed: original, corrected and when the correction arrived."""
    return restated(load_figures(result.merged))


def restatement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lasting audit after one incremental load was recorded in it."""
    ledger = run_folder(spark, "restatement_audit")
    record_restatement(audit_of(one_load(spark, tables_dir)), ledger, "1")
    return read_ledger(spark, ledger)


def load_with_ledger(store: BatchStore, initial: DataFrame, staging: DataFrame, ledger: str, source: int = 0) -> DataFrame:
    """Apply the drops of ``staging`` one by one and record each one's restated figures; returns the ledger."""

    def follow(changes: DataFrame, last: str) -> Callable[[str, int], None]:
        figures, scratch = figures_in_turn(store, changes, f"{store.root}/figures", last), run_folder(store.spark, "restated")
        entries = restated(figures.where("load_batch is not null"), "load_batch")
        dealt_by(entries, "load_batch").write.partitionBy("load_batch").parquet(scratch)
        restating = set(map(int, partition_values(store.spark, scratch, "load_batch")))

        def record(batch: str, number: int) -> None:
            if number in restating:
                own = store.spark.read.schema(ENTRY_SCHEMA).parquet(f"{scratch}/load_batch={number}")
                record_restatement(own.select(F.lit(number).cast("long").alias("load_batch"), "*"), ledger, batch)

        return record

    apply_batches(store, initial, staging, follow, source)
    return read_ledger(store.spark, ledger, f"load_batch long, {ENTRY_SCHEMA}")


def restatement_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily figure that each staged drop restated, from the first drop to the last."""
    folder = run_folder(spark, "restatement_ledger")
    store = BatchStore(spark, f"{folder}/events")
    return load_with_ledger(store, events_to_store(spark, tables_dir), staged(spark, tables_dir), f"{folder}/ledger")


def backfill_files(store: BatchStore, lines: DataFrame, quarantine: str, figures: str) -> DataFrame:
    """Load vendor files of any age into the stored clean table; returns what changed per app-day.

    The cleaned deliveries are merged like a drop, but no replay window applies. ``inserted``
    and ``overwritten`` count the changed events of an app-day, and its revenue stands before
    and after. Rejected rows go to ``quarantine``; ``figures`` is a new folder for the result.
    The same files change nothing a second time.
    """
    classified = cleaning.classify_lines(lines)
    cleaning.quarantine(classified).write.mode("overwrite").parquet(quarantine)
    written = classified.withColumn("amount", lenient_amount_text(F.col("revenue_usd")))
    best = cleaning.dedup_latest_lenient(cleaning.typed_survivors(written, also=["amount"]))
    drop = best.withColumn("revenue_usd", F.col("amount")).select(*DELIVERY_COLUMNS)

    def keep_figures(batch: str, days: DataFrame, changed: DataFrame, emptied: list[str]) -> None:
        drop_figures(days, changed).where("touched").write.mode("overwrite").parquet(figures)

    last = store.progress()["last"]
    step = [0, 0] if last is None else [last[0] + 1, 0]
    apply_drop(store, step, drop, store.progress(), keep_figures, any_age=True)
    return store.spark.read.parquet(figures).select(
        "app_id",
        "event_date",
        "inserted",
        "overwritten",
        F.col("original").cast("double").alias("revenue_before"),
        F.col("corrected").cast("double").alias("revenue_after"),
    )


def vendor_file_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the vendor files change each app-day's revenue when loaded into the clean table."""
    folder = run_folder(spark, "vendor_file_backfill")
    store = BatchStore(spark, f"{folder}/events")
    store.start(events_to_store(spark, tables_dir))
    return backfill_files(store, delivery_lines(spark, tables_dir), f"{folder}/quarantine", f"{folder}/figures")
