"""Incremental loading: high-water mark, replay window and the newer-wins upsert.

A load takes the deliveries staged since the last run and applies them to the
clean event table. The arrival-time high-water mark of the table, less a grace
period, bounds which staged rows are looked at, so a rerun only replays the
overlap. The mark is one aggregate value; it is fetched once and passed back
as a literal so the filter reaches the staging scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.dedup import dedup_latest_strict, drop_test_strict
from eventlake.schemas import DELIVERY_COLUMNS, REPLAY_GRACE_MINUTES

ACTION_INSERT = "insert"
ACTION_UPDATE = "update"
ACTION_UNCHANGED = "unchanged"


@dataclass(frozen=True)
class ReplayWindow:
    """High-water mark and replay start, as epoch microseconds (None: no lower bound)."""

    last_loaded_micros: int | None
    grace_minutes: int = REPLAY_GRACE_MINUTES

    @property
    def replay_from_micros(self) -> int | None:
        if self.last_loaded_micros is None:
            return None
        return self.last_loaded_micros - self.grace_minutes * 60 * 1_000_000


def mark_frame(target: DataFrame, grace_minutes: int = REPLAY_GRACE_MINUTES) -> DataFrame:
    """One row: ``last_loaded_at`` (latest non-NULL arrival) and ``replay_from``."""
    last = F.max("ingested_at")
    return target.agg(last.alias("last_loaded_at")).select(
        "last_loaded_at",
        (F.col("last_loaded_at") - F.make_dt_interval(mins=F.lit(grace_minutes))).alias("replay_from"),
    )


def replay_window(target: DataFrame, grace_minutes: int = REPLAY_GRACE_MINUTES) -> ReplayWindow:
    """Fetch the high-water mark of ``target`` (a single aggregate value)."""
    micros = target.agg(F.max(F.unix_micros(F.col("ingested_at")))).first()[0]
    return ReplayWindow(micros, grace_minutes)


def in_window(window: ReplayWindow) -> Column:
    """Rows the load considers: arrival on or after the replay start; NULL arrival never."""
    start = window.replay_from_micros
    arrived = F.col("ingested_at")
    if start is None:
        return arrived.isNotNull()
    return arrived >= F.timestamp_micros(F.lit(start))


def replay_rows(staging: DataFrame, window: ReplayWindow) -> DataFrame:
    """Staged rows inside the replay window, test rows removed, no dedup."""
    return drop_test_strict(staging.where(in_window(window)))


def skipped_rows(staging: DataFrame, window: ReplayWindow) -> DataFrame:
    """Non-test staged rows the load skips, with ``skip_reason``."""
    start = window.replay_from_micros
    arrived = F.col("ingested_at")
    reason = F.when(arrived.isNull(), F.lit("null_ingested_at"))
    if start is not None:
        reason = reason.when(arrived < F.timestamp_micros(F.lit(start)), F.lit("before_replay_window"))
    return drop_test_strict(staging).withColumn("skip_reason", reason).where(F.col("skip_reason").isNotNull())


def load_batch_rows(staging: DataFrame, window: ReplayWindow, per: Sequence[str] = ()) -> DataFrame:
    """The staged rows one load applies: window, test filter, then one row per event (and value of ``per``)."""
    return dedup_latest_strict(staging.where(in_window(window)), per=per)


def merge_newer_wins(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Full outer join of target and batch on ``event_id`` (null-safe).

    Returns ``_t`` (stored row), ``_s`` (incoming row) structs and ``action``.
    The incoming row wins when the id is new, or when its ``ingested_at`` is
    strictly later than the stored one (a stored NULL arrival is never replaced).
    """
    t = target.select(F.col("event_id").alias("_t_id"), F.struct(*DELIVERY_COLUMNS).alias("_t"))
    s = batch.select(F.col("event_id").alias("_s_id"), F.struct(*DELIVERY_COLUMNS).alias("_s"))
    # Present ids join on plain equality, which keeps the event_id hash
    # partitioning a deduplicated side already has, so it is not shuffled again;
    # a null-safe key would hash on (coalesce(id, ''), isnull(id)) and move the
    # whole table. NULL ids are one event of their own, at most a row per side
    # after dedup, and meet in a separate null-safe join.
    known = t.where(F.col("_t_id").isNotNull()).join(
        s.where(F.col("_s_id").isNotNull()), F.col("_t_id") == F.col("_s_id"), "full"
    )
    t_null, s_null = t.where(F.col("_t_id").isNull()), s.where(F.col("_s_id").isNull())
    unknown = t_null.join(s_null, t_null["_t_id"].eqNullSafe(s_null["_s_id"]), "full")
    joined = known.select("_t", "_s").unionByName(unknown.select("_t", "_s"))
    stored, incoming = F.col("_t"), F.col("_s")
    newer = F.coalesce(incoming["ingested_at"] > stored["ingested_at"], F.lit(False))
    action = (
        F.when(incoming.isNull(), F.lit(None).cast("string"))
        .when(stored.isNull(), F.lit(ACTION_INSERT))
        .when(newer, F.lit(ACTION_UPDATE))
        .otherwise(F.lit(ACTION_UNCHANGED))
    )
    return joined.select("_t", "_s", action.alias("action"))


def merged_target(merged: DataFrame) -> DataFrame:
    """The target after the load: one row per event, values as delivered."""
    take = F.col("action").isin(ACTION_INSERT, ACTION_UPDATE)
    return merged.select(F.when(take, F.col("_s")).otherwise(F.col("_t")).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in DELIVERY_COLUMNS]
    )


def load_changes(merged: DataFrame) -> DataFrame:
    """Per applied event: ``action`` and the stored and incoming arrival times."""
    return merged.where(F.col("action").isNotNull()).select(
        F.col("_s.event_id").alias("event_id"),
        "action",
        F.col("_t.ingested_at").alias("old_ingested_at"),
        F.col("_s.ingested_at").alias("new_ingested_at"),
    )


def changed_event_rows(merged: DataFrame) -> DataFrame:
    """Before and after rows of every inserted or updated event.

    Columns ``before`` (NULL for inserts) and ``after`` are structs of the
    delivery columns.
    """
    return merged.where(F.col("action").isin(ACTION_INSERT, ACTION_UPDATE)).select(
        F.col("_t").alias("before"), F.col("_s").alias("after")
    )


def marks_in_turn(stored: DataFrame, rows: DataFrame, drops: Sequence[int], mark: int | None) -> list[int | None]:
    """The high-water mark before each of ``drops`` and after the last, when they are loaded one after the other.

    ``rows`` are the drops' rows, one per event and ``load_batch``; ``stored`` are the versions of
    their events in the table. A drop's latest arrival raises the mark exactly if it is later than
    all before, as nothing stored can be newer then. Only events stored without an arrival
    time are never replaced, so theirs do not count.
    """
    fixed = stored.where(F.col("ingested_at").isNull()).select(F.col("event_id").alias("_id"))
    free = rows.join(fixed, rows["event_id"].eqNullSafe(fixed["_id"]), "left_anti")
    latest = dict(free.groupBy("load_batch").agg(F.max(F.unix_micros("ingested_at"))).collect())  # a number per drop
    marks = [mark]
    for drop in drops:
        marks.append(max((m for m in (marks[-1], latest.get(drop)) if m is not None), default=None))
    return marks


def merge_in_turn(stored: DataFrame, rows: DataFrame, windows: dict[int, ReplayWindow]) -> DataFrame:
    """What each drop changes when the drops are loaded in ascending order, each into the result of those before.

    Arguments are as for ``marks_in_turn``; ``windows`` has the replay window of each drop. The
    rule is that of ``merge_newer_wins``: a row is taken if its event is new, or if it arrived
    strictly later than the version before. Returns ``load_batch`` with ``before`` and ``after``
    as ``changed_event_rows`` does.
    """
    starts = [F.lit(x) for b, w in windows.items() if w.replay_from_micros is not None for x in (b, w.replay_from_micros)]
    arrived, drop = F.unix_micros("ingested_at"), F.col("load_batch").cast("long")
    if starts:
        start = F.try_element_at(F.create_map(*starts).cast("map<bigint,bigint>"), drop)
        rows = rows.where(start.isNull() | (arrived >= start))
    never = F.lit((1 << 63) - 1)  # no arrival is later than that of a version without an arrival time
    row = F.struct(*DELIVERY_COLUMNS).alias("after")
    versions = stored.select("event_id", F.lit(None).cast("long").alias("load_batch"), F.coalesce(arrived, never).alias("_at"), row)
    versions = versions.unionByName(rows.select("event_id", drop.alias("load_batch"), arrived.alias("_at"), row))
    in_turn = Window.partitionBy("event_id").orderBy(F.col("load_batch").asc_nulls_first())
    newest = F.max("_at").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    taken = versions.withColumn("_newest", newest).where(F.col("_newest").isNull() | (F.col("_at") > F.col("_newest")))
    changes = taken.withColumn("before", F.lag("after").over(in_turn)).where(F.col("load_batch").isNotNull())
    return changes.select("load_batch", "before", "after")
