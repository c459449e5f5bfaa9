"""Incremental loads, batch-by-batch replay, streams and restatements."""

from __future__ import annotations

import datetime as dt

from eventlake.operators import aggregates as agg
from eventlake.plans import files, monitoring
from eventlake.plans.events import strict_events
from eventlake.session import run_folder
from eventlake.streaming import loads as streaming
from tests.test_cleaning import HEADER, lines_frame


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _delivery(event_id, ingested, revenue="5.00", event_time=dt.datetime(2026, 1, 1, 9, 0)):
    return (event_id, "u", "a", "purchase", event_time, ingested, "US", "search", "c", revenue, "false")


def _at(h, m, s=0):
    return dt.datetime(2026, 1, 1, h, m, s)


def test_stream_daily_equals_daily_of_final_target(spark, sf_small):
    final = streaming.stream_incremental_load(spark, sf_small)
    want = agg.to_double(agg.daily_app_revenue(final), ["daily_revenue"])
    assert rows(streaming.stream_daily_app_revenue(spark, sf_small)) == rows(want)


def test_stream_clean_equals_batch_clean(spark, sf_medium):
    assert rows(streaming.stream_clean_delivery_files(spark, sf_medium)) == rows(
        files.clean_delivery_files(spark, sf_medium)
    )


def _publish_lines(spark, days):
    lines = [HEADER] + [
        f"e{d},u,a,open,2026-01-{d:02d}T10:00:00Z,2026-01-{d:02d}T10:05:00Z,US,search,c,,false" for d in days
    ]
    return lines_frame(spark, {"landing/f.csv": lines})


def test_publish_replaces_days_since_and_keeps_earlier(spark, tmp_path):
    source = str(tmp_path / "lines")
    output = run_folder(spark, "publish-test")
    _publish_lines(spark, [3, 5, 6]).write.parquet(source)
    files.run_publish(spark, source, output, since=dt.date(2026, 1, 1))
    second = str(tmp_path / "lines2")
    _publish_lines(spark, [5, 7]).write.parquet(second)
    result = files.run_publish(spark, second, output, since=dt.date(2026, 1, 5))
    days = sorted(r.event_date.day for r in result.table.select("event_date").distinct().collect())
    assert days == [3, 5, 7]
    first_rows = rows(result.table)
    again = files.run_publish(spark, second, output, since=dt.date(2026, 1, 5))
    assert rows(again.table) == first_rows
    empty = str(tmp_path / "lines3")
    lines_frame(spark, {"landing/g.csv": [HEADER]}).write.parquet(empty)
    nothing = files.run_publish(spark, empty, output, since=dt.date(2026, 1, 5))
    assert [r.event_date.day for r in nothing.table.select("event_date").distinct().collect()] == [3]
    assert spark.read.parquet(nothing.quarantine_path).count() == 0


def test_ranking_audit_winners_are_dedup_rows(spark, sf_medium):
    audit = monitoring.delivery_ranking_audit(spark, sf_medium)
    winners = audit.where("is_winner").select("event_id", "ingested_at", "revenue_usd")
    kept = strict_events(spark, sf_medium).select("event_id", "ingested_at", "revenue_usd")
    assert rows(winners) == rows(kept)
