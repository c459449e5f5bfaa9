"""Restated daily revenue, its audit and ledger, and what a drop reads of the stored table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlake.operators import aggregates as agg
from eventlake.operators.dedup import dedup_latest_strict, dedup_repeated_strict, drop_test_strict, rank_deliveries_strict
from eventlake.operators.joins import split_by_hash
from eventlake.schemas import STRICT_DELIVERY_SCHEMA
from eventlake.session import run_folder


def day(number, hour=12):
    return dt.datetime(2026, 1, number, hour)


def delivery(event_id, at, arrived, amount="1.00", app="a1", campaign="c1"):
    """A delivery that the test makes up."""
    return (event_id, "u1", app, "purchase", at, arrived, "US", "search", campaign, amount, "false")


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), STRICT_DELIVERY_SCHEMA)


def daily(events):
    found = agg.to_double(agg.daily_app_revenue(events), ["daily_revenue"]).collect()
    return {(r.app_id, r.event_date): r.daily_revenue for r in found}


def test_last_tie_breaks_of_the_strict_choice(spark):
    def kept(*rows):
        found = {tuple(dedup_latest_strict(frame(spark, *order)).first()) for order in (rows, rows[::-1])}
        assert len(found) == 1
        return found.pop()

    def row(user, app, name, country):
        return ("e", user, app, name, day(1), day(1), country, "search", "c", "1.00", "false")

    # one NULL beats two, wherever they stand
    one, two = row(None, "", "", "US"), row("", None, None, "US")
    assert kept(one, two) == one
    # as many NULLs: the first column that differs decides, a value before NULL
    assert kept(row(None, "", "x", "US"), row("", None, "x", "US"))[1] == ""
    # the separator inside a field makes equal text of different fields
    assert kept(row("u\x1fa", "b", "x", "US"), row("u", "a\x1fb", "x", "US"))[1] == "u"


def test_ranks_of_an_event_with_half_of_all_deliveries(spark):
    rows = [delivery(None if i % 2 else f"e{i % 7}", day(1 + i % 28), day(1 + i % 5), f"{i % 11}.00") for i in range(2000)]
    received = frame(spark, *rows)
    scratch, setting = run_folder(spark, "rank-test"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # so small a table would be one partition otherwise
    found = rank_deliveries_strict(received, scratch).collect()
    spark.conf.unset(setting)
    groups = {}
    for r in found:
        groups.setdefault(r.event_id, []).append(r)
    assert sum(map(len, groups.values())) == drop_test_strict(received).count()
    for own in groups.values():
        own.sort(key=lambda r: r.delivery_rank)
        assert [r.delivery_rank for r in own] == list(range(1, len(own) + 1)) and {r.group_size for r in own} == {len(own)}
        assert [(r.ingested_at, float(r.revenue_usd)) for r in own] == sorted([(r.ingested_at, float(r.revenue_usd)) for r in own], reverse=True)
    sorted_rows = spark.read.parquet(scratch).where("event_id is null").groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in sorted_rows) < len(groups[None]) / 2


def made_up_drops(spark, number):
    """Drops with late, equal and missing arrivals, test rows and an event without id, all made up for the test."""
    def row(drop, k):
        event = None if k == 0 else f"e{(drop * 7 + k * k) % 23}"
        arrived = None if (drop + k) % 13 == 0 else day(1 + (drop * 5 + k * 3) % 9, (drop * 3 + k) % 24)
        is_test = "true" if (drop * k) % 11 == 10 else "false"
        return (*delivery(event, day(1 + (drop + k) % 12), arrived, f"{k}.{drop % 10}0", f"a{k % 3}")[:-1], is_test, drop)

    schema = STRICT_DELIVERY_SCHEMA.simpleString()[len("struct<"):-1] + ",load_batch:bigint"
    return spark.createDataFrame([row(drop, k) for drop in range(1, number + 1) for k in range(9)], f"struct<{schema}>")


def test_ranking_only_repeated_events_keeps_the_same_rows(spark):
    received = made_up_drops(spark, 12).unionByName(made_up_drops(spark, 3)).drop("load_batch")
    received = received.unionByName(frame(spark, *[delivery(f"once{n}", day(1), day(2)) for n in range(9)]))
    found, want = dedup_repeated_strict(received).collect(), dedup_latest_strict(received).collect()
    assert sorted(map(str, found)) == sorted(map(str, want)) and found


def test_rows_without_a_wanted_hash_need_no_join(spark):
    rows = spark.range(5000).select(F.when(F.col("id") > 0, F.concat(F.lit("e"), "id")).alias("k"), "id")
    wanted = rows.where("id % 50 = 0").select(F.xxhash64("k"))
    met, others = (sorted(r.id for r in part.collect()) for part in split_by_hash(rows, "k", wanted))
    assert sorted(met + others) == list(range(5000))
    assert set(range(0, 5000, 50)) <= set(met) and len(met) < 110
