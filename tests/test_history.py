"""Revenue over time, cohorts, republishing, recovered amounts and the nightly run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlake.operators import aggregates as agg
from eventlake.operators.dedup import dedup_latest_strict
from eventlake.plans import cohorts, files, history, nightly, recovery, republish
from eventlake.plans.events import deliveries
from eventlake.schemas import STRICT_DELIVERY_SCHEMA
from eventlake.sources.tables import read_table
from tests.test_cleaning import HEADER, lines_frame


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def made_up(event_id, name, at, arrived, amount, user="u1", campaign="c1"):
    """A delivery that the test makes up."""
    return (event_id, user, "a1", name, at, arrived, "US", "search", campaign, amount, "false")


def day(number, hour=12):
    return dt.datetime(2026, 1, number, hour)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_reported_revenue_equals_a_report_made_on_that_day(spark, request, folder):
    received = deliveries(spark, request.getfixturevalue(folder))
    got = history.revenue_known_after(received).cache()
    for closed in (dt.date(2026, 3, 20), dt.date(2026, 4, 12)):
        known = dedup_latest_strict(received.where(F.col("ingested_at") < F.lit(closed).cast("timestamp")))
        daily = agg.to_double(agg.daily_app_revenue(known), ["daily_revenue"])
        want = daily.where(F.col("event_date").between(closed - dt.timedelta(8), closed - dt.timedelta(1)))
        seen = got.where(F.expr("date_add(event_date, days_after + 1)") == F.lit(closed))
        assert rows_of(seen.select("app_id", "event_date", "revenue")) == rows_of(want)


def test_cohort_revenue_counts_from_the_first_install(spark):
    rows = [
        made_up("e1", "install", day(2), day(2), None),
        made_up("e2", "install", day(4), day(4), "1.00", campaign="c2"),  # installed before
        made_up("e3", "purchase", day(9), day(9), "2.00", campaign=None),
        made_up("e4", "purchase", day(10), day(10), "4.00"),  # after the seventh day
        made_up("e5", "purchase", day(1), day(1), "8.00"),  # before the install
        made_up("e6", "install", day(11), day(20), "16.00", user="u2"),
    ]
    costs = spark.createDataFrame(
        [(dt.date(2026, 1, 2), "a1", "search", "c1", 2.0), (dt.date(2026, 1, 3), "a1", "search", "c1", 5.0)],
        "date date, app_id string, media_source string, campaign string, cost_usd double",
    ).withColumn("cost_usd", F.col("cost_usd").cast("decimal(12,2)"))
    got = cohorts.cohort_roas(spark.createDataFrame(rows, STRICT_DELIVERY_SCHEMA), costs).orderBy("date")
    assert [tuple(r)[4:] for r in got.collect()] == [
        (1, 2.0, 3.0, None, 1.5, None),
        (0, 5.0, 0.0, None, 0.0, None),
        (1, 0.0, 16.0, None, None, None),
    ]


LINE = "{0},u1,a1,purchase,2026-01-0{1}T10:00:00,2026-01-0{1}T11:00:00,US,search,c1,{2},false"


def test_republishing_counts_each_difference(spark):
    before = lines_frame(spark, {"a": [HEADER, LINE.format("e1", 1, "1"), LINE.format("e2", 1, '"4,99"'), LINE.format("e3", 2, "1")]})
    resent = lines_frame(spark, {"a": [HEADER, LINE.format("e1", 1, "3"), LINE.format("e2", 1, "4.99"), LINE.format("e3", 3, "1")]})
    folder = republish.run_folder(spark, "test")
    republish.publish_every_day(before, f"{folder}/1")
    republish.publish_every_day(republish.with_resent_files(before, resent), f"{folder}/2")
    got = {r.event_date.day: tuple(r)[1:] for r in republish.compare_publishes(spark, f"{folder}/1", f"{folder}/2").collect()}
    assert got == {1: (0, 0, 1), 2: (0, 1, 0), 3: (1, 0, 0)}
    same = republish.compare_publishes(spark, f"{folder}/1", f"{folder}/1").collect()
    assert len(same) == 2 and all(tuple(r)[1:] == (0, 0, 0) for r in same)


def test_recovery_leaves_other_events_alone(spark, sf_small):
    clean = recovery.clean_with_repairs(recovery.classify_with_repairs(files.delivery_lines(spark, sf_small)))
    ordinary = clean.where("not repaired").drop("repaired", "was_missing")
    assert ordinary.exceptAll(files.clean_delivery_files(spark, sf_small)).count() == 0
