"""Estimated counts and quantiles against the exact values of each group."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from eventlake.plans import engagement, monitoring
from eventlake.plans.events import strict_events_sql
from tests.oracle import duckdb_rows

FOLDERS = pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])


def assert_near_quantiles(found, exact):
    """Each row has a group, its size, and values whose ranks are within 1 % of the median, p90 and p99."""
    groups = defaultdict(list)
    for group, value in exact:
        groups[group].append(float(value))
    assert {r[0]: r[1] for r in found} == {group: len(values) for group, values in groups.items()}
    for r in found:
        values = sorted(groups[r[0]])
        for share, value in zip((0.5, 0.9, 0.99), r[2:], strict=True):
            first, last = bisect_left(values, value), bisect_right(values, value)
            slack = max(1, 0.01 * len(values))
            assert first < last and first - slack <= share * len(values) <= last + slack


@FOLDERS
def test_estimated_purchase_quantiles(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    sql = strict_events_sql() + " SELECT app_id, revenue FROM events WHERE event_name = 'purchase' AND revenue > 0"
    assert_near_quantiles(engagement.approx_purchase_amount_quantiles(spark, tables_dir).collect(), duckdb_rows(tables_dir, sql)[1])


@FOLDERS
def test_estimated_lag_quantiles(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    feeds = " UNION ALL ".join(f"SELECT media_source, event_time, ingested_at FROM {t}" for t in ("event_deliveries", "staged_deliveries"))
    sql = f"SELECT media_source, (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS lag FROM ({feeds}) WHERE lag IS NOT NULL"
    assert_near_quantiles(monitoring.ingest_lag_quantiles_approx(spark, tables_dir).collect(), duckdb_rows(tables_dir, sql)[1])


@FOLDERS
def test_estimated_users(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    exact = {r[:2]: r[2:] for r in duckdb_rows(tables_dir, engagement.DAILY_ACTIVE_USERS_SQL)[1]}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in engagement.approx_daily_active_users(spark, tables_dir).collect()}
    assert found.keys() == exact.keys()
    for group, (events, users) in exact.items():
        assert found[group][0] == events and abs(found[group][1] - users) <= (0 if users <= 10 else 0.05 * users)
