"""Vendor CSV parsing and lenient cleaning, checked against a plain-Python version."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from eventlake.plans import files
from eventlake.sources import delivery_csv
from tests import brute_cleaning

HEADER = "event_id,user_id,app_id,event_name,event_time,ingested_at,country,media_source,campaign,revenue_usd,is_test"


def lines_frame(spark, files_and_lines):
    rows = []
    for name, lines in files_and_lines.items():
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_read_rows_match_python_csv(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows, malformed = brute_cleaning.read(tables_dir)
    got = files.read_delivery_csv(spark, tables_dir).collect()
    want = sorted((r["file_name"], r["line_no"], *[r[c] for c in brute_cleaning.REQUIRED]) for r in rows)
    assert sorted(tuple(r) for r in got) == want
    got_bad = sorted(tuple(r) for r in files.malformed_csv_lines(spark, tables_dir).collect())
    assert got_bad == sorted((f, n, "malformed_csv_row", raw) for f, n, raw in malformed)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_clean_quarantine_counters_match_python(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    want_clean, want_quarantine, want_counters = brute_cleaning.clean(tables_dir)
    got_clean = files.clean_delivery_files(spark, tables_dir).collect()
    assert sorted(tuple(r) for r in got_clean) == sorted(want_clean)
    got_q = files.quarantine_bad_deliveries(spark, tables_dir).select(
        "file_name", "line_no", "quarantine_reason", "raw_row"
    )
    assert sorted(tuple(r) for r in got_q.collect()) == sorted(want_quarantine, key=lambda t: (t[0], t[1]))
    counters = files.cleaning_run_counters(spark, tables_dir).first().asDict()
    assert counters == want_counters
    assert counters["rows_in"] == (
        counters["rows_out"] + counters["duplicates_removed"] + counters["rows_quarantined"] + counters["test_rows_dropped"]
    )


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_file_reports_match_python(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    clean, rejected, _ = brute_cleaning.clean(tables_dir)
    reasons = files.quarantine_reason_summary(spark, tables_dir).collect()
    assert {(r.file_name, r.quarantine_reason): r.rejected_rows for r in reasons} == Counter((q[0], q[2]) for q in rejected)
    countries = Counter(r["country"] for r in brute_cleaning.read(tables_dir)[0])
    found = sorted(tuple(r) for r in files.country_normalization_map(spark, tables_dir).collect())
    assert found == sorted((text, brute_cleaning.country(text), n) for text, n in countries.items())
    for day in sorted({row[4].date() for row in clean})[:3] + [files.DEFAULT_REPORT_DAY]:
        pairs = defaultdict(float)
        for row in clean:
            if row[4].date() == day:
                pairs[row[2], row[7]] += row[9]
        found = [(r.key, round(r.revenue, 4)) for r in files.daily_app_source_revenue(spark, tables_dir, day).collect()]
        assert found == sorted(((f"{a}-{s}", round(v, 4)) for (a, s), v in pairs.items()), key=lambda kv: (-kv[1], kv[0]))


def test_parse_error_values_add_up_to_counter(spark, sf_medium):
    per_value = files.revenue_parse_errors_by_value(spark, sf_medium).agg(F.sum("error_rows")).first()[0]
    assert per_value == files.cleaning_run_counters(spark, sf_medium).first().revenue_parse_errors


def test_columns_bind_by_name_and_short_lines_pad(spark):
    lines = {
        "f1.csv": [
            "is_test,revenue_usd,campaign,media_source,country,ingested_at,event_time,event_name,app_id,user_id,event_id,sdk_version",
            'false,"1,5",c,s,US,2026-01-01 00:00:00,2026-01-01 00:00:00,open,a,u,e,9',
            "false,2",
        ]
    }
    rows = delivery_csv.read_delivery_csv(lines_frame(spark, lines)).orderBy("line_no").collect()
    assert rows[0].event_id == "e" and rows[0].revenue_usd == "1,5" and rows[0].is_test == "false"
    assert rows[1].revenue_usd == "2" and rows[1].event_id == ""
    assert delivery_csv.malformed_csv_lines(lines_frame(spark, lines)).count() == 0


def test_missing_required_column_fails_with_sorted_names(spark):
    lines = {"bad.csv": ["event_id,user_id,event_time", "e,u,2026-01-01 00:00:00"], "ok.csv": [HEADER]}
    checks = {r.file_name: r for r in delivery_csv.required_column_check(lines_frame(spark, lines)).collect()}
    assert checks["ok.csv"].passed and checks["ok.csv"].missing_columns == []
    assert checks["bad.csv"].missing_columns == sorted(
        set(brute_cleaning.REQUIRED) - {"event_id", "user_id", "event_time"}
    )
    with pytest.raises(ValueError, match="app_id, campaign, country"):
        delivery_csv.read_delivery_csv(lines_frame(spark, lines)).collect()
