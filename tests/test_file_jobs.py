"""Jobs that read or write files: CSV folders, exports, drop calendar, renames and backfills."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from eventlake.plans import files, warehouse
from eventlake.session import run_folder
from eventlake.sources.delivery_csv import read_csv_folder
from eventlake.sources.tables import read_table
from tests.test_cleaning import HEADER, lines_frame


def line(event_id, hour=11, amount="1.00", day=1):
    """A line that the test makes up."""
    return f"{event_id},u,a,purchase,2026-01-{day:02d}T10:00:00Z,2026-01-{day:02d}T{hour}:00:00Z,US,search,c,{amount},false"


def write_files(folder, contents):
    for name, text in contents.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_csv_folder_gives_what_the_stored_lines_give(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    contents = {}
    for r in sorted(files.delivery_lines(spark, tables).collect(), key=lambda r: (r.file_name, r.line_no)):
        contents[r.file_name] = contents.get(r.file_name, "") + r.line + "\n"
    write_files(tmp_path / "in", contents)
    found = files.clean_csv_files(spark, f"{tmp_path}/in", f"{tmp_path}/rejected")
    want = files.clean_delivery_files(spark, tables)
    assert found.columns == [*want.columns, "source_file"] and found.where("source_file is null").count() == 0
    assert sorted(map(str, found.drop("source_file").collect())) == sorted(map(str, want.collect()))
    rejected = files.quarantine_bad_deliveries(spark, tables)
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/rejected").collect())) == sorted(map(str, rejected.collect()))


def test_csv_files_with_other_headers_and_line_ends(spark, tmp_path):
    turned = "is_test,event_id,user_id,app_id,event_name,event_time,ingested_at,country,media_source,campaign,revenue_usd,sdk"
    one = line("e1").split(",")
    contents = {
        "b/x y+z%20.csv": "﻿" + HEADER + "\r\n" + line("e1") + "\r\n\r\n" + line("e2", 12) + "\r\n",
        "a/é.CSV": f"{turned}\n" + ",".join([one[-1], *one[:-1], "7"]) + "\n" + ",".join(["false", *line("e2", 11).split(",")[:-1], "7"]),
        "a/notes.txt": "no table\n",
    }
    write_files(tmp_path, contents)
    found = {r.event_id: (r.source_file, r.ingested_at.hour) for r in files.clean_csv_files(spark, str(tmp_path), run_folder(spark, "q")).collect()}
    assert found == {"e1": ("a/é.CSV", 11), "e2": ("b/x y+z%20.csv", 12)}
    write_files(tmp_path, {"c/bad.csv": "event_id,user_id\n1,2\n", "c/no bytes+.csv": "", "c/worse.csv": "\n"})
    with pytest.raises(ValueError, match=r"c/bad.csv.*c/no bytes\+.csv.*c/worse.csv"):
        files.clean_csv_files(spark, str(tmp_path), run_folder(spark, "q"))


def test_line_numbers_of_split_files(spark, tmp_path):
    write_files(tmp_path, {"one.csv": "".join(f"line {i}\n" for i in range(1, 400)), "two.csv": "line 1\nline 2"})
    setting = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(setting, "512")
    found = read_csv_folder(spark, str(tmp_path), run_folder(spark, "split-lines")).collect()
    spark.conf.unset(setting)
    assert len(found) == 401 and all(r.line == f"line {r.line_no}" for r in found)


def test_export_is_numbered_in_time_order(spark, sf_small):
    folder, events = run_folder(spark, "export-test"), files.clean_delivery_files(spark, sf_small)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # so small a table would be one file otherwise
    files.export_in_time_order(events, f"{folder}/out", f"{folder}/scratch")
    spark.conf.unset(setting)
    stored = spark.read.parquet(f"{folder}/out")
    want = [r.event_id for r in sorted(events.collect(), key=lambda r: (r.event_time, r.event_id))]
    assert [(r.row_no, r.event_id) for r in sorted(stored.collect(), key=lambda r: r.row_no)] == list(enumerate(want))
    spans = []
    for path in stored.inputFiles():
        rows = [r.row_no for r in spark.read.parquet(path).collect()]
        assert rows == sorted(rows)
        spans += [(rows[0], rows[-1])] if rows else []
    spans.sort()
    assert len(spans) > 1 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_drop_calendar_tells_missing_empty_and_unusable_days(spark):
    lines = lines_frame(
        spark,
        {
            "landing/2026-01-01/v1/a.csv": [HEADER, line("e1"), "", line("e1"), "x,y"],
            "landing/2026-01-01/v1/b.csv": [HEADER],
            "landing/2026-01-03/v1/a.csv": [HEADER, "x,y"],
            "landing/2026-01-02/v2/c/d.csv": [HEADER, ""],
            "landing/2026-02-30/v2/a.csv": [HEADER, line("e1")],
            "landing/2026-03-01/v3.csv": [HEADER, line("e1")],
        },
    )
    found = {(r.vendor, r.landing_date.day): (r.files, r.data_rows, r.usable_rows, r.status) for r in files.drop_calendar(lines).collect()}
    gone = (0, 0, 0, "missing")
    assert found == {
        ("v1", 1): (2, 3, 2, "delivered"),
        ("v1", 2): gone,
        ("v1", 3): (1, 1, 0, "unusable"),
        ("v2", 1): gone,
        ("v2", 2): (1, 0, 0, "empty"),
        ("v2", 3): gone,
    }
    assert files.drop_calendar(lines.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_merged_renames_equal_the_history_of_all(spark, request, folder):
    changes, path = read_table(spark, request.getfixturevalue(folder), "campaign_changes"), run_folder(spark, "renames")
    for until in (dt.date(2026, 3, 10), dt.date(2026, 4, 1), dt.date(9999, 1, 1), dt.date(9999, 1, 1)):
        merged = warehouse.run_rename_merge(spark, changes.where(F.col("changed_on") < F.lit(until)), path)
        want = warehouse.name_history(changes.where(F.col("changed_on") < F.lit(until)))
        assert sorted(map(str, merged.drop("merge_action").collect())) == sorted(map(str, want.collect()))
    assert {r.merge_action for r in merged.collect()} == {"kept"}


def test_rename_merge_marks_versions_and_late_changes(spark):
    def log(*rows):
        return spark.createDataFrame([(c, n, dt.date(2026, 1, d)) for c, n, d in rows], "campaign string, name string, changed_on date")

    path = run_folder(spark, "renames")
    warehouse.run_rename_merge(spark, log(("c", "A", 1), ("c", "B", 5), ("d", "X", 1)), path)
    late = log(("c", "Z", 3), ("c", "A", 2))
    found = warehouse.run_rename_merge(spark, log(("c", "B", 6), ("c", "C", 9), ("e", "N", 2)).union(late), path).collect()
    assert {(r.campaign, r.name, r.version_no, r.valid_to and r.valid_to.day, r.merge_action) for r in found} == {
        ("c", "A", 1, 5, "kept"), ("c", "B", 2, 9, "closed"), ("c", "C", 3, None, "opened"),
        ("d", "X", 1, None, "kept"), ("e", "N", 1, None, "opened"),
    }
    assert [r.name for r in spark.read.parquet(f"{path}/late/run=2").collect()] == ["Z"]


def test_fact_is_refreshed_in_place(spark, sf_small):
    path, fact = run_folder(spark, "fact-test"), warehouse.fact_campaign_daily(spark, sf_small)
    for _ in range(2):
        stored = warehouse.refresh_fact_campaign_daily(spark, sf_small, path)
        assert sorted(map(str, stored.collect())) == sorted(map(str, fact.collect()))
