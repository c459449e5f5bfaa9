"""Jobs over tables that lie in several files, odd CSV fields and very large amounts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventlake.functions.revenue import strict_revenue
from eventlake.plans import files
from eventlake.session import run_folder
from eventlake.sources.delivery_csv import required_column_check, split_fields
from eventlake.sources.tables import read_table
from eventlake.streaming import loads as streaming
from tests.test_cleaning import HEADER, lines_frame


def test_long_quoted_fields_and_absent_headers(spark):
    text = "x" * 100_000 + '""' * 20_000
    fields = spark.createDataFrame([(f'a,"{text}",b',)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert fields == ["a", text.replace('""', '"'), "b"]
    lines = lines_frame(spark, {"f/blank.csv": ["", "e,u"], "f/good.csv": [HEADER]})
    checks = {r.file_name: r for r in required_column_check(lines).collect()}
    assert checks["f/good.csv"].passed and len(checks["f/blank.csv"].missing_columns) == 11
    with pytest.raises(ValueError, match="f/blank.csv"):
        files.cleaning.classify_lines(lines)


def test_large_amounts_count_in_full(spark):
    frame = spark.createDataFrame([("12345678901.00",), ("4,995",), ("",)], "t string")
    assert [r[0] for r in frame.select(strict_revenue(F.col("t"))).collect()] == [Decimal("12345678901.00"), Decimal("5.00"), None]


def test_streamed_clean_table_rewrites_only_touched_buckets(spark, tmp_path):
    def event(number, hour):
        return f"e{number},u,a,open,2026-01-01T10:00:00Z,2026-01-01T{hour}:00:00Z,US,search,c,,false"

    def arrive(name, *events):
        lines_frame(spark, {name: [HEADER, *events]}).coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")

    def run():
        stream = spark.readStream.schema("file_name string, line_no int, line string").parquet(f"{tmp_path}/lines")
        clean, _ = streaming.run_stream_clean_files(spark, stream, f"{tmp_path}/run", buckets=50)
        files_of = {f.split("event_bucket=")[1] for f in spark.read.parquet(clean).inputFiles()}
        return files_of, {r.event_id: r.ingested_at.hour for r in spark.read.parquet(clean).collect()}

    arrive("a.csv", *[event(i, 11) for i in range(40)])
    before, _ = run()
    arrive("b.csv", event(3, 12), event(4, 10))
    after, kept = run()
    assert 0 < len(before - after) <= 2 and len(before) == len(after)
    assert kept == {f"e{i}": 12 if i == 3 else 11 for i in range(40)}
