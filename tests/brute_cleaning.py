"""A plain-Python version of the vendor CSV cleaning, used to check the Spark jobs.

It reads ``delivery_lines`` with pyarrow, parses each line with the standard
``csv`` module and applies the cleaning rules one row at a time.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

REQUIRED = [
    "event_id", "user_id", "app_id", "event_name", "event_time", "ingested_at",
    "country", "media_source", "campaign", "revenue_usd", "is_test",
]
ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?")
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
TEST_TOKENS = {"true", "t", "1", "yes"}


def parse_ts(text: str):
    if not ISO.fullmatch(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def revenue_ok(text: str) -> bool:
    return bool(NUMBER.fullmatch(text.strip().replace(",", ".")))


def revenue_value(text: str) -> float:
    return float(text.strip().replace(",", ".")) if revenue_ok(text) else 0.0


def country(text: str) -> str:
    code = text.strip().upper()
    return code if re.fullmatch(r"[A-Z]{2}", code) else "XX"


def split(line: str) -> list[str]:
    return next(csv.reader([line]))


def read(tables_dir: str):
    """Returns (rows, malformed) where rows are dicts of the eleven columns plus position."""
    table = pq.read_table(os.path.join(tables_dir, "delivery_lines.parquet")).to_pylist()
    files = defaultdict(list)
    for r in table:
        files[r["file_name"]].append(r)
    rows, malformed = [], []
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        header = split(lines[0]["line"])
        for r in lines[1:]:
            if r["line"].strip() == "":
                continue
            fields = split(r["line"])
            if len(fields) > len(header):
                malformed.append((name, r["line_no"], ",".join(fields)))
                continue
            fields = fields + [""] * (len(header) - len(fields))
            values = {}
            for h, f in zip(header, fields):
                values.setdefault(h, f)
            row = {c: values[c] for c in REQUIRED}
            row["file_name"], row["line_no"] = name, r["line_no"]
            rows.append(row)
    return rows, malformed


def fixed(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S.%f")


def clean(tables_dir: str):
    """Returns (clean rows, quarantine rows, counters)."""
    rows, malformed = read(tables_dir)
    quarantine = [(f, n, "malformed_csv_row", raw) for f, n, raw in malformed]
    survivors, tests = [], 0
    parse_errors = sum(1 for r in rows if not revenue_ok(r["revenue_usd"]))
    for r in rows:
        et, ia = parse_ts(r["event_time"]), parse_ts(r["ingested_at"])
        if et is None or ia is None:
            quarantine.append((r["file_name"], r["line_no"], "invalid_timestamp", None))
        elif r["is_test"].strip().lower() in TEST_TOKENS:
            tests += 1
        elif any(r[c].strip() == "" for c in ("event_id", "user_id", "app_id")):
            quarantine.append((r["file_name"], r["line_no"], "missing_required_field", None))
        else:
            survivors.append(
                (r["event_id"], r["user_id"], r["app_id"], r["event_name"], et, ia, country(r["country"]),
                 r["media_source"], r["campaign"], revenue_value(r["revenue_usd"]), r["is_test"])
            )
    best = {}
    for s in survivors:
        payload = "\x1f".join(
            [s[1], s[2], s[3], fixed(s[4]), fixed(s[5]), s[6], s[7], s[8], repr(s[9]), s[10]]
        )
        key = (s[5], s[9], _Reverse(payload))
        if s[0] not in best or key > best[s[0]][0]:
            best[s[0]] = (key, s)
    out = [v[1] for v in best.values()]
    counters = {
        "rows_in": len(rows) + len(malformed),
        "rows_out": len(out),
        "duplicates_removed": len(survivors) - len(out),
        "rows_quarantined": len(quarantine),
        "test_rows_dropped": tests,
        "revenue_parse_errors": parse_errors,
    }
    return out, quarantine, counters


class _Reverse:
    """Orders strings in reverse, so the smallest payload wins a max()."""

    def __init__(self, s: str):
        self.s = s

    def __lt__(self, other):
        return self.s > other.s

    def __gt__(self, other):
        return self.s < other.s

    def __eq__(self, other):
        return self.s == other.s
