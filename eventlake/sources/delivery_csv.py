"""Vendor CSV files stored one text line per row.

Vendors drop CSV files whose header names the delivery columns in any order,
sometimes with extra columns. The landing table ``delivery_lines`` holds one row
per line (``file_name``, ``line_no``, ``line``). Everything here splits and binds
those lines with built-in SQL functions, so a file never has to fit in one task:

* each line is split into an array of fields by a regular expression that
  honours double-quoted fields (``"4,99"`` is one field, ``""`` inside stands for
  one quote);
* each file's header (line 1) is turned into a per-file map from required
  column name to field position, and joined back to the data lines by
  ``file_name``. Adaptive execution broadcasts the one row per file when it is
  small, and otherwise splits the shuffle when one file holds most lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.schemas import DELIVERY_COLUMNS
from eventlake.sources.writers import hadoop_path

# One field after a leading comma: a quoted field that ends at a comma or the
# end of the line, else any run of non-comma characters. A comma is prepended
# to every line so each match consumes one delimiter and no match is empty.
# Possessive repeats keep the match from recursing, so a field may have any length.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
_QUOTED = r'\A"(.*)"\z'

REASON_MALFORMED = "malformed_csv_row"
LINE_COLUMNS = ["file_name", "line_no", "line"]


def read_csv_folder(spark: SparkSession, folder: str, scratch: str) -> DataFrame:
    """The lines of every CSV file in ``folder`` and its subfolders: ``file_name, line_no, line``.

    ``file_name`` is the path below ``folder``. Spark splits large files over tasks, so a
    line's number is its place in its split plus the lines of the file's earlier splits;
    the lines are stored once at ``scratch``, a new folder, to count these. A carriage return at
    a line's end and a byte order mark at a file's start are left out. A file without any
    byte has one empty line, so that checks of the headers find it. As everywhere in
    Spark, names that start with ``_`` or ``.`` are not seen.
    """
    root, fs = hadoop_path(spark, folder)
    below = F.length(F.lit(fs.makeQualified(root).toString())) + 2
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.[cC][sS][vV]")

    # paths come percent-encoded, with plus signs as they are, and some with an empty host
    def name(path: str) -> Column:
        plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
        return F.substr(F.regexp_replace(plain, r"\A(\w+):///", "$1:/"), below).alias("file_name")

    texts = files.option("lineSep", "\n").text(folder)
    texts.select(
        name("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    ).write.parquet(scratch)
    lines = spark.read.parquet(scratch)
    splits = lines.groupBy("file_name", "start").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("file_name").orderBy("start")) - F.col("n")
    splits = splits.select("file_name", "start", (earlier - F.col("first") + 1).alias("shift"))
    number = (F.col("row") + F.col("shift")).cast("int")
    line = F.when(F.col("line_no") == 1, F.regexp_replace("line", r"\A\uFEFF", "")).otherwise(F.col("line"))
    numbered = lines.join(splits, ["file_name", "start"]).withColumn("line_no", number)
    # Spark lists files without any byte, but reads no row from them
    listed = spark.createDataFrame([(path,) for path in texts.inputFiles()], "path string").select(name("path"))
    blank = listed.join(splits, "file_name", "left_anti").select("file_name", F.lit(1).alias("line_no"), F.lit("").alias("line"))
    return numbered.select("file_name", "line_no", line.alias("line")).union(blank)


def split_fields(line: Column) -> Column:
    """Split one CSV line into its fields, unquoted (an array of strings)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'(?s)\A".*"\z'),
            F.replace(F.regexp_extract(f, r'(?s)' + _QUOTED, 1), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def is_blank_line(line: Column) -> Column:
    """A line holding nothing but white space; such lines are skipped."""
    return F.trim(line) == F.lit("")


def split_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their ``fields`` array and ``n_fields``."""
    return (
        lines.where(~is_blank_line(F.col("line")))
        .select("file_name", "line_no", "line", split_fields(F.col("line")).alias("fields"))
        .withColumn("n_fields", F.size("fields"))
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header names, their count and missing/extra columns.

    A file whose first line is blank or absent has no header names at all.

    ``missing_columns`` lists required names absent from the header, sorted;
    ``extra_columns`` lists header names that are not required, in header order.
    """
    required = F.array(*[F.lit(c) for c in DELIVERY_COLUMNS])
    first = lines.groupBy("file_name").agg(F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("line"))
    names = F.when(is_blank_line(F.col("line")) | F.col("line").isNull(), F.array().cast("array<string>"))
    headers = first.select("file_name", names.otherwise(split_fields(F.col("line"))).alias("header"))
    headers = headers.withColumn("n_header", F.size("header"))
    return headers.select(
        "file_name",
        "header",
        "n_header",
        F.array_sort(F.array_except(required, F.col("header"))).alias("missing_columns"),
        F.filter("header", lambda h: ~F.array_contains(required, h)).alias("extra_columns"),
        *[F.array_position("header", c).cast("int").alias(f"_pos_{c}") for c in DELIVERY_COLUMNS],
    )


def required_column_check(lines: DataFrame) -> DataFrame:
    """Per file: ``missing_columns``, ``extra_columns`` and ``passed``."""
    return file_headers(lines).select(
        "file_name",
        "missing_columns",
        "extra_columns",
        (F.size("missing_columns") == 0).alias("passed"),
    )


def raise_on_missing_columns(checks: DataFrame) -> None:
    """Fail with the name of every file that lacks columns and the sorted names of these."""
    bad = checks.where(~F.col("passed")).orderBy("file_name").collect()
    if bad:
        detail = "; ".join(f"{r.file_name}: {', '.join(r.missing_columns)}" for r in bad)
        raise ValueError(f"delivery files lack required columns: {detail}")


def bind_lines(lines: DataFrame, check_columns: bool = True) -> DataFrame:
    """Data lines of every file joined with their header positions.

    Returns ``file_name, line_no, line, fields, n_fields, n_header`` and one
    ``_pos_<column>`` per required column. With ``check_columns`` a file lacking
    a required column makes the call fail.
    """
    split = split_lines(lines)
    headers = file_headers(lines)
    if check_columns:
        raise_on_missing_columns(
            headers.select("file_name", "missing_columns", (F.size("missing_columns") == 0).alias("passed"))
        )
    positions = headers.drop("header", "missing_columns", "extra_columns")
    data = split.where(F.col("line_no") > 1)
    return data.join(positions, "file_name")


def delivery_value(name: str) -> Column:
    """The text of delivery column ``name`` read by header name; short lines pad with ``""``."""
    return F.coalesce(F.try_element_at("fields", F.col(f"_pos_{name}")), F.lit(""))


def delivery_columns(bound: DataFrame) -> list[Column]:
    """The eleven delivery columns read by header name."""
    return [delivery_value(c).alias(c) for c in DELIVERY_COLUMNS]


def is_malformed(bound: DataFrame) -> Column:
    """A data line with more fields than its file's header."""
    return F.col("n_fields") > F.col("n_header")


def read_delivery_csv(lines: DataFrame, check_columns: bool = True) -> DataFrame:
    """All-string delivery rows bound by header name; over-long lines are left out."""
    bound = bind_lines(lines, check_columns)
    return bound.where(~is_malformed(bound)).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), *delivery_columns(bound)
    )


def malformed_csv_lines(lines: DataFrame, check_columns: bool = True) -> DataFrame:
    """Data lines with more fields than their header, fields rejoined by commas."""
    bound = bind_lines(lines, check_columns)
    return bound.where(is_malformed(bound)).select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        F.lit(REASON_MALFORMED).alias("quarantine_reason"),
        F.array_join("fields", ",").alias("raw_row"),
    )


def with_resent_files(lines: DataFrame, resent: DataFrame) -> DataFrame:
    """The lines of all files once re-sent ones have replaced those of the same name."""
    names = resent.select("file_name").distinct()
    return lines.select(*LINE_COLUMNS).join(names, "file_name", "left_anti").unionByName(resent.select(*LINE_COLUMNS))
