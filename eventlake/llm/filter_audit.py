"""How the filters of a corpus overlap: what each removes at every place in every order.

A filter's effect depends on those before it. For each part of the corpus the removals of
every coalition (set of filters) are counted once. Differences between coalitions then give
each step of each order, and the filter's fair share of all removals, its Shapley value, is
the exact solution of a least squares problem over the coalitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import run_folder
from eventlake.sources.tables import read_table

LEAST_WORDS = 200
#: In percent: distinct words of all words at least, capitals A-Z of all characters at most.
LEAST_DISTINCT, MOST_CAPITALS = 50, 2
SYMBOLS = "[#$%&*|]"
#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"


def shapley_weights(n: int) -> list[list[int]]:
    """Weight of each coalition's removals in ``n!`` times the Shapley value of each of ``n`` filters.

    Coalitions are numbered by their bits. The Shapley values ``x`` minimise the squared
    differences between each coalition's removals and the sum of its members' ``x``,
    weighted by the Shapley kernel, under the constraint that all ``x`` add up to what all
    filters remove. The normal equations with that constraint are solved in rational
    numbers for all coalitions at once, so any removals can be put in afterwards.
    """
    full = 2**n - 1
    kernel = [Fraction(0)] * (full + 1)
    for s in range(1, full):
        kernel[s] = Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count()))
    rows = []
    for i in range(n):
        own = [k if s >> i & 1 else Fraction(0) for s, k in enumerate(kernel)]
        rows.append([sum(k for s, k in enumerate(own) if s >> j & 1) for j in range(n)] + [Fraction(1)] + own)
    rows.append([Fraction(1)] * n + [Fraction(0)] * (full + 1) + [Fraction(1)])
    for c in range(n + 1):
        pivot = next(r for r in range(c, n + 1) if rows[r][c])
        rows[c], rows[pivot] = rows[pivot], rows[c]
        rows[c] = [x / rows[c][c] for x in rows[c]]
        for r in range(n + 1):
            if r != c and rows[r][c]:
                rows[r] = [x - rows[r][c] * y for x, y in zip(rows[r], rows[c], strict=True)]
    return [[int(x * factorial(n)) for x in row[n + 1 :]] for row in rows[:n]]


def coalition_removals(rows: DataFrame, filters: Sequence[str], part: str, marks: Sequence[str] = ()) -> DataFrame:
    """Per ``part`` one array ``coalitions``: for every set of filters, by its bits, what it removes.

    Each entry holds ``removed``, the removed rows with each of ``marks``, and ``total``,
    all rows of the part. The rows are first counted per part and set of failed filters.
    """
    failed = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counts = rows.groupBy(F.col(part).alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("removed"), *[F.count_if(m).alias(f"{m}_lost") for m in marks]
    )
    names = ["removed", *[f"{m}_lost" for m in marks]]
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    tabled = counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(filters) - 1))))
    tabled = tabled.groupBy("part", "coalition").agg(
        F.sum("removed").alias("total"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in names]
    )
    # one entry per coalition, however many rows the part has
    return tabled.groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("coalition", "total", *names))).alias("coalitions")
    )


def audit_filters(rows: DataFrame, filters: Sequence[str], part: str, marks: Sequence[str] = ()) -> DataFrame:
    """Every step of every order of ``filters`` over ``rows``, per ``part``.

    ``filters`` name boolean columns, true where the row fails, by single letters; NULL
    passes. ``marks`` name boolean columns whose losses are counted. Returns ``part,
    filter_order, step, filter`` and ``kept`` (rows left after the step), ``removed``,
    ``redundant`` (fail this filter but went earlier), ``unique_fails`` (fail no other
    filter), ``<mark>_lost`` and ``shapley`` (removals by the filter, summed over all
    orders). Orders grow as the factorial of the filters, so these should be six at most.
    A table without rows gives none.
    """
    n, letters = len(filters), "".join(filters)
    full = 2**n - 1
    of = F.col("coalitions")
    shares = [sum((of[s]["removed"] * w for s, w in enumerate(row) if w), F.lit(0)) for row in shapley_weights(n)]
    orders = F.array(*[F.lit("".join(p)) for p in permutations(letters)])
    steps = (
        coalition_removals(rows, filters, part, marks)
        .withColumns({"shares": F.array(*shares), "filter_order": F.explode(orders)})
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
        .withColumn("filter", F.substr("filter_order", F.col("step"), F.lit(1)))
    )
    earlier = sum((F.when(F.instr("filter_order", f) < F.col("step"), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    place = F.instr(F.lit(letters), F.col("filter")) - 1
    steps = steps.withColumns({"before": earlier, "place": place}).withColumn("own", F.expr("shiftleft(1, place)"))
    before, after = of[F.col("before")], of[F.col("before") + F.col("own")]
    removed = after["removed"] - before["removed"]
    return steps.select(
        "part",
        "filter_order",
        "step",
        "filter",
        (after["total"] - after["removed"]).alias("kept"),
        removed.alias("removed"),
        (of[F.col("own")]["removed"] - removed).alias("redundant"),
        (of[full]["removed"] - of[F.lit(full) - F.col("own")]["removed"]).alias("unique_fails"),
        *[(after[f"{m}_lost"] - before[f"{m}_lost"]).alias(f"{m}_lost") for m in marks],
        F.col("shares")[F.col("place")].alias("shapley"),
    )


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on one text: A few words, B repetitive, C many capitals, D special symbols."""
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DISTINCT,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.char_length(text) * MOST_CAPITALS,
        "D": text.rlike(SYMBOLS),
    }


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its ``part`` (the source), the filters A to E that it fails, and ``good`` and ``toxic``.

    E fails where a document with a smaller ``doc_id`` has the same text; of rows that share
    an id none is smaller, and a row without id never fails E. NULL text counts as empty,
    NULL source as the empty one. Only a digest of each text is moved. ``good`` and
    ``toxic`` hold where some row of ``labels`` says quality 1 or toxic 1.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    marked = marked.select("doc_id", "part", F.sha2("text", 256).alias("digest"), *[c.alias(f) for f, c in text_failures(F.col("text")).items()])
    path = run_folder(docs.sparkSession, "failed_filters")
    marked.write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    first = marked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    # each document is one key here, so a text with very many copies fills no single task
    found = marked.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
    return found.withColumn("E", F.col("first").isNull() & F.col("doc_id").isNotNull())


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 120 orders of five quality filters over ``documents``, step by step and per source."""
    rows = failed_filters(*(read_table(spark, tables_dir, name) for name in ("documents", "labels")))
    return audit_filters(rows, "ABCDE", "part", ["good", "toxic"])
