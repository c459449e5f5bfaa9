"""Secret scan: fixed patterns, and how hard a value in a password's place is to guess.

The fixed patterns find assigned keys, access key ids and long hexadecimal runs.
Values that stand where a password would stand are split in the cheapest way for
somebody who guesses: into words, dates, repeats, keyboard walks and, for the rest,
single characters to try out. Only values that stay expensive are reported, so
``password: changeme`` is none. The words are those of common passwords and those that
the documents themselves use elsewhere, so "the password is required" is none either.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.words import ALNUM, ANY, span_hashes, text_blocks, word_spans
from eventlake.session import run_folder
from eventlake.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Where a password stands: after the name of a credential, or in front of the host of an address.
CREDENTIAL = re.compile(
    r"""(?:passw(?:or)?d|passphrase|pwd|token|credentials?|secret(?:[_-]?access)?(?:[_-]?key)?|(?:api|access|private|auth)[_-]?key)"""
    r"""["']?[ \t]*(?:[:=]|\bis\b)[ \t]*["']?([^\s"'<>,;]+)"""
    r"""|://[^\s:/@]+:([^\s/@]+)@""",
    re.IGNORECASE | re.ASCII,
)
KINDS = ("assign", "access", "hex", "guess")
#: Guesses, as a power of ten, from which a value counts as a secret.
LEAST_COST = 8.0

#: Words that people put into passwords and placeholders, the most frequent first.
COMMON_WORDS = (
    "password passwd pass admin root user guest login welcome secret test example sample changeme change default"
    " letmein master dragon monkey shadow sunshine princess football baseball superman batman iloveyou love hello"
    " freedom whatever trustno qwerty abc server system service database public private token key access demo temp"
    " temporary none null true false your here insert placeholder redacted hidden summer winter spring autumn"
    " january february march april may june july august september october november december monday friday company"
).split()
_COMMON_COSTS = {word: math.log10(i + 2) for i, word in enumerate(COMMON_WORDS)}
#: A word is guessed as a whole if it has 3 to so many letters and is at least one in so many words.
LONGEST_WORD, WORDS_PER_USE = 40, 1_000_000
#: The word after one of these, or after one of these and "is", may be a password and is no evidence of a word.
_NAMES = "password passwd passwort pwd passphrase token secret key apikey credential credentials"
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "qazwsxedcrfvtgbyhnujm")
_NEXT_KEYS = {pair for row in _KEY_ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:], strict=False)}
_DATE = re.compile(
    r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
    r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)\d\d|\d\d)"
)


def _hashes_of(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return span_hashes(data, *word_spans(data, np.array([0, len(data)]), ALNUM), ANY)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of letters with their uses outside the place of a password, for each run of texts."""
    names, verb = _hashes_of(_NAMES), _hashes_of("is")
    digit = (np.arange(256) >= 0x30) & (np.arange(256) <= 0x39)
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column(0)):
            starts, ends = word_spans(data, offsets, ALNUM)
            hashes = span_hashes(data, starts, ends, ANY)
            named = np.concatenate(([False, False], np.isin(hashes, names)))
            named[2:] |= np.isin(hashes, verb) & named[1:-1]
            digits = np.concatenate(([0], np.cumsum(digit[data])))
            plain = np.flatnonzero(~named[1:-1] & (digits[ends] == digits[starts]) & (ends - starts >= 3))
            _, first, uses = np.unique(hashes[plain], return_index=True, return_counts=True)
            raw = data.tobytes()
            words = [raw[starts[i] : ends[i]].decode("utf-8", "replace").lower() for i in plain[first].tolist()]
            yield pa.record_batch([pa.array(words, pa.string()), pa.array(uses, pa.int64())], ["word", "n"])


def learn_words(docs: DataFrame, text_column: str = "text") -> dict[str, float]:
    """Words that somebody who guesses would try as a whole, each with its cost as a power of ten.

    All words of all texts are counted; a word that is one in a thousand costs 3. Words
    rarer than one in ``WORDS_PER_USE`` cost too much to matter, which also leaves no more
    than that many. What stands in the place of a password is not counted, so a password
    that many copies of a document repeat does not become a word. The words of common
    passwords are always known, also if there are no texts.
    """
    path = run_folder(docs.sparkSession, "word_counts")
    counted = docs.select(docs[text_column].cast("string")).mapInArrow(_count_words, "word string, n long")
    counted.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = counts.where((F.col("n") * WORDS_PER_USE >= total) & F.char_length("word").between(3, LONGEST_WORD)).toPandas()
    costs = dict(zip(known["word"], np.log10(total / known["n"]).tolist(), strict=True))
    return costs | {word: min(cost, costs.get(word, cost)) for word, cost in _COMMON_COSTS.items()}


def guess_cost(value: str, words: Mapping[str, float] = _COMMON_COSTS) -> float:
    """Guesses needed for ``value``, as a power of ten, when it is split in the cheapest way.

    ``words`` are tried as a whole, at the given costs. Takes time in proportion to the value's length: words and dates are short, and
    repeats are measured in advance, and keyboard walks are followed 64 characters far.
    """
    low = value.lower()
    cost = [0.0] + [math.inf] * len(low)
    same = {size: [0] * (len(low) + 1) for size in (1, 2, 3)}  # characters from here on that come again ``size`` later
    for size, run in same.items():
        for i in range(len(low) - size - 1, -1, -1):
            if low[i] == low[i + size]:
                run[i] = run[i + 1] + 1
    for i in range(len(low)):
        here = cost[i] + (0.3 if i else 0.0)  # each further part has to be put in its place
        kind = 10 if low[i].isdigit() else 26 if value[i].islower() else 52 if value[i].isupper() else 95
        cost[i + 1] = min(cost[i + 1], cost[i] + math.log10(kind))
        for end in range(i + 1, min(len(low), i + LONGEST_WORD) + 1):
            if not low[end - 1].isalpha():
                break
            if (word := words.get(low[i:end])) is not None:
                cost[end] = min(cost[end], here + word + 0.3 * (value[i:end] != low[i:end]))
        if found := _DATE.match(low, i):
            cost[found.end()] = min(cost[found.end()], here + (2.0 if found.end() - i <= 4 else 4.0))
        for size, run in same.items():
            end = i + size + run[i] // size * size
            if end - i >= 3 * max(1, size - 1) and end - i > size:
                cost[end] = min(cost[end], here + 1.4 * size + math.log10((end - i) / size))
        end = i + 1
        while end < len(low) and end - i < 64 and (low[end - 1], low[end]) in _NEXT_KEYS:
            end += 1
        if end - i >= 3:
            cost[end] = min(cost[end], here + 1.5 + math.log10(end - i))
    return cost[-1]


def find_spans(
    text: str, least_cost: float = LEAST_COST, words: Mapping[str, float] = _COMMON_COSTS
) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all secrets of one text, in order; kinds are numbers into KINDS."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    taken = list(spans)
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in CREDENTIAL.finditer(text):
        start, end = m.span(m.lastindex)
        end = start + len(text[start:end].rstrip(".)]}"))
        if end - start >= 6 and not any(a < end and start < b for a, _, b in taken):
            if guess_cost(text[start:end], words) >= least_cost:
                spans.append((start, 3, end))
    return sorted(spans)


_SPAN = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
)


def scan_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_cost: float = LEAST_COST,
    words: Mapping[str, float] = _COMMON_COSTS,
) -> DataFrame:
    """``(id, spans)`` for every row: all secrets as ``(kind, start, end)`` in code points.

    Spans are sorted by start, then in the order of KINDS. A NULL or empty text has
    none. Repeated rows are kept, other columns are ignored. ``words`` come from
    ``learn_words``; without them only words of common passwords are known.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(text or "", least_cost, shared.value)]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.record_batch([batch.column(0), pa.array(found, span_type)], ["id", "spans"])

    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("spans", T.ArrayType(_SPAN))])
    found = docs.select(docs[id_column], docs[text_column].cast("string")).mapInArrow(scan, schema)
    return found.withColumnRenamed("id", id_column)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per fixed pattern and all spans as text."""
    docs = read_table(spark, tables_dir, "documents")
    found = scan_secrets(docs, words=learn_words(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
