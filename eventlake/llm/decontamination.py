"""Find benchmark text inside documents: a set join with prefix filtering.

Every benchmark item is cut into windows of consecutive words. A document holds a
window only if it holds the window's rarest word, so only that word is looked up
(the necessary prefix of a full containment). Each hit says where the window would
have to start; starts outside the document are dropped and the rest are compared
word by word.

The windows are handed to the tasks in blocks of bounded size, one after the other
over all documents, so a benchmark of any size works and no document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.words import ALNUM, word_blocks
from eventlake.sources.tables import read_table

#: Windows sent to the tasks at once: about 100 bytes each.
BLOCK_WINDOWS = 200_000
_FILTER_BITS = 20


def item_windows(items: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """``(item, window)``: the distinct windows of each item as packed 64-bit word hashes.

    An item with fewer than ``size`` words has one window, all its words; an item
    without words or text has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, windows = [], []
            ids = batch.column(0).to_pylist()
            for first, end, words in word_blocks(batch.column(1), ALNUM):
                for i in range(first, end):
                    own = words.hashes[words.bounds[i - first] : words.bounds[i - first + 1]]
                    found = {own[k : k + size].tobytes() for k in range(max(1, len(own) - size + 1))} - {b""}
                    names += [ids[i]] * len(found)
                    windows += found
            yield pa.record_batch([pa.array(names, pa.string()), pa.array(windows, pa.binary())], ["item", "window"])

    texts = items.select(items[id_column].cast("string"), items[text_column].cast("string"))
    return texts.mapInArrow(cut, "item string, window binary").distinct()


class WindowIndex:
    """Windows by their rarest word, ready for lookup in whole columns of texts."""

    def __init__(self, found: pd.DataFrame):
        grouped = found.groupby("window")["item"].agg(list)
        self.items: list[list[str | None]] = grouped.tolist()
        words = [np.frombuffer(w, np.uint64) for w in grouped.index]
        values, counts = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]), return_counts=True)
        self.length = np.array([len(w) for w in words], np.int64)
        self.words = np.zeros((len(words), int(self.length.max(initial=1))), np.uint64)
        self.at = np.zeros(len(words), np.int64)
        for i, own in enumerate(words):
            self.words[i, : len(own)] = own
            self.at[i] = np.argmin(counts[np.searchsorted(values, own)])
        key = self.words[np.arange(len(words)), self.at]
        self.order = np.argsort(key, kind="stable")
        self.keys = key[self.order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts (word positions) and numbers of all windows that occur within one text."""
        likely = np.flatnonzero(self.filter[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
        low = np.searchsorted(self.keys, hashes[likely], "left")
        n = np.searchsorted(self.keys, hashes[likely], "right") - low
        total = np.cumsum(n)
        ranks = np.repeat(low - (total - n), n) + np.arange(int(n.sum()))
        position, window = np.repeat(likely, n), self.order[ranks]
        start = position - self.at[window]
        text = np.searchsorted(bounds, position, "right") - 1
        keep = (start >= bounds[text]) & (start + self.length[window] <= bounds[text + 1])
        start, window = start[keep], window[keep]
        for k in range(self.words.shape[1]):
            same = (k >= self.length[window]) | (hashes[np.minimum(start + k, len(hashes) - 1)] == self.words[window, k])
            start, window = start[same], window[same]
        return start, window


def find_benchmark_text(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """``(id, n_words, spans, items)`` for every row of ``docs``.

    ``spans`` lists the runs of words covered by benchmark windows as
    ``[first, end)`` word positions, ``items`` the distinct ids (as strings) of the
    items those windows belong to, sorted. Both are empty for clean documents, for
    NULL texts and when there are no items. Repeated rows are kept. Items with a
    NULL id are found like others but have no name to list.
    """
    spark = docs.sparkSession
    windows = item_windows(items, item_column, item_text_column, window)
    blocks = -(-windows.count() // block_windows) or 1
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_column].dataType),
            T.StructField("text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
            T.StructField("items", T.ArrayType(T.StringType())),
        ]
    )
    found = docs.select(
        docs[id_column].alias("id"),
        docs[text_column].cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<array<bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(WindowIndex(own.toPandas()))
        found = found.mapInArrow(lambda batches, index=index, last=block == blocks - 1: _scan(batches, index, last), schema)
    return found.select(found["id"].alias(id_column), "n_words", "spans", F.array_sort("items").alias("items"))


def _scan(batches: Iterator[pa.RecordBatch], index, last: bool) -> Iterator[pa.RecordBatch]:
    """Add one block's windows to the spans and items found so far; the last one lets go of the texts."""
    span_type = pa.list_(pa.list_(pa.int64()))
    for batch in batches:
        texts = batch.column("text")
        counts = np.zeros(len(texts), np.int64)
        spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
        for first, _, words in word_blocks(texts, ALNUM):
            counts[first : first + len(words.bounds) - 1] = np.diff(words.bounds)
            start, window = index.value.find(words.hashes, words.bounds)
            text = np.searchsorted(words.bounds, start, "right") - 1
            for i in np.unique(text).tolist():
                mine = text == i
                begins = start[mine] - words.bounds[i]
                own = np.stack((begins, begins + index.value.length[window[mine]]), axis=1).tolist()
                spans[first + i] = merged(spans[first + i] + own)
                names = {x for w in np.unique(window[mine]).tolist() for x in index.value.items[w] if x is not None}
                items[first + i] = sorted(names.union(items[first + i]))
        yield pa.record_batch(
            [
                batch.column("id"),
                pa.nulls(len(texts), pa.string()) if last else texts,
                pa.array(counts),
                pa.array(spans, span_type),
                pa.array(items, pa.list_(pa.string())),
            ],
            ["id", "text", "n_words", "spans", "items"],
        )


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Sorted ``[first, end)`` spans with those that touch or overlap made one."""
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats runs of ten words of a benchmark item."""
    found = find_benchmark_text(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
