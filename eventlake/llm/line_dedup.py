"""Delete passages that an earlier document already has.

Copied passages rarely keep the line breaks of their source. Documents are therefore
compared by lines of their own: runs of 26 words that start where their hash is
the smallest in the neighbourhood, so that two documents with a long passage in common
always share such a line. Each shared line leads to the earliest document that has it,
and both texts are aligned: lines that occur once in either anchor the alignment
(patience diff), and equal words around them complete the blocks.

The earliest document with a line may lack part of the passage around it that later
documents share, and a line may stand in several places of one text. Where a line has
further holders or places, the windows of words around it that no block explains are
therefore compared among all of them by their hashes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.decontamination import merged
from eventlake.llm.shared_rows import join_spread, split_by_ids
from eventlake.llm.words import SPACED, Words, mixed, word_blocks
from eventlake.session import run_folder
from eventlake.sources.tables import read_table

LINE_WORDS = 26
#: Any so many neighbouring runs of words have a line among them.
NEIGHBOURS = 24
#: Only blocks of at least this many words are deleted; two texts that share one always share a line.
LEAST_WORDS = 50


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (a minimum or maximum) over each ``width`` neighbours, in a few passes."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - width + size], values[width - size :]) if size < width else values


def chosen_lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, first word, hash)`` of the lines of all texts; a text too short for a block has none."""
    hashes, bounds = words.shingles(LINE_WORDS)
    if len(hashes) < NEIGHBOURS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = _sliding(hashes, NEIGHBOURS, np.minimum)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    across = text[: len(least)] != text[NEIGHBOURS - 1 :]
    least = np.where(across, np.uint64(0), least)
    around = np.concatenate((np.zeros(NEIGHBOURS - 1, np.uint64), least, np.zeros(NEIGHBOURS - 1, np.uint64)))
    at = np.flatnonzero(_sliding(around, NEIGHBOURS, np.maximum) == hashes)
    return text[at], at - bounds[text[at]], hashes[at]


def texts_and_lines(texts: pa.Array) -> Iterator[tuple[np.ndarray, dict[int, list[int]]]]:
    """The word hashes of each text, and the word positions of each of its lines."""
    for first, end, words in word_blocks(texts, SPACED):
        text, at, line = chosen_lines(words)
        own: list[dict[int, list[int]]] = [{} for _ in range(first, end)]
        for i, start, h in zip(text.tolist(), at.tolist(), line.tolist(), strict=True):
            own[i].setdefault(h, []).append(start)
        for i, lines in enumerate(own):
            yield words.hashes[words.bounds[i] : words.bounds[i + 1]], lines


def common_blocks(own: tuple, other: tuple, least_words: int) -> list[list[int]]:
    """``[first, end)`` word positions in the first text of the blocks that it shares with the other one; they may overlap."""
    (a, lines_a), (b, lines_b) = own, other
    places = (lines_a, lines_b)
    shared = places[0].keys() & places[1].keys()
    once = [h for h in shared if len(places[0][h]) == len(places[1][h]) == 1]
    pairs = sorted((places[0][h][0], places[1][h][0]) for h in once)
    # in order as far as possible, then passages that stand elsewhere, then lines that occur more than once
    repeated = sorted((at, places[1][h][0]) for h in shared - set(once) for at in places[0][h])
    ways, blocks = np.full(len(a), len(b)), []  # how far on in the other text each covered word was found
    anchors = [*_longest_rise(pairs), *pairs]
    for i, (x, y) in enumerate([*anchors, *repeated]):
        if ways[x] == len(b) or i < len(anchors) and ways[x] != y - x:
            block = [x - _equal(a[:x][::-1], b[:y][::-1]), x + _equal(a[x:], b[y:])]
            ways[block[0] : block[1]] = y - x
            blocks.append(block)
    return [block for block in blocks if block[1] - block[0] >= least_words]


def _windows_at(places: list[int], n_words: int, least_words: int) -> np.ndarray:
    """For each window of a text, by its first word, whether one of ``places`` is among its first neighbours."""
    edges, at = np.zeros(n_words + 1, np.int64), np.array(places, np.int64)
    np.add.at(edges, np.maximum(at - NEIGHBOURS + 1, 0), 1)
    np.add.at(edges, at + 1, -1)
    return np.cumsum(edges)[: max(0, n_words - least_words + 1)] > 0


def open_windows(
    own: tuple, other: tuple, blocks: list[list[int]], least_words: int, further: bool
) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows around shared lines that are in none of ``blocks``, and of those in the other text.

    Two texts with a window in common share a line that starts among its first ``NEIGHBOURS`` words.
    Without ``further`` holders only lines that occur more than once in a text are open: they were aligned at one place.
    """
    (a, lines_a), (b, lines_b) = own, other
    shared = [h for h in lines_a.keys() & lines_b.keys() if further or len(lines_a[h]) > 1 or len(lines_b[h]) > 1]
    left = _windows_at([x for h in shared for x in lines_a[h]], len(a), least_words)
    for first, end in blocks:
        left[first : end - least_words + 1] = False
    before = np.concatenate(([0], np.cumsum(left)))
    last = len(left)
    lines = [h for h in shared if any(before[min(x + 1, last)] > before[min(max(x - NEIGHBOURS + 1, 0), last)] for x in lines_a[h])]
    return np.flatnonzero(left), np.flatnonzero(_windows_at([y for h in lines for y in lines_b[h]], len(b), least_words))


def window_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` words."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[starts + k]
    return mixed(total).view(np.int64)


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values are the same."""
    n, step = min(len(a), len(b)), 64
    for at in range(0, n, step):
        differ = np.flatnonzero(a[at : min(n, at + step)] != b[at : min(n, at + step)])
        if len(differ):
            return at + int(differ[0])
    return n


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first values, whose second values rise."""
    tops: list[int] = []
    at: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, y) in enumerate(pairs):
        pile = bisect_left(tops, y)
        before[i] = at[pile - 1] if pile else -1
        tops[pile : pile + 1], at[pile : pile + 1] = [y], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def drop_repeated_passages(
    docs: DataFrame, least_words: int = LEAST_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All rows of ``docs``, less the passages that a document with a smaller id has too.

    A new column ``removed_words`` counts the deleted words (a column of that name is
    replaced). Case and white space do not matter for the comparison. An exact copy
    of ``least_words`` or more becomes empty. Rows that share an id count as one document; rows without id or text
    stay as they are. ``least_words`` must be at least 49, the length from which two
    texts certainly share a line.
    """
    if least_words < LINE_WORDS + NEIGHBOURS - 1:
        raise ValueError(f"least_words must be at least {LINE_WORDS + NEIGHBOURS - 1}")
    spark, kind = docs.sparkSession, docs.schema[id_column].dataType
    docs = docs.drop("removed_words")
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")).dropna()
    versioned = texts.withColumn("version", F.xxhash64("text"))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, long = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for first, _, words in word_blocks(batch.column(1), SPACED):
                text, _, line = chosen_lines(words)
                rows.append(first + text)
                found.append(line)
                long.append(first + np.flatnonzero(np.diff(words.bounds) >= least_words))
            whole = np.concatenate(long)
            values = np.concatenate([*found, batch.column(2).to_numpy()[whole].view(np.uint64)]).view(np.int64)
            row = np.concatenate([*rows, whole])
            yield pa.record_batch(
                [batch.column(0).take(pa.array(row)), pa.array(values), pa.array(np.arange(len(row)) >= len(row) - len(whole))],
                ["id", "line", "whole"],
            )

    id_field = T.StructField("id", kind)
    found = versioned.mapInArrow(
        lines, T.StructType([id_field, T.StructField("line", T.LongType()), T.StructField("whole", T.BooleanType())])
    )
    path = run_folder(spark, "line_dedup")
    found.write.parquet(f"{path}/lines")  # read twice, but cut from the texts once
    found = spark.read.parquet(f"{path}/lines")
    first = found.groupBy("line", "whole").agg(F.min("id").alias("source"), F.max("id").alias("last"), F.count("*").alias("n"))
    first.where("source <> last").drop("last").write.parquet(f"{path}/repeated")
    first = spark.read.parquet(f"{path}/repeated")
    further = first.select("line", "whole", "source", (F.col("n") > 2).alias("further"))
    met = join_spread(found, further, ["line", "whole"], "id", first).where("id <> source")
    met = met.groupBy("id", "source", F.when(F.col("whole"), F.col("line")).alias("version")).agg(F.max("further").alias("further"))
    met.write.parquet(f"{path}/pairs")
    met = spark.read.parquet(f"{path}/pairs")
    copies = met.where("version is not null").select("id", "version")  # equal texts need no alignment
    met.where("version is null").select("id", "source", "further").join(copies, "id", "left_anti").write.parquet(f"{path}/aligning")
    pairs = spark.read.parquet(f"{path}/aligning")
    pairs.groupBy("source").agg(F.count("*").alias("n")).write.parquet(f"{path}/sources")

    later, earlier = (split_by_ids(texts, pairs.select(side), "id")[0] for side in ("id", "source"))
    sources = earlier.select(F.col("id").alias("source"), F.col("text").alias("source_text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: tuple = (None, set())  # windows of the latest source: its pairs mostly follow one another
        for batch in batches:
            rows: list[tuple] = []
            sides = zip(texts_and_lines(batch.column("text")), texts_and_lines(batch.column("source_text")), strict=True)
            about = zip(*[batch.column(c).to_pylist() for c in ("source", "further")], strict=True)
            for (own, other), (source, further) in zip(sides, about, strict=True):
                blocks = common_blocks(own, other, least_words)
                starts, others = open_windows(own, other, blocks, least_words, further)
                if source != sent[0]:
                    sent = (source, set())
                held = set(window_hashes(other[0], others, least_words).tolist()) - sent[1]
                sent[1].update(held)
                rows.append((merged(blocks), starts, window_hashes(own[0], starts, least_words), list(held)))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in ("id", "version", "source")],
                    *[pa.array(c, k) for c, k in zip(columns, [pa.list_(longs), longs, longs, longs], strict=True)],
                ],
                ["id", "version", "source", "blocks", "starts", "windows", "source_windows"],
            )

    longs, version = T.ArrayType(T.LongType()), T.StructField("version", T.LongType())
    lists = [T.StructField(c, longs) for c in ("starts", "windows", "source_windows")]
    schema = T.StructType([id_field, version, T.StructField("source", kind), T.StructField("blocks", T.ArrayType(longs)), *lists])
    both = join_spread(later.join(pairs, "id"), sources, ["source"], "id", spark.read.parquet(f"{path}/sources"))
    both = both.select("id", F.xxhash64("text").alias("version"), "source", "further", "text", "source_text")
    both.mapInArrow(align, schema).write.parquet(f"{path}/aligned")
    aligned = spark.read.parquet(f"{path}/aligned")
    around = _repeated_windows(aligned, least_words)
    aligned = aligned.where("size(blocks) > 0").select("id", "version", "blocks").union(around)
    all_words = F.array(F.array(F.lit(0).cast("long"), F.lit(1 << 40)))
    aligned = aligned.union(copies.select("id", "version", all_words))
    cuts = aligned.groupBy("id", "version").agg(F.flatten(F.collect_list("blocks")).alias("_blocks"))
    cuts.write.parquet(f"{path}/cuts")
    cuts = spark.read.parquet(f"{path}/cuts")

    names, at = docs.columns, docs.columns.index(text_column)

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [without_blocks(t, b) for t, b in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist(), strict=True)]
            columns = [*batch.columns[:-1], pa.array([n for _, n in out], pa.int64())]
            columns[at] = pa.array([text for text, _ in out], pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*names, "removed_words"])

    touched, untouched = split_by_ids(docs, cuts.select("id"), id_column)
    version = [touched[id_column] == cuts["id"], F.xxhash64(touched[text_column].cast("string")) == cuts["version"]]
    schema = T.StructType([*docs.schema.fields, T.StructField("removed_words", T.LongType())])
    touched = touched.join(cuts, version, "left").select(*[touched[c] for c in names], "_blocks").mapInArrow(delete, schema)
    return touched.union(untouched.withColumn("removed_words", F.lit(0).cast("long")))


def _repeated_windows(aligned: DataFrame, size: int) -> DataFrame:
    """``(id, version, blocks)`` of the windows that an earlier document has too."""
    own = aligned.select("id", "version", F.explode(F.arrays_zip("windows", "starts")).alias("at"))
    own = own.select("id", "version", F.col("at.windows").alias("window"), F.col("at.starts").alias("start"))
    held = own.select("window", "id").union(aligned.select(F.explode("source_windows"), "source"))
    first = held.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    again = own.join(first, "window").where("id <> first")
    return again.select("id", "version", F.array(F.array("start", F.col("start") + size)))


def without_blocks(text: str | None, blocks: list[list[int]] | None) -> tuple[str | None, int]:
    """``text`` without the words in ``blocks``, each with the space that follows it, and their number."""
    if text is None or not blocks:
        return text, 0
    _, _, words = next(word_blocks(pa.array([text]), SPACED))
    raw, out, done, removed = text.encode(), [], 0, 0
    for first, end in merged(blocks):
        out.append(raw[done : words.starts[first]])
        done = int(words.starts[end]) if end < len(words.starts) else len(raw)
        removed += min(end, len(words.starts)) - first
    return b"".join([*out, raw[done:]]).decode().strip(), removed


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages of 50 words or more that an earlier document has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs)
