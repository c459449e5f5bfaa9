"""Pack tokenized documents into training sequences with little padding.

The histogram of piece lengths decides everything: all combinations of at most three
lengths that fill a window are enumerated, non-negative least squares finds how often
each should be used so that together they need the pieces there are, the solution is
rounded down, and what remains is packed greedily, the longest pieces first. This
works on the counts of a few hundred lengths, so it takes the same time for any
corpus. The pieces then find their place by their number among those of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.token_counts import word_bpe_path
from eventlake.llm.word_tokens import word_tokenizer
from eventlake.session import run_folder
from eventlake.sources.tables import read_table

WINDOW = 2048
#: Lengths are told apart in this many steps; a piece wastes less than one step of padding.
STEPS = 256


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(id, start, length, doc_tokens, ids)``: every document's ids, cut where a window is full.

    ``ids`` holds little-endian unsigned 32-bit numbers. ``end_id`` closes each
    document, so a NULL or empty text has one piece of one id. Repeated rows are cut
    one by one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            rows: list[tuple] = []
            for i, own in enumerate(tokenizer.encode(batch.column(1))):
                own = np.append(own, np.uint32(end_id)).astype("<u4")
                for at in range(0, len(own), window):
                    piece = own[at : at + window]
                    rows.append((i, at, len(piece), len(own), piece.tobytes()))
                if len(rows) >= 500:  # a batch of texts may have very many ids
                    yield batch_of(batch.column(0), rows)
                    rows = []
            if rows:
                yield batch_of(batch.column(0), rows)

    def batch_of(names: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        row, *longs, ids = zip(*rows, strict=True)
        columns = [names.take(pa.array(row, pa.int64())), *[pa.array(x, pa.int64()) for x in longs], pa.array(ids, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "doc_tokens", "ids"])

    longs = [T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens")]
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), *longs, T.StructField("ids", T.BinaryType())])
    pieces = docs.select(docs[id_column], docs[text_column].cast("string")).mapInArrow(cut, schema)
    return pieces.withColumnRenamed("id", id_column)


def combinations(steps: int) -> np.ndarray:
    """All ways to fill ``steps`` with one, two or three sizes, as counts per size (columns)."""
    found = [(steps,)]
    for a in range(1, steps // 2 + 1):
        found.append((a, steps - a))
        found += [(a, b, steps - a - b) for b in range(a, (steps - a) // 2 + 1)]
    out = np.zeros((steps + 1, len(found)))
    for column, sizes in enumerate(found):
        for size in sizes:
            out[size, column] += 1
    return out


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """``x >= 0`` that brings ``a @ x`` closest to ``b``, by the active set method."""
    x = np.zeros(a.shape[1])
    active: list[int] = []
    least = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(rounds):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= least:
            break
        active.append(best)
        while active:
            own = a[:, active]
            solved = np.linalg.solve(own.T @ own + 1e-10 * np.eye(len(active)), own.T @ b)
            if solved.min() > 0:
                x[:] = 0
                x[active] = solved
                break
            now = x[active]
            down = solved <= 0
            step = np.min(now[down] / np.maximum(now[down] - solved[down], 1e-300))
            now = now + step * (solved - now)
            x[:] = 0
            x[active] = np.maximum(now, 0)
            kept = [i for i, value in zip(active, now, strict=True) if value > 1e-12]
            active = kept if len(kept) < len(active) else active[:-1]
    return x


@dataclass
class PackingPlan:
    """Which numbers of each size go to which sequences.

    ``ranges[size]`` lists ``(first number, sequence of the first, pieces of this size
    per sequence, place of the first within its sequence)`` in the order of the
    numbers.
    """

    sequences: int = 0
    ranges: dict[int, list[tuple[int, int, int, int]]] = field(default_factory=dict)
    _used: dict[int, int] = field(default_factory=dict)

    def add(self, sizes: dict[int, int], times: int) -> None:
        place = 0
        for size, each in sizes.items():
            first = self._used.get(size, 0)
            self.ranges.setdefault(size, []).append((first, self.sequences, each, place))
            self._used[size] = first + each * times
            place += each
        self.sequences += times

    def places(self, size: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, place = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        for value in np.unique(size).tolist():
            mine = np.flatnonzero(size == value)
            ranges = np.array(self.ranges[value])
            first, begin, each, slot = ranges[np.searchsorted(ranges[:, 0], number[mine], "right") - 1].T
            sequence[mine] = begin + (number[mine] - first) // each
            place[mine] = slot + (number[mine] - first) % each
        return sequence, place


def plan_packing(counts: np.ndarray) -> PackingPlan:
    """A plan for ``counts[size]`` pieces of each size from 1 to the window's, ``len(counts) - 1``."""
    plan, left, window = PackingPlan(), counts.astype(np.int64).copy(), len(counts) - 1
    ways = combinations(window)
    times = np.floor(non_negative_least_squares(ways, left.astype(float)) + 1e-6).astype(np.int64)
    for column in np.argsort(-times, kind="stable"):
        sizes = {int(s): int(ways[s, column]) for s in np.flatnonzero(ways[:, column])[::-1]}
        n = min([int(times[column]), *(int(left[s]) // each for s, each in sizes.items())])
        if n > 0:
            plan.add(sizes, n)
            for size, each in sizes.items():
                left[size] -= n * each
    while left.any():
        room, sizes = window, {}
        for size in np.flatnonzero(left)[::-1].tolist():
            if each := min(int(left[size]), room // size):
                sizes[size] = each
                room -= each * size
        n = min(int(left[s]) // each for s, each in sizes.items())
        plan.add(sizes, n)
        for size, each in sizes.items():
            left[size] -= n * each
    return plan


def pack_pieces(pieces: DataFrame, window: int = WINDOW, length_column: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies among the packed sequences.

    No sequence is longer than ``window`` and its pieces follow each other without
    gaps. Lengths must lie between 1 and ``window``. All columns are kept but those of
    the two new names, which are replaced. An empty table stays empty.

    The numbered pieces are written once to the session's shared folder, so that a lost
    executor cannot change the numbers that later steps rely on.
    """
    spark = pieces.sparkSession
    step = -(-window // STEPS)
    sizes = -(-window // step)
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(sizes + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            size = -(-batch.column(length_column).to_numpy(zero_copy_only=False).astype(np.int64) // step)
            order = np.argsort(size, kind="stable")
            counts = np.bincount(size, minlength=sizes + 1)
            nth = np.empty(len(size), np.int64)
            nth[order] = np.arange(len(size)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
            seen += counts
            own = [pa.array(x, pa.int64()) for x in (np.full(len(size), task), size, nth)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *own], [*batch.schema.names, "_task", "_size", "_nth"])

    own = [T.StructField(name, T.LongType()) for name in ("_task", "_size", "_nth")]
    path = run_folder(spark, "packing")
    pieces.mapInArrow(number, T.StructType([*pieces.schema.fields, *own])).write.parquet(path)
    numbered = spark.read.parquet(path)

    per_task = numbered.groupBy("_size", "_task").count()
    before = Window.partitionBy("_size").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("_size", "_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    counts = np.zeros(sizes + 1, np.int64)
    for row in per_task.groupBy("_size").agg(F.sum("count").alias("n")).collect():
        counts[row["_size"]] = row["n"]
    plan = spark.sparkContext.broadcast(plan_packing(counts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, nth = (batch.column(c).to_numpy() for c in ("_size", "_nth"))
            found = plan.value.places(size, nth)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *map(pa.array, found)], [*names, "sequence_id", "_place"]
            )

    added = [T.StructField(name, T.LongType()) for name in ("sequence_id", "_place")]
    placed = (
        numbered.join(bases, ["_size", "_task"])
        .select(*pieces.columns, "_size", (F.col("_base") + F.col("_nth")).alias("_nth"))
        .mapInArrow(place, T.StructType([*pieces.schema.fields, *added]))
    )
    earlier = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(length_column).over(earlier), F.lit(0)).cast("long")
    return placed.withColumn("offset", offset).drop("_place")


def sequence_ids(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the joined ids of packed pieces that still carry ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` with the 49k word vocabulary and place the pieces; a checksum stands for their ids.

    The cut pieces are stored before they are numbered: a task that did both would need
    two Python workers at once, and each of them would come to hold a tokenizer.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "tokenized_pieces")
    tokenized_pieces(docs, word_bpe_path()).withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(path)
    packed = pack_pieces(spark.read.parquet(path))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
