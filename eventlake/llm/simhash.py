"""SimHash fingerprints and the groups of documents whose fingerprints almost agree.

A fingerprint of 64 bits sums up which hashes of word shingles a text has, so an edited copy
differs from its original in few bits. Fingerprints that differ in at most three bits are
found with BK-trees. A tree per shard keeps the search short: fingerprints that close agree
in full on one of four blocks of 16 bits, so each one looks only into the trees of the
fingerprints that share such a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventlake.llm.components import connected_components
from eventlake.session import run_folder
from eventlake.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints are linked at this many differing bits or fewer.
RADIUS = 3
#: Shards with more fingerprints than this are split by a second block.
SHARD_ROWS = 2000
#: Shingles whose bits are counted at once, and pairs of fingerprint and tree node compared at once.
RUN = 1 << 16


def simhash(text: str | None) -> int:
    """The fingerprint of one text; 0 if it has no words.

    Words lie between ASCII white space, A-Z counts as a-z. A bit is set if more than half
    of the shingles, repeats included, have it in their hash. Fewer words than a shingle
    has count as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[SHINGLE_WORDS - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last, strict=True)), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), RUN):
        bits = np.unpackbits(hashes[at : at + RUN].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * counts > len(hashes)))


def fingerprint_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint)`` for every row, the fingerprint as a signed long; NULL counts as empty."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(make, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long").withColumnRenamed("id", id_column)


class BKForest:
    """A BK-tree per shard: a child hangs from its parent under their Hamming distance.

    All trees are built and searched level by level with numpy. ``keys`` holds parent and
    distance of every node but the roots as one number, sorted, with the nodes in ``nodes``.
    """

    def __init__(self, shards: np.ndarray, marks: np.ndarray):
        self.marks = marks
        self.root = np.empty(len(marks), np.int64)
        keys, nodes = [], []
        left, group = np.arange(len(marks)), shards
        while len(left):
            _, first, of = np.unique(group, return_index=True, return_inverse=True)
            parent = left[first][of]
            if nodes:
                keys.append(group[first])
                nodes.append(left[first])
            else:
                nodes.append(left[:0])
                self.root[:] = parent
            below = parent != left
            left, parent = left[below], parent[below]
            group = parent * 65 + np.bitwise_count(marks[left] ^ marks[parent])
        keys, nodes = np.concatenate([*keys, np.zeros(0, np.int64)]), np.concatenate([*nodes, np.zeros(0, np.int64)])
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], nodes[order]

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(mark, other)``, as positions, for all pairs of a shard within ``radius``, in runs.

        By the triangle inequality only children whose distance to their parent differs
        from the searched mark's by ``radius`` at most can lead to a match.
        """
        work = [(np.arange(at, min(at + RUN, len(self.root))), None) for at in range(0, len(self.root), RUN)]
        while work:
            marks, nodes = work.pop()
            if nodes is None:
                nodes = self.root[marks]
            far = np.bitwise_count(self.marks[marks] ^ self.marks[nodes]).astype(np.int64)
            hit = (far <= radius) & (nodes < marks)
            if hit.any():
                yield marks[hit], nodes[hit]
            low = np.searchsorted(self.keys, nodes * 65 + np.maximum(far - radius, 1))
            count = np.searchsorted(self.keys, nodes * 65 + np.minimum(far + radius, 64), "right") - low
            total = np.cumsum(count)
            start = 0
            while start < len(marks):  # a run more wherever there are too many pairs
                end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + RUN, "right")))
                own = count[start:end]
                if own.any():
                    step = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
                    work.append((np.repeat(marks[start:end], own), self.nodes[np.repeat(low[start:end], own) + step]))
                start = end


def _spanning_links(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` positions the smallest that it is linked with, directly or not."""
    root = np.arange(count)
    for a, b in pairs:
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def _links(shard_rows: pa.Table) -> pa.RecordBatch:
    """``(a, b)`` nodes that join up the fingerprints of whole shards as all close pairs would."""
    marks = shard_rows.column("fingerprint").to_numpy().view(np.uint64)
    root = _spanning_links(len(marks), BKForest(shard_rows.column("shard").to_numpy(), marks).near(RADIUS))
    own, node = np.flatnonzero(root != np.arange(len(root))), shard_rows.column("node").combine_chunks()
    return pa.record_batch([node.take(pa.array(own)), node.take(pa.array(root[own]))], ["a", "b"])


def _link_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each shard of rows sorted by shard; the last shard of a batch waits for the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        if not len(shards):
            continue
        cut = int(np.searchsorted(shards, shards[-1]))
        if held and shards[0] != held[-1].column("shard")[-1].as_py():
            yield _links(pa.Table.from_batches(held))
            held = []
        if cut:
            yield _links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _links(pa.Table.from_batches(held))


def _turned(fingerprint: Column, bits: int) -> Column:
    """The fingerprint with its lowest ``bits`` moved to the top."""
    if bits == 64:
        return fingerprint
    return F.shiftrightunsigned(fingerprint, bits).bitwiseOR(F.shiftleft(fingerprint, 64 - bits))


def in_shards(classes: DataFrame) -> DataFrame:
    """``classes`` with a ``shard`` for each of the four 16-bit blocks of ``fingerprint``.

    Two fingerprints that differ in three bits agree on one block, so they share a shard.
    The members of a crowded shard differ in the other 48 bits only, and again agree on one
    of four blocks of these: they are dealt to finer shards by it.
    """
    mark = F.col("fingerprint")
    parts = []
    for block in range(4):
        turned = _turned(mark, 16 * (block + 1))
        value = F.shiftrightunsigned(turned, 48)
        fine = [
            F.lit((4 * block + k + 1) << 32) + F.shiftleft(value, 12) + F.shiftrightunsigned(turned, 12 * k).bitwiseAND(F.lit(0xFFF))
            for k in range(4)
        ]
        parts.append(F.struct((F.lit(block << 16) + value).alias("coarse"), F.array(*fine).alias("fine")))
    dealt = classes.withColumn("part", F.explode(F.array(*parts)))
    crowded = dealt.groupBy(F.col("part.coarse").alias("crowded")).count().where(F.col("count") > SHARD_ROWS).select("crowded")
    # there are 4 * 2 ** 16 coarse shards at most, whatever the table's size
    met = dealt.join(F.broadcast(crowded), F.col("part.coarse") == F.col("crowded"), "left")
    shards = F.when(F.col("crowded").isNull(), F.array("part.coarse")).otherwise(F.col("part.fine"))
    return met.select(*classes.columns, F.explode(shards).alias("shard"))


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Rows whose fingerprints differ in three bits or fewer are linked, texts without words
    (fingerprint 0) like any others. ``component_id`` is the smallest id that a row reaches
    over links; it is NULL only where no row of the group has an id. Rows with equal
    fingerprints are searched for once. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "simhash_groups")
    fingerprint_texts(docs, id_column, text_column).toDF("id", "fingerprint").write.parquet(f"{folder}/fingerprints")
    marked = spark.read.parquet(f"{folder}/fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("id"))
    # a class without id gets a node of its own, after all those with one
    named = F.coalesce("id", F.col("fingerprint").cast(marked.schema["id"].dataType))
    classes = classes.select("fingerprint", F.struct(F.col("id").isNull().alias("unnamed"), named.alias("id")).alias("node"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    node = classes.schema["node"].dataType.simpleString()
    sharded = in_shards(classes).repartition("shard").sortWithinPartitions("shard")
    groups = connected_components(sharded.mapInArrow(_link_shards, f"a {node}, b {node}"), "simhash_links")
    top = F.coalesce("root", "node")
    found = classes.join(groups, "node", "left").select("fingerprint", F.when(~top["unnamed"], top["id"]).alias("component_id"))
    return marked.join(found, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def document_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document, the fingerprint as 16 hex digits."""
    found = simhash_groups(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
