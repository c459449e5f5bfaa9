"""MinHash fingerprints of documents, and the near duplicates that they reveal.

A fingerprint keeps, for each of many random permutations, the smallest value among a
text's five-word shingles. The share of equal places in two fingerprints estimates
how much the texts have in common. Near duplicates are found by joining bands of
places and comparing the shingles of each pair found this way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.words import SPACED, word_blocks
from eventlake.sources.tables import read_table

PERMUTATIONS = 128
SHINGLE_WORDS = 5
#: Places per band: texts with a likeness of 0.8 share one of the 25 bands with a chance of 0.99995.
BAND_PLACES = 5
#: Texts of one band that are compared at once are at most about two blocks of this size.
BLOCK = 400
#: Documents that are sorted together, as long as this makes no more than so many buckets.
BUCKET_ROWS, MOST_BUCKETS = 2000, 20_000

_rng = np.random.default_rng(1997)
#: Odd factors make ``factor * x + shift`` a permutation of the 32-bit numbers.
_FACTORS = _rng.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)


def signatures(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of 16-bit places per text; a text without words has the largest value everywhere."""
    out = np.full((len(texts), PERMUTATIONS), 0xFFFF, np.uint16)
    for first, _, words in word_blocks(texts, SPACED):
        shingles, bounds = words.shingles(shingle_words)
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            continue
        x, starts = (shingles >> np.uint64(32)).astype(np.uint32), bounds[filled]
        for i in range(PERMUTATIONS):
            least = np.minimum.reduceat(x * _FACTORS[i] + _SHIFTS[i], starts)
            # the low bits of a product depend on few bits, so the places keep a mix of all
            out[first + filled, i] = ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)
    return out


def as_text(rows: np.ndarray) -> pa.Array:
    """Signatures as lower-case hexadecimal strings, four digits per place."""
    whole = np.ascontiguousarray(rows.astype(">u2")).tobytes().hex()
    width = 4 * rows.shape[1]
    return pa.array([whole[i : i + width] for i in range(0, len(whole), width)], pa.string())


def fingerprint(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint)`` for every row; NULL counts as empty, equal texts have equal fingerprints."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), as_text(signatures(batch.column(1)))], ["id", "fingerprint"])

    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("fingerprint", T.StringType())])
    found = docs.select(docs[id_column], docs[text_column].cast("string")).mapInArrow(make, schema)
    return found.withColumnRenamed("id", id_column)


def near_duplicate_pairs(
    docs: DataFrame, least: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(first, second, likeness)``: texts whose shingles have a Jaccard likeness of ``least`` or more.

    Equal texts stand for each other: only the smallest id of each text takes part.
    All texts that share a band are compared with each other, block by block, so a large
    group of edited copies gives all its pairs; ``jaccard_join.join_near_duplicates``
    gives the groups without listing them. Texts without words are never paired.
    """
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")).dropna()
    texts = texts.groupBy("text").agg(F.min("id").alias("id"))
    marked = fingerprint(texts, "id").where(F.col("fingerprint") != "ffff" * PERMUTATIONS)
    width, count = 4 * BAND_PLACES, PERMUTATIONS // BAND_PLACES
    cut = [F.struct(F.lit(i).alias("no"), F.substring("fingerprint", 1 + i * width, width).alias("places")) for i in range(count)]
    bands = marked.select("id", F.substring("fingerprint", 1, count * width).alias("marks"), F.explode(F.array(*cut)).alias("band"))
    sizes = bands.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.count("*").alias("n"))
    met = bands.join(sizes.where("n > 1"), "band").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("id", "marks", "band.*", "part", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))
    kind = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField("first", kind), T.StructField("second", kind), T.StructField("likeness", T.DoubleType())])

    def compare(table: pa.Table) -> pa.Table:
        no, x, y = (table.column(c)[0].as_py() for c in ("no", "x", "y"))
        ids, part = table.column("id").to_pylist(), table.column("part").to_numpy()
        marks = np.array(table.column("marks").to_pylist(), f"S{count * width}").view(f"S{width}").reshape(-1, count)[:, :no]
        sets = list(_shingle_sets(table.column("text")))
        starts = np.cumsum([0, *map(len, sets)])
        values, member = np.unique(np.concatenate(sets), return_inverse=True)
        found, own = [], np.zeros(len(values), np.int64)
        for i in range(len(ids) - 1):
            # a pair is compared in the first band that it shares, and in the block of both its parts
            new = ~(marks[i + 1 :] == marks[i]).any(axis=1) & ((part[i + 1 :] != part[i]) | (x == y))
            if new.any():
                own[member[starts[i] : starts[i + 1]]] = 1
                common = np.add.reduceat(own[member[starts[i + 1] :]], starts[i + 1 : -1] - starts[i + 1])
                own[member[starts[i] : starts[i + 1]]] = 0
                likeness = common / (len(sets[i]) + np.diff(starts[i + 1 :]) - common)
                near = np.flatnonzero(new & (likeness >= least))
                found += [(*sorted((ids[i], ids[i + 1 + j])), float(likeness[j])) for j in near.tolist()]
        columns = list(zip(*found, strict=True)) or [[]] * 3
        types = [table.schema.field("id").type] * 2 + [pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["first", "second", "likeness"])

    return dealt.join(texts, "id").groupBy("no", "places", "x", "y").applyInArrow(compare, schema)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, words in word_blocks(texts, SPACED):
        shingles, bounds = words.shingles(SHINGLE_WORDS)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield np.unique(shingles[a:b])


def with_next_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` in buckets of neighbouring ids, each followed by the document that comes next.

    The order is descending by id, NULL ids last and equal ids by text; after the last
    document comes the first. Returns ``(guest, bucket, id, text)``; a guest is a copy of
    the first document of the following bucket. Only these copies are sent twice. Spark
    finds the borders by sampling the ids. Their number is bounded, and a row's bucket is
    found by halving, so neither the plan nor the work per row grows with the table.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    place = F.coalesce(F.col("id").cast("double"), F.lit(float("-inf")))
    n = max(1, min(MOST_BUCKETS, -(-docs.count() // BUCKET_ROWS)))
    ranges = rows.select(place.alias("at")).repartitionByRange(n, "at").select("at", F.spark_partition_id().alias("part"))
    tops = np.sort([r[0] for r in ranges.groupBy("part").agg(F.max("at")).select("max(at)").collect()])
    shared = docs.sparkSession.sparkContext.broadcast(tops)

    @F.pandas_udf("array<int>")
    def buckets(at: pd.Series) -> pd.Series:
        """The row's own bucket and, for the first document of a bucket, the one before it."""
        own = np.searchsorted(shared.value, at.to_numpy())
        first = shared.value[own] == at.to_numpy()
        return pd.Series([[b, (b + 1) % len(shared.value)] if f else [b] for b, f in zip(own.tolist(), first.tolist(), strict=True)])

    return rows.select(F.posexplode(buckets(place)).alias("guest", "bucket"), "id", "text").withColumn("guest", F.col("guest") == 1)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of the same text with a third taken from the next document.

    ``near_edited`` and ``near_next`` estimate how alike the text is to its edited form
    and to the next document, which shows how far the fingerprints can be trusted.
    """
    rows = with_next_text(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    order = ["bucket", "guest", F.desc_nulls_last("id"), "text"]
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
    return rows.repartition("bucket").sortWithinPartitions(*order).mapInArrow(_edited, schema)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row and its edited text; the last row of a batch waits for the one after it."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        held = rows.slice(rows.num_rows - 1)
        last = rows.num_rows - 1
        texts = pc.fill_null(rows.column("text"), "")
        values, marks = texts.to_pylist(), signatures(texts)
        own = np.flatnonzero(~rows.column("guest").to_numpy(zero_copy_only=False)[:last])
        edited = []
        for i in own.tolist():
            cut = len(values[i]) // 3
            edited.append(values[i][: len(values[i]) - cut] + values[i + 1][:cut])
        changed = signatures(pa.array(edited, pa.string()))
        yield pa.record_batch(
            [
                rows.column("id").take(pa.array(own)),
                pa.array([len(values[i]) for i in own.tolist()], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                as_text(marks[own]),
                as_text(changed),
                pa.array((marks[own] == changed).mean(axis=1)),
                pa.array((marks[own] == marks[own + 1]).mean(axis=1)),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )
