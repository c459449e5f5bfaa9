"""Exact near-duplicate groups: a set similarity join with prefix filtering and grouping.

A document is the set of its word shingles. Two sets that are alike enough must share
one of the first few shingles of each, in any order that is the same for all sets; that
prefix is all that gets joined. The order puts frequent shingles last. Documents with
equal sets are one *class*, and classes with equal prefix and size one *group*: only
groups are joined, pairs that cannot be alike enough by size and shared prefix are
dropped, and the rest is expanded to classes and compared shingle by shingle.

Large groups of near copies share frequent shingles in their prefixes. Classes with one
of their first frequent shingles in common are cut into blocks and compared block by
block, each text being sent once per pair of blocks; the join leaves these pairs out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.components import connected_components
from eventlake.llm.shared_rows import join_spread, split_by_ids
from eventlake.llm.words import SPACED, mixed, word_blocks
from eventlake.session import run_folder
from eventlake.sources.tables import read_table

#: Frequent shingles are those that so many of the classes have whose name falls into one of ``SHARE`` bins, and the
#: order knows at most so many. This only makes the join faster: any common order gives the same result.
FREQUENT, SHARE, KNOWN_FREQUENT = 3, 8, 1 << 20
#: Frequent shingles by which a class finds its near copies, and the classes in a block.
HOMES, BLOCK = 3, 400
_TOP = np.uint64(1 << 63)


def prefix_size(n, percent: int):
    """Shingles of a set of ``n`` of which every set with ``percent`` likeness has one."""
    return n - -(-percent * n // 100) + 1


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """The sorted distinct shingles of each text and a 128-bit name that only equal sets share."""
    for _, _, found in word_blocks(texts, SPACED):
        shingles, bounds = found.shingles(words)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.argsort(shingles, kind="stable")
        order = order[np.argsort(text[order], kind="stable")]
        shingles, text = shingles[order], text[order]
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
        shingles, text = shingles[new], text[new]
        ends = np.searchsorted(text, np.arange(len(bounds)))
        names = np.zeros((len(bounds), 2), np.uint64)
        for column, salt in enumerate((0x51, 0xA7F3)):
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(salt)), dtype=np.uint64)))
            names[:-1, column] = total[ends[1:]] - total[ends[:-1]]
        for i in range(len(bounds) - 1):
            yield shingles[ends[i] : ends[i + 1]], names[i].tobytes()


def alike(common, a, b, percent: int):
    """Whether sets of sizes ``a`` and ``b`` with ``common`` shared members reach the likeness."""
    return 100 * common >= percent * (a + b - common)


def _frequent(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles, sorted, and about how many classes have them."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            out = [np.zeros(0, np.uint64)]
            for own, name in shingle_sets(batch.column(0), words):
                if name[0] % SHARE == 0 and name not in seen:
                    seen.add(name)
                    out.append(own)
            values, counts = np.unique(np.concatenate(out), return_counts=True)
            yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    found = texts.select("text").mapInArrow(members, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = found.where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "shingle").limit(KNOWN_FREQUENT).toPandas()
    values = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], SHARE * top["n"].to_numpy(np.int64)[order]


def join_near_duplicates(
    docs: DataFrame,
    percent: int = 85,
    shingle_words: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when their sets of shingles have a Jaccard likeness of at
    least ``percent`` hundredths; the component is the smallest id that a document
    reaches over links, itself included. Texts without words and NULL texts have no
    shingles and no links. Repeated rows are kept; rows without id are linked but do not
    name a component, unless all its rows lack an id.
    """
    spark, kind = docs.sparkSession, docs.schema[id_column].dataType
    folder = run_folder(spark, "jaccard_join")
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))

    frequent = spark.sparkContext.broadcast(_frequent(texts, shingle_words))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Name and size of each row's set; the first row of a class in a task also brings its prefix."""
        common, counts = frequent.value
        seen: set[bytes] = set()
        for batch in batches:
            rows: list[tuple] = []
            for own, name in shingle_sets(batch.column(1), shingle_words):
                n = len(own)
                if not n or name in seen:
                    rows.append((name, n, None, None, None, None, None))
                    continue
                seen.add(name)
                at = np.searchsorted(common, own)
                often = np.zeros(n, bool)
                often[at < len(common)] = common[at[at < len(common)]] == own[at < len(common)]
                order = np.argsort(np.where(often, _TOP, np.uint64(0)) | (own >> np.uint64(1)), kind="stable")
                order = order[: prefix_size(n, percent)]
                prefix = own[order]
                group = mixed(prefix + np.uint64(n)).sum(dtype=np.uint64).view(np.int64)
                home = order[often[order]][:HOMES]
                last = int(own[order[-1]] >> np.uint64(1)) - (0 if often[order[-1]] else 1 << 63)
                homes = own[home].view(np.int64).tolist(), counts[at[home]].tolist()
                rows.append((name, n, int(group), last, prefix.tobytes(), *homes))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                ["id", "set", "n", "grp", "last", "prefix", "homes", "homes_n"],
            )

    longs = [T.StructField(c, T.LongType()) for c in ("n", "grp", "last")]
    lists = [T.StructField(c, T.ArrayType(T.LongType())) for c in ("homes", "homes_n")]
    schema = T.StructType(
        [T.StructField("id", kind), T.StructField("set", T.BinaryType()), *longs, T.StructField("prefix", T.BinaryType()), *lists]
    )
    texts.mapInArrow(classify, schema).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    classes = rows.where("prefix is not null").groupBy("set").agg(
        *[F.first(c).alias(c) for c in ("n", "grp", "last", "homes", "homes_n")], F.min("id").alias("id")
    )
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    links = _link_in_blocks(texts, classes, shingle_words, percent)
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    known = connected_components(links, "jaccard_join")
    _shared_shingles(rows.where("prefix is not null")).write.parquet(f"{folder}/shared")
    # many branches of the search read the components found so far, so these are joined once
    placed = classes.drop("homes_n").join(known.withColumnRenamed("node", "set"), "set", "left")
    placed.withColumn("root", F.coalesce("root", "set")).write.parquet(f"{folder}/known")
    pairs = _candidates(spark.read.parquet(f"{folder}/known"), spark.read.parquet(f"{folder}/shared"), percent)
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    linked = _compare(texts, pairs, shingle_words, percent)
    roots = connected_components(links.union(linked), "jaccard_join")

    # one row per set, then one per component, so that frequent ones can be told and split
    filled = rows.where("n > 0").select("id", "set", F.col("n").alias("size"))
    filled.groupBy("set").agg(F.min("id").alias("id"), F.count("*").alias("n")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    placed = sets.select("set", "id").join(roots.withColumnRenamed("node", "set"), "set", "left")
    placed.withColumn("root", F.coalesce("root", "set")).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    placed.groupBy("root").agg(F.min("id").alias("component_id"), F.count("*").alias("n")).write.parquet(f"{folder}/names")
    names = spark.read.parquet(f"{folder}/names")
    components = join_spread(placed.select("set", "root"), names.drop("n"), ["root"], "set", names).drop("root")
    named = join_spread(filled, components, ["set"], "id", sets).select("id", F.col("size").alias("n"), "component_id")
    alone = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return named.union(alone).select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")


def _link_in_blocks(texts: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all linked classes with one of ``homes`` in common."""
    crowded = classes.where(F.size("homes") > 0).select("set", "id", F.explode(F.arrays_zip("homes", "homes_n")).alias("home"))
    parts = F.ceil(F.col("home.homes_n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    dealt = crowded.select("set", "id", "home.homes", own.alias("part"), other.alias("other"))
    dealt = dealt.select("set", "homes", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))
    sets = _with_text(texts, classes.where(F.size("homes") > 0).select("set", "id"), words)
    dealt = dealt.join(sets, "set")

    def link(table: pa.Table) -> pa.Table:
        names = table.column("set").to_pylist()
        own = [values for values, _ in shingle_sets(table.column("text"), words)]
        return _pairs_table(_spanning_links(names, own, percent))

    return dealt.groupBy("homes", "x", "y").applyInArrow(link, "a binary, b binary").distinct()


def _pairs_table(pairs: list[tuple[bytes, bytes]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.binary()), "b": pa.array([b for _, b in pairs], pa.binary())})


def _spanning_links(names: list[bytes], sets: list[np.ndarray], percent: int) -> list[tuple[bytes, bytes]]:
    """Links that connect all of ``sets`` that are linked in some way, found from one to the next."""
    if not sets:
        return []
    values, member = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    own = np.split(member, np.cumsum(sizes)[:-1])
    marked, out, front = np.zeros(len(values), np.int32), [], []
    waiting = np.arange(len(sets))  # not reached yet; ``flat`` has their members one after the other
    flat, kept = member, len(sets)
    while len(waiting) or front:
        if front:
            i = front.pop()
        else:
            i, waiting = int(waiting[0]), waiting[1:]
        if not len(waiting):
            break
        if len(waiting) != kept:
            flat, kept = np.concatenate([own[j] for j in waiting]), len(waiting)
        marked[own[i]] = 1
        common = np.add.reduceat(marked[flat], np.cumsum(sizes[waiting]) - sizes[waiting])
        marked[own[i]] = 0
        near = alike(common, sizes[waiting], sizes[i], percent)
        out += [(names[i], names[j]) for j in waiting[near].tolist()]
        front += waiting[near].tolist()
        waiting = waiting[~near]
    return out


def _with_text(texts: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """``(set, text)`` of ``classes``: the text of the document ``id`` that stands for each, or of a row without id."""
    near = split_by_ids(texts, classes.select("id"), "id")[0]
    joined = near.join(classes, "id")
    names = joined.columns

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # rows that share an id may have other texts
            found = [name for _, name in shingle_sets(batch.column("text"), words)]
            yield batch.filter(pa.array([a == b for a, b in zip(found, batch.column("set").to_pylist(), strict=True)], pa.bool_()))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [name for _, name in shingle_sets(batch.column(0), words)]
            yield pa.record_batch([pa.array(found, pa.binary()), batch.column(0)], ["set", "text"])

    unnamed = texts.where("id is null").select("text").mapInArrow(named, "set binary, text string")
    unnamed = unnamed.join(classes.where("id is null").select("set"), "set").select("set", "text")
    known = joined.select(names).mapInArrow(own, joined.schema).select("set", "text")
    return known.union(unnamed).dropDuplicates(["set"])


def _shared_shingles(rows: DataFrame) -> DataFrame:
    """``(shingle, grp)`` for the prefix shingles that more than one group has."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(p, np.int64) for p in batch.column("prefix").to_pylist()]
            row = pa.array(np.repeat(np.arange(len(own)), [len(o) for o in own]), pa.int64())
            found = pa.array(np.concatenate([*own, np.zeros(0, np.int64)]))
            yield pa.record_batch([found, batch.column("grp").take(row)], ["shingle", "grp"])

    entries = rows.select("prefix", "grp").mapInArrow(shingles, "shingle long, grp long")
    # most shingles occur once, and only their hashes are moved to find that out
    repeated = entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    return entries.join(repeated, "shingle", "left_semi").distinct()


def _candidates(placed: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes ``(a, b)`` in different components, named by ``root``, that may be alike enough."""
    groups = placed.groupBy("grp").agg(
        *[F.first(c).alias(c) for c in ("n", "last", "homes")],
        # a group within one component takes part under that component's name, any other under its own
        F.when(F.min("root") == F.max("root"), F.min("root")).otherwise(F.col("grp").cast("string").cast("binary")).alias("root"),
        (F.min("root") != F.max("root")).alias("mixed"),  # else its classes need no comparison
    )
    entries = shared.join(groups.drop("mixed"), "grp")
    # of the components that share a shingle, the largest is only compared with the others
    sizes = entries.groupBy("shingle", "root").agg(F.count("*").alias("size"))
    main = sizes.groupBy("shingle").agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.count("*").alias("roots"))
    shared = entries.join(main.where("roots > 1"), "shingle")
    left = shared.where("root <> main").select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("grp", "n", "last", "root", "homes")])
    right = shared.select("shingle", "main", *[F.col(c).alias(f"{c}_b") for c in ("grp", "n", "last", "root", "homes")])
    size_fits = (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & F.expr(
        "root_a <> root_b and (root_b = main or grp_a < grp_b) and not arrays_overlap(homes_a, homes_b)"
    )
    met = left.join(right, "shingle").where(size_fits)
    ordered = F.expr("grp_a < grp_b")
    sides = [F.when(ordered, F.struct(*[F.col(f"{c}_{x}").alias(c) for c in ("grp", "n", "last")])).otherwise(
        F.struct(*[F.col(f"{c}_{y}").alias(c) for c in ("grp", "n", "last")])) for x, y in (("a", "b"), ("b", "a"))]
    counted = met.select(sides[0].alias("a"), sides[1].alias("b")).groupBy("a", "b").agg(F.count("*").alias("common"))
    # of the prefix that ends first, shingles that the other one lacks are missing from the other set
    first = F.when(F.col("a.last") <= F.col("b.last"), F.col("a.n")).otherwise(F.col("b.n"))
    most = first - (first - F.ceil(first * percent / 100) + 1 - F.col("common"))
    likely = counted.where(100 * most >= percent * (F.col("a.n") + F.col("b.n") - most)).select("a.grp", F.col("b.grp").alias("grp_b"))
    within = groups.where("mixed and size(homes) = 0").select("grp", F.col("grp").alias("grp_b"))
    member = placed.select("grp", F.col("set").alias("a"), F.col("root").alias("root_a"), F.col("id").alias("id_a"))
    other = placed.select(F.col("grp").alias("grp_b"), F.col("set").alias("b"), F.col("root").alias("root_b"), F.col("id").alias("id_b"))
    expanded = likely.union(within).join(member, "grp").join(other, "grp_b").where("root_a <> root_b and (grp <> grp_b or a < b)")
    return expanded.select("a", "b", "id_a", "id_b")


def _compare(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose sets are alike enough, compared in full."""
    ends = pairs.select(F.col("a").alias("set"), F.col("id_a").alias("id")).union(pairs.select("b", "id_b")).distinct()
    sets = _with_text(texts, ends, words)
    both = pairs.join(sets.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(sets.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[own for own, _ in shingle_sets(batch.column(c), words)] for c in ("text_a", "text_b")]
            keep = [
                bool(alike(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent))
                for a, b in zip(*sides, strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a binary, b binary")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a likeness of at least 0.85 over four-word shingles."""
    return join_near_duplicates(read_table(spark, tables_dir, "documents"))
