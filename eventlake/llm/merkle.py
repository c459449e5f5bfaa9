"""A Merkle manifest of a table: one hash for everything, and a proof for every row.

Rows are the leaves of one tree per group, and the roots of these trees are the leaves of a
last one. A row's proof is the list of its siblings' hashes on the way up. With it and the
root anyone can check a single row without reading the rest of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.numbering import number_rows
from eventlake.session import run_folder
from eventlake.sources.tables import read_table

#: Nodes under one parent.
WIDTH = 16
#: Columns of ``documents`` that a leaf covers.
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
#: The hashed text of a row changes in one of so many rows when tampering is tried.
TAMPERED_SHARE = 5


def row_hash(*values: Column) -> Column:
    """SHA-256 of the values, each ``-`` if NULL, else its length in UTF-8 bytes, ``:`` and its text."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the hashes ``before`` and ``after`` each one under the same parent.

    A window holds the run of nodes under one parent; where the node's slot or the length
    of the run leaves no node at an offset, lag and lead give the empty text.
    """
    run = Window.partitionBy("tree", "run").orderBy("place")
    before = [F.lag("hash", k, "").over(run) for k in range(WIDTH - 1, 0, -1)]
    after = [F.lead("hash", k, "").over(run) for k in range(1, WIDTH)]
    placed = nodes.withColumn("run", F.floor(F.col("place") / WIDTH))
    return placed.withColumns({"before": F.concat(*before), "after": F.concat(*after)})


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level up: each run's first node hashes the run; a tree of one node stays as it is."""
    joined = F.sha2(F.concat("hash", "after"), 256)
    first = _with_siblings(nodes).where(F.col("place") % WIDTH == 0)
    return first.select(
        "tree",
        F.col("run").alias("place"),
        F.ceil(F.col("size") / WIDTH).alias("size"),
        F.when(F.col("size") > 1, joined).otherwise(F.col("hash")).alias("hash"),
    )


def _levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """All levels from ``leaves`` ``(tree, place, size, hash)`` up to one node per tree."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while most > 1:
        _parents(levels[-1]).write.parquet(f"{folder}/{len(levels)}")
        levels.append(leaves.sparkSession.read.parquet(f"{folder}/{len(levels)}"))
        most = -(-most // WIDTH)
    return levels


def _lower(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with the ``proof`` and the ``top`` columns of their parents in ``above``.

    ``above`` has one row per parent, so the siblings of upper levels are moved once for all
    rows below them.
    """
    parents = above.withColumnRenamed("place", "run")
    own = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array())
    found = _with_siblings(nodes).join(parents, ["tree", "run"])
    return found.withColumn("proof", F.concat(own, "proof")).drop("run", "before", "after")


def _proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with their proofs; ``roots`` has ``tree``, ``proof`` and further columns per tree."""
    above = roots.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(levels[1:]):
        above = _lower(nodes, above).drop("size", "hash")
    return _lower(levels[0], above)


def merkle_manifest(rows: DataFrame, group: str, order: Sequence[str], leaf: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``.

    ``leaf`` names the column with each row's hash. The leaves of a group ascend by
    ``order`` (NULL first, then by hash); while a level has several nodes, every 16 in a
    row are hashed into one. The groups' roots, ordered by group (NULL first, then by UTF-8
    bytes), form the last tree. ``proof`` lists per level the hashes ``before`` and
    ``after`` the own node, joined. Repeated rows are leaves of their own; an empty table
    has no root.
    """
    folder = run_folder(rows.sparkSession, "merkle_manifest")
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    named = rows.withColumns({"tree": tree, "hash": F.col(leaf)})
    leaves = number_rows(named, [*map(F.col, order), F.col(leaf)], f"{folder}/leaves", "place", ["tree"], "size")
    levels = _levels(leaves, f"{folder}/groups")
    tops = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "hash")
    tops = number_rows(tops, [F.col("of")], f"{folder}/tops", "place", ["tree"], "size")
    upper = _levels(tops, f"{folder}/root")
    root = upper[-1].select("tree", F.col("hash").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    subroots = _proofs(upper, root).select(F.col("of").alias("tree"), F.col("hash").alias("subroot"), "root", "proof")
    return _proofs(levels, subroots).drop("tree", "hash", "place", "size")


def proof_hashes(proof: Column) -> Column:
    """All hashes of a proof as one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's hash and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether the proof exposes tampering.

    For one document in five (by the CRC-32 of its id) the capitals A-Z of the text are made
    small before the root is worked out again; ``verified`` tells whether it still holds.
    """
    docs = read_table(spark, tables_dir, "documents").select(*LEAF_COLUMNS)
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    chosen = F.crc32(F.col("doc_id").cast("string")) % TAMPERED_SHARE == 0
    hashed = docs.select(
        "doc_id",
        "source",
        row_hash(*map(F.col, LEAF_COLUMNS)).alias("leaf"),
        F.when(chosen, row_hash(*map(F.col, LEAF_COLUMNS[:-1]), small)).alias("tampered"),
    )
    found = merkle_manifest(hashed, "source", ["doc_id"], "leaf")
    found = found.withColumn("folded_root", folded_root(F.coalesce("tampered", "leaf"), F.col("proof")))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(proof_hashes(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
