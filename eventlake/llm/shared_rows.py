"""Joins that move few rows of a large table, and joins on keys that many rows share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import run_folder

#: Bins for ids: the broadcast set of bins has at most this many rows, whatever the table's size.
BINS = 1 << 20
#: A key that more than one in so many rows have is split.
PIECES = 1000


def split_by_ids(rows: DataFrame, ids: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose id may be among ``ids``, and those whose id certainly is not.

    Ids are thrown into a fixed number of bins, and only the set of filled bins is
    broadcast. The first part holds some rows too many, so a join on the id has to
    follow; with very many ids it holds all rows. Rows without id are in the second.
    """

    def bin_of(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(BINS)).cast("int")

    filled = F.broadcast(ids.select(bin_of(F.col(ids.columns[0])).alias("_bin")).distinct())
    key = F.when(rows[id_column].isNotNull(), bin_of(rows[id_column]))
    marked = rows.withColumn("_bin", key)
    return marked.join(filled, "_bin", "left_semi").drop("_bin"), marked.join(filled, "_bin", "left_anti").drop("_bin")


def without_ids(rows: DataFrame, ids: DataFrame, id_column: str, job: str) -> DataFrame:
    """``rows`` whose id is not among ``ids``; only rows that share a bin with one of these are moved."""
    spark, path = rows.sparkSession, run_folder(rows.sparkSession, job)
    ids.toDF("_id").where("_id is not null").distinct().write.parquet(path)
    ids = spark.read.parquet(path)
    near, far = split_by_ids(rows, ids, id_column)
    return near.join(ids, near[id_column] == ids["_id"], "left_anti").union(far)


def join_spread(many: DataFrame, few: DataFrame, keys: Sequence[str], spread: str, counts: DataFrame) -> DataFrame:
    """Inner join of ``many`` with ``few``, which has one row per key, without a task for a whole frequent key.

    ``counts`` is a stored table with the rows ``n`` that ``many`` has per key. The rows of a
    key with more than one in ``PIECES`` of them are dealt over several tasks by the
    column ``spread``, and its row of ``few`` is sent to each of these. There are fewer
    than ``PIECES`` such keys, whatever the size of the table, so only the most frequent
    ``PIECES`` keys are looked at.
    """
    piece = max(1, (counts.agg(F.sum("n")).first()[0] or 0) // PIECES)
    hot = counts.orderBy(F.desc("n")).limit(PIECES).select(*keys, F.ceil(F.col("n") / piece).alias("_pieces"))
    hot = F.broadcast(hot)
    pieces = F.coalesce("_pieces", F.lit(1))
    dealt = many.join(hot, list(keys), "left").withColumn("_piece", F.pmod(F.xxhash64(spread), pieces))
    copies = few.join(hot, list(keys), "left").withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
    return dealt.drop("_pieces").join(copies.drop("_pieces"), [*keys, "_piece"]).drop("_piece")
