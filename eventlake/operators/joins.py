"""Join helpers: keyed full outer joins, as-of lookups and a filter ahead of large joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places in the table of bits that ``split_by_hash`` sends to all tasks, so 16 MB of bits at most.
HASH_PLACES = 1 << 27
_WORDS = 16


def split_by_hash(rows: DataFrame, key: str, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may have one of the ``hashes``, and those where it has none of them.

    ``hashes`` has one column of ``xxhash64`` values. A large table need not be shuffled for a
    join with a smaller one: only the first part has to be joined. Each hash sets a bit, and the
    bits have a bounded size. Many hashes let more rows into the first part, but none is missed.
    """
    place = F.col("_place")
    word, bit = F.shiftright(place, 6).bitwiseAND(F.lit(_WORDS - 1)).cast("int"), place.bitwiseAND(F.lit(63)).cast("int")
    block = F.shiftright(place, 10)  # of 16 words with 64 bits

    def placed(value: Column) -> Column:
        return value.bitwiseAND(F.lit(HASH_PLACES - 1)).alias("_place")

    set_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = [F.bit_or(F.when(word == i, set_bit).otherwise(F.lit(0).cast("long"))) for i in range(_WORDS)]
    bits = hashes.select(placed(F.col(hashes.columns[0]))).groupBy(block.alias("_block")).agg(F.array(*words).alias("_words"))
    looked_up = rows.select("*", placed(F.xxhash64(key))).join(F.broadcast(bits), block == F.col("_block"), "left")
    found = F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False))
    return looked_up.where(found).select(*rows.columns), looked_up.where(~found).select(*rows.columns)


def full_outer_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join; keys come from whichever side has them.

    Plain equality is used, so a NULL key never matches and one key can give a
    left-only and a right-only row.
    """
    return left.join(right, on=list(keys), how="full")


def as_of_lookup(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at_col: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    payload: Sequence[str] = (),
) -> DataFrame:
    """Attach the version of ``key`` valid at ``facts[at_col]`` (half-open, NULL end is open).

    An equi-join on ``key`` plus a range condition: Spark plans it as a sort-merge
    or broadcast join on the key with the range as a join filter, so no pairs
    beyond one key's versions are ever formed. Facts without a valid version keep
    NULL payload columns.
    """
    v = versions.select(
        F.col(key).alias("_v_key"),
        F.col(valid_from).alias("_v_from"),
        F.col(valid_to).alias("_v_to"),
        *[F.col(c).alias(c) for c in payload],
    )
    cond = (
        (facts[key] == v["_v_key"])
        & (v["_v_from"] <= facts[at_col])
        & (v["_v_to"].isNull() | (facts[at_col] < v["_v_to"]))
    )
    return facts.join(v, cond, "left").drop("_v_key", "_v_from", "_v_to")
