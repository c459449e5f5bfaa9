"""Running numbers over a sorted table, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW, _TASK, _SHIFT = "_row", "_task", "_shift"
#: ``monotonically_increasing_id`` keeps the row's place in its partition in this many low bits.
_ROW_BITS = 33


def number_rows(
    rows: DataFrame,
    order: Sequence[Column],
    scratch: str,
    place: str,
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """``rows`` with their ``place`` in ``order`` from 0, over all rows or per group of ``by``.

    ``row_number`` over a window would sort a whole group in one task. Here the rows are
    range-partitioned by group and order, written sorted to ``scratch`` (a new folder of
    this run) and numbered within each partition; one small row per partition and group
    then tells how many rows of the group lie in earlier partitions. With ``size`` every
    row also gets the number of rows in its group. NULL values of ``by`` form a group.
    Only rows that are equal in all of ``order`` can be in any order among themselves,
    and only these share a partition whatever their number.
    """
    keys = [F.col(name) for name in by]
    placed = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    placed.withColumn(_ROW, F.monotonically_increasing_id()).write.parquet(scratch)
    stored = rows.sparkSession.read.parquet(scratch).withColumn(_TASK, F.shiftright(_ROW, _ROW_BITS))
    runs = stored.groupBy(*by, _TASK).agg(F.count("*").alias("_n"), F.min(_ROW).alias("_first"))
    group = Window.partitionBy(*by)
    earlier = F.sum("_n").over(group.orderBy(_TASK)) - F.col("_n")
    found = [(earlier - F.col("_first")).alias(_SHIFT)]
    if size is not None:
        found.append(F.sum("_n").over(group).alias(size))
    runs = runs.select(*[F.col(name).alias(f"_by_{name}") for name in by], F.col(_TASK).alias("_by_task"), *found)
    same = F.col(_TASK) == F.col("_by_task")
    for name in by:
        same &= F.col(name).eqNullSafe(F.col(f"_by_{name}"))
    numbered = stored.join(runs, same).withColumn(place, F.col(_ROW) + F.col(_SHIFT))
    return numbered.select(*rows.columns, place, *([] if size is None else [size]))
