"""Per-app trend windows over a daily revenue series.

All three measures share one window specification, so Spark evaluates them in a
single ``Window`` node after a single shuffle on ``app_id``. The input is an
app-day aggregate, so the series per app is short whatever the raw volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_trend_columns(
    daily: DataFrame,
    partition_col: str = "app_id",
    order_col: str = "event_date",
    value_col: str = "daily_revenue",
    avg_rows: int = 7,
) -> DataFrame:
    """Add ``running_revenue``, ``moving_avg_7d`` and ``revenue_change_pct``.

    The moving average is the mean of this row and up to ``avg_rows - 1`` rows
    before it; the change compares with the previous row and is NULL when that
    row is missing or zero. Sums stay exact; ratios are computed in double.
    """
    w = Window.partitionBy(partition_col).orderBy(F.col(order_col).asc_nulls_last())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = w.rowsBetween(-(avg_rows - 1), Window.currentRow)
    value = F.col(value_col)
    prev = F.lag(value).over(w)
    return daily.select(
        F.col(partition_col),
        F.col(order_col),
        value.cast("double").alias(value_col),
        F.sum(value).over(running).cast("double").alias("running_revenue"),
        (F.sum(value).over(trailing).cast("double") / F.count(value).over(trailing)).alias(
            "moving_avg_7d"
        ),
        F.when(
            prev.isNotNull() & (prev != 0),
            (value - prev).cast("double") / prev.cast("double") * F.lit(100.0),
        ).alias("revenue_change_pct"),
    )
