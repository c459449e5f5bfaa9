"""Bring back deliveries whose amount was split in two by an unquoted decimal comma."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators import cleaning
from eventlake.operators.dedup import keep_first
from eventlake.plans.files import delivery_lines
from eventlake.schemas import CLEAN_EVENT_SCHEMA
from eventlake.sources.delivery_csv import bind_lines


def repair_split_amounts(bound: DataFrame) -> DataFrame:
    """``bound`` lines with ``repaired``; there, the two halves of the amount are one field again.

    A line counts as split when it has one field too many, and whole digits stand at the
    amount's place and in the next field.
    """
    at = F.col("_pos_revenue_usd")
    whole, cents = F.try_element_at("fields", at), F.try_element_at("fields", at + 1)
    split = (
        (F.col("n_fields") == F.col("n_header") + 1)
        & whole.rlike(r"\A\s*-?[0-9]+\s*\z")
        & cents.rlike(r"\A\s*[0-9]+\s*\z")
    )
    amount = F.regexp_replace(F.concat(whole, F.lit(","), cents), r"\s", "")
    fields = F.concat(
        F.slice("fields", F.lit(1), at - 1), F.array(amount), F.slice("fields", at + 2, F.col("n_header"))
    )
    marked = bound.withColumn("repaired", F.coalesce(split, F.lit(False)))
    return marked.withColumn("fields", F.when(F.col("repaired"), fields).otherwise(F.col("fields"))).withColumn(
        "n_fields", F.size("fields")
    )


def classify_with_repairs(lines: DataFrame) -> DataFrame:
    """Every data line classified after repair, with ``repaired``; its quarantine holds no repaired amount."""
    return cleaning.classify(repair_split_amounts(bind_lines(lines)), also=["repaired"])


def clean_with_repairs(classified: DataFrame) -> DataFrame:
    """One row per event over ordinary and repaired lines, with ``repaired`` and ``was_missing``.

    ``was_missing`` says that the event has no ordinary delivery. An ordinary delivery
    equal to a repaired one is preferred. Each event is cut down to its best ordinary
    and best repaired delivery before the two are compared.
    """
    survivors = cleaning.typed_survivors(classified, also=["repaired"])
    best = keep_first(survivors, ["event_id", "repaired"], cleaning.lenient_order(survivors))
    best = best.withColumn("was_missing", F.min("repaired").over(Window.partitionBy("event_id")))
    return keep_first(best, ["event_id"], [*cleaning.lenient_order(best), F.col("repaired").asc()])


def recover_split_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept events that come from a repaired line of the vendor files."""
    clean = clean_with_repairs(classify_with_repairs(delivery_lines(spark, tables_dir)))
    return clean.where("repaired").select(*CLEAN_EVENT_SCHEMA.names, "was_missing")
