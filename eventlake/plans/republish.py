"""What changes in the published clean table when vendors send files again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import utc_day
from eventlake.operators import cleaning
from eventlake.plans.files import PUBLISHED_SCHEMA, delivery_lines
from eventlake.schemas import CLEAN_EVENT_SCHEMA
from eventlake.session import run_folder
from eventlake.sources.delivery_csv import with_resent_files
from eventlake.sources.tables import read_table
from eventlake.sources.writers import dealt_by


def publish_every_day(lines: DataFrame, folder: str) -> None:
    """Clean ``lines`` and write all event days, partitioned, to the new ``folder``."""
    clean = cleaning.clean_events(cleaning.classify_lines(lines))
    dated = clean.withColumn("event_date", utc_day(F.col("event_time")))
    dealt_by(dated, "event_date").write.partitionBy("event_date").parquet(folder)


def compare_publishes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Events added, removed and changed per day between two published folders.

    An event that moved to another day is removed from one and added to the other.
    """

    def published(folder: str, name: str) -> DataFrame:
        values = F.struct(*[c for c in CLEAN_EVENT_SCHEMA.names if c != "event_id"])
        return spark.read.schema(PUBLISHED_SCHEMA).parquet(folder).select("event_date", "event_id", values.alias(name))

    old, new = F.col("_old"), F.col("_new")
    both = published(before, "_old").join(published(after, "_new"), ["event_date", "event_id"], "full")
    return both.groupBy("event_date").agg(
        F.count_if(old.isNull()).alias("added"),
        F.count_if(new.isNull()).alias("removed"),
        F.count_if(old.isNotNull() & new.isNotNull() & (old != new)).alias("changed"),
    )


def publish_rerun_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the vendor files before and after re-sending and count the differences per day."""
    folder, lines = run_folder(spark, "publish_rerun_diff"), delivery_lines(spark, tables_dir)
    publish_every_day(lines, f"{folder}/before")
    publish_every_day(with_resent_files(lines, read_table(spark, tables_dir, "resent_lines")), f"{folder}/after")
    return compare_publishes(spark, f"{folder}/before", f"{folder}/after")
