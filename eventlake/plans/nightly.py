"""The nightly run: load staged deliveries, check the clean table, refresh the campaign report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.plans.events import strict_events
from eventlake.plans.loads import BatchStore, apply_batches, staged
from eventlake.plans.quality import run_quality_gate
from eventlake.plans.reports import campaign_roas_frame
from eventlake.session import ensure_utc, run_folder
from eventlake.sources.tables import read_table
from eventlake.sources.writers import replace_partitions_since

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        *[T.StructField(name, T.StringType()) for name in ("app_id", "media_source", "campaign")],
        *[T.StructField(name, T.DoubleType()) for name in ("revenue", "cost", "roas")],
    ]
)


def refresh_campaign_report(
    store: BatchStore, staging: DataFrame, costs: DataFrame, apps: DataFrame, report_path: str, results_path: str
) -> DataFrame:
    """One nightly run over the clean table in ``store``, which must have been started.

    The staged deliveries are merged into the stored table as one drop. The check results go to ``results_path``, and a failed check stops
    the run with its name before the report at ``report_path`` changes. A run that
    broke off is repeated with the same staging; a second run with it changes nothing.
    """
    spark = store.spark
    ensure_utc(spark)
    progress = store.progress()
    step = [0, 0] if progress["last"] is None else [progress["last"][0] + 1, 0]
    loaded = apply_batches(store, store.events(), staging.withColumn("load_batch", F.lit(step[1])), source=step[0])
    run_quality_gate(spark, loaded, apps, results_path)
    report = campaign_roas_frame(loaded, costs)
    scratch = run_folder(spark, "campaign_report")
    replace_partitions_since(spark, report, report_path, "date", dt.date.min, REPORT_SCHEMA, scratch)
    return spark.read.schema(REPORT_SCHEMA).parquet(report_path).select(*REPORT_SCHEMA.names)


def nightly_campaign_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign report after one nightly run over a newly stored clean table."""
    folder = run_folder(spark, "nightly_campaign_refresh")
    store = BatchStore(spark, f"{folder}/events")
    store.start(strict_events(spark, tables_dir))
    costs, apps = (read_table(spark, tables_dir, name) for name in ("campaign_costs", "apps"))
    return refresh_campaign_report(
        store, staged(spark, tables_dir), costs, apps, f"{folder}/report", f"{folder}/check_results"
    )
