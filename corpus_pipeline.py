"""Clean a document table for language model training and pack what is left.

``run`` applies the stages to the ``documents`` of a tables folder, one after the other:
toxic documents go, passages that an earlier document has are deleted, one document of
each group of near duplicates stays, documents with benchmark text go, and the rest is
packed into training sequences. Each stage is written as Parquet to the session's shared
folder before the next one starts, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.decontamination import find_benchmark_text
from eventlake.llm.jaccard_join import join_near_duplicates
from eventlake.llm.line_dedup import drop_repeated_passages
from eventlake.llm.packing import pack_documents
from eventlake.llm.shared_rows import without_ids
from eventlake.llm.toxicity import drop_toxic, fit_toxicity
from eventlake.session import run_folder
from eventlake.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted to the labelled ones does not take for toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of an earlier one.

    A document of which four fifths or more stand in earlier ones is a near duplicate. It goes
    whole, since the scraps left of it would resemble nothing at the next stage.
    """
    left_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    left = drop_repeated_passages(docs).where((F.col("removed_words") == 0) | (4 * left_words > F.col("removed_words")))
    n_chars = F.when(F.col("removed_words") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = join_near_duplicates(docs, percent=80, shingle_words=5)
    return without_ids(docs, groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "near_duplicates")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any run of ten words of a benchmark item."""
    found = find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))
    return without_ids(docs, found.where(F.size("spans") > 0).select("doc_id"), "doc_id", "benchmark_documents")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", delete_repeated_passages),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``; returns the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
