"""Token counts of documents without keeping token ids.

The tokenizer library sees each distinct pre-token once per worker. Its number of
tokens is then looked up for every pre-token of every document and summed. Both
happen inside the task that reads the documents, so the job has no shuffle and its
memory does not depend on the size of the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.word_tokens import word_tokenizer
from eventlake.sources.tables import read_table


def word_bpe_path() -> str:
    """The 49k word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row of ``docs``.

    Rows are counted one by one: repeated rows and NULL ids are kept. A NULL text
    counts as empty and has 0 bytes and 0 tokens. Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            text = batch.column(1)
            sizes = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            yield pa.record_batch([batch.column(0), sizes, pa.array(tokenizer.count(text))], ["id", "n_bytes", "n_tokens"])

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_column].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
        ]
    )
    counted = docs.select(docs[id_column], docs[text_column].cast("string")).mapInArrow(count, schema)
    return counted.withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and whether it exceeds a context of 2048 tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), word_bpe_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
