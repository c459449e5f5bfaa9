"""Language identification: known words first, then ever shorter character n-grams.

A word that the model knows counts with its log frequency in each language. Any
other word is cut into the longest known character n-grams, from five characters
down to one, which count instead. A document's language is the one with the
largest sum over all its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.words import DistinctWords, Rows, remembered, text_blocks, word_spans
from eventlake.sources.tables import read_table

#: Runs of letters; signs like ² and ½ also match, so a run counts only if it has a letter.
_LETTERS = re.compile(r"[^\W\d_]+")
#: Bytes of letters: ASCII letters and everything beyond ASCII.
_LETTER_BYTES = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
LONGEST_GRAM = 5


def _has_letter(word: str) -> bool:
    return any(map(str.isalpha, word))


class LanguageModel:
    """Log frequencies of words and character n-grams per language.

    ``counts`` has the columns lang, word and n.
    """

    def __init__(self, counts: pd.DataFrame):
        self.languages: list[str] = sorted(counts["lang"].unique())
        column = {lang: i for i, lang in enumerate(self.languages)}
        words: dict[str, np.ndarray] = {}
        grams: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST_GRAM + 1)]
        for lang, word, n in zip(counts["lang"], counts["word"], counts["n"], strict=True):
            for table, key in [(words, word), *self._all_grams(grams, word)]:
                row = table.get(key)
                if row is None:
                    row = table[key] = np.zeros(len(column))
                row[column[lang]] += n
        self.words = self._log_frequencies(words)
        self.grams = [self._log_frequencies(table) for table in grams]

    @staticmethod
    def _all_grams(grams: list[dict], word: str) -> Iterator[tuple[dict, str]]:
        padded = f" {word} "
        for size in range(1, LONGEST_GRAM + 1):
            for i in range(len(padded) - size + 1):
                yield grams[size], padded[i : i + size]

    def _log_frequencies(self, table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        if not table:
            return {}
        values = np.array(list(table.values())) + 0.5
        return dict(zip(table, np.log(values / values.sum(axis=0)).astype(np.float32), strict=True))

    def score(self, word: str) -> np.ndarray:
        """Log likelihood of one lower-case word in each language."""
        if word in self.words:
            return self.words[word]
        total, padded, i = np.zeros(len(self.languages), np.float32), f" {word} ", 0
        while i < len(padded):
            size = LONGEST_GRAM
            while size and padded[i : i + size] not in self.grams[size]:
                size -= 1
            if size:
                total += self.grams[size][padded[i : i + size]]
            i += max(size, 1)
        return total


class _Scorer:
    """A worker's scores of the distinct words it has met; the last column counts letters' words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known = DistinctWords(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.scores = Rows(np.float32, (len(self.model.languages) + 1,))

    def _learn(self, texts: list[str]) -> None:
        out = np.zeros((len(texts), len(self.model.languages) + 1), np.float32)
        for row, text in zip(out, texts, strict=True):
            for word in filter(_has_letter, _LETTERS.findall(text.lower())):
                row[:-1] += self.model.score(word)
                row[-1] += 1
        self.scores.add(out)

    def totals(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), len(self.model.languages) + 1))
        for first, end, data, offsets in text_blocks(texts):
            starts, ends = word_spans(data, offsets, _LETTER_BYTES)
            numbers = self.known.numbers(data, starts, ends)
            total = np.zeros((len(starts) + 1, out.shape[1]))
            np.cumsum(self.scores.values[numbers], axis=0, dtype=np.float64, out=total[1:])
            bounds = np.searchsorted(starts, offsets)
            out[first:end] = total[bounds[1:]] - total[bounds[:-1]]
        return out


def _scorer(shared) -> _Scorer:
    return remembered((_Scorer, shared), lambda: _Scorer(shared.value))


def learn_languages(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", documents: int = 4000, words: int = 20_000
) -> LanguageModel:
    """Fit a model on at most about ``documents`` labelled documents of each language.

    The sample is drawn by a hash of the text, so it is the same in every run. Each
    language keeps its ``words`` most frequent words (ties by the word), which bounds
    the model. Rows without text or language are ignored.
    """
    labelled = docs.select(docs[text_column].cast("string").alias("text"), docs[lang_column].alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(pd.DataFrame({"lang": [], "word": [], "n": []}))
    share = F.coalesce(*[F.when(F.col("lang") == lang, documents / n) for lang, n in sizes.items()])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found.update((lang, w) for w in _LETTERS.findall(text.lower()) if _has_letter(w))
            rows = [(lang, word, n) for (lang, word), n in found.items()]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["lang", "word", "n"]).astype({"n": "int64"}))

    counted = sample.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    return LanguageModel(counted.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= words).toPandas())


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, lang_pred, score)`` for every row: the likeliest language and its share of the likelihood.

    A NULL text and a text without any letter get ``und`` and 0, as does every text
    if the model knows no language. Ties go to the first language by name. The score
    compares the languages by the mean log likelihood of a word, so that it stays
    meaningful for long texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(shared)
        names = np.array([*scorer.model.languages, "und"], object)
        for batch in batches:
            totals = scorer.totals(batch.column(1))
            words = totals[:, -1]
            unknown = (words == 0) | (len(names) == 1)
            best, score = np.full(len(totals), len(names) - 1), np.zeros(len(totals))
            if len(names) > 1:
                mean = totals[:, :-1] / np.maximum(words, 1)[:, None]
                share = np.exp(mean - mean.max(axis=1, keepdims=True))
                best = np.where(unknown, best, totals[:, :-1].argmax(axis=1))
                score = np.where(unknown, 0.0, 1 / share.sum(axis=1))
            yield pa.record_batch(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"]
            )

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_column].dataType),
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    found = docs.select(docs[id_column], docs[text_column].cast("string")).mapInArrow(predict, schema)
    return found.withColumnRenamed("id", id_column)


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents never trains the model."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out("doc_id", 3, 1)))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")
