"""Toxicity scores that see through disguised spelling.

Insults are often written so that word lists miss them: ``1d10t``, ``i d i o t``,
``idiooot``. Such spellings are read as the output of a noisy channel: each character
may stand for one of several letters, a repetition or nothing, and the Viterbi
algorithm picks the reading that a letter model of the corpus finds most likely. A
logistic regression over word beginnings, fitted to labelled documents, then scores
the restored text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.language_id import held_out
from eventlake.llm.words import SPACED, DistinctWords, remembered, text_blocks, word_spans
from eventlake.session import run_folder
from eventlake.sources.tables import read_table

#: Letters that a character may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
#: Costs of the channel, as negative logarithms: a stand-in, a letter written three times or more, a character that
#: means nothing, and one that could have stood for a letter but does not.
SUBSTITUTED, REPEATED, DROPPED, IGNORED = 1.0, 0.7, 0.5, 9.0

_SYMBOLS = 28  # boundary, a-z, any other letter
_SYMBOL_OF_BYTE = np.array(
    [ord(chr(b).lower()) - 96 if b < 128 and chr(b).isalpha() else 27 if b >= 128 else 0 for b in range(256)]
)
#: Length of a character by its first byte.
_CHARACTER_BYTES = np.array([1 if b < 0xC0 else 2 if b < 0xE0 else 3 if b < 0xF0 else 4 for b in range(256)])
_WORD = re.compile(r"[^\W\d_]+")
_TRAILING = re.compile(r"([^\w\s])\1\1+$|[^\w\s@$!|+(€£]+$")
_TRIPLE = re.compile(r"(\w)\1\1")
_DISGUISED = re.compile(r"[^\W\d_][^\w\s'’-]*[\d@$!|+(€£]+[^\W_]|(?:^|[^\w])[\d@$!|+(€£]+[^\W\d_]{2}|(\w)\1\1|^(?:\w[^\w\s]){2,}\w$")


class LetterModel:
    """Log probabilities of a letter after two others, from counts of all letter triples."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS) + 0.1
        self.cost = (-np.log(counts / counts.sum(axis=2, keepdims=True))).tolist()

    def restore(self, written: str, several: bool = False) -> str:
        """The likeliest word behind ``written``: Viterbi over the readings of each character.

        With ``several`` it may be more words than one; these are separated by spaces.
        """
        states = {(0, 0): (0.0, "", "")}  # last two letters: cost, word so far, last character as written
        written = written.lower()
        for i, char in enumerate(written):
            repeated = any(written[k : k + 3] == char * 3 for k in (i - 2, i - 1, i) if k >= 0)
            readings = [(char, 0.0)] if char.isalpha() else [(c, SUBSTITUTED) for c in DISGUISES.get(char, "")]
            following: dict = {}
            for (a, b), (cost, word, last) in states.items():
                options = [(cost + extra + self.cost[a][b][code := _code(c)], (b, code), word + c) for c, extra in readings]
                if several and word:
                    ended = cost + self.cost[a][b][0]
                    options += [(ended + extra + self.cost[0][0][code := _code(c)], (0, code), f"{word} {c}") for c, extra in readings]
                if repeated and char == last and word:
                    options.append((cost + REPEATED, (a, b), word))
                elif not char.isalpha():
                    options.append((cost + (IGNORED if readings else DROPPED), (a, b), word))
                for total, state, longer in options:
                    if state not in following or total < following[state][0]:
                        following[state] = (total, longer, char)
            states = following
        return min((cost + self.cost[a][b][0], word) for (a, b), (cost, word, _) in states.items())[1]

    def words(self, chunk: str) -> list[str]:
        """Lower-case words of a chunk without spaces, restored where it looks disguised."""
        chunk = chunk.lower()
        if (plain := chunk.rstrip(".,;:!?")).isalpha() and not _TRIPLE.search(plain):
            return [plain]
        bare = _TRAILING.sub("", chunk)
        return _WORD.findall(chunk) + ([self.restore(bare)] if _DISGUISED.search(bare) else [])

    def spaced_words(self, chunks: list[str]) -> set[str]:
        """Words behind the runs of single characters among ``chunks``, such as ``a n 1 d 1 0 t``.

        A run is read as one word, as several, and without an article or pronoun in front.
        """
        words: set[str] = set()
        for first, end in _runs([len(c) == 1 and (c.isalpha() or c in DISGUISES) for c in chunks]):
            run = "".join(chunks[first:end]).lower()
            if any(map(str.isalpha, run)):
                words.update((self.restore(run), *self.restore(run, several=True).split()))
                if {run[0], *DISGUISES.get(run[0], "")} & {"a", "i"}:
                    words.add(self.restore(run[1:]))
        return words


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def word_features(word: str) -> set[str]:
    """A word as a whole and its first 4, 5 and 6 letters."""
    return {word + " "} | {word[:n] for n in (4, 5, 6) if len(word) > n}


class _Suspects:
    """Passes over the chunks that can have none of some features, which are nearly all, with numpy.

    A chunk is looked at if one of its words begins like a feature or if it may be disguised: it has
    a character that stands for a letter, a character three times in a row, several marks between
    letters, or characters beyond the Latin letters.
    """

    _ALNUM = np.array([b < 128 and chr(b).isalnum() or b == 0x5F or b >= 0x80 for b in range(256)])
    _LETTER = np.array([b < 128 and chr(b).isalpha() or b >= 0x80 for b in range(256)])
    _STAND_IN = np.array([b < 128 and chr(b) in DISGUISES for b in range(256)])
    _FOREIGN = np.array([b == 0xC2 or b >= 0xC4 for b in range(256)])
    _FOLD = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)

    def __init__(self, features: Iterable[str]):
        self.heads = np.zeros(1 << 16, bool)
        for feature in features:
            self.heads[self._bin(np.frombuffer(feature.rstrip().encode()[:4].ljust(4, b"\0"), np.uint8)[:, None])] = True

    def _bin(self, head: np.ndarray) -> np.ndarray:
        """Where the table has a word with these first four bytes."""
        a, b, c, d = head.astype(np.uint32)
        return (((a << 24) | (b << 16) | (c << 8) | d) * np.uint32(0x9E3779B1)) >> np.uint32(16)

    def chunks(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The numbers of the chunks, given by their bytes, that need a look."""
        n = len(data)
        low = np.concatenate((self._FOLD[data], np.zeros(6, np.uint8)))
        latin = low[:n] == 0xC3
        after = low[1 : n + 1]
        hit = self._FOREIGN[data] | (latin & ((after == 0x97) | (after == 0xB7)))
        after[latin & (after >= 0x80) & (after <= 0x9E)] += 0x20
        known = self._ALNUM[low]
        hit |= self._STAND_IN[data] & known[1 : n + 1]
        hit |= known[:n] & (low[:n] == after) & (after == low[2 : n + 2])
        pair = low[:-2] == low[2:]
        hit |= latin & pair[:n] & pair[1 : n + 1] & pair[2 : n + 2] & pair[3 : n + 3]

        letter = self._LETTER[data]
        first = letter.copy()
        first[1:] &= ~letter[:-1]
        first[starts] = letter[starts]
        at = np.flatnonzero(first)
        end = ends[np.searchsorted(starts, at, "right") - 1]
        head, inside = np.zeros((4, len(at)), np.uint8), np.ones(len(at), bool)
        for k in range(4):
            inside &= (at + k < end) & self._LETTER[low[at + k]]
            head[k] = np.where(inside, low[at + k], 0)
        hit[at[self.heads[self._bin(head)]]] = True

        hits, marks = (np.concatenate(([0], np.cumsum(x))) for x in (hit, ~known[:n] & known[1 : n + 1]))
        return np.flatnonzero((hits[ends] > hits[starts]) | (marks[ends] - marks[starts] > 1))


def count_letters(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How often each triple of letters occurs in all texts together; at most 28 ** 3 numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS**3, np.int64)
        for batch in batches:
            for _, _, data, _ in text_blocks(batch.column(0)):
                codes = np.concatenate(([0, 0], _SYMBOL_OF_BYTE[data], [0]))
                inside = codes[:-1] + np.append(codes[1:-1], 0) > 0
                triples = (codes[:-2] * _SYMBOLS + codes[1:-1]) * _SYMBOLS + codes[2:]
                triples = np.where(codes[1:-1] == 0, codes[2:], triples)  # a word starts afresh
                total += np.bincount(triples[inside[1:]], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["triple", "n"])

    counted = docs.select(docs[text_column].cast("string")).mapInArrow(count, "triple long, n long")
    out = np.zeros(_SYMBOLS**3)
    for row in counted.groupBy("triple").agg(F.sum("n").alias("n")).collect():
        out[row["triple"]] = row["n"]
    return out


@dataclass
class ToxicityModel:
    letters: LetterModel
    features: dict[str, int]
    weights: np.ndarray
    base: float


def text_words(letters: LetterModel, text: str) -> set[str]:
    """Distinct restored words of one text, with runs of single characters read as words too."""
    chunks = text.split()
    return {w for chunk in set(chunks) for w in letters.words(chunk)} | letters.spaced_words(chunks)


def _runs(single) -> Iterator[tuple[int, int]]:
    """Bounds of the runs of at least three single characters."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], single, [False])).astype(np.int8)))
    return ((a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True) if b - a >= 3)


class _Among:
    """Finds which of the given features a list of words has; a word's first four letters rule out most words."""

    def __init__(self, features: Iterable[str]):
        self.features = set(features)
        self.heads = {f[:4].rstrip() for f in self.features}

    def __call__(self, words: list[str]) -> set[str]:
        near = [word_features(w) for w in words if w[:4] in self.heads]
        return set().union(*near) & self.features


def _feature_counts(sample: DataFrame, name: str, among: Broadcast | None = None) -> DataFrame:
    """``(feature, name)``: how many rows of ``sample`` have each feature, or each of those ``among`` has.

    A sample has few toxic texts. Counting their features first spares the tasks from holding all
    features of the many clean ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for own in batch.column(0).to_pylist():
                found.update(among.value(own) if among else set().union(*map(word_features, own)))
            yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["feature", "n"])

    counted = sample.select("words").mapInArrow(count, "feature string, n long")
    return counted.groupBy("feature").agg(F.sum("n").alias(name))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_rows: int = 20_000,
    features: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit to at most about ``label_rows`` of ``labels``, drawn by a hash of the id.

    The letter model counts the letters of all ``docs``. Labelled rows without a
    document, text or label are ignored. Without both kinds of label every text gets
    the same score.
    """
    spark = docs.sparkSession
    letters = spark.sparkContext.broadcast(LetterModel(count_letters(docs, text_column)))
    labelled = labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("toxic")).dropna()
    share = min(1.0, label_rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")).dropna()

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(text_words(letters.value, text)) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["toxic", "words"])

    path = run_folder(spark, "toxicity")
    sample = texts.join(F.broadcast(chosen), "id").select("toxic", "text")  # at most label_rows ids
    sample.mapInArrow(words, "toxic int, words array<string>").write.parquet(path)
    sample = spark.read.parquet(path)

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(letters.value, {}, np.zeros(0), 4.0 if toxic else -4.0)
    rate = (F.col("toxic") / toxic) / ((F.col("clean") + 1) / clean)
    seen = _feature_counts(sample.where("toxic > 0"), "toxic").where("toxic >= 3")
    path = run_folder(spark, "toxicity")
    seen.write.parquet(path)
    seen = spark.read.parquet(path)
    candidates = spark.sparkContext.broadcast(_Among(r["feature"] for r in seen.select("feature").collect()))
    told = seen.join(_feature_counts(sample.where("toxic <= 0"), "clean", candidates), "feature", "left").fillna(0, "clean")
    best = told.where(rate >= 4).orderBy(F.desc(F.col("toxic") * F.log(rate)), "feature")
    index = {r["feature"]: i for i, r in enumerate(best.limit(features).collect())}

    chosen_features = _Among(index)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(index[f] for f in chosen_features(own)) for own in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["toxic", "features"])

    rows = sample.mapInArrow(present, "toxic int, features array<int>").groupBy("toxic", "features").count().toPandas()
    x = np.zeros((len(rows), len(index) + 1))
    x[:, -1] = 1
    for i, own in enumerate(rows["features"]):
        x[i, own] = 1
    weights = logistic_regression(x, (rows["toxic"] > 0).to_numpy(float), rows["count"].to_numpy(float))
    return ToxicityModel(letters.value, index, weights[:-1], float(weights[-1]))


def logistic_regression(x: np.ndarray, y: np.ndarray, n: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Weights by Newton's method; ``n`` says how often each row occurs, the last column is the base."""
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - ridge * weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-4:
            break
    return weights


class _Scorer:
    """Features of the distinct suspicious chunks a worker has met."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, DistinctWords(self._learn, self._forget, 150_000)
        self.suspects = _Suspects(model.features)
        self._forget()

    def _forget(self) -> None:
        self.found: dict[int, set[int]] = {}
        self.used = 0

    def _features(self, words: Iterable[str]) -> set[int]:
        return {self.model.features[f] for w in words for f in word_features(w) if f in self.model.features}

    def _learn(self, texts: list[str]) -> None:
        for i, text in enumerate(texts, self.used):
            if own := self._features(self.model.letters.words(text)):
                self.found[i] = own
        self.used += len(texts)

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.full(len(texts), self.model.base)
        for first, _, data, offsets in text_blocks(texts):
            starts, ends = word_spans(data, offsets, SPACED)
            bounds = np.searchsorted(starts, offsets)
            at = self.suspects.chunks(data, starts, ends)
            numbers = self.known.numbers(data, starts[at], ends[at])
            telling = np.zeros(self.used, bool)
            telling[list(self.found)] = True
            at, numbers = at[telling[numbers]], numbers[telling[numbers]]
            own: dict[int, set[int]] = {}
            for text, number in zip((np.searchsorted(bounds, at, "right") - 1).tolist(), numbers.tolist(), strict=True):
                own.setdefault(text, set()).update(self.found[number])
            single = ends - starts == _CHARACTER_BYTES[data[starts]]
            if single.any():
                for a, b in _runs(single):
                    for text in range(int(np.searchsorted(bounds, a, "right")) - 1, int(np.searchsorted(bounds, b - 1, "right"))):
                        run = range(max(a, bounds[text]), min(b, bounds[text + 1]))
                        if len(run) >= 3:
                            chunks = data[starts[run[0]] : ends[run[-1]]].tobytes().decode().split()
                            own.setdefault(text, set()).update(self._features(self.model.letters.spaced_words(chunks)))
            for text, features in own.items():
                out[first + text] += self.model.weights[sorted(features)].sum()
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _scorer(shared) -> _Scorer:
    return remembered((_Scorer, shared), lambda: _Scorer(shared.value))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, score)`` for every row: how likely the text is labelled toxic, from 0 to 1.

    Empty and NULL texts get the score of a text without any telling word. Repeated
    rows are kept, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(_scorer(shared).scores(batch.column(1)))], ["id", "score"])

    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("score", T.DoubleType())])
    found = docs.select(docs[id_column], docs[text_column].cast("string")).mapInArrow(score, schema)
    return found.withColumnRenamed("id", id_column)


#: Scores from here on count as toxic.
TOXIC_FROM = 0.3


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of a quarter of them are never learned from."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    found = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out("doc_id", 4, 2))))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", predicted.alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text", toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` that score below ``toxic_from``, with all their columns."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scorer(shared).scores(batch.column(at).cast(pa.string())) < toxic_from))

    return docs.mapInArrow(keep, docs.schema)
