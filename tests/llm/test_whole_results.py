"""Corpus queries over whole tables, column by column against plain Python versions."""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlake.llm import decontamination, jaccard_join, language_id, line_dedup, packing, secrets, token_counts


def lower(text):
    return re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


@pytest.fixture(scope="module")
def tables(spark, sf_small, tmp_path_factory):
    """The small tables with some odd documents added."""
    folder = tmp_path_factory.mktemp("tables")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    top = docs.agg(F.max("doc_id")).first()[0]
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").orderBy("item_id").first()["text"]
    # all credentials are made up for the test
    odd = [None, "", " \t\n", "ÉÀ é x", "one two", "ONE two", f"{item.upper()}—{item}", "token: 'abcdefghijkl12' secret=short AKIA12", "a" * 30_000]
    odd += ["é 😀 api-key API_KEY=ABCDEFGHIJKLM password = x0123456789abcdef0", "<|endoftext|> it's <s>"]
    extra = spark.createDataFrame([(top + 1 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    docs.unionByName(extra, allowMissingColumns=True).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{sf_small}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def test_packed_pieces_hold_every_id_once(spark, tables, texts):
    library, pieces, sequences = Tokenizer.from_file(token_counts.word_bpe_path()), defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, tables).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            own = b"".join(x.to_bytes(4, "little") for x in ids[at : at + r.length])
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(own)) and r.length > 0
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        ends = list(itertools.accumulate(r.length for r in sorted(rows, key=lambda r: r.offset)))
        assert sorted(r.offset for r in rows) == [0, *ends[:-1]] and ends[-1] <= 2048
    # little padding: at most a twentieth more sequences than the ids need, and one that is not full
    assert len(sequences) <= 1 + 1.05 * sum(r.length for rows in sequences.values() for r in rows) / 2048


def test_secrets_of_fixed_patterns(spark, tables, texts):
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = {r.doc_id: r for r in secrets.document_secrets(spark, tables).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[1]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
        base = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans)]
        counts = tuple(sum(kind == k for _, kind, _ in spans) for k in range(3))
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex, found[i].base_sha256) == (*counts, sha256(",".join(base)))
        assert [s for s in found[i].spans.split(",") if s and not s.startswith("guess")] == base


def test_contaminated_documents(spark, tables, texts):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        words = split(r.text)
        for at in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[at : at + 10])].add(str(r.item_id))
    sizes, found = {len(w) for w in windows}, decontamination.benchmark_contamination(spark, tables).collect()
    for r in found:
        words, hit, items = split(texts[r.doc_id]), set(), set()
        for size, at in itertools.product(sizes, range(len(words))):
            if own := windows.get(tuple(words[at : at + size])):
                hit.update(range(at, at + size))
                items |= own
        expected = (len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == expected
    assert {r.doc_id for r in found} == set(texts) and any(r.contaminated for r in found)


def test_groups_of_near_duplicates(spark, tables, texts):
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = spaced_words(text)
        sets[i] = {tuple(words[at : at + 4]) for at in range(max(len(words) - 3, min(len(words), 1)))}
    for a, b in itertools.combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_components(spark, tables).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in texts}


def test_languages_of_documents_that_were_not_learned(spark, tables, texts):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found, right = language_id.document_languages(spark, tables).collect(), []
    assert {r.doc_id for r in found} == set(texts)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, texts[r.doc_id] or "")))
        if r.held_out and langs[r.doc_id] is not None and r.lang_pred != "und":
            right.append(r.lang_pred == langs[r.doc_id])
    assert len(right) > 30 and sum(right) >= 0.95 * len(right)


def test_no_long_passage_stays_twice(spark, tables, texts):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left, first = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(docs).collect()}, {}
    assert set(left) == set(texts)
    for i in sorted(left):
        words, known = spaced_words(left[i]), set()
        assert len(words) <= len(spaced_words(texts[i]))
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            assert window not in first, (i, at, first[window])
            known.add(window)
        first |= dict.fromkeys(known, i)


def test_words_of_the_corpus_are_no_secrets(spark):
    # all credentials are made up for the test
    prose = ["a key is required here", "the answer was incorrect, so it is invalid", "what is required and INVALID is incorrect"] * 5
    asked = ["The password is required.", "password: incorrect", "token = Invalid", "pwd: bravohunterkilo", "the secret is bravohunterkilo"]
    rows = list(enumerate([*prose, *asked * 3, "password: mK9#vQ2x!Lp", None, ""]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    words = secrets.learn_words(docs)
    assert "required" in words and "bravohunterkilo" not in words and words["the"] < words["answer"]
    texts, found = dict(rows), set()
    for r in secrets.scan_secrets(docs, words=words).collect():
        found |= {texts[r.doc_id][s.start : s.end] for s in r.spans}
    assert found == {"bravohunterkilo", "mK9#vQ2x!Lp"}
    assert secrets.learn_words(docs.limit(0)).keys() == set(secrets.COMMON_WORDS)
