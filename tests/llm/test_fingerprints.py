"""Edited texts and their fingerprints against a plain Python version."""

from __future__ import annotations

import hashlib
import random

import pytest

from eventlake.llm import fingerprints


@pytest.mark.parametrize("bucket_rows", [7, 2000])
def test_each_text_takes_its_end_from_the_next_document(spark, tmp_path, monkeypatch, bucket_rows):
    monkeypatch.setattr(fingerprints, "BUCKET_ROWS", bucket_rows)
    chance = random.Random(8)
    texts = [None, "", "é", "two words", *(" ".join(f"wörd{chance.randrange(400)}" for _ in range(chance.randrange(1, 90))) for _ in range(20))]
    docs = {i: chance.choice(texts) for i in [-5, 0, 2**53, 2**53 + 1, *chance.sample(range(1, 10_000), 90)]}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    frame.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(docs, reverse=True)
    assert set(found) == set(docs)
    marks = {}
    for own, after in zip(order, [*order[1:], order[0]], strict=True):
        text, following, r = docs[own] or "", docs[after] or "", found[own]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert marks.setdefault(text, r.fingerprint) == r.fingerprint
        assert marks.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint
        assert (r.near_next == 1) == (r.fingerprint == found[after].fingerprint)
        assert 0 <= r.near_edited <= 1 and (edited != text or r.near_edited == 1)


def test_fingerprints_of_an_empty_table_and_a_single_document(spark, tmp_path):
    frame = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    frame.write.parquet(f"{tmp_path}/one/documents.parquet")
    frame.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert fingerprints.document_fingerprints(spark, f"{tmp_path}/none").count() == 0
    assert [r.near_next for r in fingerprints.document_fingerprints(spark, f"{tmp_path}/one").collect()] == [1.0]
