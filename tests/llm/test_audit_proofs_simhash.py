"""Filter audit, Merkle manifest and SimHash groups against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from eventlake.llm import filter_audit, merkle, simhash

ROW = "doc_id long, text string, lang string, source string, n_chars long, tree string, hash int, place int"


@pytest.fixture(scope="module")
def odd_docs():
    """Made-up documents: NULLs, copies, empty and long texts, letters of several bytes."""
    chance = random.Random(5)
    plain = ["One day in May", "A B C", "", None, "été  déjà\tvu", "cost: $5 & more", "\x0b \n", "x " * 500, "word\x1fword \x85 end"]
    texts = plain + [" ".join(f"w{chance.randrange(300)}" for _ in range(chance.randrange(1, 400))) for _ in range(60)]
    sources = [None, "", "web", "web", "web", "web", "Buch", "über", "lone"]
    rows = []
    for i in range(400):
        text = chance.choice(texts)
        if text and chance.random() < 0.2:
            text = text.replace("w1", "Edit", 1)
        rows.append((3 * i - 100, text, chance.choice(["en", None]), chance.choice(sources[:-1]), len(text or ""), "t", 1, 2))
    rows.append((9999, "A lone Text", None, "lone", None, "t", 1, 2))
    chance.shuffle(rows)
    return rows


def words_of(text):
    for space in "\t\n\x0b\x0c\r":
        text = (text or "").replace(space, " ")
    return [w for w in (text or "").split(" ") if w]


def test_shapley_weights_equal_the_mean_over_orders():
    for n in (1, 2, 3, 5):
        removed = [0, *(random.Random(n).randrange(1000) for _ in range(2**n - 1))]
        shares = [0] * n
        for order in permutations(range(n)):
            before = 0
            for i in order:
                shares[i] += removed[before | 1 << i] - removed[before]
                before |= 1 << i
        assert [sum(w * r for w, r in zip(row, removed, strict=True)) for row in filter_audit.shapley_weights(n)] == shares


def test_filter_audit_equals_filtering_in_every_order(spark, odd_docs):
    labels = [(r[0], i % 2, int(i % 3 == 0)) for i, r in enumerate(odd_docs) if i % 4] + [(None, 1, 1), (5, None, None)]
    first, good, toxic = {}, {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    for i, text, *_ in sorted(odd_docs, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    parts = defaultdict(list)
    for i, text, _, source, *_ in odd_docs:
        text, words = text or "", words_of(text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text)}
        failed |= {"D": any(c in "#$%&*|" for c in text), "E": first[text] < i}
        parts[source or ""].append((i, {f for f, bad in failed.items() if bad}))
    expected, shares = {}, Counter()
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                shares[part, f] += len(gone)
                fails = [r for r in rows if f in r[1]]
                own = (len(left), len(gone), len(fails) - len(gone), sum(len(r[1]) == 1 for r in fails))
                expected[part, "".join(order), step, f] = (*own, sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    docs = spark.createDataFrame(odd_docs, ROW)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(filter_audit.failed_filters(docs, known), "ABCDE", "part", ["good", "toxic"]).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == {k: (*v, shares[k[0], k[3]]) for k, v in expected.items()}
    assert len(found) == 600 * len(parts)
    assert filter_audit.audit_filters(filter_audit.failed_filters(docs.limit(0), known), "ABCDE", "part").count() == 0


def test_filter_audit_of_repeated_rows(spark):
    rows = [(1, "a", "s"), (1, "a", "s"), (2, "a", "s"), (None, "a", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    known = spark.createDataFrame([(1, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int")
    found = filter_audit.failed_filters(docs, known)
    assert sorted((r.doc_id or 0, r.E, r.good) for r in found.collect()) == [(0, False, None), (1, False, True), (1, False, True), (2, True, None)]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(hashes):
    """The root over ``hashes`` and each one's proof."""
    proofs, own = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 16, len(hashes))) for i in range(0, len(hashes), 16)]
        for run in runs:
            for k in run:
                for leaf in own[k]:
                    proofs[leaf].append(("".join(hashes[run.start : k]), "".join(hashes[k + 1 : run.stop])))
        hashes, own = [digest(*hashes[r.start : r.stop]) for r in runs], [[i for k in r for i in own[k]] for r in runs]
    return hashes[0], proofs


def test_merkle_proofs_equal_a_plain_tree(spark, odd_docs, tmp_path):
    def leaf(row, text):
        values = (row[0], row[3], row[2], row[4], text)
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    trees = defaultdict(list)
    for row in sorted(odd_docs, key=lambda r: r[0]):
        trees[row[3]].append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: climb([leaf(r, r[1]) for r in trees[s]]) for s in order}
    root, upper = climb([below[s][0] for s in order])
    expected = {}
    for s, above in zip(order, upper, strict=True):
        for row, own in zip(trees[s], below[s][1], strict=True):
            proof, text = own + above, row[1]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf(row, text)
            for before, after in proof:
                node = digest(before, node, after)
            expected[row[0]] = (leaf(row, row[1]), below[s][0], root, digest(*[b + a for b, a in proof]), node, node == root)
    assert 0 < sum(not e[5] for e in expected.values()) < len(expected) / 4
    spark.createDataFrame(odd_docs, ROW).repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r[0]: tuple(r)[1:] for r in merkle.document_proofs(spark, str(tmp_path)).collect()} == expected


def test_merkle_manifest_of_odd_tables(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "y")], "id long, kind string, leaf string")
    found = merkle.merkle_manifest(rows, "kind", ["id"], "leaf").collect()
    assert {r.root for r in found} == {digest("y", "x", "x")} and len(found) == 3
    assert merkle.merkle_manifest(rows.limit(0), "kind", ["id"], "leaf").count() == 0
    assert [tuple(r) for r in merkle.merkle_manifest(rows.limit(1), "kind", ["id"], "leaf").collect()] == [(1, "a", "x", "x", "x", [])]


def plain_fingerprint(text):
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words_of(text)]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    """The smallest id that each id reaches over marks at most three bits apart."""
    root = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            least = min(root[k] for k in marks if (marks[i] ^ marks[k]).bit_count() <= 3)
            changed |= least < root[i]
            root[i] = min(root[i], least)
    return root


def test_simhash_groups_equal_all_pairs(spark, odd_docs):
    marks = {r[0]: plain_fingerprint(r[1]) for r in odd_docs}
    groups = plain_groups(marks)
    found = simhash.simhash_groups(spark.createDataFrame(odd_docs, ROW)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (marks[i], groups[i]) for i in marks}
    assert simhash.simhash_groups(spark.createDataFrame([], ROW)).count() == 0


def test_simhash_links_in_crowded_shards(spark, monkeypatch):
    chance = random.Random(3)
    centres = [chance.getrandbits(64) for _ in range(12)]
    marks = {i: chance.choice(centres) ^ sum(1 << chance.randrange(64) for _ in range(chance.randrange(7))) % 2**64 for i in range(500)}
    signed = [(i, int(np.uint64(m).astype(np.int64))) for i, m in marks.items()]
    rows = spark.createDataFrame(signed, "doc_id long, text long")
    monkeypatch.setattr(simhash, "fingerprint_texts", lambda docs, *_: docs)
    groups = plain_groups(marks)
    for crowded, run in ((2000, 1 << 16), (5, 1 << 16), (5, 7)):
        monkeypatch.setattr(simhash, "SHARD_ROWS", crowded)
        monkeypatch.setattr(simhash, "RUN", run)
        assert {r.doc_id: r.component_id for r in simhash.simhash_groups(rows).collect()} == groups


def test_simhash_of_rows_without_id(spark):
    rows = [(None, "one two three four"), (7, "one two three four"), (None, "quite another text"), (3, None)]
    found = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 7), (3, 3), (7, 7)]
