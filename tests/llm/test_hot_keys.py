"""Joins and duplicate searches where one key, line or group holds much of the table."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from eventlake.llm import jaccard_join, language_id, line_dedup
from eventlake.llm.shared_rows import join_spread
from eventlake.session import run_folder

ROW = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed, words):
    chance = random.Random(seed)
    return " ".join(f"w{chance.randrange(5000)}" for _ in range(words))


def test_join_deals_a_frequent_key_over_tasks(spark):
    many = spark.range(5000).select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key"))
    path = run_folder(spark, "spread")
    many.groupBy("key").agg(F.count("*").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    few = counts.select("key", (F.col("key") * 2).alias("twice"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    found = join_spread(many, few, ["key"], "id", counts).withColumn("task", F.spark_partition_id()).collect()
    for name in settings:
        spark.conf.unset(name)
    assert sorted((r.id, r.twice) for r in found) == [(i, 0 if i % 2 == 0 else 2 * i) for i in range(5000)]
    tasks = [r.task for r in found if r.key == 0]
    assert max(map(tasks.count, set(tasks))) < len(tasks) / 2


def test_a_passage_and_copies_that_most_documents_share(spark):
    shared, copied = prose(0, 60), prose(1, 80)
    texts = [f"{prose(i, 70)} a{i} {shared} b{i} {prose(100 + i, 70)}" for i in range(2, 60)] + [copied] * 40
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in line_dedup.drop_repeated_passages(spark.createDataFrame(rows, ROW)).collect()}
    assert [found[i].removed_words for i in range(98)] == [0] + [60] * 57 + [0] + [80] * 39
    assert all(shared not in found[i].text for i in range(1, 58))
    groups = jaccard_join.join_near_duplicates(spark.createDataFrame(rows, ROW)).collect()
    assert {r.doc_id: r.component_id for r in groups} == {i: min(i, 58) for i in range(98)}


def test_pipeline_stages_one_by_one(spark, tmp_path):
    # documents, benchmark item and labels are made up for the test
    base, item = prose(3, 400), prose(4, 30)
    words = base.split()
    near = " ".join([*words[:200], "changed", *words[201:]])
    cut = f"{prose(5, 300)} {' '.join(words[100:180])}"
    rows = [(1, base), (2, base), (3, near), (4, cut), (5, f"{prose(6, 200)} {item}"), (6, prose(7, 40)), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], ROW)
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), {}
    for name in ("toxicity", "line_dedup", "near_duplicates", "decontamination"):
        kept[name] = {r.doc_id: r.text for r in stages[name](spark, docs, str(tmp_path)).collect()}
    assert set(kept["toxicity"]) == set(range(1, 9))
    assert set(kept["line_dedup"]) == {1, 4, 5, 6, 7, 8}  # the copy and the near copy leave no scraps
    assert kept["line_dedup"][4] == prose(5, 300)
    assert set(kept["near_duplicates"]) == {1, 4, 5, 6, 7, 8}
    assert set(kept["decontamination"]) == {1, 2, 3, 4, 6, 7, 8}


def test_signs_that_are_no_letters_have_no_language(spark):
    rows = [(i, "the day was calm" if i % 2 else "der Tag war ruhig", "en" if i % 2 else "de") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, "½ ² Ⅷ 12"), (2, "m² the day")], "doc_id long, text string")
    found = language_id.identify_languages(odd, language_id.learn_languages(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "en"}
