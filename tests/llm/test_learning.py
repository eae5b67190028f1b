"""What the classifiers and the pipeline learn from, on made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import quality
from marketlens.llm.frequent import most_frequent
from marketlens.llm.labelled import examples
from marketlens.llm.language_id import identify_languages
from marketlens.llm.quality import score_quality
from marketlens.llm.toxicity import score_toxicity

DOCS = "doc_id long, text string, lang string, score string, row string"


def _frame(spark, texts):
    return spark.createDataFrame([(i, text, None, "s", None) for i, text in enumerate(texts)], DOCS)


def _labels(spark, values, name="quality"):
    return spark.createDataFrame(list(enumerate(values)), f"doc_id long, {name} int")


def test_most_frequent_has_a_strict_bound(spark):
    counts = spark.range(5_000).select("id", F.when(F.col("id") < 10, 1_000 + F.col("id")).otherwise(F.col("id") % 3 + 1).alias("count"))
    top = [row.id for row in most_frequent(counts, 10, "id").collect()]
    assert sorted(top) == list(range(10))
    some = most_frequent(counts, 1_000, "id").agg(F.count("*"), F.min("count")).first()
    assert 900 < some[0] <= 1_000 and some[1] == 3
    assert most_frequent(counts, 5_000, "id").count() == 5_000 and most_frequent(counts.limit(0), 5, "id").count() == 0


def test_examples_count_an_id_once(spark):
    docs = _frame(spark, ["a", "b", None]).union(_frame(spark, ["a", "a2"]))
    labels = _labels(spark, [1, 0, 1]).union(_labels(spark, [1, 0]))
    assert sorted(tuple(row) for row in examples(docs, labels, "doc_id", "text", 10).collect()) == [(0, 1, "a"), (1, 0, "a2")]


@pytest.mark.parametrize("score", [lambda docs, labels: score_quality(docs, labels), lambda docs, labels: score_toxicity(docs, labels, ["quality"]).withColumn("score", F.col("scores")[0])])
def test_labels_of_long_texts_count(spark, score):
    chance = random.Random(2)
    say = lambda word, size: " ".join(chance.choice([word, "der", "und", "the", "of"]) for _ in range(size))
    texts = [say("good" if i % 2 else "awful", 8_000) for i in range(60)] + [say("good", 40), say("awful", 40), None, "", "good"]
    rows = score(_frame(spark, texts), _labels(spark, [i % 2 for i in range(60)])).orderBy("doc_id").collect()
    assert len(rows) == len(texts) and rows[60].score > 0.7 > 0.3 > rows[61].score
    assert rows[62].score == rows[63].score


def test_texts_of_rare_words_differ(spark, monkeypatch):
    """Every word that tells the classes apart is outside the vocabulary."""
    monkeypatch.setattr(quality, "VOCABULARY", 4)
    chance = random.Random(3)
    side = {0: ["left", "down"], 1: ["right", "up"]}
    texts = [" ".join(chance.choice([chance.choice(side[i % 2]), *"abcd"]) for _ in range(60)) for i in range(400)]
    rows = score_quality(_frame(spark, texts), _labels(spark, [i % 2 for i in range(300)])).where("doc_id >= 300").collect()
    assert sum((row.score > 0.5) == row.doc_id % 2 for row in rows) >= 95


def test_numbers_are_no_language(spark):
    labelled = spark.createDataFrame([("the cat sat on the mat", "en"), ("der Hund lief in den Wald", "de")], "text string, lang string")
    rows = identify_languages(_frame(spark, ["½ ²", "Ⅷ", "12", "the cat sat on the mat", None, ""]), labelled).orderBy("doc_id").collect()
    assert [row.closest for row in rows] == ["und", "und", "und", "en", "und", "und"]


@pytest.fixture()
def tables(spark, scratch):
    """A folder of tables whose junk, toxic, repeated and contaminated documents are known."""
    chance = random.Random(5)
    say = lambda size, *words: " ".join(chance.choice([*words, *(f"w{i}" for i in range(300))]) for _ in range(size))
    item = say(40)
    texts = [" ".join(["spam"] * 30) if i % 4 == 0 else say(80, *["vile"] * 60) if i % 4 == 1 else say(80) for i in range(160)]
    texts += [texts[2], item + " " + say(5), None, "", "one"]
    labels = [(i, int(i % 4 > 0), int(i % 4 == 1)) for i in range(160)]
    docs = _frame(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(7, item), (None, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_keeps_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    # Copies of rows, and ids and texts that are missing, pass through every stage.
    docs = docs.union(docs.where("doc_id IN (3, 160)")).union(docs.limit(1).selectExpr("CAST(NULL AS LONG)", "'w1 w2'", "lang", "score", "row"))
    gone = {
        "quality": {i for i in range(0, 160, 4)},
        "toxicity": {i for i in range(1, 160, 4)},
        "near-duplicates": {i for i in range(4, 160, 4)} | {160},
        "decontamination": {161},
    }
    ids = sorted(-1 if row.doc_id is None else row.doc_id for row in docs.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.schema == docs.schema, name
        found = sorted(-1 if row.doc_id is None else row.doc_id for row in kept.collect())
        assert [i for i in found if i < 162] == [i for i in ids if i < 162 and i not in gone[name]], name
        assert stage(spark, docs.limit(0), tables).count() == 0, name


def test_without_labels_all_documents_stay(spark, tables, scratch):
    spark.read.parquet(f"{tables}/labels.parquet").limit(0).write.parquet(f"{scratch}/none/labels.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    docs.write.parquet(f"{scratch}/none/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert stage(spark, docs, f"{scratch}/none").count() == docs.count()
