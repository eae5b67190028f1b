"""The corpus operators on small rows against brute-force versions.

All texts, pages and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from array import array
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.decontamination import find_contamination
from marketlens.llm.language_id import identify_languages, language_samples
from marketlens.llm.language_model import score_texts
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.packing import best_fit, pack_documents
from marketlens.llm.quality import score_quality, word_vectors
from marketlens.llm.sharding import shard_by_bytes
from marketlens.llm.toxicity import score_toxicity
from marketlens.llm.vector_links import link_vectors
from marketlens.llm.web_archives import read_archives, write_archives

DOCS = "doc_id long, text string, score string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with near copies, an exact copy, odd rows and columns with clashing names."""
    chance = random.Random(1)
    texts = [" ".join(f"w{chance.randrange(400)}" for _ in range(chance.randrange(20, 200))) for _ in range(40)]
    texts += [text + " more words at its end" for text in texts[:10]]
    texts += [texts[3], None, "", " \n ", "one", "ONE", "x" * 100_000, "É é 1"]
    return spark.createDataFrame([(i, text, "s", None) for i, text in enumerate(texts)], DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _words(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates(docs, none):
    sets = {}
    for row in docs.collect():
        words = _words(row.text, r"[^\x20\x09-\x0D]+")
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[b] = min(group[a], group[b])
    found = {row.doc_id: row for row in near_duplicates(docs).collect()}
    assert {i: row.component_id for i, row in found.items()} == group
    assert all(found[i].n_shingles == len(sets[i]) and found[i].kept == (group[i] == i) for i in sets)
    assert near_duplicates(none).count() == 0


def test_near_copies_inside_a_shared_template(spark):
    rows, group = [], {}
    for family in range(12):
        unique = iter(f"f{family}w{i}" for i in range(10_000))
        take = lambda number: [next(unique) for _ in range(number)]
        template = take(89)
        texts = [template + take(40) for _ in range(58)]
        start = template + take(3)
        texts += [start + take(14), start + take(14)]
        sets = {len(rows) + i: {tuple(text[j : j + 5]) for j in range(len(text) - 4)} for i, text in enumerate(texts)}
        rows += [(i, " ".join(text)) for i, text in zip(sets, texts)]
        for b in sets:
            group[b] = min(a for a in sets if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    assert sum(i != first for i, first in group.items()) == 12
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == group


def test_decontamination_in_blocks(spark, docs, none):
    text = docs.where("doc_id = 5").first().text.split()
    items = spark.createDataFrame([(1, " ".join(text[2:19]).upper()), (2, "one"), (3, None), (4, "...")], "item_id long, text string")
    whole, blocks = (find_contamination(docs, items, block_words=n).drop("score").collect() for n in (10**6, 20))
    assert sorted(whole, key=str) == sorted(blocks, key=str)
    found = {row.doc_id: row for row in whole}
    assert (found[5].n_words, found[5].n_hit, found[5].item_ids) == (len(text), 17, ["1"])
    assert [found[i].n_hit for i in (51, 54, 55)] == [0, 1, 1]
    assert find_contamination(none, items).count() == 0
    assert find_contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_shards(docs, none):
    rows = shard_by_bytes(docs, shards=4).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    even = docs.where("doc_id < 50")
    sizes = shard_by_bytes(even, shards=4).groupBy("shard").agg(F.sum(F.octet_length("text") + 1)).collect()
    assert max(s[1] for s in sizes) - min(s[1] for s in sizes) < 1_500
    assert shard_by_bytes(none).count() == 0


def test_packing(docs, none):
    rows = pack_documents(docs, capacity=256).collect()
    by_sequence, by_document = {}, {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
        by_document.setdefault(row.doc_id, []).append((row.start, row.length))
    for runs in [*by_sequence.values(), *by_document.values()]:
        end = 0
        for start, length in sorted(runs):
            assert start == end
            end = start + length
    assert all(sum(length for _, length in runs) <= 256 for runs in by_sequence.values())
    assert len(by_document) == docs.count()
    assert pack_documents(none).count() == 0


@pytest.mark.parametrize("text", ["hello <|endoftext|> world", "a" + " " * 1_000_000 + "b"], ids=["added token", "long white space"])
def test_packing_takes_the_ids_of_the_tokenizer(spark, text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = array("I", [*tokenizer.encode(text, add_special_tokens=False).ids, 0])
    rows = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), capacity=1 << 20).collect()
    assert [(row.length, row.ids_crc32) for row in rows] == [(len(ids), crc32(ids))]


def test_best_fit_fills_sequences():
    assert len({run[2] for run in best_fit({6: 1, 5: 1, 4: 1, 3: 1, 2: 1}, 10).tolist()}) == 2


def test_web_archives_round_trip(spark, scratch):
    long = "é\r\n\r\n\x1f" * 400
    pages = [(1, "http://a/1", long), (2, None, long), (7, "http://a/ b", long), (3, "u", None), (4, "u", ""), (5, "u", "x"), (6, "u", "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {row.page_id: row for row in read_archives(write_archives(frame, f"{scratch}/warc"), split_bytes=50).collect()}
    assert {i: (row.record_type, row.refers_to) for i, row in found.items() if row.refers_to} == {1: ("revisit", 7), 2: ("revisit", 7)}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page].payload_digest, found[page].payload_bytes) == (hashlib.sha1(payload).hexdigest(), len(payload))
        assert found[page].payload is None if page < 3 else bytes(found[page].payload) == payload
    assert read_archives(write_archives(frame.limit(0), f"{scratch}/none")).count() == 0


def test_vector_links(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, [0.0, 1.0]), (5, None), (6, []), (7, [0.0, 0.0]), (8, [1.0, None]), (9, [float("nan"), 1.0]), (10, [1.0, 0.0, 0.0]), (11, [0.8, 0.45])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {row.vec_id: tuple(row)[1:3] for row in link_vectors(frame, similar=0.88).collect()}
    assert found == {1: (1, 1), 2: (2, 1), 3: (1, 3), 4: (1, 3), 11: (1, 1), **{i: (0, i) for i in range(5, 11)}}
    assert link_vectors(frame.limit(0)).count() == 0


def test_languages(spark, docs, none):
    known = spark.createDataFrame([("the cat and the dog went to the house", "en"), ("der Hund und die Katze gehen in das Haus", "de"), (None, "fr")], "text string, lang string")
    asked = spark.createDataFrame([("THE dog and the cat",), ("die Katze und der Hund",), (None,), ("12 !",)], "text string")
    assert [row.closest for row in identify_languages(asked, known).collect()] == ["en", "de", "und", "und"]
    assert identify_languages(docs, known).count() == docs.count()
    assert identify_languages(none, known.limit(0)).count() == 0


def test_languages_are_learnt_from_whole_texts(spark):
    # All texts begin alike and show their language only after 3,000 characters.
    start = "lorem ipsum dolor " * 170
    known = spark.createDataFrame([(start + "the cat and the dog went to the house", "en"), (start + "der Hund und die Katze gehen in das Haus", "de")], "text string, lang string")
    asked = spark.createDataFrame([("THE dog and the cat",), ("die Katze und der Hund",)], "text string")
    assert [row.closest for row in identify_languages(asked, known).collect()] == ["en", "de"]


def test_language_samples_beside_many_copies(spark):
    text = F.when(F.col("id") < 26, F.concat(F.lit("different "), F.char(F.col("id") + 97))).otherwise("copy")
    found = language_samples(spark.range(100_000).select(text.alias("text"), F.lit("en").alias("lang")), "text", "lang")
    assert sorted(found["en"].decode().replace("different ", "").split()) == sorted([*"abcdefghijklmnopqrstuvwxyz", "copy"])


def test_quality_and_toxicity_on_unseen_rows(spark, none):
    chance = random.Random(2)
    rows = []
    for i in range(600):
        words = [f"w{chance.randrange(50)}" for _ in range(30)]
        bad, rude = i % 4 == 0, i % 5 == 0
        rows.append((i, " ".join([*(word + "$$$" * bad for word in words), *["grobian"] * rude]), int(not bad), int(rude)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = frame.where("doc_id < 400").drop("text")
    texts = frame.select("doc_id", "text")
    good = {row.doc_id: row.score for row in score_quality(texts, labels).collect()}
    rude = {row.doc_id: row.scores[1] for row in score_toxicity(texts, labels, ["quality", "toxic"]).collect()}
    unseen = rows[400:]
    assert sum((good[i] > 0.5) == quality for i, _, quality, _ in unseen) > 190
    assert sum((rude[i] > 0.5) == toxic for i, _, _, toxic in unseen) > 190
    assert score_quality(none, labels).count() == score_toxicity(none, labels, ["toxic"]).count() == 0
    assert score_toxicity(texts, labels.limit(0), ["toxic"]).count() == 600


def test_word_vectors_know_the_words_of_all_texts(spark):
    late = F.when(F.col("id") < 1_500, "early words stand here").otherwise("later terms stand here")
    vectors = word_vectors(spark.range(3_000).select(late.alias("text")))
    assert len(vectors.hashes) == 6
    assert len(vectors.rows) == 6 and (abs((vectors.rows**2).sum(1) - 1) < 1e-5).all()


def test_quality_finds_words_of_late_ids(spark):
    # Each half of the ids has words of its own.
    rows = [(i, " ".join(f"{'early' if i < 1_500 else 'late'}{'good' if i % 2 else 'bad'}{(i * 7 + j * j) % 20}" for j in range(12)), i % 2) for i in range(3_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = {row.doc_id: row.score for row in score_quality(frame.drop("quality"), frame.where("doc_id % 5 != 0").drop("text")).collect()}
    assert sum((scores[i] > 0.5) == bool(i % 2) for i in range(1_500, 3_000, 5)) > 290


def test_language_model_prefers_familiar_order(spark, none):
    rows = [(i, "a b c d e f g h " * 20) for i in range(40)] + [(50, "h f d b g e c a " * 4), (51, "a b c d e f g h " * 4), (52, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row for row in score_texts(frame, F.col("doc_id") < 50).collect()}
    assert found[51].base_score == pytest.approx(found[50].base_score)
    assert found[51].score > found[50].score
    assert (found[52].n_tokens, found[52].n_known, found[51].train_tokens) == (1, 1, 40 * 161)
    assert score_texts(none, F.lit(True)).count() == 0


def test_language_model_learns_from_texts_outside_the_sample(spark):
    rows = [(i, "a b c d e f g h " * 1_500) for i in range(40)] + [(50, "h f d b g e c a " * 4), (51, "a b c d e f g h " * 4)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.score for row in score_texts(frame, F.col("doc_id") < 50).collect()}
    assert found[51] > found[50] + 10
