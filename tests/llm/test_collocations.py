"""Phrases of small made-up texts against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import collocations
from marketlens.llm.collocations import count_pairs, find_collocations

COLUMNS = "text string, lang string, score string, symbol string"


def _plain(rows, least, longest, most):
    phrases, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for size in range(1, longest + 1):
                phrases[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = set()
    for lang, counts in phrases.items():
        frequent = {phrase: a for phrase, a in counts.items() if a >= least and len(phrase) > 1}
        hidden = {phrase[i:j] for phrase in frequent for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1) if j - i < len(phrase) and frequent[phrase] >= counts[phrase[i:j]]}
        rows = []
        for phrase, a in frequent.items():
            if phrase not in hidden:
                score, _, l, r = min((1000 * a * totals[lang] // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        result |= {(lang, rank, text.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, text, l, r) in enumerate(sorted(rows)[:most], 1)}
    return result


@pytest.mark.parametrize("least, most", [(3, 40), (2, 5000)])
def test_equals_plain_count(spark, least, most):
    chance = random.Random(least)
    vocabulary = [f"w{i}" for i in range(25)] + ["É", "é", "Wort", "WORT", "ß-1"]
    fixed = ["one two three four five six", "in vitro", "der gute Rat", "no no no no no no no"]
    rows = []
    for i in range(300):
        parts = [chance.choice(fixed) if chance.random() < 0.2 else chance.choice(vocabulary) for _ in range(chance.randrange(40))]
        rows.append(("".join(part + chance.choice([" "] * 8 + ["\t", ", ", ".", "\n", " ! "]) for part in parts), chance.choice(["en", "en", "de", None])))
    rows += [(None, "en"), ("", "en"), (" .,", "xx"), ("z" * 100_000, "de")]
    docs = spark.createDataFrame([(text, lang, "s", None) for text, lang in rows], COLUMNS).repartition(3)
    found = {tuple(row) for row in find_collocations(docs, least=least, most=most).collect()}
    assert found == _plain(rows, least, 5, most) and len(found) > 50


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([("a b", "en", None, None), (None, None, None, None)], COLUMNS)
    assert find_collocations(docs).count() == find_collocations(docs.limit(0)).count() == 0
    assert find_collocations(docs).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_tiles_equal_sorting():
    chance = np.random.default_rng(1)
    ranked = chance.integers(0, 2**64, collocations.RANKED, np.uint64)
    symbols = np.concatenate([ranked, chance.integers(0, 2**64, 500, np.uint64)])
    places = (len(symbols) * chance.random((2, 200_000)) ** 4).astype(int)
    ranks = {symbol: i for i, symbol in enumerate(ranked.tolist())}
    rank = lambda wanted: np.array([ranks.get(symbol, -1) for symbol in wanted.tolist()])
    for dense in (100, 10**9):
        left, right, counts = count_pairs(symbols[places[0]], symbols[places[1]], ranked, rank, dense)
        expected = Counter(zip(symbols[places[0]].tolist(), symbols[places[1]].tolist()))
        assert dict(zip(zip(left.tolist(), right.tolist()), counts.tolist())) == expected
