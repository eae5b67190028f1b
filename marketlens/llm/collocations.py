"""Phrases whose words occur together more often than their frequencies explain.

Words, and then phrases, are symbols that pair up: two phrases of k words that overlap in
all but their ends make one of k + 1 words. Each length is one pass that counts pairs of
neighbouring frequent symbols. Frequent symbols get ranks; pairs of ranks fall into square
tiles, and a tile with many pairs is counted in a dense array that the ranks address
directly. The rest is sorted. Frequent pairs are the symbols of the next pass, with new ranks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm import words
from marketlens.llm.frequent import most_frequent
from marketlens.llm.store import bound_batches, stored

LEAST, LONGEST, MOST = 100, 5, 2000
#: Symbols that get ranks, and the ranks on a side of a tile.
RANKED, TILE = 4096, 512
#: Pairs that are counted together, and pairs that make a tile worth a dense array.
_PAIRS, _DENSE = 2_000_000, 50_000
#: Greatest size of a filter of frequent symbols.
_FILTER_BITS = 27
#: Parts of a group that are ranked on their own before the whole group is.
_PARTS = 64
UNKNOWN = "und"

#: Words are what space and tab part; punctuation and line ends between them end a piece.
_CLASSES = np.ones(256, np.uint8)
_CLASSES[[0x20, 0x09]] = 0
_CLASSES[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32


class Level(NamedTuple):
    """Frequent symbols of one length: a filter that knows them all, and few others, and the ranked ones in order."""

    filter: np.ndarray
    ranked: np.ndarray


def find_collocations(docs: DataFrame, text_column: str = "text", group_column: str = "lang", least: int = LEAST, longest: int = LONGEST, most: int = MOST) -> DataFrame:
    """The ``most`` highest-scoring phrases of 2 to ``longest`` words in each group of texts.

    Phrases lie within pieces between punctuation or line ends, capitals A to Z count as small
    letters, and overlapping occurrences all count. A phrase with ``a`` occurrences, at least
    ``least``, is cut in two where its score floor(1000 * a * n / (l * r)) is lowest, ``l`` and
    ``r`` being the occurrences of its parts and ``n`` all words of the group. Phrases
    that occur only inside one longer phrase are left out. Returns the group, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Rows without a group count as
    ``und``, null and empty texts have no words, and a group without such phrases has no rows.
    """
    bound_batches(docs.sparkSession)
    group = F.coalesce(F.col(group_column).cast("string"), F.lit(UNKNOWN))
    docs = docs.select(F.col(text_column).alias("text"), group.alias("group"), F.xxhash64(group).alias("code"))
    counts = stored(
        docs.mapInArrow(_counted_words, "symbol long, group string, word string, count long")
        .groupBy("symbol", "group", "word").agg(F.sum("count").alias("count")).where(F.col("word").isNull() | (F.col("count") >= least)),
        "words",
    )
    totals = counts.where("word IS NULL").select("group", F.col("count").alias("n"))
    single = F.array("count")
    phrases = counts.where("word IS NOT NULL").select("symbol", "group", F.col("word").alias("phrase"), F.col("word").alias("last"), "count", single.alias("heads"), single.alias("tails"))
    found, levels = [], []
    while len(found) < longest - 1 and (number := phrases.count()):
        levels.append(_level(phrases, number))
        phrases = stored(_longer(docs, phrases, levels, least), "phrases")
        found.append(phrases)
    return _best(found, totals, most).withColumnRenamed("group", group_column)


def _level(phrases: DataFrame, number: int) -> Level:
    bits = min(_FILTER_BITS, max(15, (16 * number).bit_length()))
    place = F.shiftrightunsigned("symbol", 64 - bits) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    known = np.zeros((1 << bits - 15, 4096), np.uint8)
    for part, data in parts.collect():
        known[part - 1] = np.frombuffer(data, np.uint8)
    ranked = most_frequent(phrases, RANKED, "symbol").select("symbol", "count").toPandas()
    order = np.lexsort((ranked["symbol"], -ranked["count"]))
    return Level(known.ravel(), ranked["symbol"].to_numpy(np.int64)[order].view(np.uint64))


def _longer(docs: DataFrame, phrases: DataFrame, levels: list[Level], least: int) -> DataFrame:
    """Frequent phrases of one more word than ``phrases``, all of which ``levels`` know."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    pairs = docs.mapInArrow(lambda batches: _counted_pairs(batches, shared.value), "left long, right long, count long")
    pairs = pairs.groupBy("left", "right").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    pairs = pairs.mapInArrow(_paired, "left long, right long, count long, symbol long")
    first = phrases.select(F.col("symbol").alias("left"), "group", "phrase", "heads")
    second = phrases.select(F.col("symbol").alias("right"), "last", "tails")
    return pairs.join(first, "left").join(second, "right").select(
        "symbol", "left", "right", "group", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "count",
        F.array_append("heads", F.col("count")).alias("heads"), F.array_append("tails", F.col("count")).alias("tails"),
    )


def _best(found: list[DataFrame], totals: DataFrame, most: int) -> DataFrame:
    if not found:
        return totals.select("group", F.lit(1).alias("rank"), F.lit("").alias("phrase"), *(F.lit(0).cast("long").alias(c) for c in "alr"), "n", F.lit(0).cast("long").alias("score")).where("false")
    kept = []
    for phrases, longer in zip(found, [*found[1:], None]):
        if longer is not None:
            inside = longer.select(F.explode(F.array("left", "right")).alias("symbol"), F.col("count").alias("around"))
            inside = inside.groupBy("symbol").agg(F.max("around").alias("around"))
            phrases = phrases.join(inside, "symbol", "left").where("around IS NULL OR around < count")
        kept.append(phrases.select("group", "phrase", "count", "heads", "tails"))
    phrases = kept[0]
    for others in kept[1:]:
        phrases = phrases.union(others)
    # Decimals of 38 digits hold these products exactly.
    cut = """array_min(transform(sequence(1, size(heads) - 1), k -> named_struct(
        'score', CAST(1000 * CAST(count AS DECIMAL(19, 0)) AS DECIMAL(22, 0)) * CAST(n AS DECIMAL(15, 0))
                 div (CAST(heads[k - 1] AS DECIMAL(19, 0)) * CAST(tails[size(heads) - k - 1] AS DECIMAL(18, 0))),
        'k', k, 'l', heads[k - 1], 'r', tails[size(heads) - k - 1])))"""
    scored = phrases.join(totals, "group").withColumn("cut", F.expr(cut))
    scored = scored.select("group", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part come first, so that the task of a group gets no more rows when the table grows.
    part = F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("group", part).orderBy(*order))).where(F.col("rank") <= most)
    rank = F.row_number().over(Window.partitionBy("group").orderBy(*order))
    return scored.withColumn("rank", rank).where(F.col("rank") <= most).select("group", "rank", "phrase", "a", "l", "r", "n", "score")


def _symbols(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, words.Words, np.ndarray, np.ndarray, pa.Array]]:
    """Blocks of texts: a symbol for every word and separator, the words, their texts' bytes, whether each is a word, and the groups."""
    for batch in batches:
        codes = words.mix(batch.column("code").to_numpy().view(np.uint64))
        for rows, data, offsets in words.blocks(batch.column("text")):
            found = words.split(data, offsets, _CLASSES)
            symbols = words.mix(found.hashes ^ np.repeat(codes[rows], np.diff(found.bounds)))
            yield symbols, found, data, _CLASSES[data[found.starts]] == 1, batch.column("group")[rows]


def _text_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """Byte ranges as strings in small letters."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    gathered = _SMALL[data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)]]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(gathered)).cast(pa.string())


def _counted_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every different word of a group with its count, and a row without a word for all words of a group."""
    for symbols, found, data, real, groups in _symbols(batches):
        places = np.flatnonzero(real)
        seen, first, counts = np.unique(symbols[places], return_index=True, return_counts=True)
        at = places[first]
        text = np.searchsorted(found.bounds, at, "right") - 1
        yield pa.record_batch(
            [pa.array(seen.view(np.int64)), groups.take(pa.array(text)), _text_of(data, found.starts[at], found.ends[at]), pa.array(counts)],
            ["symbol", "group", "word", "count"],
        )
        own = groups.dictionary_encode()
        numbers = np.bincount(own.indices.to_numpy(), np.diff(np.concatenate([[0], np.cumsum(real)])[found.bounds]), len(own.dictionary))
        yield pa.record_batch(
            [pa.array(np.zeros(len(numbers), np.int64)), own.dictionary, pa.nulls(len(numbers), pa.string()), pa.array(numbers.astype(np.int64))],
            ["symbol", "group", "word", "count"],
        )


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return words.mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _paired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the symbol of each pair, which need not be sent while pairs are counted."""
    for batch in batches:
        left, right = (batch.column(side).to_numpy().view(np.uint64) for side in ("left", "right"))
        yield batch.append_column("symbol", pa.array(_pair(left, right).view(np.int64)))


def _neighbours(symbols: np.ndarray, found: words.Words, real: np.ndarray, levels: list[Level]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring symbols of the last level."""
    places = np.flatnonzero(real)
    symbols = symbols[places]
    last_of_text = np.zeros(len(real) + 1, bool)
    last_of_text[found.bounds[1:] - 1] = True
    for number, level in enumerate(levels):
        place = symbols >> np.uint64(64 - (8 * len(level.filter)).bit_length() + 1)
        known = (level.filter[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
        places, symbols = places[known], symbols[known]
        next_to = places[1:] == places[:-1] + 1
        if not number:  # Longer symbols overlap, so they are of one text.
            next_to &= ~last_of_text[places[:-1]]
        left, right, places = symbols[:-1][next_to], symbols[1:][next_to], places[:-1][next_to]
        if number + 1 < len(levels):
            symbols = _pair(left, right)
    return left, right


def _counted_pairs(batches: Iterable[pa.RecordBatch], levels: list[Level]) -> Iterator[pa.RecordBatch]:
    ranked = levels[-1].ranked
    order = np.argsort(ranked)

    def rank(symbols: np.ndarray) -> np.ndarray:
        at = order[np.minimum(np.searchsorted(ranked, symbols, sorter=order), len(order) - 1)] if len(order) else np.zeros(len(symbols), int)
        return np.where(ranked[at] == symbols, at, -1) if len(order) else at - 1

    def summed() -> pa.RecordBatch:
        left, right = (np.concatenate(side) for side in zip(*held))
        left, right, counts = count_pairs(left, right, ranked, rank)
        return pa.record_batch([pa.array(column) for column in (left.view(np.int64), right.view(np.int64), counts)], ["left", "right", "count"])

    held, number = [], 0
    for symbols, found, _, real, _ in _symbols(batches):
        held.append(_neighbours(symbols, found, real, levels))
        number += len(held[-1][0])
        if number >= _PAIRS:
            yield summed()
            held, number = [], 0
    if number:
        yield summed()


def count_pairs(left: np.ndarray, right: np.ndarray, ranked: np.ndarray, rank: Callable[[np.ndarray], np.ndarray], dense: int = _DENSE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs and their counts, by dense tiles where ranks are crowded and by sorting elsewhere."""
    row, column = rank(left), rank(right)
    side = RANKED // TILE
    tile = np.where((row >= 0) & (column >= 0), row // TILE * side + column // TILE, side * side)
    crowded = np.bincount(tile, minlength=side * side + 1) >= dense
    crowded[-1] = False
    parts = []
    for number in np.flatnonzero(crowded):
        inside = tile == number
        cells = np.bincount(row[inside] % TILE * TILE + column[inside] % TILE, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        parts.append((ranked[number // side * TILE + used // TILE], ranked[number % side * TILE + used % TILE], cells[used]))
    rest = np.flatnonzero(~crowded[tile])
    _, first, counts = np.unique(_pair(left[rest], right[rest]), return_index=True, return_counts=True)
    parts.append((left[rest[first]], right[rest[first]], counts))
    return tuple(np.concatenate(column) for column in zip(*parts))
