"""Search for benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and a window into shingles.
A document can contain a window only if it has all of its shingles, so it is enough to
look up the rarest one: that is the prefix which a join for full containment needs.
Shingles are ordered by how often they occur in the whole corpus. A lookup that succeeds
fixes where the window would have to start; places where it would not fit into the
document are dropped, and the others are compared word by word.

The benchmark is held in blocks of bounded size, each sent to all tasks in turn, so it
may be of any size; documents are never shuffled for the search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import words
from marketlens.llm.store import bound_batches, stored

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
#: Words of benchmark windows sent to the tasks at once, 8 bytes each.
BLOCK_WORDS = 4_000_000


class Index(NamedTuple):
    """Windows of one length: their words, their items, and the shingles to look them up by."""

    hashes: np.ndarray
    items: list[list[int]]
    prefixes: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    window_words: int = WINDOW_WORDS,
    least_percent: int = 5,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    Words are runs of letters and digits, ASCII capitals counting as small letters. A
    passage is ``window_words`` consecutive words of an item, or the whole of a shorter
    item. Returns the columns of ``docs`` and ``n_words``, ``n_hit`` (words inside a passage),
    ``item_ids`` (items with a passage in the document, sorted as text) and ``contaminated``
    (hit words are at least ``least_percent`` of all); columns of these names are replaced.
    Null texts have no words, null items no passages, and items without an id count as one
    without a name: they are found but not listed. Repeated rows each get a row.
    """
    added = ["n_words", "n_hit", "item_ids", "contaminated"]
    bound_batches(docs.sparkSession)
    docs = docs.drop(*added)
    found = []
    for block in _blocks(benchmark, item_column, text_column, window_words, block_words):
        found.append(_hits(docs, text_column, _by_rarity(docs, text_column, block)))
    hits = found[0] if len(found) == 1 else _merged(docs, found)
    n_hit = F.size("hit_words")
    return hits.select(
        *docs.columns,
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        F.array_sort(F.transform("items", lambda item: item.cast("string"))).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= least_percent * F.col("n_words"))).alias("contaminated"),
    )


def _blocks(benchmark: DataFrame, item: str, text: str, length: int, most: int) -> Iterator[dict[int, dict[bytes, set]]]:
    """The benchmark's windows in blocks: for each length, the words of a window and its items."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in words.blocks(batch.column(1)):
                found = words.split(data, offsets, words.ALPHANUMERIC)
                out = []
                for name, a, b in zip(batch.column(0)[rows].to_pylist(), found.bounds, found.bounds[1:]):
                    size = min(length, int(b - a))
                    out += [(name, found.hashes[i : i + size].tobytes()) for i in range(a, b - size + 1) if size]
                yield pa.record_batch([pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.binary())], ["item", "window"])

    windows = stored(benchmark.select(F.col(item).cast("long"), text).mapInArrow(cut, "item long, window binary").distinct(), "windows")
    count = 1 + windows.count() * length // most
    for i in range(count):
        block: dict[int, dict[bytes, set]] = {}
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(count)) == i) if count > 1 else windows
        for name, window in rows.toLocalIterator():
            block.setdefault(len(window) // 8, {}).setdefault(bytes(window), set()).add(name)
        yield block


def _shingle_length(window: int) -> int:
    return min(window, SHINGLE_WORDS)


def _by_rarity(docs: DataFrame, text: str, block: dict[int, dict[bytes, set]]) -> list[Index]:
    """Choose each window's rarest shingle by its count over all documents."""
    matrices = {length: np.frombuffer(b"".join(found), np.uint64).reshape(-1, length) for length, found in block.items()}
    shingles = {length: _row_shingles(matrix, _shingle_length(length)) for length, matrix in matrices.items()}
    wanted: dict[int, np.ndarray] = {}
    for length, found in shingles.items():
        size = _shingle_length(length)
        wanted[size] = np.union1d(wanted.get(size, np.empty(0, np.uint64)), found)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in wanted.items()}
        for batch in batches:
            for _, data, offsets in words.blocks(batch.column(0)):
                hashes = words.split(data, offsets, words.ALPHANUMERIC).hashes
                for size, keys in wanted.items():
                    at, _ = _lookup(keys, words.windows(hashes, size))
                    totals[size] += np.bincount(at, minlength=len(keys))
        for size, seen in totals.items():
            some = np.flatnonzero(seen)
            yield pa.record_batch([pa.array(np.full(len(some), size)), pa.array(some), pa.array(seen[some])], ["size", "place", "seen"])

    counts = {size: np.zeros(len(keys), np.int64) for size, keys in wanted.items()}
    seen = docs.select(text).mapInArrow(count, "size long, place long, seen long").groupBy("size", "place").agg(F.sum("seen"))
    for size, place, number in seen.collect() if wanted else []:
        counts[size][place] = number
    indexes = []
    for length, found in shingles.items():
        size = _shingle_length(length)
        places = counts[size][np.searchsorted(wanted[size], found)].argmin(axis=1)
        prefixes = found[np.arange(len(found)), places]
        order = np.argsort(prefixes, kind="stable")
        items = [sorted(names, key=lambda name: (name is None, name)) for names in block[length].values()]
        indexes.append(Index(matrices[length], items, prefixes[order], order, places[order]))
    return indexes


def _row_shingles(matrix: np.ndarray, size: int) -> np.ndarray:
    """Shingles of each row of a matrix of word hashes."""
    rows, length = matrix.shape
    flat = words.windows(np.concatenate([matrix.reshape(-1), np.zeros(size - 1, np.uint64)]), size)
    return flat.reshape(rows, length)[:, : length - size + 1]


def _lookup(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in sorted ``keys`` of those values that occur there, and places of these values."""
    # A table of the top 20 bits settles most values without a search.
    top = np.zeros(1 << 20, bool)
    top[keys >> np.uint64(44)] = True
    likely = np.flatnonzero(top[values >> np.uint64(44)])
    at = np.searchsorted(keys, values[likely])
    real = keys[np.minimum(at, len(keys) - 1)] == values[likely]
    return at[real], likely[real]


def _hits(docs: DataFrame, text: str, indexes: list[Index]) -> DataFrame:
    """Add ``n_words``, the places of hit words, and the items found to each document."""
    shared = docs.sparkSession.sparkContext.broadcast(indexes)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in words.blocks(batch.column(text)):
                found = words.split(data, offsets, words.ALPHANUMERIC)
                hit = np.zeros(len(found.hashes) + 1, np.int64)
                items: dict[int, set] = {}
                for index in shared.value:
                    _search(found, index, hit, items)
                places = np.flatnonzero(np.cumsum(hit[:-1]))
                bounds = np.searchsorted(places, found.bounds)
                places -= np.repeat(found.bounds[:-1], np.diff(bounds))
                names = [sorted(items.get(i, ())) for i in range(len(offsets) - 1)]
                new = [pa.array(np.diff(found.bounds)), words.lists(places, bounds), pa.array(names, pa.list_(pa.int64()))]
                yield pa.record_batch([*(column[rows] for column in batch.columns), *new], [*batch.schema.names, "n_words", "hit_words", "items"])

    numbers = T.ArrayType(T.LongType())
    added = [("n_words", T.LongType()), ("hit_words", numbers), ("items", numbers)]
    return docs.mapInArrow(search, T.StructType([*docs.schema, *(T.StructField(*field) for field in added)]))


def _search(found: words.Words, index: Index, hit: np.ndarray, items: dict[int, set]) -> None:
    """Mark where hit words begin (+1) and end (-1), and note the items of each text."""
    length = index.hashes.shape[1]
    keys, first = np.unique(index.prefixes, return_index=True)
    each = np.diff(np.append(first, len(index.prefixes)))
    at, where = _lookup(keys, words.windows(found.hashes, _shingle_length(length)))
    # Every window that shares the shingle is a candidate at the start that its place implies.
    times = each[at]
    entry = np.repeat(first[at], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    where = np.repeat(where, times)
    text = np.searchsorted(found.bounds, where, "right") - 1
    start = where - index.places[entry]
    fits = (start >= found.bounds[text]) & (start + length <= found.bounds[text + 1])
    start, window, text = start[fits], index.owners[entry[fits]], text[fits]
    for i in range(length):
        same = found.hashes[start + i] == index.hashes[window, i]
        start, window, text = start[same], window[same], text[same]
    np.add.at(hit, start, 1)
    np.add.at(hit, start + length, -1)
    for pair in np.unique(text * len(index.hashes) + window).tolist():
        one, other = divmod(pair, len(index.hashes))
        items.setdefault(one, set()).update(name for name in index.items[other] if name is not None)


def _merged(docs: DataFrame, found: list[DataFrame]) -> DataFrame:
    """Unite what the blocks found in each document; equal rows are told apart by number only."""
    key = F.xxhash64(*docs.columns)
    rows = reduce(DataFrame.union, (hits.withColumn("_block", F.lit(i)) for i, hits in enumerate(found)))
    once = lambda column: F.array_distinct(F.flatten(F.collect_set(column))).alias(column)
    united = rows.groupBy(key.alias("_key"), "n_words").agg(once("hit_words"), once("items"))
    first = found[0].drop("hit_words", "items").withColumn("_key", key)
    return first.join(united, ["_key", "n_words"]).drop("_key")
