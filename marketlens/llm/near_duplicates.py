"""Near-duplicate documents by MinHash with tensored banding.

Banding looks documents up in many tables, each keyed by several minimum hashes.
Here two small collections of half keys are computed, and every pair of one half
from each makes a table key: ``halves`` squared tables for the price of twice
``halves`` half keys. Documents that meet in a table are compared on their full
shingle sets, at first only with one document of each table entry, which settles large
groups of copies. The documents of entries that are still in different groups are looked
up again by their rarest shingles and compared with ever more of those they meet, until
no such pair from different groups is unchecked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm import words
from marketlens.llm.components import connected_components
from marketlens.llm.numbering import numbered
from marketlens.llm.store import bound_batches, stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: With 10 half keys of 2 hashes on each side, two sets of similarity 0.75 meet with probability 0.9995.
HALVES, HASHES_PER_HALF = 10, 2
#: The documents of a table entry are numbered in so many parts, since an entry may hold most of them.
CELLS = 256


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = SIMILAR_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    halves: int = HALVES,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns for every row its id, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to) and ``kept`` (whether that is the row itself). Texts that are null or
    without words link with nothing. Rows that repeat an id count as one document. A row
    without an id joins the group of equal texts and is kept only if none of them has an id.
    Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(
        docs.mapInArrow(
            lambda batches: _sketches(batches, shingle_words, halves),
            "id long, n_shingles int, sum long, xor long, halves array<long>",
        ),
        "sketches",
    )
    same = ["n_shingles", "sum", "xor"]
    classes = stored(
        sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first_id"), F.first("halves").alias("halves")),
        "classes",
    )
    members = _table_entries(classes.where("first_id IS NOT NULL").select(F.col("first_id").alias("id"), "halves"), halves)
    groups = _linked(members, _sets_of(docs, members, shingle_words), percent)
    component = F.coalesce("component", "first_id", "id")
    return (
        sketches.drop("halves")
        .join(classes.drop("halves"), same, "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(F.col("id").alias(id_column), F.col("n_shingles").cast("long").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
    )


def _sketches(batches: Iterable[pa.RecordBatch], length: int, halves: int) -> Iterator[pa.RecordBatch]:
    """Size, two sums that identify the set, and the half keys of each text."""
    random = np.random.default_rng(7)
    count = 2 * halves * HASHES_PER_HALF
    factors = random.integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    masks = random.integers(0, 2**63, count, dtype=np.uint64)
    for batch in batches:
        for rows, data, offsets in words.blocks(batch.column(1)):
            shingles, bounds = words.shingle_sets(words.split(data, offsets, words.BETWEEN_SPACES), length)
            full = np.flatnonzero(np.diff(bounds))
            first = bounds[:-1][full]
            keys = np.zeros((len(offsets) - 1, 2 * halves), np.uint64)
            sums = np.zeros((len(offsets) - 1, 2), np.uint64)
            if len(full):
                spread = words.mix(shingles + np.uint64(1))
                sums[full, 0] = np.add.reduceat(spread, first)
                sums[full, 1] = np.bitwise_xor.reduceat(spread, first)
                for i in range(count):
                    least = np.minimum.reduceat((shingles ^ masks[i]) * factors[i], first)
                    half = i // HASHES_PER_HALF
                    keys[full, half] = words.mix(keys[full, half] * np.uint64(31) + least + np.uint64(half))
            yield pa.record_batch(
                [
                    batch.column(0)[rows],
                    pa.array(np.diff(bounds), pa.int32()),
                    pa.array(np.ascontiguousarray(sums[:, 0]).view(np.int64)),
                    pa.array(np.ascontiguousarray(sums[:, 1]).view(np.int64)),
                    words.lists(keys.reshape(-1), np.arange(len(keys) + 1) * 2 * halves),
                ],
                ["id", "n_shingles", "sum", "xor", "halves"],
            )


def _table_entries(sets: DataFrame, halves: int) -> DataFrame:
    """Entries of the tables that hold more than one set: ``key``, ``id``, and the entry's smallest id.

    A key can only be shared if both of its halves are, so halves that occur once are left out first.
    """
    single = sets.select("id", F.posexplode("halves").alias("place", "half"))
    shared = single.groupBy("half").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("half")
    side = lambda left: F.collect_list(F.when((F.col("place") < halves) == F.lit(left), F.col("half")))
    both = stored(single.join(shared, "half").groupBy("id").agg(side(True).alias("a"), side(False).alias("b")).where("size(a) > 0 AND size(b) > 0"), "halves")
    entries = both.select("id", "b", F.explode("a").alias("a")).select("id", "a", F.explode("b").alias("b")).select("id", F.xxhash64("a", "b").alias("key"))
    met = entries.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    return stored(entries.join(met.drop("most"), "key"), "entries")


def _sets_of(docs: DataFrame, members: DataFrame, length: int) -> DataFrame:
    """Full shingle sets of the documents that met another one."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in words.blocks(batch.column(1)):
                found = words.shingle_sets(words.split(data, offsets, words.BETWEEN_SPACES), length)
                yield pa.record_batch([batch.column(0)[rows], words.lists(*found)], ["id", "shingles"])

    met = docs.join(members.select("id").distinct(), "id", "left_semi")
    return stored(met.select("id", "text").mapInArrow(sets, "id long, shingles array<long>"), "sets")


def _linked(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components over the pairs of meeting documents that are similar enough."""
    pairs = members.where("id != least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    groups = connected_components(_similar(pairs, sets, percent))
    members = _rare_entries(sets, _apart(members, groups).select("id").distinct(), percent)
    first, last = 1, 1
    while True:
        apart = _apart(members, groups)
        if not (largest := apart.agg(F.max("place")).first()[0]) or largest <= first - 1:
            return groups
        a, b = (apart.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "place", "component", "rank", "size"))) for side in "ab")
        # What two sets can still share from their first common shingle on.
        most = 1 + F.least(F.col("size_a") - F.col("rank_a"), F.col("size_b") - F.col("rank_b"))
        enough = (100 + percent) * most >= percent * (F.col("size_a") + F.col("size_b"))
        pairs = (
            a.where(F.col("place_a").between(first, last))
            .join(b, "key")
            .where(enough & F.expr("place_a < place_b AND component_a != component_b"))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
            .distinct()
        )
        groups = connected_components(groups.union(_similar(pairs, sets, percent)))
        first, last = last + 1, last * 64 + 1


def _rare_entries(sets: DataFrame, ids: DataFrame, percent: int) -> DataFrame:
    """Entries for documents that are still apart, keyed by their rarest shingles.

    With all shingles in one order, two sets that are similar enough share one among the
    first of each. So nothing is lost, and documents that only share a common passage, whose
    shingles come last, no longer meet.
    """
    shingles = sets.join(ids, "id", "left_semi").select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("key"))
    counts = shingles.groupBy("key").count()
    rank = F.row_number().over(Window.partitionBy("id", "size").orderBy("count", "key"))
    rarest = F.col("rank") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    entries = stored(shingles.join(counts, "key").withColumn("rank", rank).where(rarest & (F.col("count") > 1)).select("key", "count", "id", "rank", "size"), "rare-entries")
    # Copies share many shingles; of entries with the same documents the first is enough. It must be
    # the first in the order of the ranks, which tell how much two sets can still share.
    alike = entries.groupBy("key", "count").agg(F.count("*").alias("number"), F.bit_xor(F.xxhash64("id")).alias("ids"), F.min("id").alias("least"))
    first = alike.where("number > 1").groupBy("number", "ids", "least").agg(F.min(F.struct("count", "key")).alias("first")).select("first.key")
    return stored(entries.drop("count").join(first, "key"), "rare-entries")


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Table entries whose documents are in different groups, with each document's place in its entry."""
    now = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_keys = now.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("key")
    apart = stored(now.join(open_keys, "key").withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(CELLS))), "open-entries")
    return stored(numbered(apart, "key", "cell", ["id"], "place").drop("cell").withColumn("place", F.col("place") + 1), "apart")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose full sets are similar enough."""
    left, right = (sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(right, "b").join(left, "a").where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")
