"""Scores of whole texts under a log-bilinear neural language model.

A word belongs to one of a few hundred classes: the most frequent words have a class each,
the others share one with words of the same first letters. The network predicts a word's
class from the vectors of the three words before it, which is one linear map per place and
one product with all class vectors; it is trained by noise-contrastive estimation, first
on a sample and then by every task on all its training texts, whose weights are averaged, and
scored with the full, normalised sum over classes. Within a class a word has its smoothed
share of the corpus counts, so the probabilities of all words, and of one unseen word per
class, add up to 1.

Counts cover the whole training part of the corpus. The most frequent words' counts go to
every task; the other words of the texts are joined with the rest of the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import words
from marketlens.llm.frequent import most_frequent
from marketlens.llm.labelled import examples
from marketlens.llm.store import bound_batches, stored

OWN_CLASSES, SHARED_CLASSES = 160, 96
CONTEXT, DIMENSIONS = 3, 32
#: Texts that the network starts with, and their greatest length.
SAMPLE_ROWS, LONGEST_BYTES = 5_000, 20_000
#: Words whose counts every task holds, 20 bytes each.
FREQUENT_WORDS = 200_000
PREFIX_BYTES = 3
_END = np.uint64(0)
_COUNTED_AT_ONCE = 4_000_000


class Counts(NamedTuple):
    """Frequent words in order with counts and classes, and what the counts sum to."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_totals: np.ndarray
    total: float


class Network(NamedTuple):
    inputs: np.ndarray
    maps: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray


def score_texts(docs: DataFrame, learnable: Column, id_column: str = "doc_id", text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add the log10 probability of each whole text under models of the ``learnable`` rows.

    A text is its words between white space, ASCII capitals as small letters, and one end.
    Adds ``n_tokens``, ``n_known`` (tokens that occur in the learnable rows), ``train_tokens``,
    ``base_score`` (every token by its smoothed frequency alone) and ``score`` (the neural
    model); columns of these names and the text column are left out. Null texts are empty.
    Network and counts learn from all of these rows; the network starts with at most
    ``sample_rows`` of them, and varies a little with how Spark splits the rows into tasks.
    With nothing to learn from, every token counts as unseen.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    bound_batches(docs.sparkSession)
    docs = docs.drop(*added)
    training = docs.where(learnable)
    counts = stored(_count(training.select(text_column)), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    known = _frequent(counts, tokens, distinct)
    # Long texts would fill the driver; they are learnt from with all others afterwards.
    short = docs.where(F.octet_length(text_column) <= LONGEST_BYTES)
    texts = examples(short, training.select(id_column), id_column, text_column, sample_rows).orderBy("id").select("text").toArrow().column(0)
    network = train_on_all(training.select(text_column), known, train(known, texts))
    scored = stored(_scored(docs, text_column, known, network).withColumn("_row", F.monotonically_increasing_id()), "scores")
    rare = (
        scored.select("_row", F.explode("_rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("_row")
        .agg(F.count("count").alias("_seen"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("_sum"))
    )
    more = F.coalesce("_sum", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        *(column for column in docs.columns if column != text_column),
        "n_tokens",
        (F.col("n_known") + F.coalesce("_seen", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def _texts(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Token hashes with an end after each text, the tokens' shared classes, and the texts' bounds."""
    for rows, data, offsets in words.blocks(texts):
        found = words.split(data, offsets, words.BETWEEN_SPACES)
        ends = found.bounds[1:]
        shared = (words.prefixes(found, PREFIX_BYTES) % np.uint64(SHARED_CLASSES)).astype(np.int64)
        yield rows, np.insert(found.hashes, ends, _END), np.insert(shared, ends, 0), found.bounds + np.arange(len(found.bounds))


def _count(texts: DataFrame) -> DataFrame:
    """Number of occurrences of every token, and its shared class."""

    def summed(parts: list[np.ndarray]) -> pa.RecordBatch:
        tokens, shared = np.concatenate(parts, 1)
        order = np.argsort(tokens)
        tokens, shared = tokens[order], shared[order]
        first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        each = np.diff(np.append(first, len(tokens)))
        return pa.record_batch([pa.array(tokens[first].view(np.int64)), pa.array(shared[first].view(np.int64)), pa.array(each)], ["word", "shared", "count"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, tokens, shared, _ in _texts(batch.column(0)):
                parts.append(np.stack([tokens, shared.view(np.uint64)]))
                held += len(tokens)
                if held >= _COUNTED_AT_ONCE:
                    yield summed(parts)
                    parts, held = [], 0
        if parts:
            yield summed(parts)

    rows = texts.mapInArrow(count, "word long, shared long, count long")
    return rows.groupBy("word", "shared").agg(F.sum("count").alias("count"))


def _frequent(counts: DataFrame, tokens: int, distinct: int) -> Counts:
    top = most_frequent(counts, FREQUENT_WORDS, "word").toPandas().sort_values(["count", "word"], ascending=[False, True])
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    classes = top["shared"].to_numpy(np.int64) + OWN_CLASSES
    classes[:OWN_CLASSES] = np.arange(min(OWN_CLASSES, len(classes)))
    number = top["count"].to_numpy(float)
    totals = np.full(OWN_CLASSES + SHARED_CLASSES, 0.5)
    for shared, count, words_of in counts.groupBy("shared").agg(F.sum("count"), F.count("*")).collect():
        totals[OWN_CLASSES + shared] += count + 0.5 * words_of
    own = top["shared"].to_numpy(np.int64)[:OWN_CLASSES] + OWN_CLASSES
    np.subtract.at(totals, own, number[:OWN_CLASSES] + 0.5)
    # A word that is a class of its own has all of that class.
    totals[: len(own)] = number[:OWN_CLASSES] + 0.5
    order = np.argsort(hashes)
    return Counts(hashes[order], number[order], classes[order], totals, tokens + 0.5 * (distinct + 1))


def _known(known: Counts, tokens: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each token is frequent, its count if so, and its class."""
    if not len(known.hashes):
        return np.zeros(len(tokens), bool), np.zeros(len(tokens)), shared + OWN_CLASSES
    at = np.minimum(np.searchsorted(known.hashes, tokens), len(known.hashes) - 1)
    frequent = known.hashes[at] == tokens
    return frequent, np.where(frequent, known.counts[at], 0), np.where(frequent, known.classes[at], shared + OWN_CLASSES)


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Classes of the tokens before each token; before a text stands one more class."""
    start = OWN_CLASSES + SHARED_CLASSES
    place = np.arange(len(classes)) - np.repeat(bounds[:-1], np.diff(bounds))
    before = np.full((len(classes), CONTEXT), start)
    for step in range(1, CONTEXT + 1):
        inside = np.flatnonzero(place >= step)
        before[inside, step - 1] = classes[inside - step]
    return before


def train(known: Counts, texts: pa.Array, epochs: int = 2) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Weights after learning from the sample, and the sums of squared slopes that set their pace."""
    random = np.random.default_rng(11)
    size = OWN_CLASSES + SHARED_CLASSES
    weights = [
        random.normal(0, 0.1, (size + 1, DIMENSIONS)),
        np.stack([np.eye(DIMENSIONS) / (i + 1) for i in range(CONTEXT)]),
        random.normal(0, 0.1, (size, DIMENSIONS)),
        np.log(known.class_totals / known.class_totals.sum()),
    ]
    squares = [np.full_like(w, 1e-2) for w in weights]
    for _ in range(epochs):
        for _, tokens, shared, bounds in _texts(texts):
            _learn(known, weights, squares, _known(known, tokens, shared)[2], bounds, random)
    return weights, squares


def train_on_all(texts: DataFrame, known: Counts, start: tuple[list[np.ndarray], list[np.ndarray]]) -> Network:
    """Go on learning in every task from all its texts, and average the weights by numbers of tokens."""
    shared_start = texts.sparkSession.sparkContext.broadcast((known, start))

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared_start.value
        weights, squares = ([w.copy() for w in part] for part in start)
        random, seen = np.random.default_rng(12), 0
        for batch in batches:
            for _, tokens, shared, bounds in _texts(batch.column(0)):
                _learn(known, weights, squares, _known(known, tokens, shared)[2], bounds, random)
                seen += len(tokens)
        if seen:
            flat = np.concatenate([w.reshape(-1) for w in weights])
            yield pa.record_batch([pa.array([seen]), words.lists(flat, np.array([0, len(flat)]))], ["tokens", "weights"])

    learnt = texts.mapInArrow(learn, "tokens long, weights array<double>").select("tokens", F.posexplode("weights").alias("place", "weight"))
    mean = learnt.groupBy("place").agg((F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")).alias("weight")).toPandas()
    flat = np.concatenate([w.reshape(-1) for w in start[0]])
    flat[mean["place"].to_numpy(int)] = mean["weight"].to_numpy(float)
    parts = np.split(flat, np.cumsum([w.size for w in start[0]])[:-1])
    return Network(*(part.reshape(w.shape).astype(np.float32) for part, w in zip(parts, start[0])))


def _learn(known: Counts, weights: list[np.ndarray], squares: list[np.ndarray], target: np.ndarray, bounds: np.ndarray, random: np.random.Generator, batch: int = 512, noise: int = 64) -> None:
    """Tell the words of some texts from random ones, each batch sharing its random words."""
    size = OWN_CLASSES + SHARED_CLASSES
    share = known.class_totals / known.class_totals.sum()
    odds = np.log(noise * share)
    before = _contexts(target, bounds)
    order = random.permutation(len(target))
    steps = np.array_split(order, max(1, len(order) // batch))
    drawn = random.choice(size, (len(steps), noise), p=share)
    across = np.arange(DIMENSIONS)

    def summed(rows: np.ndarray, classes: np.ndarray, number: int) -> np.ndarray:
        places = (classes[:, None] * DIMENSIONS + across).reshape(-1)
        return np.bincount(places, rows.reshape(-1), number * DIMENSIONS).reshape(number, DIMENSIONS)

    for rows, false in zip(steps, drawn):
        inputs, maps, outputs, biases = weights
        true, context = target[rows], before[rows]
        tables = inputs @ maps
        guess = sum(tables[i][context[:, i]] for i in range(CONTEXT))
        # The log odds of a real word against `noise` random ones.
        real = (guess * outputs[true]).sum(1) + biases[true] - odds[true]
        fake = guess @ outputs[false].T + biases[false] - odds[false]
        real, fake = 1 / (1 + np.exp(-real)) - 1, 1 / (1 + np.exp(-fake))
        back = real[:, None] * outputs[true] + fake @ outputs[false]
        by_class = np.stack([summed(back, context[:, i], size + 1) for i in range(CONTEXT)])
        slopes = [
            (by_class @ maps.transpose(0, 2, 1)).sum(0),
            inputs.T @ by_class,
            summed(real[:, None] * guess, true, size) + summed(fake.T @ guess, false, size),
            np.bincount(true, real, size) + np.bincount(false, fake.sum(0), size),
        ]
        for w, slope, square in zip(weights, slopes, squares):
            slope /= len(rows)
            square += slope**2
            w -= 0.1 * slope / np.sqrt(square)


def class_scores(network: Network, classes: np.ndarray, before: np.ndarray, step: int = 2048) -> np.ndarray:
    """Log10 probability of each token's class after its context."""
    tables = np.stack([network.inputs @ place for place in network.maps])
    scores = np.empty(len(classes))
    for first in range(0, len(classes), step):
        rows = slice(first, first + step)
        guess = sum(table[before[rows, i]] for i, table in enumerate(tables))
        logits = guess @ network.outputs.T
        logits += network.biases
        own = logits[np.arange(len(logits)), classes[rows]]
        top = logits.max(1)
        logits -= top[:, None]
        scores[rows] = own - top - np.log(np.exp(logits, out=logits).sum(1))
    return scores / np.log(10)


def _scored(docs: DataFrame, text_column: str, known: Counts, network: Network) -> DataFrame:
    """Scores without the counts of rare words, and those words."""
    shared_model = docs.sparkSession.sparkContext.broadcast((known, network))
    kept = [field for field in docs.schema if field.name != text_column]
    added = {"n_tokens": T.LongType(), "n_known": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType(), "_rare": T.ArrayType(T.LongType())}

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, network = shared_model.value
        for batch in batches:
            for rows, tokens, shared, bounds in _texts(batch.column(text_column)):
                frequent, counts, classes = _known(known, tokens, shared)
                share = np.where(frequent, np.log10(counts + 0.5), 0)
                model = class_scores(network, classes, _contexts(classes, bounds)) + share - np.log10(known.class_totals[classes])
                sums = lambda values: np.add.reduceat(values, bounds[:-1])
                size = np.diff(bounds)
                rare = np.flatnonzero(~frequent)
                new = [pa.array(size), pa.array(sums(frequent.astype(np.int64))), pa.array(sums(share) - size * np.log10(known.total)), pa.array(sums(model))]
                new.append(words.lists(tokens[rare], np.searchsorted(rare, bounds)))
                yield pa.record_batch([*(batch.column(field.name)[rows] for field in kept), *new], [*(field.name for field in kept), *added])

    return docs.mapInArrow(score, T.StructType([*kept, *(T.StructField(*field) for field in added.items())]))
