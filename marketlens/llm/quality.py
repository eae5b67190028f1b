"""Quality scores from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector that follows from its hash. A word's own
vector is the sum of the index vectors of its neighbours in all documents, so words
used alike have similar vectors. A document is the mean of its words' vectors, with the
share of words said twice in a row; a two-layer network turns that into a score, and one temperature, fitted on rows that the network has
not seen, makes the scores usable as probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import words
from marketlens.llm.frequent import most_frequent
from marketlens.llm.labelled import examples
from marketlens.llm.store import bound_batches, stored

DIMENSIONS = 64
NEIGHBOURS = 2
SAMPLE_ROWS = 8_000
VOCABULARY = 50_000
#: Words whose vectors are summed and sent together.
CHUNK_WORDS = 256
_COUNTED_AT_ONCE = 4_000_000
HIDDEN = 32


class Vectors(NamedTuple):
    """Hashes of the frequent words in order, and their vectors."""

    hashes: np.ndarray
    rows: np.ndarray


class Network(NamedTuple):
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``score``, the probability that a document has label 1, to every document.

    ``labels`` has the id and a label of 0 or 1; at most ``sample_rows`` of them are learnt
    from, while word vectors come from all of ``docs``. Equal texts get equal scores. Null and empty texts get the score of a text
    without words. Labels that are null or have no document are ignored; with labels of one
    kind only, or none, every score is that label's share, or 0.5. A column ``score`` in
    ``docs`` is replaced.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("score")
    fields = T.StructType([*docs.schema, T.StructField("score", T.DoubleType())])
    vectors = word_vectors(docs.select(text_column))
    labels = labels.select(id_column, F.col(label_column).alias("label")).where("label IN (0, 1)")
    inputs, truth = _learnt(examples(docs, labels, id_column, text_column, sample_rows), vectors)
    if len(set(truth)) < 2:
        return docs.withColumn("score", F.lit(float(truth.mean()) if len(truth) else 0.5))
    network = train(inputs, truth)
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))
    return docs.mapInArrow(_scorer(shared, text_column), fields)


def _learnt(rows: DataFrame, vectors: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """What the network sees of each example, and its label. Texts stay on the executors."""
    shared = rows.sparkSession.sparkContext.broadcast(vectors)

    def see(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, found in _words(batch.column("text")):
                inputs = pa.array([row.tobytes() for row in pooled(shared.value, found)], pa.binary())
                yield pa.record_batch([batch.column("id")[some].cast(pa.string()), batch.column("label")[some].cast(pa.float64()), inputs], ["id", "label", "inputs"])

    seen = rows.mapInArrow(see, "id string, label double, inputs binary").toArrow().sort_by("id")
    inputs = np.frombuffer(b"".join(seen.column("inputs").to_pylist()), np.float32)
    return inputs.reshape(len(seen), DIMENSIONS + 4), seen.column("label").to_numpy()


def _scorer(shared, text_column: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in batches:
            for rows, found in _words(batch.column(text_column)):
                scores = predict(network, pooled(vectors, found))
                yield pa.record_batch([*(column[rows] for column in batch.columns), pa.array(scores)], [*batch.schema.names, "score"])

    return score


def _words(texts: pa.Array) -> Iterator[tuple[slice, words.Words]]:
    for rows, data, offsets in words.blocks(texts, words.BLOCK_BYTES // 4):
        yield rows, words.split(data, offsets, words.WORDS_AND_SIGNS, fold=False)


def _index_vectors(hashes: np.ndarray) -> np.ndarray:
    """Eight entries of 1 or -1 per word, at places and with signs given by its hash."""
    index = np.zeros((len(hashes), DIMENSIONS), np.int8)
    row = np.arange(len(hashes))
    for i in range(8):
        bits = words.mix(hashes + np.uint64(i + 1))
        index[row, bits % np.uint64(DIMENSIONS)] += np.where(bits >> np.uint64(63), 1, -1)
    return index


def word_vectors(texts: DataFrame) -> Vectors:
    """Vectors of the most frequent words of a text column, from all words next to them."""
    counts = stored(texts.mapInArrow(_counted, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    frequent = most_frequent(counts, VOCABULARY, "word").select("word").toPandas()["word"]
    hashes = np.sort(frequent.to_numpy(np.int64).view(np.uint64))
    shared = texts.sparkSession.sparkContext.broadcast(hashes)
    sums = texts.mapInArrow(lambda batches: _neighbour_sums(batches, shared.value), "chunk int, sums binary")
    rows = np.zeros((len(hashes), DIMENSIONS), np.float32)
    for chunk, data in sums.repartition("chunk").mapInArrow(_directions, "chunk int, rows binary").collect():
        part = rows[chunk * CHUNK_WORDS : (chunk + 1) * CHUNK_WORDS]
        part[:] = np.frombuffer(data, np.float32).reshape(-1, DIMENSIONS)[: len(part)]
    return Vectors(hashes, rows)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summed(parts: list[np.ndarray]) -> pa.RecordBatch:
        seen, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.record_batch([pa.array(seen.view(np.int64)), pa.array(counts)], ["word", "count"])

    parts, held = [], 0
    for batch in batches:
        for _, found in _words(batch.column(0)):
            parts.append(found.hashes)
            held += len(found.hashes)
            if held >= _COUNTED_AT_ONCE:
                yield summed(parts)
                parts, held = [], 0
    if parts:
        yield summed(parts)


def _indexes(index: np.ndarray, place: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Index vector of every word of some texts; ``index`` has those of the frequent words."""
    other = np.flatnonzero(place == len(index))
    seen, inverse = np.unique(hashes[other], return_inverse=True)
    place = place.copy()
    place[other] += inverse
    return np.concatenate([index, _index_vectors(seen)])[place]


def _around(found: words.Words, own: np.ndarray) -> np.ndarray:
    """Sum of the index vectors next to every word, within its text."""
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    around = np.zeros_like(own)
    for step in range(1, NEIGHBOURS + 1):
        near = (text[step:] == text[:-step])[:, None]
        around[step:] += own[:-step] * near
        around[:-step] += own[step:] * near
    return around


def _neighbour_sums(batches: Iterable[pa.RecordBatch], hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of the neighbours' index vectors over the texts of a task, in chunks of words."""
    index = _index_vectors(hashes)
    chunks = len(hashes) // CHUNK_WORDS + 1
    sums = np.zeros((chunks * CHUNK_WORDS, DIMENSIONS), np.int64)
    for batch in batches:
        for _, found in _words(batch.column(0)):
            place = _places(hashes, found.hashes)
            around = _around(found, _indexes(index, place, found.hashes))
            order = np.argsort(place, kind="stable")
            known, first = np.unique(place[order], return_index=True)
            if len(known):
                sums[known] += np.add.reduceat(around[order], first, dtype=np.int32)
    for chunk, part in enumerate(sums.reshape(chunks, -1)):
        if part.any():
            yield pa.record_batch([pa.array([chunk], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["chunk", "sums"])


def _directions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Total of each chunk's sums, every word's vector scaled to length 1."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(data.as_buffer(), np.int64)
            totals[chunk] = totals[chunk] + part if chunk in totals else part.copy()
    for chunk, total in totals.items():
        rows = total.reshape(-1, DIMENSIONS).astype(np.float32)
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)
        yield pa.record_batch([pa.array([chunk], pa.int32()), pa.array([rows.tobytes()], pa.binary())], ["chunk", "rows"])


def _places(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.searchsorted(hashes, wanted)
    known = np.append(hashes, hashes[-1:])[at] == wanted if len(hashes) else np.zeros(len(at), bool)
    return np.where(known, at, len(hashes))


def _vectors_of(vectors: Vectors, found: words.Words) -> np.ndarray:
    """The vector of every word of some texts.

    A word that is not among the frequent ones gets the direction of the words around it where
    it stands, which is what a word that occurs once in all documents has for its vector.
    """
    place = _places(vectors.hashes, found.hashes)
    other = np.flatnonzero(place == len(vectors.rows))
    if not len(other):
        return vectors.rows[place]
    result = np.concatenate([vectors.rows, np.zeros((1, DIMENSIONS), np.float32)])[place]
    text = np.searchsorted(found.bounds, other, "right") - 1
    around = np.zeros((len(other), DIMENSIONS), np.float32)
    for step in (*range(-NEIGHBOURS, 0), *range(1, NEIGHBOURS + 1)):
        near = other + step
        inside = np.flatnonzero((near >= found.bounds[text]) & (near < found.bounds[text + 1]))
        around[inside] += _index_vectors(found.hashes[near[inside]])
    result[other] = around / np.maximum(np.linalg.norm(around, axis=1, keepdims=True), 1e-6)
    return result


def pooled(vectors: Vectors, found: words.Words) -> np.ndarray:
    """Mean word vector of each text, its length, whether there are words at all, and
    the shares of words that repeat the word before them or the one before that."""
    sizes = np.diff(found.bounds)
    means = np.zeros((len(sizes), DIMENSIONS + 4), np.float32)
    full = np.flatnonzero(sizes)
    if len(full):
        sums = np.add.reduceat(_vectors_of(vectors, found), found.bounds[:-1][full])
        means[full, :DIMENSIONS] = sums / sizes[full, None]
    means[:, DIMENSIONS] = np.linalg.norm(means, axis=1)
    means[full, DIMENSIONS + 1] = 1
    for step in (1, 2):
        again = np.flatnonzero(found.hashes[step:] == found.hashes[:-step])
        text = np.searchsorted(found.bounds, again, "right") - 1
        inside = again + step < found.bounds[text + 1]
        means[:, DIMENSIONS + 1 + step] = np.bincount(text[inside], minlength=len(sizes)) / np.maximum(sizes, 1)
    return means


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logits(layers: tuple, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def train(x: np.ndarray, truth: np.ndarray, epochs: int = 60, batch: int = 256) -> Network:
    """Fit the network by Adam on four fifths of the rows and its temperature on the others."""
    random = np.random.default_rng(3)
    centre, spread = x.mean(0), x.std(0) + 1e-3
    x = (x - centre) / spread
    order = random.permutation(len(x))
    rest, fit = order[: len(x) // 5], order[len(x) // 5 :]
    layers = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    step = 0
    for epoch in range(epochs):
        fit = random.permutation(fit)
        for rows in np.array_split(fit, max(1, len(fit) // batch)):
            step += 1
            hidden, logit = _logits(layers, x[rows])
            error = (_sigmoid(logit) - truth[rows]) / max(1, len(rows))
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            for w, g, (m, v) in zip(layers, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    logit = _logits(layers, x[rest])[1]
    grid = np.geomspace(0.25, 8, 41)
    loss = [-np.log(np.where(truth[rest] > 0, p := _sigmoid(logit / t), 1 - p) + 1e-12).sum() for t in grid]
    return Network(centre, spread, tuple(layers), float(grid[np.argmin(loss)]))


def predict(network: Network, x: np.ndarray) -> np.ndarray:
    return _sigmoid(_logits(network.layers, (x - network.centre) / network.spread)[1] / network.temperature)
