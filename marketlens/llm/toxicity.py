"""Toxicity by a chain of linear classifiers.

One logistic model per category, in order: each sees the words of a text and the
probabilities that the earlier models gave it. While learning, those probabilities come
from models that have not seen the row, so that a later model does not trust them more
than it should. Words count whole and by their first letters, which carries a verdict over
to inflected and compound forms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import words
from marketlens.llm.labelled import examples
from marketlens.llm.store import bound_batches

BUCKETS = 1 << 18
PREFIX_BYTES = (4, 6)
SAMPLE_ROWS = 5_000
FOLDS = 3


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    learn_from: DataFrame | None = None,
) -> DataFrame:
    """Add the probability of each category, in ``scores``, to every document.

    ``labels`` has the id and a column of 0 or 1 for each category; rows with a null among
    them are ignored, and at most ``sample_rows`` are learnt from. Their texts are those of
    ``learn_from``, by default of ``docs``. ``scores`` is an array in
    the order of ``categories`` and replaces a column of that name. Scores depend on the text
    alone; null and empty texts get those of a text without words. Without any labels every
    score is 0.5.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("scores")
    fields = T.StructType([*docs.schema, T.StructField("scores", T.ArrayType(T.DoubleType()))])
    labels = labels.select(id_column, F.array(*(F.col(name).cast("double") for name in categories)).alias("truth"), *categories).dropna().drop(*categories)
    chain = train_chain(*_learnt(examples(docs if learn_from is None else learn_from, labels, id_column, text_column, sample_rows), len(categories)))
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in _texts(batch.column(text_column)):
                scores = predict(shared.value, *features(found))
                column = pa.ListArray.from_arrays(np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1], scores.reshape(-1))
                yield pa.record_batch([*(old[rows] for old in batch.columns), column], [*batch.schema.names, "scores"])

    return docs.mapInArrow(score, fields)


def _texts(texts: pa.Array) -> Iterator[tuple[slice, words.Words]]:
    for rows, data, offsets in words.blocks(texts):
        yield rows, words.split(data, offsets, words.WORDS_AND_SIGNS)


def features(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word beginnings, text by text, and where each text's begin."""
    kinds = [found.hashes, *(words.prefixes(found, length) for length in PREFIX_BYTES)]
    return (np.stack(kinds, 1) % np.uint64(BUCKETS)).astype(np.int32).reshape(-1), found.bounds * len(kinds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _learnt(rows: DataFrame, categories: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of an example and a bucket that its text uses, each once, and the examples' labels.

    Texts stay on the executors, which send the buckets.
    """

    def see(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, found in _texts(batch.column("text")):
                buckets, bounds = features(found)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                text, buckets = np.divmod(words.distinct(text * BUCKETS + buckets), BUCKETS)
                lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(bounds))).astype(np.int32), buckets.astype(np.int32))
                yield pa.record_batch([batch.column("id")[some].cast(pa.string()), batch.column("truth")[some], lists], ["id", "truth", "buckets"])

    seen = rows.mapInArrow(see, "id string, truth array<double>, buckets array<int>").toArrow().sort_by("id").combine_chunks()
    truth = seen.column("truth").combine_chunks().flatten().to_numpy().reshape(-1, categories)
    buckets = seen.column("buckets").combine_chunks()
    text = np.repeat(np.arange(len(seen), dtype=np.int32), buckets.value_lengths().to_numpy())
    return text, buckets.flatten().to_numpy(), truth


def train_chain(text: np.ndarray, buckets: np.ndarray, truth: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each category the weights of the buckets, and of the constant and earlier scores."""
    count = len(truth)
    fold = np.random.default_rng(5).integers(0, FOLDS, count)
    earlier = np.ones((count, 1))
    chain = []
    for category in range(truth.shape[1]):
        known = truth[:, category]
        chain.append(_fit(text, buckets, earlier, known, np.ones(count, bool)))
        if category + 1 < truth.shape[1]:
            unseen = np.zeros(count)
            for i in range(FOLDS):
                weights, rest = _fit(text, buckets, earlier, known, fold != i)
                unseen[fold == i] = _sigmoid(np.bincount(text, weights[buckets], count) + earlier @ rest)[fold == i]
            earlier = np.column_stack([earlier, unseen])
    return chain


def _fit(text: np.ndarray, buckets: np.ndarray, earlier: np.ndarray, truth: np.ndarray, rows: np.ndarray, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression on buckets weighted by how differently the two classes use them."""
    yes, no = (np.bincount(buckets[(rows & (truth == kind))[text]], minlength=BUCKETS) for kind in (1, 0))
    n_yes, n_no = max(1, (rows & (truth == 1)).sum()), max(1, (rows & (truth == 0)).sum())
    ratio = np.log((yes + 0.5) / (n_yes + 1)) - np.log((no + 0.5) / (n_no + 1))
    # Only clear differences say something; the noise of all other words would drown them.
    clear = (yes - (yes + no) * n_yes / (n_yes + n_no)) ** 2 > 25 * ((yes + no) * n_yes * n_no / (n_yes + n_no) ** 2 + 0.2)
    ratio = np.where(clear, ratio, 0)
    held = rows[text] & clear[buckets]
    text, kept = text[held], np.flatnonzero(clear)
    buckets = np.searchsorted(kept, buckets[held])
    weights, rest = np.zeros(len(kept)), np.zeros(earlier.shape[1])
    squares, rest_squares = np.full(len(kept), 1e-3), np.full(len(rest), 1e-3)
    for _ in range(steps if rows.any() else 0):
        error = (_sigmoid(np.bincount(text, (weights * ratio[kept])[buckets], len(truth)) + earlier @ rest) - truth) * rows / rows.sum()
        slope = np.bincount(buckets, error[text], len(kept)) * ratio[kept] + 1e-5 * weights
        slope_rest = earlier.T @ error
        squares += slope**2
        rest_squares += slope_rest**2
        weights -= 0.3 * slope / np.sqrt(squares)
        rest -= 0.3 * slope_rest / np.sqrt(rest_squares)
    ratio[kept] *= weights
    return ratio, rest


def predict(chain: list[tuple[np.ndarray, np.ndarray]], buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probabilities of all categories for each text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    used = np.zeros(BUCKETS, bool)
    for weights, _ in chain:
        used |= weights != 0
    some = used[buckets]
    pairs = words.distinct(text[some] * BUCKETS + buckets[some])
    text, buckets = pairs // BUCKETS, pairs % BUCKETS
    scores = np.ones((len(bounds) - 1, 1))
    for weights, rest in chain:
        scores = np.column_stack([scores, _sigmoid(np.bincount(text, weights[buckets], len(scores)) + scores @ rest)])
    return scores[:, 1:]
