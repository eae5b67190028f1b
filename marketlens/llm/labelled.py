"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """A document's fold, from 0 to ``folds`` - 1, by the CRC-32 of its id written as text."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(folds))


def among_first(order: Column, most: int, number: Column) -> Column:
    """Whether a row's 64-bit hash is so small that about four times ``most`` of ``number`` rows are.

    Rows are left out by this before they are sorted for a sample, so that the sorting
    task gets no more of them when the table grows.
    """
    share = (F.shiftright(order, 32).cast("double") + 2.0**31) / 2.0**32
    return share * number <= 4 * most


def examples(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, most: int) -> DataFrame:
    """The whole texts of at most ``most`` labelled documents, picked by a hash of the id.

    ``labels`` has the id and label columns, which come back as ``id`` and under their names,
    with ``text``. Documents without a text are not learnt from, and an id that is repeated,
    among the labels or the documents, counts once.
    """
    names = [name for name in labels.columns if name != id_column]
    labels = labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(F.min(F.struct(*names, F.lit(0))).alias("label"))
    labels = labels.withColumn("order", F.xxhash64("id", F.lit("sample")))
    chosen = labels.where(among_first(F.col("order"), most, F.lit(labels.count()))).orderBy("order", "id").limit(most)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.col("text").isNotNull())
    # The sample has a bounded number of small rows.
    found = texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    return found.select("id", *(F.col("label")[name].alias(name) for name in names), "text")
