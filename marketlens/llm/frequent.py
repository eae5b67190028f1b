"""Bounded tables of the most frequent values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps per power of two in the histogram of counts, and parts of a step that holds too many values.
_STEPS, _PARTS = 64, 1024


def most_frequent(counts: DataFrame, most: int, value: str, count: str = "count") -> DataFrame:
    """The rows of ``counts`` with the largest counts, at most ``most`` of them.

    A histogram of the counts gives the cut-off, so what reaches the driver does not depend
    on the number of partitions, as it would with a sort and limit. Of values in the histogram
    step that the cut-off falls into, a part is kept by a hash of ``value``.
    """
    step = F.floor(F.log2(F.col(count).cast("double")) * _STEPS)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("rows"), F.min(count).alias("least"), F.max(count).alias("largest"))
    above, least = 0, None
    for row in steps.orderBy(F.desc("step")).collect():
        if above + row["rows"] > most:
            return _with_part(counts, most - above, value, count, row["least"], row["largest"])
        above, least = above + row["rows"], row["least"]
    return counts if least is None else counts.where(F.col(count) >= least)


def _with_part(counts: DataFrame, room: int, value: str, count: str, least: int, largest: int) -> DataFrame:
    part = F.pmod(F.xxhash64(value, F.lit("part")), F.lit(_PARTS))
    inside = counts.where(F.col(count).between(least, largest)).groupBy(part.alias("part")).count()
    parts = 0
    for row in inside.orderBy("part").collect():
        room -= row["count"]
        if room < 0:
            break
        parts = row["part"] + 1
    return counts.where((F.col(count) > largest) | ((F.col(count) >= least) & (part < parts)))
