"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, cell: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 in column ``name``, by ``cell`` and then by ``order``.

    Each cell is sorted on its own and starts after the rows of the cells before it,
    so that even a group with most of the rows is spread over many tasks.
    """
    before = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, cell).count().select(group, cell, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, cell).orderBy(*order))
    return rows.join(starts, [group, cell]).withColumn(name, F.col("_start") + place - 1).drop("_start")
