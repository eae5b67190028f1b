"""Previous-row lookups over long, skewed series without one task per series.

A plain ``lag()`` over ``Window.partitionBy(asset).orderBy(time)`` sends every
observation of an asset to a single task.  One asset can hold a large share
of all rows (the market leader is in every snapshot), so that task would do
most of the work alone.

``with_previous`` splits each series into time buckets:

1. inside each (key, bucket) a windowed ``lag`` finds the previous row;
2. one aggregate row per (key, bucket) keeps the bucket's last row
   (``max_by`` with map-side partial aggregation);
3. a small window over those bucket rows hands each bucket the last row of
   the bucket before it, which is the previous row of the bucket's first row.

The inner window is spread over (key, bucket) and the outer one sees only one
row per bucket, so no task holds more than one bucket of one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_UNIT = "hour"


def time_bucket(col: Column, unit: str = DEFAULT_BUCKET_UNIT) -> Column:
    """Truncate a timestamp to ``unit`` (``minute``, ``hour``, ``day``, ...)."""
    return F.date_trunc(unit, col)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry`` from the previous row, and ``has_prev``.

    Rows are ordered by ``order`` (ascending, no NULLs) within ``keys`` (no
    NULLs; may be empty for one global series).  ``bucket`` must be
    non-decreasing along ``order`` within a key, e.g. a truncation of the first
    ordering column.
    """
    keys = list(keys)
    carried = [*carry, "__present"]
    b = df.withColumns({"__bucket": bucket, "__present": F.lit(True)})
    part = [*keys, "__bucket"]

    last = b.groupBy(*part).agg(
        F.max_by(F.struct(*carried), F.struct(*order)).alias("__last")
    )
    outer = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    before = last.select(
        *part, F.lag("__last").over(outer.orderBy("__bucket")).alias("__before")
    )

    inner = Window.partitionBy(*part).orderBy(*order)
    # A plain equi-join on (key, bucket): when the bucket table is too large to
    # broadcast, the join's hash partitioning is exactly what the inner window
    # needs, so the rows are shuffled once.
    joined = b.join(before, on=part, how="left")
    first_in_bucket = F.lag(F.lit(1)).over(inner).isNull()
    prev = {
        f"{prefix}{c}": F.when(first_in_bucket, F.col(f"__before.{c}")).otherwise(
            F.lag(c).over(inner)
        )
        for c in carried
    }
    out = joined.withColumns(prev)
    out = out.withColumn("has_prev", F.coalesce(F.col(f"{prefix}__present"), F.lit(False)))
    return out.drop("__bucket", "__before", "__present", f"{prefix}__present")
