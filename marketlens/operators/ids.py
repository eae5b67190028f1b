"""Dense, ordered surrogate keys without a single-task window.

``row_number()`` over an unpartitioned window would move every new row
through one task.  Instead the rows are range-partitioned and sorted by the
ordering columns (Spark samples the key range, so even one huge snapshot is
split across tasks), each row gets its position inside its partition from
``monotonically_increasing_id``, and a table with one count per partition
(bounded by the partition count, so safe to broadcast) turns positions into
global offsets.

The sorted rows are checkpointed first so that the partition layout used for
the counts is exactly the one the ids are computed on, even if a task is
re-run after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def assign_dense_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    start_after: int = 0,
    id_col: str = "id",
) -> DataFrame:
    """Add ``id_col`` = ``start_after`` + 1-based position of the row in ``order``.

    ``order`` must be a total order over the rows (ties would make positions
    depend on the layout).  Needs the session's checkpoint directory.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        raise RuntimeError(
            "dense id assignment checkpoints its rows: set spark.checkpoint.dir to a "
            "folder every executor can reach"
        )
    ranked = (
        df.orderBy(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    located = ranked.withColumns({
        "__part": F.shiftright(F.col("__mid"), _LOCAL_BITS),
        "__local": F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    counts = located.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(F.lit(0)).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "__part", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset")
    )
    with_ids = located.join(F.broadcast(offsets), on="__part", how="inner")
    return with_ids.withColumn(
        id_col, F.lit(int(start_after)) + F.col("__offset") + F.col("__local") + F.lit(1)
    ).drop("__mid", "__part", "__local", "__offset")
