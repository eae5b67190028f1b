"""Per-asset latest state, merged from stored rows and newly landed rows.

The state has one row per ``coin_id``.  A merge keeps, per asset, the row
with the greatest ``extracted_at`` over the stored state and the incoming
rows; on a tie an incoming row beats a stored one, then the greater
``batch_id`` wins, then the lower ``src_pos`` (between history rows, the
greater id).  The choice is one ``max_by`` aggregation over the union, which combines map-side,
so a hot asset costs no more than any other.  Merging the same input again
gives the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = [
    "coin_id", "symbol", "name", "current_price", "market_cap", "market_cap_rank",
    "momentum_signal", "coin_category", "extracted_at", "batch_id",
]
_VALUES = STATE_COLUMNS[1:]


def _candidates(rows: DataFrame, incoming: bool) -> DataFrame:
    rows = rows.filter(F.col("coin_id").isNotNull() & F.col("extracted_at").isNotNull())
    if incoming:
        tie = F.struct(F.lit(1).alias("src"), F.col("batch_id").alias("b"),
                       (F.col("id") if "id" in rows.columns else -F.col("src_pos")).alias("p"))
    else:
        tie = F.struct(F.lit(0).alias("src"), F.col("batch_id").alias("b"),
                       F.col("id").alias("p"))
    return rows.select(
        "coin_id",
        F.struct(F.col("extracted_at").alias("t"), tie.alias("tie")).alias("_rank"),
        F.struct(*_VALUES).alias("_row"),
    )


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Latest state per asset after merging ``incoming`` into ``stored``.

    ``stored`` is either history rows (with ``id``) or a previous state (whose
    rows carry ``id`` NULL); ``incoming`` are typed enriched rows or history rows.
    """
    if "id" not in stored.columns:
        stored = stored.withColumn("id", F.lit(None).cast("bigint"))
    both = _candidates(stored, False).unionByName(_candidates(incoming, True))
    return (
        both.groupBy("coin_id")
        .agg(F.max_by("_row", "_rank").alias("_latest"))
        .select("coin_id", *[F.col(f"_latest.{c}").alias(c) for c in _VALUES])
    )


UPSERT_ASSET_LATEST_SQL = """
WITH inc AS (SELECT * FROM processed_quotes
             QUALIFY row_number() OVER (PARTITION BY batch_id, src_pos) = 1),
cand AS (
  SELECT coin_id, symbol, name, current_price, market_cap, market_cap_rank,
         momentum_signal, coin_category, extracted_at, batch_id,
         0 AS src, batch_id AS b, id AS p
  FROM coin_history WHERE coin_id IS NOT NULL AND extracted_at IS NOT NULL
  UNION ALL
  SELECT coin_id, symbol, name, current_price, market_cap,
         CAST(market_cap_rank AS BIGINT), momentum_signal, coin_category,
         strptime(trim(extracted_at), '%Y-%m-%d %H:%M:%S'), batch_id, 1, batch_id, -src_pos
  FROM inc WHERE coin_id IS NOT NULL AND extracted_at IS NOT NULL)
SELECT coin_id, symbol, name, current_price, market_cap, market_cap_rank, momentum_signal,
       coin_category, extracted_at, batch_id
FROM cand
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY extracted_at DESC, src DESC,
                           b DESC, p DESC) = 1
"""
