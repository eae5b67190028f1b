"""Per-snapshot summaries of cleaned and enriched rows.

All of them are keyed by ``batch_id``.  Counts and totals are single grouped
aggregations (partial aggregation runs map-side); the top-k summaries use a
ranked window with a rank filter, which Spark turns into a per-partition
group limit before the shuffle, so a large snapshot ships at most k rows per
input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import sql_text as _S
from marketlens.functions.numeric import round_even, safe_divide
from marketlens.operators.cleaning import DISTINCT_RAW_SQL, distinct_rows
from marketlens.operators.indicators import ENRICHED_ROWS_SQL, dominance

DEFAULT_SYMBOL = "BTC"


def snapshot_totals(enriched: DataFrame) -> DataFrame:
    """Per snapshot: number of cleaned assets and their total cap (0 when none)."""
    return enriched.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("asset_count"),
        F.coalesce(F.sum("market_cap"), F.lit(0.0)).alias("total_market_cap"),
    )


def signal_counts(enriched: DataFrame) -> DataFrame:
    """Per snapshot: how many rows are ``strong_buy`` and how many ``sell``."""
    return enriched.groupBy("batch_id").agg(
        F.count_if(F.col("momentum_signal") == "strong_buy").alias("strong_buy_count"),
        F.count_if(F.col("momentum_signal") == "sell").alias("sell_count"),
    )


def momentum_breakdown(enriched: DataFrame) -> DataFrame:
    """Per snapshot and signal present: the number of rows."""
    return enriched.groupBy("batch_id", "momentum_signal").agg(
        F.count(F.lit(1)).alias("signal_count")
    )


def top_volatility(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Per snapshot: the k rows with the highest volatility, earlier rows first on ties."""
    w = Window.partitionBy("batch_id").orderBy(
        F.col("volatility_score").desc_nulls_last(), F.col("src_pos").asc()
    )
    return (
        enriched.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .select("batch_id", "src_pos", "symbol", "volatility_score", "pct_change_24h")
    )


def symbol_dominance(enriched: DataFrame, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Per snapshot holding ``symbol``: dominance of its first such row.

    The symbol is compared exactly.  Two assets may share a ticker; only the
    row with the lowest ``src_pos`` counts.  Snapshots without it have no row.
    """
    first = F.min_by(
        F.struct("coin_id", "market_dominance_pct"), F.col("src_pos")
    ).alias("_first")
    return (
        enriched.filter(F.col("symbol") == F.lit(symbol))
        .groupBy("batch_id")
        .agg(first)
        .select("batch_id", "_first.coin_id", "_first.market_dominance_pct")
    )


def snapshot_summary(enriched: DataFrame, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Per snapshot, the analyst summary in one aggregation pass.

    asset count, total cap, dominance of the first ``symbol`` row (NULL when the
    snapshot lacks it), strong-buy and sell counts.  Rows without a
    ``market_dominance_pct`` column get the dominance from the aggregates
    themselves (that row's cap over the snapshot's total, rounded as the
    indicator is), so no per-row totals join is needed.
    """
    is_symbol = F.col("symbol") == F.lit(symbol)
    first_pos = F.when(is_symbol, F.col("src_pos"))
    total = F.sum("market_cap")
    if "market_dominance_pct" in enriched.columns:
        leader = F.min_by(F.col("market_dominance_pct"), first_pos)
    else:
        leader = dominance(F.min_by(F.col("market_cap"), first_pos), total)
    return enriched.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("asset_count"),
        F.coalesce(total, F.lit(0.0)).alias("total_market_cap"),
        leader.alias("btc_dominance_pct"),
        F.count_if(F.col("momentum_signal") == "strong_buy").alias("strong_buy_count"),
        F.count_if(F.col("momentum_signal") == "sell").alias("sell_count"),
    )


def dominance_sum_check(enriched: DataFrame) -> DataFrame:
    """Per snapshot: do the rounded dominance shares add up to 100?

    Each share is rounded to 4 places, so the total may miss 100 by up to
    0.00005 per priced row.
    """
    agg = enriched.groupBy("batch_id").agg(
        F.count("market_dominance_pct").alias("priced_rows"),
        F.sum("market_dominance_pct").alias("dominance_total"),
    )
    tolerance = F.lit(0.00005) * F.col("priced_rows") + F.lit(1e-9)
    return agg.withColumn(
        "passed",
        F.col("dominance_total").isNull()
        | (F.abs(F.col("dominance_total") - F.lit(100.0)) <= tolerance),
    )


def snapshot_totals_by_tier(enriched: DataFrame) -> DataFrame:
    """Per snapshot and size tier: assets, total cap and the tier's share of the snapshot cap.

    The share is a percent, rounded to 4 places (ties to even), NULL when the
    snapshot has no priced cap.  The window runs over the per-tier aggregate,
    at most three rows per snapshot, not over the asset rows.
    """
    tiers = enriched.groupBy("batch_id", "coin_category").agg(
        F.count(F.lit(1)).alias("asset_count"),
        F.coalesce(F.sum("market_cap"), F.lit(0.0)).alias("total_market_cap"),
    )
    snapshot_cap = F.sum("total_market_cap").over(Window.partitionBy("batch_id"))
    return tiers.withColumn(
        "cap_share_pct",
        round_even(safe_divide(F.col("total_market_cap"), snapshot_cap) * F.lit(100.0), 4),
    )


def snapshot_preview(raw: DataFrame, k: int = 10) -> DataFrame:
    """Per snapshot: the first k raw rows in file order, values as landed."""
    w = Window.partitionBy("batch_id").orderBy(F.col("src_pos").asc())
    first = raw.withColumn("_rk", F.dense_rank().over(w)).filter(F.col("_rk") <= k)
    return distinct_rows(first).select(
        "batch_id", "src_pos", "symbol", "name", "current_price", "pct_change_24h",
        "market_cap",
    )


def top_n_universe(elements: DataFrame, n: int = 50) -> DataFrame:
    """Per snapshot: the n elements with the largest caps (NULL last, then file order)."""
    w = Window.partitionBy("batch_id").orderBy(
        F.col("market_cap").desc_nulls_last(), F.col("src_pos").asc()
    )
    return (
        elements.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= n)
        .drop("_rn")
    )


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB) over ``raw_quotes``.
# ---------------------------------------------------------------------------

_E = f"WITH e AS ({ENRICHED_ROWS_SQL}) "
SNAPSHOT_TOTALS_SQL = _E + (
    "SELECT batch_id, count(*) AS asset_count, "
    "coalesce(sum(market_cap), 0e0) AS total_market_cap FROM e GROUP BY batch_id"
)
SIGNAL_COUNTS_SQL = _E + (
    "SELECT batch_id, count(*) FILTER (WHERE momentum_signal = 'strong_buy') "
    "AS strong_buy_count, count(*) FILTER (WHERE momentum_signal = 'sell') AS sell_count "
    "FROM e GROUP BY batch_id"
)
MOMENTUM_BREAKDOWN_SQL = _E + (
    "SELECT batch_id, momentum_signal, count(*) AS signal_count FROM e "
    "GROUP BY batch_id, momentum_signal"
)
TOP_VOLATILITY_SQL = _E + (
    "SELECT batch_id, src_pos, symbol, volatility_score, pct_change_24h FROM e "
    "QUALIFY row_number() OVER (PARTITION BY batch_id "
    "ORDER BY volatility_score DESC NULLS LAST, src_pos) <= 5"
)
SYMBOL_DOMINANCE_SQL = _E + (
    "SELECT batch_id, coin_id, market_dominance_pct FROM e WHERE symbol = 'BTC' "
    "QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY src_pos) = 1"
)
SNAPSHOT_SUMMARY_SQL = _E + """,
btc AS (SELECT batch_id, market_dominance_pct FROM e WHERE symbol = 'BTC'
        QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY src_pos) = 1),
agg AS (SELECT batch_id, count(*) AS asset_count,
               coalesce(sum(market_cap), 0e0) AS total_market_cap,
               count(*) FILTER (WHERE momentum_signal = 'strong_buy') AS strong_buy_count,
               count(*) FILTER (WHERE momentum_signal = 'sell') AS sell_count
        FROM e GROUP BY batch_id)
SELECT agg.batch_id, asset_count, total_market_cap,
       btc.market_dominance_pct AS btc_dominance_pct, strong_buy_count, sell_count
FROM agg LEFT JOIN btc USING (batch_id)
"""
DOMINANCE_SUM_CHECK_SQL = _E + """
SELECT batch_id, count(market_dominance_pct) AS priced_rows,
       sum(market_dominance_pct) AS dominance_total,
       (sum(market_dominance_pct) IS NULL OR abs(sum(market_dominance_pct) - 1e2)
          <= 5e-5 * count(market_dominance_pct) + 1e-9) AS passed
FROM e GROUP BY batch_id
"""
SNAPSHOT_PREVIEW_SQL = (
    "SELECT batch_id, src_pos, symbol, name, current_price, pct_change_24h, market_cap "
    f"FROM {DISTINCT_RAW_SQL} r "
    "QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY src_pos) <= 10"
)
SNAPSHOT_TOTALS_BY_TIER_SQL = _E + f"""
, t AS (SELECT batch_id, coin_category, count(*) AS asset_count,
               coalesce(sum(market_cap), 0e0) AS total_market_cap
        FROM e GROUP BY batch_id, coin_category)
SELECT *, {_S.round_even(_S.safe_div('total_market_cap',
                                     'sum(total_market_cap) OVER (PARTITION BY batch_id)')
                         + ' * 1e2', 4)} AS cap_share_pct
FROM t
"""
