"""The seven per-asset indicators of a cleaned snapshot.

Each indicator is a native column expression; only market dominance needs a
per-snapshot total, which is a grouped sum joined back on ``batch_id``.  The
grouped sum combines map-side, and adaptive execution broadcasts the totals
when they turn out small or splits a skewed snapshot when they do not.

Zero divisors give NULL (never infinity or an ANSI error), and NaN never
reaches a comparison: cleaning has already turned it into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import round_even, safe_divide
from marketlens.functions.schemas import ENRICHED_COLUMNS
from marketlens.functions import sql_text as _S
from marketlens.operators.cleaning import CLEAN_SNAPSHOT_SQL

# Size-tier lower bounds (inclusive), in USD of market cap.
LARGE_CAP_MIN = 1e10
MID_CAP_MIN = 1e9
# Position-in-range thresholds (inclusive).
NEAR_HIGH_MIN = 0.75
NEAR_LOW_MAX = 0.25

# Decimal places of the numeric indicators.
ENRICHED_PLACES = {
    "market_dominance_pct": 4, "volatility_score": 2, "volume_to_mcap_ratio": 4, "ath_distance_pct": 2,
}


def snapshot_cap_totals(clean: DataFrame, snapshot: str = "batch_id") -> DataFrame:
    """Per ``snapshot``: sum of non-NULL market caps (NULL when none)."""
    return clean.groupBy(snapshot).agg(F.sum("market_cap").alias("_total_cap"))


def dominance(market_cap: Column, total_cap: Column) -> Column:
    """Percent share of the snapshot total, 4 places; divide first, then scale."""
    return round_even(safe_divide(market_cap, total_cap) * F.lit(100.0), 4)


def volatility_score(high: Column, low: Column, price: Column) -> Column:
    """24h range as a percent of price, 2 places; NULL on any NULL or zero price."""
    return round_even(safe_divide(high - low, price) * F.lit(100.0), 2)


def volume_to_mcap_ratio(volume: Column, market_cap: Column) -> Column:
    """Traded volume over market cap, 4 places; NULL on any NULL or zero cap."""
    return round_even(safe_divide(volume, market_cap), 4)


def momentum_signal(ch_1h: Column, ch_24h: Column, ch_7d: Column) -> Column:
    """Label by how many of the (already filled and rounded) changes are > 0."""
    ups = sum(F.when(c > 0, 1).otherwise(0) for c in (ch_1h, ch_24h, ch_7d))
    return (
        F.when(ups == 3, "strong_buy")
        .when(ups == 2, "buy")
        .when(ups == 1, "neutral")
        .otherwise("sell")
    )


def ath_distance_pct(ath_change_pct: Column) -> Column:
    """The supplied change from the all-time high, 2 places, sign kept."""
    return round_even(ath_change_pct, 2)


def coin_category(market_cap: Column) -> Column:
    """Size tier; a NULL cap is ``small_cap``."""
    return (
        F.when(market_cap >= LARGE_CAP_MIN, "large_cap")
        .when(market_cap >= MID_CAP_MIN, "mid_cap")
        .otherwise("small_cap")
    )


def price_position(price: Column, high: Column, low: Column) -> Column:
    """Where the price sits in its 24h range; not clamped, NULL inputs -> mid_range."""
    pos = safe_divide(price - low, high - low)
    return (
        F.when(high == low, "stable")
        .when(pos >= NEAR_HIGH_MIN, "near_high")
        .when(pos <= NEAR_LOW_MAX, "near_low")
        .otherwise("mid_range")
    )


def row_indicators() -> dict[str, Column]:
    """The six indicators that need only the row itself."""
    c = F.col
    return {
        "volatility_score": volatility_score(c("high_24h"), c("low_24h"), c("current_price")),
        "volume_to_mcap_ratio": volume_to_mcap_ratio(c("total_volume"), c("market_cap")),
        "momentum_signal": momentum_signal(
            c("pct_change_1h"), c("pct_change_24h"), c("pct_change_7d")),
        "ath_distance_pct": ath_distance_pct(c("ath_change_pct")),
        "coin_category": coin_category(c("market_cap")),
        "price_position": price_position(c("current_price"), c("high_24h"), c("low_24h")),
    }


def with_row_indicators(clean: DataFrame) -> DataFrame:
    """Cleaned rows plus the six indicators that need no snapshot total.

    Summaries that do not use market dominance start from here and skip the
    per-snapshot totals join.
    """
    return clean.withColumns(row_indicators())


def enrich_snapshot(clean: DataFrame) -> DataFrame:
    """Add the seven indicators to cleaned rows of any number of snapshots.

    Each snapshot is enriched on its own: the only cross-row input is the
    snapshot's own cap total, so results do not depend on how snapshots are
    grouped into runs.
    """
    totals = snapshot_cap_totals(clean).withColumnRenamed("batch_id", "_total_batch")
    # A null-safe key lets no extra filter into the totals branch, so both
    # branches share one cleaning shuffle instead of cleaning twice.
    joined = clean.join(
        totals, clean["batch_id"].eqNullSafe(totals["_total_batch"]), "left"
    ).drop("_total_batch")
    enriched = joined.withColumns(
        {"market_dominance_pct": dominance(F.col("market_cap"), F.col("_total_cap")),
         **row_indicators()}
    )
    return enriched.select(*ENRICHED_COLUMNS)


def indicator_only(enriched: DataFrame, name: str) -> DataFrame:
    """Project one indicator with the row key, for inspection and tests."""
    return enriched.select("batch_id", "src_pos", name)




# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB): the enriched rows of every raw snapshot, and each
# indicator on its own, stated independently of the Spark expressions above.
# ---------------------------------------------------------------------------

_UPS_SQL = " + ".join(
    f"(CASE WHEN {c} > 0 THEN 1 ELSE 0 END)"
    for c in ("pct_change_1h", "pct_change_24h", "pct_change_7d")
)
_POS_SQL = _S.safe_div("current_price - low_24h", "high_24h - low_24h")


def enriched_rows_sql(rows: str, snapshot: str) -> str:
    """Cross-check SQL that adds the indicators to cleaned ``rows``, grouped by ``snapshot``."""
    return f"""
WITH c AS ({rows}),
t AS (SELECT {snapshot}, sum(market_cap) AS total_cap FROM c GROUP BY {snapshot})
SELECT c.*,
  {_S.round_even(_S.safe_div('market_cap', 'total_cap') + ' * 1e2', 4)} AS market_dominance_pct,
  {_S.round_even(_S.safe_div('high_24h - low_24h', 'current_price') + ' * 1e2', 2)} AS volatility_score,
  {_S.round_even(_S.safe_div('total_volume', 'market_cap'), 4)} AS volume_to_mcap_ratio,
  CASE {_UPS_SQL} WHEN 3 THEN 'strong_buy' WHEN 2 THEN 'buy' WHEN 1 THEN 'neutral'
       ELSE 'sell' END AS momentum_signal,
  {_S.round_even('ath_change_pct', 2)} AS ath_distance_pct,
  CASE WHEN market_cap >= 1e10 THEN 'large_cap' WHEN market_cap >= 1e9 THEN 'mid_cap'
       ELSE 'small_cap' END AS coin_category,
  CASE WHEN high_24h = low_24h THEN 'stable' WHEN {_POS_SQL} >= 75e-2 THEN 'near_high'
       WHEN {_POS_SQL} <= 25e-2 THEN 'near_low' ELSE 'mid_range' END AS price_position
FROM c JOIN t USING ({snapshot})
"""


ENRICHED_ROWS_SQL = enriched_rows_sql(CLEAN_SNAPSHOT_SQL, "batch_id")
ENRICH_SNAPSHOT_SQL = (
    f"SELECT {', '.join(ENRICHED_COLUMNS)} FROM ({ENRICHED_ROWS_SQL})"
)


def indicator_sql(name: str) -> str:
    """Cross-check SQL for one indicator with its row key."""
    return f"SELECT batch_id, src_pos, {name} FROM ({ENRICHED_ROWS_SQL})"


MARKET_DOMINANCE_PCT_SQL = indicator_sql("market_dominance_pct")
VOLATILITY_SCORE_SQL = indicator_sql("volatility_score")
VOLUME_TO_MCAP_RATIO_SQL = indicator_sql("volume_to_mcap_ratio")
MOMENTUM_SIGNAL_SQL = indicator_sql("momentum_signal")
ATH_DISTANCE_PCT_SQL = indicator_sql("ath_distance_pct")
COIN_CATEGORY_SQL = indicator_sql("coin_category")
PRICE_POSITION_SQL = indicator_sql("price_position")
LATEST_ENRICHED_SQL = (
    f"SELECT * FROM ({ENRICH_SNAPSHOT_SQL}) "
    "WHERE batch_id = (SELECT max(batch_id) FROM raw_quotes)"
)
