"""Analytics over the stored history table.

History grows by one snapshot per extraction, and the market leader appears
in every snapshot, so anything keyed by asset is skewed.  Per-asset "first",
"last" and "latest" values are ``min_by``/``max_by`` aggregations, which
combine map-side before the shuffle.  Consecutive-row comparisons go through
``sequences.with_previous``, which splits each asset's series into time
buckets.  Per-day top-k uses a rank filter that Spark applies per partition
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.sequences import time_bucket, with_previous

SERIES_ORDER = ["extracted_at", "id"]

LATEST_COLUMNS = [
    "coin_id", "id", "symbol", "name", "current_price", "market_cap", "market_cap_rank",
    "momentum_signal", "coin_category", "extracted_at",
]


def _observed(history: DataFrame) -> DataFrame:
    return history.filter(F.col("coin_id").isNotNull() & F.col("extracted_at").isNotNull())


def _series_position():
    return F.struct(*[F.col(c) for c in SERIES_ORDER])


def latest_rows(history: DataFrame) -> DataFrame:
    """Every column of each asset's latest row (greatest extracted_at, then id)."""
    rest = [c for c in history.columns if c != "coin_id"]
    return (
        _observed(history)
        .groupBy("coin_id")
        .agg(F.max_by(F.struct(*rest), _series_position()).alias("_latest"))
        .select("coin_id", "_latest.*")
    )


def latest_per_asset(history: DataFrame) -> DataFrame:
    """The most recent stored observation of every asset."""
    return latest_rows(history).select(*LATEST_COLUMNS)


def asset_timeline(history: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """Each observation with the asset's previous price and the percent change."""
    rows = _observed(history).select("id", "coin_id", "extracted_at", "current_price")
    seq = with_previous(
        rows, ["coin_id"], SERIES_ORDER,
        time_bucket(F.col("extracted_at"), bucket_unit), ["current_price"],
    )
    change = F.when(
        (F.col("prev_current_price") != 0.0) & F.col("current_price").isNotNull(),
        (F.col("current_price") / F.col("prev_current_price") - 1.0) * 100.0,
    )
    return seq.select(
        "id", "coin_id", "extracted_at", "current_price",
        F.col("prev_current_price").alias("prev_price"),
        change.alias("price_change_pct"),
    )


def rank_movers(history: DataFrame) -> DataFrame:
    """Per asset: market-cap rank at first and last observation and the move."""
    pos = _series_position()
    agg = _observed(history).groupBy("coin_id").agg(
        F.min_by("market_cap_rank", pos).alias("first_rank"),
        F.max_by("market_cap_rank", pos).alias("last_rank"),
        F.count(F.lit(1)).alias("observations"),
    )
    return agg.select(
        "coin_id", "first_rank", "last_rank",
        (F.col("first_rank") - F.col("last_rank")).alias("rank_change"),
        "observations",
    )


def asset_return_summary(history: DataFrame) -> DataFrame:
    """Per asset: first and last stored price, their times and the simple return.

    Only observations with a price count.  ``return_pct`` = (last / first - 1)
    * 100, unrounded; NULL when the first price is 0.  First and last are
    ``min_by``/``max_by`` over (extracted_at, id), combined map-side.
    """
    pos = _series_position()
    priced = _observed(history).filter(F.col("current_price").isNotNull())
    agg = priced.groupBy("coin_id").agg(
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
        F.min_by("current_price", pos).alias("first_price"),
        F.max_by("current_price", pos).alias("last_price"),
        F.count(F.lit(1)).alias("observations"),
    )
    ret = F.when(
        F.col("first_price") != 0.0,
        (F.col("last_price") / F.col("first_price") - 1.0) * 100.0,
    )
    return agg.select(
        "coin_id", "first_seen", "last_seen", "first_price", "last_price",
        ret.alias("return_pct"), "observations",
    )


def _consecutive(history: DataFrame, column: str, bucket_unit: str) -> DataFrame:
    rows = _observed(history).select("id", "coin_id", "extracted_at", column)
    return with_previous(
        rows, ["coin_id"], SERIES_ORDER,
        time_bucket(F.col("extracted_at"), bucket_unit), [column],
    ).filter(F.col("has_prev"))


def signal_transitions(history: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """Counts of (previous, next) momentum signal pairs over consecutive observations."""
    pairs = _consecutive(history, "momentum_signal", bucket_unit)
    return pairs.groupBy(
        F.col("prev_momentum_signal").alias("from_signal"),
        F.col("momentum_signal").alias("to_signal"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


def category_migrations(history: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """Observations whose size tier differs from the asset's previous observation."""
    pairs = _consecutive(history, "coin_category", bucket_unit)
    return pairs.filter(
        ~F.col("prev_coin_category").eqNullSafe(F.col("coin_category"))
    ).select(
        "id", "coin_id", "extracted_at",
        F.col("prev_coin_category").alias("from_category"),
        F.col("coin_category").alias("to_category"),
    )


def daily_category_breakdown(history: DataFrame) -> DataFrame:
    """Per day and tier: observations, distinct assets, total cap, mean volatility."""
    return (
        history.filter(F.col("extract_date").isNotNull())
        .groupBy("extract_date", "coin_category")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.countDistinct("coin_id").alias("distinct_assets"),
            F.coalesce(F.sum("market_cap"), F.lit(0.0)).alias("total_market_cap"),
            F.avg("volatility_score").alias("avg_volatility"),
        )
    )


def category_signal_matrix(history: DataFrame) -> DataFrame:
    """Observations per (size tier, momentum signal) pair present."""
    return history.groupBy("coin_category", "momentum_signal").agg(
        F.count(F.lit(1)).alias("observations")
    )


def price_position_breakdown(history: DataFrame) -> DataFrame:
    """Observations per day and position in the 24h range."""
    return (
        history.filter(F.col("extract_date").isNotNull())
        .groupBy("extract_date", "price_position")
        .agg(F.count(F.lit(1)).alias("observations"))
    )


def daily_signal_share(history: DataFrame) -> DataFrame:
    """Per day and momentum signal: observations and their percent of the day's observations.

    A breadth measure: how much of the tracked market carries each signal.
    The share is unrounded.  The window runs over the per-(day, signal)
    aggregate, at most four rows per day.
    """
    counts = (
        history.filter(F.col("extract_date").isNotNull())
        .groupBy("extract_date", "momentum_signal")
        .agg(F.count(F.lit(1)).alias("observations"))
    )
    day_total = F.sum("observations").over(Window.partitionBy("extract_date"))
    return counts.withColumn("share_pct", F.col("observations") * 100.0 / day_total)


def universe_changes(history: DataFrame) -> DataFrame:
    """Assets entering or leaving the tracked set from one day with data to the next."""
    present = (
        history.filter(F.col("coin_id").isNotNull() & F.col("extract_date").isNotNull())
        .select("extract_date", "coin_id")
        .distinct()
    )
    days = present.select("extract_date").distinct()
    # One row per day with data: bounded by the calendar, not by the row count.
    steps = days.select(
        F.col("extract_date").alias("day"),
        F.lag("extract_date").over(Window.partitionBy(F.lit(0)).orderBy("extract_date"))
        .alias("prev_day"),
    ).filter(F.col("prev_day").isNotNull())

    today = present.join(steps, present.extract_date == steps.day)
    entered = today.join(
        present.alias("p"),
        (F.col("p.extract_date") == F.col("prev_day")) & (F.col("p.coin_id") == today.coin_id),
        "left_anti",
    ).select(F.col("day").alias("extract_date"), "coin_id", F.lit("entered").alias("change"))

    before = present.join(steps, present.extract_date == steps.prev_day)
    left = before.join(
        present.alias("n"),
        (F.col("n.extract_date") == F.col("day")) & (F.col("n.coin_id") == before.coin_id),
        "left_anti",
    ).select(F.col("day").alias("extract_date"), "coin_id", F.lit("left").alias("change"))
    return entered.unionByName(left)


def asset_first_last_seen(history: DataFrame) -> DataFrame:
    """Per asset: first and last observation time, observations and snapshots."""
    return (
        history.filter(F.col("coin_id").isNotNull())
        .groupBy("coin_id")
        .agg(
            F.min("extracted_at").alias("first_seen"),
            F.max("extracted_at").alias("last_seen"),
            F.count(F.lit(1)).alias("observations"),
            F.countDistinct("batch_id").alias("batches"),
        )
    )


def asset_daily_ohlc(history: DataFrame) -> DataFrame:
    """Per asset and day: first, highest, lowest and last snapshot price."""
    pos = _series_position()
    return (
        _observed(history)
        .filter(F.col("extract_date").isNotNull() & F.col("current_price").isNotNull())
        .groupBy("coin_id", "extract_date")
        .agg(
            F.min_by("current_price", pos).alias("open_price"),
            F.max("current_price").alias("high_price"),
            F.min("current_price").alias("low_price"),
            F.max_by("current_price", pos).alias("close_price"),
            F.count(F.lit(1)).alias("observations"),
        )
    )


def daily_top_gainers(history: DataFrame, k: int = 5) -> DataFrame:
    """Per day: the k observations with the largest 24h gain."""
    w = Window.partitionBy("extract_date").orderBy(
        F.col("pct_change_24h").desc_nulls_last(), F.col("batch_id"), F.col("src_pos")
    )
    return (
        history.filter(F.col("extract_date").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .select("id", "extract_date", "coin_id", "symbol", "pct_change_24h")
    )


def symbol_collisions(history: DataFrame) -> DataFrame:
    """Ticker symbols used by two or more distinct assets, with those assets."""
    pairs = (
        history.filter(F.col("symbol").isNotNull() & F.col("coin_id").isNotNull())
        .select("symbol", "coin_id")
        .distinct()
    )
    return (
        pairs.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("asset_count"),
            F.array_sort(F.collect_list("coin_id")).alias("coin_ids"),
        )
        .filter(F.col("asset_count") >= 2)
    )


def ath_proximity_screen(history: DataFrame, within_pct: float = 10.0) -> DataFrame:
    """Assets whose latest observation is within ``within_pct`` of the all-time high."""
    return latest_rows(history).filter(
        F.col("ath_distance_pct") >= F.lit(-float(within_pct))
    ).select("coin_id", "symbol", "current_price", "ath", "ath_distance_pct", "extracted_at")


def high_turnover_screen(history: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Observations whose volume-to-cap ratio is at least ``min_ratio``."""
    return history.filter(F.col("volume_to_mcap_ratio") >= F.lit(float(min_ratio))).select(
        "id", "coin_id", "batch_id", "extracted_at", "volume_to_mcap_ratio", "coin_category"
    )


def dominance_trend(history: DataFrame, symbol: str = "BTC") -> DataFrame:
    """Per day: count, mean, min and max of the leading symbol's dominance per snapshot."""
    first = (
        history.filter(F.col("symbol") == F.lit(symbol))
        .groupBy("batch_id")
        .agg(
            F.min_by(F.struct("market_dominance_pct", "extract_date"), F.col("src_pos"))
            .alias("_first")
        )
        .select("_first.*")
        .filter(F.col("market_dominance_pct").isNotNull() & F.col("extract_date").isNotNull())
    )
    return first.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg("market_dominance_pct").alias("avg_dominance"),
        F.min("market_dominance_pct").alias("min_dominance"),
        F.max("market_dominance_pct").alias("max_dominance"),
    )


def volatility_quantiles_by_category(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of volatility per size tier.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; with the default accuracy the rank error is at most
    n / 10000.
    """
    q = F.percentile_approx("volatility_score", [0.5, 0.9, 0.99], accuracy)
    return (
        history.groupBy("coin_category")
        .agg(F.count("volatility_score").alias("n_values"), q.alias("_q"))
        .select(
            "coin_category", "n_values",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_assets_per_day(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimate of the number of distinct assets."""
    return (
        history.filter(F.col("extract_date").isNotNull() & F.col("coin_id").isNotNull())
        .groupBy("extract_date")
        .agg(F.approx_count_distinct("coin_id", rsd).alias("approx_assets"))
    )


def duplicate_observations(history: DataFrame) -> DataFrame:
    """(asset, extraction time) pairs stored more than once."""
    return (
        _observed(history)
        .groupBy("coin_id", "extracted_at")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("batch_id").alias("batches"),
        )
        .filter(F.col("copies") >= 2)
    )


def collection_gaps(history: DataFrame, max_gap_seconds: int = 21600) -> DataFrame:
    """Periods between consecutive distinct snapshot times longer than the gap."""
    times = history.filter(F.col("extracted_at").isNotNull()).select("extracted_at").distinct()
    seq = with_previous(
        times, [], ["extracted_at"], time_bucket(F.col("extracted_at"), "day"),
        ["extracted_at"],
    ).filter(F.col("has_prev"))
    micros = F.expr("timestampdiff(MICROSECOND, prev_extracted_at, extracted_at)")
    return seq.filter(micros > F.lit(int(max_gap_seconds) * 1_000_000)).select(
        F.col("prev_extracted_at").alias("gap_start"),
        F.col("extracted_at").alias("gap_end"),
        F.expr("timestampdiff(SECOND, prev_extracted_at, extracted_at)").alias("gap_seconds"),
    )


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB) over ``coin_history``, written with plain windows.
# The approximate queries have none: their tests check the error bounds.
# ---------------------------------------------------------------------------
_OBSERVED_SQL = (
    "(SELECT * FROM coin_history WHERE coin_id IS NOT NULL AND extracted_at IS NOT NULL)"
)
_SERIES_SQL = "PARTITION BY coin_id ORDER BY extracted_at, id"

LATEST_PER_ASSET_SQL = f"""
SELECT {', '.join(LATEST_COLUMNS)} FROM {_OBSERVED_SQL} h
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY extracted_at DESC, id DESC) = 1
"""
ASSET_TIMELINE_SQL = f"""
SELECT id, coin_id, extracted_at, current_price, prev_price,
       CASE WHEN prev_price <> 0e0 AND current_price IS NOT NULL
            THEN (current_price / prev_price - 1e0) * 1e2 END AS price_change_pct
FROM (SELECT id, coin_id, extracted_at, current_price,
             lag(current_price) OVER ({_SERIES_SQL}) AS prev_price
      FROM {_OBSERVED_SQL} h)
"""
RANK_MOVERS_SQL = f"""
SELECT coin_id, first_rank, last_rank, first_rank - last_rank AS rank_change, observations
FROM (SELECT coin_id,
             first(market_cap_rank ORDER BY extracted_at, id) AS first_rank,
             last(market_cap_rank ORDER BY extracted_at, id) AS last_rank,
             count(*) AS observations
      FROM {_OBSERVED_SQL} h GROUP BY coin_id)
"""
_PAIRS_SQL = f"""
(SELECT id, coin_id, extracted_at, momentum_signal, coin_category,
        lag(momentum_signal) OVER ({_SERIES_SQL}) AS prev_signal,
        lag(coin_category) OVER ({_SERIES_SQL}) AS prev_category,
        row_number() OVER ({_SERIES_SQL}) AS rn
 FROM {_OBSERVED_SQL} h)
"""
SIGNAL_TRANSITIONS_SQL = f"""
SELECT prev_signal AS from_signal, momentum_signal AS to_signal, count(*) AS transitions
FROM {_PAIRS_SQL} p WHERE rn > 1 GROUP BY prev_signal, momentum_signal
"""
CATEGORY_MIGRATIONS_SQL = f"""
SELECT id, coin_id, extracted_at, prev_category AS from_category,
       coin_category AS to_category
FROM {_PAIRS_SQL} p WHERE rn > 1 AND prev_category IS DISTINCT FROM coin_category
"""
DAILY_CATEGORY_BREAKDOWN_SQL = """
SELECT extract_date, coin_category, count(*) AS observations,
       count(DISTINCT coin_id) AS distinct_assets,
       coalesce(sum(market_cap), 0e0) AS total_market_cap,
       avg(volatility_score) AS avg_volatility
FROM coin_history WHERE extract_date IS NOT NULL GROUP BY extract_date, coin_category
"""
CATEGORY_SIGNAL_MATRIX_SQL = """
SELECT coin_category, momentum_signal, count(*) AS observations
FROM coin_history GROUP BY coin_category, momentum_signal
"""
PRICE_POSITION_BREAKDOWN_SQL = """
SELECT extract_date, price_position, count(*) AS observations
FROM coin_history WHERE extract_date IS NOT NULL GROUP BY extract_date, price_position
"""
UNIVERSE_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT extract_date, coin_id FROM coin_history
           WHERE coin_id IS NOT NULL AND extract_date IS NOT NULL),
d AS (SELECT extract_date AS day, lag(extract_date) OVER (ORDER BY extract_date) AS prev_day
      FROM (SELECT DISTINCT extract_date FROM p))
SELECT d.day AS extract_date, p.coin_id, 'entered' AS change
FROM d JOIN p ON p.extract_date = d.day
WHERE d.prev_day IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p q WHERE q.extract_date = d.prev_day AND q.coin_id = p.coin_id)
UNION ALL
SELECT d.day AS extract_date, p.coin_id, 'left' AS change
FROM d JOIN p ON p.extract_date = d.prev_day
WHERE NOT EXISTS (
  SELECT 1 FROM p q WHERE q.extract_date = d.day AND q.coin_id = p.coin_id)
"""
ASSET_FIRST_LAST_SEEN_SQL = """
SELECT coin_id, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen,
       count(*) AS observations, count(DISTINCT batch_id) AS batches
FROM coin_history WHERE coin_id IS NOT NULL GROUP BY coin_id
"""
ASSET_DAILY_OHLC_SQL = f"""
SELECT coin_id, extract_date,
       first(current_price ORDER BY extracted_at, id) AS open_price,
       max(current_price) AS high_price, min(current_price) AS low_price,
       last(current_price ORDER BY extracted_at, id) AS close_price,
       count(*) AS observations
FROM {_OBSERVED_SQL} h WHERE extract_date IS NOT NULL AND current_price IS NOT NULL
GROUP BY coin_id, extract_date
"""
DAILY_TOP_GAINERS_SQL = """
SELECT id, extract_date, coin_id, symbol, pct_change_24h FROM coin_history
WHERE extract_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY extract_date
                           ORDER BY pct_change_24h DESC NULLS LAST, batch_id, src_pos) <= 5
"""
SYMBOL_COLLISIONS_SQL = """
SELECT symbol, count(DISTINCT coin_id) AS asset_count,
       list_sort(list(DISTINCT coin_id)) AS coin_ids
FROM coin_history WHERE symbol IS NOT NULL AND coin_id IS NOT NULL
GROUP BY symbol HAVING count(DISTINCT coin_id) >= 2
"""
ATH_PROXIMITY_SCREEN_SQL = f"""
SELECT coin_id, symbol, current_price, ath, ath_distance_pct, extracted_at
FROM (SELECT * FROM {_OBSERVED_SQL} h
      QUALIFY row_number() OVER (PARTITION BY coin_id
                                 ORDER BY extracted_at DESC, id DESC) = 1)
WHERE ath_distance_pct >= -10e0
"""
HIGH_TURNOVER_SCREEN_SQL = """
SELECT id, coin_id, batch_id, extracted_at, volume_to_mcap_ratio, coin_category
FROM coin_history WHERE volume_to_mcap_ratio >= 5e-1
"""
DOMINANCE_TREND_SQL = """
WITH f AS (SELECT market_dominance_pct, extract_date FROM coin_history WHERE symbol = 'BTC'
           QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY src_pos) = 1)
SELECT extract_date, count(*) AS batches, avg(market_dominance_pct) AS avg_dominance,
       min(market_dominance_pct) AS min_dominance, max(market_dominance_pct) AS max_dominance
FROM f WHERE market_dominance_pct IS NOT NULL AND extract_date IS NOT NULL
GROUP BY extract_date
"""
DUPLICATE_OBSERVATIONS_SQL = f"""
SELECT coin_id, extracted_at, count(*) AS copies, count(DISTINCT batch_id) AS batches
FROM {_OBSERVED_SQL} h GROUP BY coin_id, extracted_at HAVING count(*) >= 2
"""
COLLECTION_GAPS_SQL = """
WITH t AS (SELECT DISTINCT extracted_at FROM coin_history WHERE extracted_at IS NOT NULL),
s AS (SELECT lag(extracted_at) OVER (ORDER BY extracted_at) AS gap_start,
             extracted_at AS gap_end FROM t)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM s WHERE gap_start IS NOT NULL
  AND epoch_us(gap_end) - epoch_us(gap_start) > CAST(21600 AS BIGINT) * 1000000
"""
ASSET_RETURN_SUMMARY_SQL = f"""
SELECT coin_id, first_seen, last_seen, first_price, last_price,
       CASE WHEN first_price <> 0e0 THEN (last_price / first_price - 1e0) * 1e2 END AS return_pct,
       observations
FROM (SELECT coin_id, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen,
             first(current_price ORDER BY extracted_at, id) AS first_price,
             last(current_price ORDER BY extracted_at, id) AS last_price,
             count(*) AS observations
      FROM {_OBSERVED_SQL} h WHERE current_price IS NOT NULL GROUP BY coin_id)
"""
DAILY_SIGNAL_SHARE_SQL = """
SELECT extract_date, momentum_signal, observations,
       observations * 1e2 / sum(observations) OVER (PARTITION BY extract_date) AS share_pct
FROM (SELECT extract_date, momentum_signal, count(*) AS observations FROM coin_history
      WHERE extract_date IS NOT NULL GROUP BY extract_date, momentum_signal)
"""
