"""Queries over landed responses and raw or processed snapshots.

Each function takes a session and the folder holding the Parquet tables
(``quote_responses``, ``raw_quotes``, ``processed_quotes``) and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import cleaning, indicators, raw_checks, summaries
from marketlens.operators.loading import typed_enriched
from marketlens.operators.whole_market import whole_market_snapshot
from marketlens.plans.load import latest_batch
from marketlens.sources import payload
from marketlens.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_quotes")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_responses")


def enriched_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw snapshot cleaned and enriched."""
    return indicators.enrich_snapshot(cleaning.clean_snapshot(_raw(spark, tables_dir)))


def row_indicators_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw snapshot cleaned, with the indicators that need no snapshot total."""
    return indicators.with_row_indicators(cleaning.clean_snapshot(_raw(spark, tables_dir)))


# --- cleaning ---------------------------------------------------------------
def clean_snapshot_from_tables(spark, tables_dir):
    """Every raw snapshot cleaned: complete rows, filled changes, typed values, first row per asset."""
    return cleaning.clean_snapshot(_raw(spark, tables_dir))


def drop_incomplete_from_tables(spark, tables_dir):
    """Raw rows that have a symbol, a price text and a cap text."""
    raw = cleaning.distinct_rows(_raw(spark, tables_dir))
    return cleaning.drop_incomplete(raw).select("batch_id", "src_pos", "coin_id")


def fill_pct_changes_from_tables(spark, tables_dir):
    """Every raw row's 1h/24h/7d changes filled with 0 and rounded to 2 places."""
    raw = cleaning.distinct_rows(_raw(spark, tables_dir))
    return cleaning.fill_pct_changes(raw).select(
        "batch_id", "src_pos", "pct_change_1h", "pct_change_24h", "pct_change_7d")


def coerce_numeric_from_tables(spark, tables_dir):
    """Every raw row's price, cap and volume text as doubles."""
    raw = cleaning.distinct_rows(_raw(spark, tables_dir))
    return cleaning.coerce_numeric(raw).select(
        "batch_id", "src_pos", "current_price", "market_cap", "total_volume")


def parse_extracted_at_from_tables(spark, tables_dir):
    """Every raw row's extraction time parsed."""
    raw = cleaning.distinct_rows(_raw(spark, tables_dir))
    return cleaning.parse_extracted_at(raw).select("batch_id", "src_pos", "extracted_at")


def dedupe_assets_from_tables(spark, tables_dir):
    """The raw rows kept by the per-asset dedup (after the completeness filter)."""
    return cleaning.dedupe_assets(_raw(spark, tables_dir))


def quarantine_bad_quotes_from_tables(spark, tables_dir):
    """Raw rows cleaning drops or damages, with the reason."""
    return cleaning.quarantine_bad_quotes(_raw(spark, tables_dir))


def snapshot_preview_from_tables(spark, tables_dir):
    """The first ten raw rows of each snapshot, as landed."""
    return summaries.snapshot_preview(_raw(spark, tables_dir))


def scan_latest_raw_from_tables(spark, tables_dir):
    """The newest raw snapshot (greatest batch_id), as landed; raises when there is none."""
    raw = _raw(spark, tables_dir)
    latest = latest_batch(raw, "raw snapshot")
    return cleaning.distinct_rows(latest).select(*raw.columns)


def snapshot_span_check_from_tables(spark, tables_dir):
    """Raw snapshots whose rows carry more than one extraction time."""
    return raw_checks.snapshot_span_check(_raw(spark, tables_dir))


def late_snapshots_from_tables(spark, tables_dir, max_delay_seconds: int = 3600):
    """Raw snapshots that landed more than ``max_delay_seconds`` after extraction."""
    return raw_checks.late_snapshots(_raw(spark, tables_dir), max_delay_seconds)


# --- indicators -------------------------------------------------------------
def enrich_snapshot_from_tables(spark, tables_dir):
    """Every cleaned row with its seven indicators."""
    return enriched_from_tables(spark, tables_dir)


def _indicator(name):
    source = enriched_from_tables if name == "market_dominance_pct" else row_indicators_from_tables

    def run(spark, tables_dir):
        return indicators.indicator_only(source(spark, tables_dir), name)
    run.__name__ = f"{name}_from_tables"
    run.__doc__ = f"``{name}`` of every cleaned raw row, keyed by batch_id and src_pos."
    return run


market_dominance_pct_from_tables = _indicator("market_dominance_pct")
volatility_score_from_tables = _indicator("volatility_score")
volume_to_mcap_ratio_from_tables = _indicator("volume_to_mcap_ratio")
momentum_signal_from_tables = _indicator("momentum_signal")
ath_distance_pct_from_tables = _indicator("ath_distance_pct")
coin_category_from_tables = _indicator("coin_category")
price_position_from_tables = _indicator("price_position")


# --- per-snapshot summaries -------------------------------------------------
def snapshot_totals_from_tables(spark, tables_dir):
    """Per snapshot: cleaned assets and their total cap."""
    return summaries.snapshot_totals(row_indicators_from_tables(spark, tables_dir))


def signal_counts_from_tables(spark, tables_dir):
    """Per snapshot: strong-buy and sell counts."""
    return summaries.signal_counts(row_indicators_from_tables(spark, tables_dir))


def momentum_breakdown_from_tables(spark, tables_dir):
    """Per snapshot and signal present: the number of cleaned assets."""
    return summaries.momentum_breakdown(row_indicators_from_tables(spark, tables_dir))


def snapshot_totals_by_tier_from_tables(spark, tables_dir):
    """Per snapshot and size tier: assets, total cap and share of the snapshot cap."""
    return summaries.snapshot_totals_by_tier(row_indicators_from_tables(spark, tables_dir))


def top_volatility_from_tables(spark, tables_dir):
    """Per snapshot: the five most volatile cleaned assets."""
    return summaries.top_volatility(row_indicators_from_tables(spark, tables_dir))


def symbol_dominance_from_tables(spark, tables_dir, symbol: str = "BTC"):
    """Per snapshot: dominance of the first cleaned row with ``symbol``."""
    return summaries.symbol_dominance(enriched_from_tables(spark, tables_dir), symbol)


def snapshot_summary_from_tables(spark, tables_dir):
    """Per snapshot: the analyst summary figures."""
    return summaries.snapshot_summary(row_indicators_from_tables(spark, tables_dir))


def dominance_sum_check_from_tables(spark, tables_dir):
    """Per snapshot: whether rounded dominance shares add up to 100."""
    return summaries.dominance_sum_check(enriched_from_tables(spark, tables_dir))


# --- landed responses -------------------------------------------------------
def scan_market_payload_from_tables(spark, tables_dir):
    """One row per element of every accepted landed response."""
    return payload.scan_market_payload(_responses(spark, tables_dir))


def flatten_payload_from_tables(spark, tables_dir):
    """Landed elements renamed to raw snapshot columns, symbols upper-cased."""
    return payload.flatten_payload(payload.scan_market_payload(_responses(spark, tables_dir)))


def stamp_extracted_at_from_tables(spark, tables_dir):
    """Per accepted landed response: its extraction time."""
    return payload.stamp_extracted_at(_responses(spark, tables_dir))


def top_n_universe_from_tables(spark, tables_dir, n: int = 50):
    """Per landed response: the ``n`` elements with the largest caps."""
    elements = payload.scan_market_payload(_responses(spark, tables_dir))
    return summaries.top_n_universe(elements, n).select(
        "batch_id", "src_pos", F.col("id").alias("coin_id"), "market_cap")


def payload_errors_from_tables(spark, tables_dir):
    """Landed responses that yield no snapshot, with the reason."""
    return payload.payload_errors(_responses(spark, tables_dir))


def raw_snapshots_from_tables(spark, tables_dir, top_n: int = 50):
    """Raw snapshot rows extracted from every accepted landed response."""
    return payload.raw_snapshot_rows(_responses(spark, tables_dir), top_n)


# --- processed snapshots ----------------------------------------------------
def scan_processed_latest_from_tables(spark, tables_dir):
    """The newest landed enriched snapshot with storage types; raises when there is none."""
    processed = read_table(spark, tables_dir, "processed_quotes")
    return typed_enriched(latest_batch(processed))


def whole_market_snapshot_from_tables(spark, tables_dir):
    """Every asset of all listing pages landed in a day, with its share of the whole market."""
    return whole_market_snapshot(_responses(spark, tables_dir))
