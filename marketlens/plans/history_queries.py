"""Queries over the stored history (``coin_history``) and incoming enriched rows.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import history_analytics as ha
from marketlens.operators import market_studies as studies
from marketlens.operators.correlations import correlated_assets
from marketlens.operators.forecast import next_day_rise_forecast
from marketlens.operators import reports
from marketlens.operators.loading import (
    loaded_timestamps,
    stamp_loaded_at,
    typed_enriched,
    unloaded_rows,
)
from marketlens.operators.ids import assign_dense_ids
from marketlens.operators.upsert import merge_latest
from marketlens.plans.load import utc_now
from marketlens.sources.history import max_stored_id, register_history
from marketlens.sources.tables import read_table


def history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history table."""
    return read_table(spark, tables_dir, "coin_history")


def incoming_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed enriched rows with storage types, whole-row copies once."""
    return typed_enriched(read_table(spark, tables_dir, "processed_quotes"))


def _on_history(fn, **kwargs):
    def run(spark, tables_dir):
        return fn(history_from_tables(spark, tables_dir), **kwargs)
    run.__name__ = f"{fn.__name__}_from_tables"
    run.__doc__ = fn.__doc__
    return run


# --- reports and checks -----------------------------------------------------
top_by_market_cap_from_tables = _on_history(reports.top_by_market_cap)
best_per_category_from_tables = _on_history(reports.best_per_category)
momentum_summary_from_tables = _on_history(reports.momentum_summary)
buy_signals_near_high_from_tables = _on_history(reports.buy_signals_near_high)
volatile_small_caps_from_tables = _on_history(reports.volatile_small_caps)
validate_load_from_tables = _on_history(reports.validate_load)
history_integrity_check_from_tables = _on_history(reports.history_integrity_check)


def report_job_from_tables(spark, tables_dir):
    """The five reports as one long table: report name, position, row as JSON.

    Positions grow in the order of a report's rows; they are neither gapless nor start at 0.
    """
    parts = []
    for name, df in reports.all_reports(history_from_tables(spark, tables_dir)).items():
        parts.append(df.select(
            F.lit(name).alias("report"),
            F.monotonically_increasing_id().alias("position"),
            F.to_json(F.struct(*df.columns)).alias("row_json"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- analytics --------------------------------------------------------------
latest_per_asset_from_tables = _on_history(ha.latest_per_asset)
asset_timeline_from_tables = _on_history(ha.asset_timeline)
rank_movers_from_tables = _on_history(ha.rank_movers)
asset_return_summary_from_tables = _on_history(ha.asset_return_summary)
signal_transitions_from_tables = _on_history(ha.signal_transitions)
category_migrations_from_tables = _on_history(ha.category_migrations)
daily_category_breakdown_from_tables = _on_history(ha.daily_category_breakdown)
category_signal_matrix_from_tables = _on_history(ha.category_signal_matrix)
price_position_breakdown_from_tables = _on_history(ha.price_position_breakdown)
daily_signal_share_from_tables = _on_history(ha.daily_signal_share)
universe_changes_from_tables = _on_history(ha.universe_changes)
asset_first_last_seen_from_tables = _on_history(ha.asset_first_last_seen)
asset_daily_ohlc_from_tables = _on_history(ha.asset_daily_ohlc)
daily_top_gainers_from_tables = _on_history(ha.daily_top_gainers)
symbol_collisions_from_tables = _on_history(ha.symbol_collisions)
ath_proximity_screen_from_tables = _on_history(ha.ath_proximity_screen)
high_turnover_screen_from_tables = _on_history(ha.high_turnover_screen)
dominance_trend_from_tables = _on_history(ha.dominance_trend)
volatility_quantiles_by_category_from_tables = _on_history(ha.volatility_quantiles_by_category)
approx_distinct_assets_per_day_from_tables = _on_history(ha.approx_distinct_assets_per_day)
duplicate_observations_from_tables = _on_history(ha.duplicate_observations)
collection_gaps_from_tables = _on_history(ha.collection_gaps)
leader_rank_changes_from_tables = _on_history(studies.leader_rank_changes)
asset_drawdown_from_tables = _on_history(studies.asset_drawdown)
daily_market_index_from_tables = _on_history(studies.daily_market_index)
asset_market_beta_from_tables = _on_history(studies.asset_market_beta)
signal_backtest_from_tables = _on_history(studies.signal_backtest)
indicator_audit_from_tables = _on_history(studies.indicator_audit)
correlated_assets_from_tables = _on_history(correlated_assets)
next_day_rise_forecast_from_tables = _on_history(next_day_rise_forecast)


def scan_history_from_tables(spark, tables_dir):
    """Stored history registered as the SQL view ``coins``, read back through SQL."""
    register_history(history_from_tables(spark, tables_dir))
    return spark.sql("SELECT * FROM coins")


# --- incremental loading (read-only previews) ------------------------------
def loaded_timestamps_from_tables(spark, tables_dir):
    """Distinct extraction times stored in history."""
    return loaded_timestamps(history_from_tables(spark, tables_dir))


def unloaded_rows_from_tables(spark, tables_dir):
    """Landed enriched rows whose extraction time is not stored yet."""
    new = unloaded_rows(incoming_from_tables(spark, tables_dir), history_from_tables(spark, tables_dir))
    return new.select("batch_id", "src_pos", "coin_id", "extracted_at")


def assign_row_ids_from_tables(spark, tables_dir):
    """Ids the next load would give its new rows, after the largest stored id."""
    history = history_from_tables(spark, tables_dir)
    new = unloaded_rows(incoming_from_tables(spark, tables_dir), history)
    ids = assign_dense_ids(new.select("batch_id", "src_pos"),
                           [F.col("batch_id"), F.col("src_pos")], max_stored_id(history))
    return ids.select("batch_id", "src_pos", "id")


def stamp_loaded_at_from_tables(spark, tables_dir, load_time=None):
    """Every landed enriched row stamped with one load time."""
    processed = read_table(spark, tables_dir, "processed_quotes")
    return stamp_loaded_at(processed, load_time or utc_now()).select(
        "batch_id", "src_pos", "loaded_at")


def upsert_asset_latest_from_tables(spark, tables_dir):
    """The per-asset latest state after merging stored history with landed rows."""
    return merge_latest(history_from_tables(spark, tables_dir), incoming_from_tables(spark, tables_dir))
