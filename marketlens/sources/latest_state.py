"""A per-asset latest-state table that is replaced by merges.

Parquet has no in-place MERGE, so each merge writes the complete new state as a
run of its own, ``<path>/run=<n>``, and readers take the newest finished run.  A
merge that breaks off leaves the state before it current.  Old runs can be
expired by the operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.upsert import STATE_COLUMNS, merge_latest
from marketlens.sources.snapshot_files import latest_run_path, next_run_path

STATE_DDL = (
    "coin_id STRING, symbol STRING, name STRING, current_price DOUBLE, market_cap DOUBLE, "
    "market_cap_rank BIGINT, momentum_signal STRING, coin_category STRING, "
    "extracted_at TIMESTAMP_NTZ, batch_id STRING"
)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The current state (empty before the first merge)."""
    current = latest_run_path(spark, path)
    if current is None:
        return spark.createDataFrame([], STATE_DDL)
    return spark.read.schema(STATE_DDL).parquet(current).select(*STATE_COLUMNS)


def merge_into_state(spark: SparkSession, path: str, incoming: DataFrame) -> DataFrame:
    """Merge typed incoming rows (or history rows) into the state; returns the new state."""
    merged = merge_latest(read_state(spark, path), incoming)
    merged.write.mode("errorifexists").parquet(next_run_path(spark, path))
    return read_state(spark, path)
