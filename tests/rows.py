"""Builders for small raw snapshot rows used by the rule tests.

All values are made up for the tests; they only exercise the cleaning and
indicator rules.
"""

from __future__ import annotations

from marketlens.functions.schemas import RAW_TEXT_DDL

RAW_COLUMNS = [c.split(" ")[0] for c in RAW_TEXT_DDL.split(", ")]

BASE = {
    "batch_id": "b0", "src_pos": 0, "coin_id": "acme", "symbol": "ACM", "name": "Acme",
    "current_price": "100", "market_cap": "5e9", "market_cap_rank": "7",
    "total_volume": "1e8", "high_24h": 110.0, "low_24h": 90.0, "price_change_24h": 1.0,
    "pct_change_1h": 1.0, "pct_change_24h": 1.0, "pct_change_7d": 1.0,
    "circulating_supply": 1e6, "ath": 200.0, "ath_change_pct": -12.3412,
    "extracted_at": "2026-03-15 15:47:21",
}


def raw_row(**changes) -> tuple:
    row = dict(BASE)
    row.update(changes)
    return tuple(row[c] for c in RAW_COLUMNS)


def raw_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW_TEXT_DDL)
