"""Column lists and declared schemas for every stage of a snapshot."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StructField,
    StructType,
    VariantType,
)

# Numeric columns that pass through cleaning as doubles (NaN becomes NULL).
PASS_THROUGH_DOUBLES = [
    "high_24h", "low_24h", "price_change_24h", "circulating_supply", "ath", "ath_change_pct",
]
PCT_CHANGE_COLUMNS = ["pct_change_1h", "pct_change_24h", "pct_change_7d"]
# Raw columns that land as text and are coerced to numbers.
COERCED_COLUMNS = ["current_price", "market_cap", "total_volume"]

# A cleaned snapshot row, in output order.
CLEAN_COLUMNS = [
    "batch_id", "src_pos", "coin_id", "symbol", "name", "current_price", "market_cap",
    "market_cap_rank", "total_volume", "high_24h", "low_24h", "price_change_24h",
    "pct_change_1h", "pct_change_24h", "pct_change_7d", "circulating_supply", "ath",
    "ath_change_pct", "extracted_at",
]
# The seven indicators, in output order.
INDICATOR_COLUMNS = [
    "market_dominance_pct", "volatility_score", "volume_to_mcap_ratio", "momentum_signal",
    "ath_distance_pct", "coin_category", "price_position",
]
ENRICHED_COLUMNS = CLEAN_COLUMNS + INDICATOR_COLUMNS

# Raw snapshot columns without the snapshot bookkeeping (what an extraction emits).
RAW_VALUE_COLUMNS = CLEAN_COLUMNS[2:]

# The stored history table, in storage order.
HISTORY_COLUMNS = [
    "id", "coin_id", "symbol", "name", "current_price", "market_cap", "market_cap_rank",
    "total_volume", "high_24h", "low_24h", "price_change_24h", "pct_change_1h",
    "pct_change_24h", "pct_change_7d", "circulating_supply", "ath", "ath_change_pct",
    "market_dominance_pct", "volatility_score", "volume_to_mcap_ratio", "momentum_signal",
    "ath_distance_pct", "coin_category", "price_position", "extracted_at", "loaded_at",
    "batch_id", "src_pos", "extract_date",
]

_STRING_COLUMNS = {"batch_id", "coin_id", "symbol", "name", "momentum_signal",
                   "coin_category", "price_position"}
_LONG_COLUMNS = {"id", "src_pos", "market_cap_rank"}

HISTORY_DDL = ", ".join(
    f"{c} {'STRING' if c in _STRING_COLUMNS else 'BIGINT' if c in _LONG_COLUMNS else 'TIMESTAMP_NTZ' if c in ('extracted_at', 'loaded_at') else 'DATE' if c == 'extract_date' else 'DOUBLE'}"
    for c in HISTORY_COLUMNS
)

# One asset element of a market-listing response, as the payload spells it.  Texts are read
# as variants, which keep the JSON type: as strings, numbers would turn into text.  The rank
# may be spelled ``42.0``.
PAYLOAD_ELEMENT = StructType([
    StructField("id", VariantType()),
    StructField("symbol", VariantType()),
    StructField("name", VariantType()),
    StructField("current_price", DoubleType()),
    StructField("market_cap", DoubleType()),
    StructField("market_cap_rank", DoubleType()),
    StructField("total_volume", DoubleType()),
    StructField("high_24h", DoubleType()),
    StructField("low_24h", DoubleType()),
    StructField("price_change_24h", DoubleType()),
    StructField("price_change_percentage_1h_in_currency", DoubleType()),
    StructField("price_change_percentage_24h_in_currency", DoubleType()),
    StructField("price_change_percentage_7d_in_currency", DoubleType()),
    StructField("circulating_supply", DoubleType()),
    StructField("ath", DoubleType()),
    StructField("ath_change_percentage", DoubleType()),
])
PAYLOAD_ARRAY = ArrayType(PAYLOAD_ELEMENT)

# A raw snapshot file as we write it: typed values plus the snapshot bookkeeping.
RAW_FILE_DDL = (
    "batch_id STRING, src_pos BIGINT, coin_id STRING, symbol STRING, name STRING, "
    "current_price DOUBLE, market_cap DOUBLE, market_cap_rank BIGINT, total_volume DOUBLE, "
    "high_24h DOUBLE, low_24h DOUBLE, price_change_24h DOUBLE, pct_change_1h DOUBLE, "
    "pct_change_24h DOUBLE, pct_change_7d DOUBLE, circulating_supply DOUBLE, ath DOUBLE, "
    "ath_change_pct DOUBLE, extracted_at TIMESTAMP_NTZ"
)

# A raw snapshot file as landed by an outside extractor: number text kept as text so
# that cleaning can tell missing text from unparsable text.
RAW_TEXT_DDL = (
    "batch_id STRING, src_pos BIGINT, coin_id STRING, symbol STRING, name STRING, "
    "current_price STRING, market_cap STRING, market_cap_rank STRING, total_volume STRING, "
    "high_24h DOUBLE, low_24h DOUBLE, price_change_24h DOUBLE, pct_change_1h DOUBLE, "
    "pct_change_24h DOUBLE, pct_change_7d DOUBLE, circulating_supply DOUBLE, ath DOUBLE, "
    "ath_change_pct DOUBLE, extracted_at STRING"
)

# An enriched (processed) snapshot file.
PROCESSED_FILE_DDL = RAW_FILE_DDL + (
    ", market_dominance_pct DOUBLE, volatility_score DOUBLE, volume_to_mcap_ratio DOUBLE, "
    "momentum_signal STRING, ath_distance_pct DOUBLE, coin_category STRING, "
    "price_position STRING"
)
