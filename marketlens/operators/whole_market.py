"""One snapshot of the whole listed market a day, joined from all listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.schemas import CLEAN_COLUMNS, INDICATOR_COLUMNS, PCT_CHANGE_COLUMNS
from marketlens.functions.sql_text import round_even
from marketlens.operators.cleaning import fill_pct_changes
from marketlens.operators.indicators import dominance, enriched_rows_sql, row_indicators, snapshot_cap_totals
from marketlens.sources.payload import (
    FLATTEN_PAYLOAD_SQL,
    STAMP_EXTRACTED_AT_SQL,
    accepted_elements,
    extraction_time,
    flatten_payload,
)

COLUMNS = ["market_date", *CLEAN_COLUMNS[2:], *INDICATOR_COLUMNS, "batch_id", "src_pos"]


def whole_market_snapshot(responses: DataFrame) -> DataFrame:
    """Join the listing pages of each day; ``market_dominance_pct`` is the share of all their assets.

    All elements of all accepted responses count, whatever the page.  An asset that several pages
    list is taken from the latest one, at equal times from that with the greatest ``batch_id``.
    Elements without an id, symbol, price or market cap are left out.
    """
    elements = flatten_payload(accepted_elements(responses, extraction_time().alias("extracted_at")))
    complete = elements.dropna(subset=["coin_id", "symbol", "current_price", "market_cap"])
    latest = F.max_by(F.struct(*[c for c in CLEAN_COLUMNS if c != "coin_id"]), F.struct("extracted_at", "batch_id", -F.col("src_pos")))
    market = fill_pct_changes(
        complete.groupBy(F.to_date("extracted_at").alias("market_date"), "coin_id").agg(latest.alias("_latest"))
        .select("market_date", "coin_id", "_latest.*")
    )
    return (
        market.join(snapshot_cap_totals(market, "market_date"), "market_date")
        .withColumns({"market_dominance_pct": dominance(F.col("market_cap"), F.col("_total_cap")), **row_indicators()})
        .select(*COLUMNS)
    )


# Cross-check SQL (DuckDB) over ``quote_responses``.
_MARKET_ROWS_SQL = f"""
SELECT * REPLACE ({', '.join(f"{round_even(f'coalesce({c}, 0)', 2)} AS {c}" for c in PCT_CHANGE_COLUMNS)})
FROM (SELECT f.*, s.extracted_at, CAST(s.extracted_at AS DATE) AS market_date
      FROM ({FLATTEN_PAYLOAD_SQL}) f JOIN ({STAMP_EXTRACTED_AT_SQL}) s USING (batch_id))
WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL AND market_cap IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_date, coin_id ORDER BY extracted_at DESC, batch_id DESC, src_pos) = 1
"""
WHOLE_MARKET_SNAPSHOT_SQL = f"SELECT {', '.join(COLUMNS)} FROM ({enriched_rows_sql(_MARKET_ROWS_SQL, 'market_date')})"
