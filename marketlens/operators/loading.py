"""Incremental loading of enriched snapshots into history.

Loads are idempotent by extraction time alone: an incoming row is new when
its ``extracted_at`` equals no stored ``extracted_at`` (NULL matching NULL).
So a replay appends nothing, a new asset at an already stored time is
skipped, and an unseen older time is accepted.  Incoming rows are not checked
against each other, except by the ordered variants below that apply snapshots
one after another.

The stored times are a distinct projection of history: one value per stored
snapshot, far smaller than the rows.  The anti-join is an equi-join on a
null-safe key, so adaptive execution broadcasts the times when they are small
and falls back to a shuffled hash/sort-merge join when they are not.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import nan_to_null
from marketlens.functions.schemas import ENRICHED_COLUMNS, HISTORY_COLUMNS
from marketlens.functions.timeparse import parse_time_text
from marketlens.operators.cleaning import distinct_rows
from marketlens.operators.ids import assign_dense_ids

LOAD_ORDER = ["batch_id", "src_pos"]


def typed_enriched(processed: DataFrame) -> DataFrame:
    """Landed enriched rows with storage types; whole-row copies count once.

    ``extracted_at`` text is parsed, a rank of ``42.0`` becomes 42, and every
    other value is copied (infinities included).
    """
    rows = distinct_rows(processed)
    fixes = {"market_cap_rank": nan_to_null(F.col("market_cap_rank").cast("double")).cast("bigint")}
    if dict(rows.dtypes)["extracted_at"] == "string":
        fixes["extracted_at"] = parse_time_text(F.col("extracted_at"))
    extra = [c for c in rows.columns if c not in ENRICHED_COLUMNS]
    return rows.withColumns(fixes).select(*ENRICHED_COLUMNS, *extra)


def loaded_timestamps(history: DataFrame) -> DataFrame:
    """The distinct extraction times already stored (NULL appears once if stored)."""
    return history.select("extracted_at").distinct()


def unloaded_rows(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Incoming rows whose extraction time is not yet stored (null-safe)."""
    stored = loaded_timestamps(history).withColumnRenamed("extracted_at", "_stored_at")
    return incoming.join(
        stored, incoming["extracted_at"].eqNullSafe(stored["_stored_at"]), "left_anti"
    )


def first_claims(new_rows: DataFrame, apply_order: Sequence[str]) -> DataFrame:
    """Rows that win when snapshots are applied one at a time in ``apply_order``.

    Applying snapshots in order, a snapshot's rows at time t are appended only
    if no earlier snapshot appended time t.  So for every time (NULL included)
    exactly the rows of the first snapshot holding it survive.  Computed as a
    grouped minimum over snapshot order and a join back, in one parallel pass.
    """
    order = list(apply_order)
    first = new_rows.groupBy("extracted_at").agg(
        F.min(F.struct(*order)).alias("_first")
    )
    first = first.withColumnRenamed("extracted_at", "_t")
    # Null-safe keys throughout: no filter is inferred into the aggregate's
    # branch, so both sides share one evaluation of ``new_rows``.
    cond = [new_rows["extracted_at"].eqNullSafe(first["_t"])]
    cond += [new_rows[c].eqNullSafe(first[f"_first.{c}"]) for c in order]
    return new_rows.join(first, cond, "left_semi")


def timestamp_ntz_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no time zone is applied."""
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def stamp_loaded_at(rows: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """Every row of a load gets the same ``loaded_at`` (a TIMESTAMP_NTZ value)."""
    return rows.withColumn("loaded_at", timestamp_ntz_literal(load_time))


def as_history_rows(
    rows: DataFrame,
    start_after: int,
    load_time,
    order: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """New rows in history layout: dense ids after ``start_after``, one load time, day."""
    with_ids = assign_dense_ids(rows, [F.col(c).asc() for c in order], start_after)
    stamped = stamp_loaded_at(with_ids, load_time).withColumn(
        "extract_date", F.to_date(F.col("extracted_at"))
    )
    return stamped.select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB) over ``processed_quotes`` and ``coin_history``.
# ---------------------------------------------------------------------------
INCOMING_ROWS_SQL = """
(SELECT * REPLACE (strptime(trim(extracted_at), '%Y-%m-%d %H:%M:%S') AS extracted_at,
                   CAST(market_cap_rank AS BIGINT) AS market_cap_rank)
 FROM processed_quotes QUALIFY row_number() OVER (PARTITION BY batch_id, src_pos) = 1)
"""
LOADED_TIMESTAMPS_SQL = "SELECT DISTINCT extracted_at FROM coin_history"
NEW_ROWS_SQL = f"""
(SELECT * FROM {INCOMING_ROWS_SQL} inc WHERE NOT EXISTS (
   SELECT 1 FROM coin_history h WHERE h.extracted_at IS NOT DISTINCT FROM inc.extracted_at))
"""
UNLOADED_ROWS_SQL = f"SELECT batch_id, src_pos, coin_id, extracted_at FROM {NEW_ROWS_SQL} n"
ASSIGN_ROW_IDS_SQL = f"""
SELECT batch_id, src_pos,
       (SELECT coalesce(max(id), 0) FROM coin_history)
         + row_number() OVER (ORDER BY batch_id, src_pos) AS id
FROM {NEW_ROWS_SQL} n
"""
SCAN_PROCESSED_LATEST_SQL = f"""
SELECT * FROM {INCOMING_ROWS_SQL} inc
WHERE batch_id = (SELECT max(batch_id) FROM processed_quotes)
"""
