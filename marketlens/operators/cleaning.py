"""Cleaning of raw snapshots.

A raw snapshot is one landed file (``batch_id``) whose rows keep their file
order in ``src_pos``.  Cleaning runs in a fixed order, because the order
changes the answer:

1. drop rows without a symbol, a price or a market cap (missing text only;
   unparsable text such as ``abc`` survives this step),
2. fill missing 1h/24h/7d changes with 0 and round them to 2 places,
3. coerce price, cap and volume text to doubles (unparsable text -> NULL),
4. parse the extraction time,
5. keep the first remaining row of each asset within its snapshot.

``clean_snapshot`` runs step 5 right after step 1 and parses afterwards: the
parsing steps work row by row and do not change which row is first, so the
result is the same while the parsing runs only on surviving rows.

Raw input may carry number columns as text (files from an outside extractor)
or as doubles (snapshots this package extracted).  Text columns get the
lenient parser; double columns only lose NaN.

Rows repeated whole (a file landed twice) are removed along the way: they
share ``batch_id`` and ``src_pos`` and collapse in the dedup step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions.numeric import (
    is_missing_number_text,
    nan_to_null,
    parse_integer_text,
    parse_number_text,
    round_even,
)
from marketlens.functions.schemas import (
    CLEAN_COLUMNS,
    COERCED_COLUMNS,
    PASS_THROUGH_DOUBLES,
    PCT_CHANGE_COLUMNS,
)
from marketlens.functions.timeparse import parse_time_text
from marketlens.functions import sql_text as _S


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def _missing(df: DataFrame, name: str) -> Column:
    if _is_text(df, name):
        return is_missing_number_text(F.col(name))
    return nan_to_null(F.col(name)).isNull()


def _as_double(df: DataFrame, name: str) -> Column:
    if _is_text(df, name):
        return parse_number_text(F.col(name))
    return nan_to_null(F.col(name).cast("double"))


def _as_rank(df: DataFrame) -> Column:
    if _is_text(df, "market_cap_rank"):
        return parse_integer_text(F.col("market_cap_rank"))
    return nan_to_null(F.col("market_cap_rank").cast("double")).cast("bigint")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows repeated whole (same ``batch_id`` and ``src_pos``) count once."""
    return df.dropDuplicates(["batch_id", "src_pos"])


def required_present(df: DataFrame) -> Column:
    """True when a row has a symbol, a price and a market cap.

    Only missing values count: a symbol of blanks or the ticker ``NA`` is a
    symbol, and unparsable number text such as ``abc`` is present.
    """
    return (
        F.col("symbol").isNotNull()
        & ~_missing(df, "current_price")
        & ~_missing(df, "market_cap")
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows that have a symbol, a price text and a market cap text."""
    return df.filter(required_present(df))


def fill_pct_changes(df: DataFrame) -> DataFrame:
    """NULL or NaN 1h/24h/7d changes become 0, then round to 2 places (ties to even)."""
    return df.withColumns({
        c: round_even(F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)), 2)
        for c in PCT_CHANGE_COLUMNS
    })


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Price, cap and volume become doubles; unparsable text becomes NULL."""
    return df.withColumns({c: _as_double(df, c) for c in COERCED_COLUMNS})


def parse_extracted_at(df: DataFrame) -> DataFrame:
    """Extraction-time text becomes TIMESTAMP_NTZ; bad text fails the job."""
    if _is_text(df, "extracted_at"):
        return df.withColumn("extracted_at", parse_time_text(F.col("extracted_at")))
    return df.withColumn("extracted_at", F.col("extracted_at").cast("timestamp_ntz"))


def _normalise_other_columns(df: DataFrame) -> DataFrame:
    cols = {c: nan_to_null(F.col(c).cast("double")) for c in PASS_THROUGH_DOUBLES}
    cols["market_cap_rank"] = _as_rank(df)
    return df.withColumns(cols)


def first_row_per_asset(df: DataFrame) -> DataFrame:
    """Keep the lowest-``src_pos`` row of each (``batch_id``, ``coin_id``).

    NULL coin ids form one group.  Written as an aggregation of the minimum
    ``struct(src_pos, ...)`` rather than a window so that Spark combines rows
    map-side before the shuffle: a hot asset or a snapshot landed many times
    never sends all its rows to one task.  Whole-row copies tie on the struct
    and collapse to one row.
    """
    rest = [c for c in df.columns if c not in ("batch_id", "coin_id", "src_pos")]
    first = F.min(F.struct(F.col("src_pos"), *[F.col(c) for c in rest])).alias("_first")
    return (
        df.groupBy("batch_id", "coin_id")
        .agg(first)
        .select("batch_id", "coin_id", "_first.*")
    )


def clean_snapshot(raw: DataFrame) -> DataFrame:
    """The full cleaning chain over any number of raw snapshots at once.

    The per-asset dedup runs on the raw text right after the completeness
    filter, and the per-row parsing after it: parsing does not influence which
    row is first, so the result is the same as parsing first, but the costly
    text parsing runs after the shuffle, spread over its partitions, and only
    on the rows that survive.
    """
    kept = drop_incomplete(raw).select(*[c for c in CLEAN_COLUMNS if c in raw.columns])
    first = first_row_per_asset(kept)
    first = fill_pct_changes(first)
    first = coerce_numeric(first)
    first = parse_extracted_at(first)
    return _normalise_other_columns(first).select(*CLEAN_COLUMNS)


def dedupe_assets(raw: DataFrame) -> DataFrame:
    """The rows that survive ``drop_incomplete`` and the per-asset dedup."""
    kept = drop_incomplete(raw).select("batch_id", "src_pos", "coin_id")
    return first_row_per_asset(kept).select("batch_id", "src_pos", "coin_id")


def quarantine_bad_quotes(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops or damages, with the first reason that applies.

    ``missing_required``: removed by ``drop_incomplete``; ``duplicate_asset``:
    removed by the per-asset dedup; ``unparsable_number``: kept, but a
    non-missing price, cap or volume text turns into NULL.  Rows without a
    reason are absent.  Copies of a row do not change the first position of an
    asset, so they are removed only from the rows that have a reason.
    """
    rows = raw.select("batch_id", "src_pos", "coin_id", "symbol", *COERCED_COLUMNS)
    complete = required_present(rows)
    survivors = (
        rows.filter(complete)
        .groupBy("batch_id", "coin_id")
        .agg(F.min("src_pos").alias("_first_pos"))
        .select(F.col("batch_id").alias("_b"), F.col("coin_id").alias("_c"), "_first_pos")
    )
    damaged = F.lit(False)
    for c in COERCED_COLUMNS:
        damaged = damaged | (~_missing(rows, c) & _as_double(rows, c).isNull())
    flagged = rows.join(survivors, on=[
        F.col("batch_id") == F.col("_b"),
        F.col("coin_id").eqNullSafe(F.col("_c")),
    ], how="left").select(
        "batch_id", "src_pos", "coin_id",
        F.when(~complete, F.lit("missing_required"))
        .when(F.col("_first_pos") != F.col("src_pos"), F.lit("duplicate_asset"))
        .when(damaged, F.lit("unparsable_number"))
        .alias("reason"),
    )
    return distinct_rows(flagged.filter(F.col("reason").isNotNull()))


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB) over the landed ``raw_quotes`` table, used by the test
# suite as an independent statement of the cleaning rules.
# ---------------------------------------------------------------------------

DISTINCT_RAW_SQL = (
    "(SELECT * FROM raw_quotes "
    "QUALIFY row_number() OVER (PARTITION BY batch_id, src_pos) = 1)"
)
_KEEP_SQL = (
    f"symbol IS NOT NULL AND NOT {_S.missing_number('current_price')} "
    f"AND NOT {_S.missing_number('market_cap')}"
)
_FILLED_SQL = {
    c: _S.round_even(f"coalesce({_S.nan_to_null(c)}, 0e0)", 2) for c in PCT_CHANGE_COLUMNS
}
_CLEAN_SELECT_SQL = ", ".join([
    "batch_id", "src_pos", "coin_id", "symbol", "name",
    f"{_S.parse_number('current_price')} AS current_price",
    f"{_S.parse_number('market_cap')} AS market_cap",
    f"CAST({_S.parse_number('market_cap_rank')} AS BIGINT) AS market_cap_rank",
    f"{_S.parse_number('total_volume')} AS total_volume",
    *[f"{_S.nan_to_null(c)} AS {c}" for c in ("high_24h", "low_24h", "price_change_24h")],
    *[f"{_FILLED_SQL[c]} AS {c}" for c in PCT_CHANGE_COLUMNS],
    *[f"{_S.nan_to_null(c)} AS {c}" for c in ("circulating_supply", "ath", "ath_change_pct")],
    f"{_S.parse_time('extracted_at')} AS extracted_at",
])
_FIRST_PER_ASSET_SQL = (
    "QUALIFY row_number() OVER (PARTITION BY batch_id, coin_id ORDER BY src_pos) = 1"
)

CLEAN_SNAPSHOT_SQL = (
    f"SELECT {_CLEAN_SELECT_SQL} FROM {DISTINCT_RAW_SQL} r WHERE {_KEEP_SQL} "
    f"{_FIRST_PER_ASSET_SQL}"
)
DROP_INCOMPLETE_SQL = (
    f"SELECT batch_id, src_pos, coin_id FROM {DISTINCT_RAW_SQL} r WHERE {_KEEP_SQL}"
)
FILL_PCT_CHANGES_SQL = (
    "SELECT batch_id, src_pos, "
    + ", ".join(f"{_FILLED_SQL[c]} AS {c}" for c in PCT_CHANGE_COLUMNS)
    + f" FROM {DISTINCT_RAW_SQL} r"
)
COERCE_NUMERIC_SQL = (
    "SELECT batch_id, src_pos, "
    + ", ".join(f"{_S.parse_number(c)} AS {c}" for c in COERCED_COLUMNS)
    + f" FROM {DISTINCT_RAW_SQL} r"
)
PARSE_EXTRACTED_AT_SQL = (
    f"SELECT batch_id, src_pos, {_S.parse_time('extracted_at')} AS extracted_at "
    f"FROM {DISTINCT_RAW_SQL} r"
)
DEDUPE_ASSETS_SQL = (
    f"SELECT batch_id, src_pos, coin_id FROM {DISTINCT_RAW_SQL} r WHERE {_KEEP_SQL} "
    f"{_FIRST_PER_ASSET_SQL}"
)
_DAMAGED_SQL = " OR ".join(
    f"(NOT {_S.missing_number(c)} AND {_S.parse_number(c)} IS NULL)" for c in COERCED_COLUMNS
)
QUARANTINE_BAD_QUOTES_SQL = f"""
WITH r AS {DISTINCT_RAW_SQL},
kept AS (SELECT batch_id, src_pos FROM r WHERE {_KEEP_SQL} {_FIRST_PER_ASSET_SQL}),
flagged AS (
  SELECT r.batch_id, r.src_pos, r.coin_id,
    CASE WHEN NOT ({_KEEP_SQL}) THEN 'missing_required'
         WHEN kept.src_pos IS NULL THEN 'duplicate_asset'
         WHEN {_DAMAGED_SQL} THEN 'unparsable_number' END AS reason
  FROM r LEFT JOIN kept ON r.batch_id = kept.batch_id AND r.src_pos = kept.src_pos
)
SELECT * FROM flagged WHERE reason IS NOT NULL
"""
SCAN_LATEST_RAW_SQL = f"""
SELECT * FROM {DISTINCT_RAW_SQL} r WHERE batch_id = (SELECT max(batch_id) FROM raw_quotes)
"""
