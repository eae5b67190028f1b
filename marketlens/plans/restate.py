"""Correction of stored history from snapshots that were extracted again."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.schemas import HISTORY_COLUMNS
from marketlens.operators.cleaning import clean_snapshot
from marketlens.operators.indicators import ENRICH_SNAPSHOT_SQL, enrich_snapshot
from marketlens.operators.loading import as_history_rows
from marketlens.plans.load import open_history, utc_now
from marketlens.sources.history import read_history, replace_history

OBSERVATION = ["coin_id", "extracted_at"]
#: What a corrected row keeps of its own.
KEPT = ["id", "loaded_at", *OBSERVATION, "extract_date"]


def restate_history(spark: SparkSession, history_path: str, raw: DataFrame, load_time: _dt.datetime | None = None) -> DataFrame:
    """Replace stored observations by those of raw snapshots that landed after they were loaded.

    An observation is an asset at an extraction time; of several raw rows for one the last
    landed counts, then the greatest ``batch_id``.  Corrected rows keep ``id`` and ``loaded_at``.
    Observations that are not stored are added, with new ids, even if other rows of their time are
    stored.  Raw rows without an asset, time, price or market cap are ignored.  Readers see the old history
    until the new one is complete, and a run that breaks off changes nothing.  Returns the history.
    """
    base = open_history(spark, history_path)
    landed = raw.groupBy("batch_id").agg(F.max("landed_at").cast("timestamp_ntz").alias("landed_at"))
    rows = enrich_snapshot(clean_snapshot(raw)).dropna(subset=[*OBSERVATION, "current_price", "market_cap"]).join(landed, "batch_id")
    newest = F.max_by(F.struct(*[c for c in rows.columns if c not in OBSERVATION]), F.struct("landed_at", "batch_id"))
    restated = rows.groupBy(*OBSERVATION).agg(newest.alias("new"))

    history = read_history(spark, history_path)
    stored = history.select(*KEPT, F.lit(True).alias("_stored"))
    # Kept, as both the corrections and the additions start from it.
    changes = restated.join(stored, OBSERVATION, "left").where("_stored IS NULL OR new.landed_at > loaded_at").persist()
    corrected = changes.where("_stored").select(*[c if c in KEPT else f"new.{c}" for c in HISTORY_COLUMNS]).persist()
    try:
        # Once Spark knows that they are few, it need not shuffle all of history to leave out the rows that they replace.
        corrected.count()
        unchanged = history.join(corrected.select(*OBSERVATION, "loaded_at"), [*OBSERVATION, "loaded_at"], "left_anti")
        missing = as_history_rows(changes.where("_stored IS NULL").select(*OBSERVATION, "new.*"), base, load_time or utc_now())
        replace_history(spark, history_path, unchanged.unionByName(corrected).unionByName(missing))
    finally:
        corrected.unpersist()
        changes.unpersist()
    return read_history(spark, history_path)


# Cross-check SQL (DuckDB): the history afterwards, without the load times of its rows.
_TAKEN = [c for c in HISTORY_COLUMNS if c not in KEPT]
RESTATED_HISTORY_SQL = f"""
WITH landed AS (SELECT batch_id, max(landed_at) AS landed_at FROM raw_quotes GROUP BY batch_id),
n AS (SELECT * FROM ({ENRICH_SNAPSHOT_SQL}) JOIN landed USING (batch_id)
      WHERE coin_id IS NOT NULL AND extracted_at IS NOT NULL AND current_price IS NOT NULL AND market_cap IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY coin_id, extracted_at ORDER BY landed_at DESC, batch_id DESC) = 1)
SELECT h.id, h.coin_id, h.extracted_at, h.extract_date,
       {', '.join(f'CASE WHEN n.landed_at > h.loaded_at THEN n.{c} ELSE h.{c} END AS {c}' for c in _TAKEN)}
FROM coin_history h LEFT JOIN n ON n.coin_id = h.coin_id AND n.extracted_at = h.extracted_at
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM coin_history) + row_number() OVER (ORDER BY batch_id, src_pos),
       coin_id, extracted_at, CAST(extracted_at AS DATE), {', '.join(_TAKEN)}
FROM n WHERE NOT EXISTS (SELECT 1 FROM coin_history h WHERE h.coin_id = n.coin_id AND h.extracted_at = n.extracted_at)
"""
