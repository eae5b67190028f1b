"""Quality checks over landed raw snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import sql_text as _S
from marketlens.functions.timeparse import parse_time_text


def _timed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("extracted_at", parse_time_text(F.col("extracted_at"))).filter(
        F.col("extracted_at").isNotNull()
    )


def snapshot_span_check(raw: DataFrame) -> DataFrame:
    """Raw snapshots whose rows carry more than one extraction time.

    Min, max and distinct count ignore whole-row copies, so no dedup pass is needed.
    """
    return (
        _timed(raw)
        .groupBy("batch_id")
        .agg(
            F.min("extracted_at").alias("first_extracted_at"),
            F.max("extracted_at").alias("last_extracted_at"),
            F.countDistinct("extracted_at").alias("time_values"),
        )
        .filter(F.col("time_values") >= 2)
    )


def late_snapshots(raw: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Raw snapshot files that landed more than ``max_delay_seconds`` after extraction."""
    per_batch = (
        _timed(raw)
        .groupBy("batch_id")
        .agg(
            F.min("extracted_at").alias("extracted_at"),
            F.min(F.col("landed_at").cast("timestamp_ntz")).alias("landed_at"),
        )
    )
    micros = F.expr("timestampdiff(MICROSECOND, extracted_at, landed_at)")
    return per_batch.filter(micros > F.lit(int(max_delay_seconds) * 1_000_000)).select(
        "batch_id", "extracted_at", "landed_at",
        F.expr("timestampdiff(SECOND, extracted_at, landed_at)").alias("delay_seconds"),
    )


SNAPSHOT_SPAN_CHECK_SQL = f"""
SELECT batch_id, min(t) AS first_extracted_at, max(t) AS last_extracted_at,
       count(DISTINCT t) AS time_values
FROM (SELECT batch_id, {_S.parse_time('extracted_at')} AS t FROM raw_quotes)
WHERE t IS NOT NULL GROUP BY batch_id HAVING count(DISTINCT t) >= 2
"""
LATE_SNAPSHOTS_SQL = f"""
SELECT batch_id, extracted_at, landed_at,
       (epoch_us(landed_at) - epoch_us(extracted_at)) // 1000000 AS delay_seconds
FROM (SELECT batch_id, min(t) AS extracted_at, min(landed_at) AS landed_at
      FROM (SELECT batch_id, landed_at, {_S.parse_time('extracted_at')} AS t FROM raw_quotes)
      WHERE t IS NOT NULL GROUP BY batch_id)
WHERE epoch_us(landed_at) - epoch_us(extracted_at) > CAST(3600 AS BIGINT) * 1000000
"""
