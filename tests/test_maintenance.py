"""Compaction of history, figures kept by loads, and landed JSON files; all rows are made up."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators.cleaning import clean_snapshot
from marketlens.operators.indicators import enrich_snapshot
from marketlens.plans import load
from marketlens.sources import history as hist
from tests.rows import raw_frame, raw_row


def _enriched(spark, rows):
    return enrich_snapshot(clean_snapshot(raw_frame(spark, rows)))


@pytest.fixture()
def stored(spark, scratch):
    """A history with one observation stored three times, and rows without an asset or a time."""
    rows = [(1, "a", 0), (2, "b", 0), (5, "a", 0), (6, "a", 1), (7, None, 0), (8, None, 0), (9, "c", None), (10, "c", None), (11, "a", 0), (12, "A", 0)]
    times = F.when(F.col("hour").isNotNull(), F.timestamp_add("HOUR", "hour", F.lit("2026-03-15 10:00:00").cast("timestamp_ntz")))
    frame = spark.createDataFrame(rows, "id long, coin_id string, hour int").withColumn("extracted_at", times)
    missing = [f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}" for field in hist.empty_history(spark).schema if field.name not in ("id", "coin_id", "extracted_at", "extract_date")]
    frame = frame.selectExpr("id", "coin_id", "extracted_at", "CAST(extracted_at AS DATE) AS extract_date", *missing)
    path = os.path.join(scratch, "history")
    for part in (frame.where("id < 6"), frame.where("id >= 6").repartition(5)):
        hist.create_history_table(spark, path)
        hist.write_history_rows(part, path)
        hist.refresh_times_index(spark, path)
    return path


def _ids(spark, path):
    return sorted(row.id for row in hist.read_history(spark, path).select("id").collect())


def test_progress_names_every_batch(spark, scratch):
    rows = [raw_row(batch_id=name, extracted_at=f"2026-03-15 1{hour}:00:00") for name, hour in (("A", 0), ("B", 1), ("C", 1), ("D", 2))]
    load.sequential_load(spark, f"{scratch}/history", f"{scratch}/progress", _enriched(spark, rows), batches_per_step=3)
    progress = {row.batch_id: (row.step, row.rows_added) for row in spark.read.parquet(f"{scratch}/progress").collect()}
    assert progress == {"A": (1, 1), "B": (1, 1), "C": (1, 0), "D": (2, 1)}


def _land(folder, name, body, landed):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(body)
    os.utime(path, (landed, landed))
