"""Folders with many small files are listed in few tasks, and each file is read once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from marketlens.operators.cleaning import clean_snapshot
from marketlens.operators.indicators import enrich_snapshot
from marketlens.plans.load import load_in_turn
from marketlens.sources.history import read_history
from tests.rows import RAW_COLUMNS, raw_frame, raw_row


def _most_tasks(spark, name, run):
    """Tasks of the largest stage that ``run`` starts."""
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(name, "")
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in tracker.getJobIdsForGroup(name) for s in tracker.getJobInfo(job).stageIds]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def test_days_of_history_are_listed_in_few_tasks(spark, scratch):
    days = 8 * spark.sparkContext.defaultParallelism + 40
    for day in range(days):
        os.makedirs(f"{scratch}/history/extract_date={2000 + day}-01-01")
    tasks = _most_tasks(spark, "list history", lambda: read_history(spark, f"{scratch}/history"))
    assert tasks <= 4 * spark.sparkContext.defaultParallelism


def _made_up_files(folder, columns, count):
    """Raw snapshot files of one made-up row each."""
    os.makedirs(folder)
    values = dict(zip(RAW_COLUMNS, raw_row()))
    for i in range(count):
        row = values | {"batch_id": f"b{i}", "name": "N" * (20_000 if i == 0 else 5), "extracted_at": f"2026-03-15 10:{i // 60:02}:{i % 60:02}"}
        with open(f"{folder}/b{i}.csv", "w") as file:
            file.write(f"{','.join(columns)}\n{','.join(str(row[c]) for c in columns)}\n")


def test_rows_to_load_are_computed_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        computed.add(1)
        return name

    rows = enrich_snapshot(clean_snapshot(raw_frame(spark, [raw_row(batch_id=f"b{i}", extracted_at=f"2026-03-15 1{i}:00:00") for i in range(5)])))
    load_in_turn(spark, f"{scratch}/history", rows.withColumn("name", counted("name")), ["batch_id"])
    assert read_history(spark, f"{scratch}/history").count() == computed.value == 5
