"""Incremental loads: idempotence by time, ids, ordered and resumable loading."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketlens.operators.cleaning import clean_snapshot
from marketlens.operators.indicators import enrich_snapshot
from marketlens.operators.loading import first_claims, unloaded_rows
from marketlens.plans import load
from marketlens.sources.history import read_history
from tests.rows import raw_frame, raw_row

LOAD_TIME = dt.datetime(2026, 3, 16, 8, 0, 0)


def _enriched(spark, rows):
    return enrich_snapshot(clean_snapshot(raw_frame(spark, rows)))


def test_replay_adds_nothing_and_ids_start_at_one(spark, scratch):
    path = os.path.join(scratch, "history")
    rows = [raw_row(batch_id="b1", src_pos=i, coin_id=f"c{i}") for i in range(3)]
    incoming = _enriched(spark, rows)
    appended, n = load.append_history(spark, path, incoming, LOAD_TIME)
    assert n == 3
    assert sorted(r["id"] for r in appended.collect()) == [1, 2, 3]
    _, again = load.append_history(spark, path, incoming, LOAD_TIME)
    assert again == 0
    stored = read_history(spark, path)
    assert stored.count() == 3
    assert {r["loaded_at"] for r in stored.collect()} == {LOAD_TIME}


def test_time_alone_decides(spark, scratch):
    path = os.path.join(scratch, "history")
    first = [raw_row(batch_id="b1", src_pos=0, coin_id="x", extracted_at="2026-03-15 10:00:00")]
    load.append_history(spark, path, _enriched(spark, first), LOAD_TIME)
    late_asset = [raw_row(batch_id="b2", src_pos=0, coin_id="new", extracted_at="2026-03-15 10:00:00")]
    _, n_late = load.append_history(spark, path, _enriched(spark, late_asset), LOAD_TIME)
    assert n_late == 0
    older = [raw_row(batch_id="b0", src_pos=0, coin_id="x", extracted_at="2026-01-01 00:00:00")]
    appended, n_old = load.append_history(spark, path, _enriched(spark, older), LOAD_TIME)
    assert n_old == 1 and appended.collect()[0]["id"] == 2


def test_null_times_match_each_other(spark, scratch):
    path = os.path.join(scratch, "history")
    rows = [raw_row(batch_id="n1", src_pos=0, extracted_at=None)]
    _, n1 = load.append_history(spark, path, _enriched(spark, rows), LOAD_TIME)
    rows2 = [raw_row(batch_id="n2", src_pos=0, coin_id="other", extracted_at=None)]
    _, n2 = load.append_history(spark, path, _enriched(spark, rows2), LOAD_TIME)
    assert (n1, n2) == (1, 0)


def _three_batches(spark):
    # Batches B and C share a time; C also has a time of its own.
    rows = [
        raw_row(batch_id="A", src_pos=0, coin_id="x", extracted_at="2026-03-15 10:00:00"),
        raw_row(batch_id="B", src_pos=0, coin_id="x", extracted_at="2026-03-15 11:00:00"),
        raw_row(batch_id="B", src_pos=1, coin_id="y", extracted_at="2026-03-15 11:00:00"),
        raw_row(batch_id="C", src_pos=0, coin_id="x", extracted_at="2026-03-15 11:00:00"),
        raw_row(batch_id="C", src_pos=1, coin_id="y", extracted_at="2026-03-15 12:00:00"),
        raw_row(batch_id="D", src_pos=0, coin_id="z", extracted_at="2026-03-15 13:00:00"),
    ]
    return _enriched(spark, rows)


def test_first_claims_keeps_first_snapshot_per_time(spark):
    winners = first_claims(_three_batches(spark), ["batch_id"])
    got = sorted((r["batch_id"], r["src_pos"]) for r in winners.collect())
    assert got == [("A", 0), ("B", 0), ("B", 1), ("C", 1), ("D", 0)]


def _appended(spark, path):
    return sorted(
        (r["id"], r["batch_id"], r["src_pos"]) for r in read_history(spark, path).collect()
    )


def test_sequential_load_equals_one_pass_and_resume(spark, scratch):
    incoming = _three_batches(spark)
    one = os.path.join(scratch, "one")
    load.sequential_load(spark, one, os.path.join(scratch, "p1"), incoming, batches_per_step=1)
    stepped = _appended(spark, one)
    assert stepped == [(1, "A", 0), (2, "B", 0), (3, "B", 1), (4, "C", 1), (5, "D", 0)]

    many = os.path.join(scratch, "many")
    load.sequential_load(spark, many, os.path.join(scratch, "p2"), incoming, batches_per_step=10)
    assert _appended(spark, many) == stepped

    resumed = os.path.join(scratch, "resumed")
    progress = os.path.join(scratch, "p3")
    assert load.sequential_load(spark, resumed, progress, incoming, 1, max_steps=1) == 1
    assert load.sequential_load(spark, resumed, progress, incoming, 1, max_steps=2) == 2
    assert load.sequential_load(spark, resumed, progress, incoming, 1) == 1
    assert load.sequential_load(spark, resumed, progress, incoming, 1) == 0
    assert _appended(spark, resumed) == stepped


def test_many_snapshots_take_few_steps(spark):
    batches = spark.range(100).select(F.format_string("b%03d", "id").alias("batch_id"))
    ends = load.step_boundaries(batches, 1)
    assert len(ends) <= load.STEPS_PER_RUN and ends[-1] == "b099"


def test_unloaded_rows_is_null_safe(spark):
    enriched = _three_batches(spark)
    stored = enriched.filter(F.col("batch_id") == "B")
    new = unloaded_rows(enriched, stored)
    assert sorted(r["batch_id"] for r in new.collect()) == ["A", "C", "D"]


def test_times_index_is_only_a_shortcut(spark, scratch):
    from marketlens.sources.history import (
        TIMES_INDEX,
        refresh_times_index,
        stored_max_id,
        stored_times,
    )

    path = os.path.join(scratch, "history")
    first = [raw_row(batch_id="b1", src_pos=i, coin_id=f"c{i}",
                     extracted_at=f"2026-03-15 1{i}:00:00") for i in range(3)]
    load.append_history(spark, path, _enriched(spark, first), LOAD_TIME)
    assert os.path.isdir(os.path.join(path, TIMES_INDEX))
    assert read_history(spark, path).count() == 3
    # Rows written without refreshing the index are still seen through history.
    from marketlens.operators.loading import as_history_rows
    from marketlens.sources.history import write_history_rows

    later = [raw_row(batch_id="b2", src_pos=0, coin_id="z", extracted_at="2026-03-16 09:00:00")]
    write_history_rows(as_history_rows(_enriched(spark, later), 3, LOAD_TIME), path)
    assert len(stored_times(spark, path).collect()) == 4 and stored_max_id(spark, path) == 4
    _, again = load.append_history(spark, path, _enriched(spark, first + later), LOAD_TIME)
    assert again == 0
    refresh_times_index(spark, path)
    assert len(stored_times(spark, path).collect()) == 4


def test_load_runs_the_reports_into_a_folder(spark, scratch):
    path = os.path.join(scratch, "history")
    reports_dir = os.path.join(scratch, "reports")
    rows = [raw_row(batch_id="b1", src_pos=i, coin_id=f"c{i}") for i in range(3)]
    report, _ = load.load_all_batches(spark, path, _enriched(spark, rows), LOAD_TIME, reports_dir)
    assert [(r["rows_added"], r["passed"]) for r in report.collect()] == [(3, True)]
    for name in ("top_by_market_cap", "best_per_category", "momentum_summary",
                 "buy_signals_near_high", "volatile_small_caps"):
        assert os.path.isdir(os.path.join(reports_dir, name, "run=1"))
    assert spark.read.parquet(os.path.join(reports_dir, "momentum_summary", "run=1")).count() == 1
