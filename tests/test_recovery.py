"""Old files, broken-off merges and odd response bodies, all made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.__main__ import main
from marketlens.operators.cleaning import clean_snapshot
from marketlens.operators.indicators import enrich_snapshot
from marketlens.operators.loading import typed_enriched
from marketlens.plans import load
from marketlens.sources.history import read_history
from marketlens.sources.latest_state import merge_into_state, read_state
from marketlens.sources.snapshot_files import (
    read_processed,
    read_raw_snapshots,
    write_processed,
    write_raw_snapshots,
    written_batches,
)
from tests.rows import raw_frame, raw_row


def test_unfinished_merge_leaves_the_state_before_it(spark, data_dir, scratch):
    history = spark.read.parquet(f"{data_dir}/sf0.001/coin_history.parquet")
    path = f"{scratch}/state"
    before = merge_into_state(spark, path, history).count()
    before_rows = read_state(spark, path)
    before_rows.limit(1).write.parquet(f"{path}/run=2")
    os.remove(f"{path}/run=2/_SUCCESS")
    assert read_state(spark, path).count() == before > 1
    assert merge_into_state(spark, path, history).count() == before


def test_text_that_looks_like_the_null_mark_survives_files(spark, scratch):
    texts = ["\\N", "\\\\N", "\\N\n", "N", "", None]
    rows = enrich_snapshot(clean_snapshot(raw_frame(spark, [raw_row(src_pos=i, coin_id=f"c{i}", name=text) for i, text in enumerate(texts)])))
    for per_batch in (False, True):
        write_processed(rows, f"{scratch}/processed", per_batch)
        assert [row["name"] for row in read_processed(spark, f"{scratch}/processed").orderBy("src_pos").collect()] == texts
    write_raw_snapshots(rows, f"{scratch}/raw")
    write_raw_snapshots(rows, f"{scratch}/raw")
    assert [row["name"] for row in read_raw_snapshots(spark, f"{scratch}/raw").orderBy("src_pos").collect()] == texts


def test_stored_snapshots_are_listed_without_reading_them(spark, scratch):
    write_raw_snapshots(clean_snapshot(raw_frame(spark, [raw_row(batch_id="2026-01-02"), raw_row(batch_id="a b=c")])), scratch + "/raw")
    found = written_batches(spark, scratch + "/raw")
    assert sorted(row[0] for row in found.collect()) == ["2026-01-02", "a b=c"]
    assert "csv" not in found._jdf.queryExecution().toString().lower()


def test_tie_between_history_rows_goes_to_the_greater_id(spark, data_dir, scratch):
    row = spark.read.parquet(f"{data_dir}/sf0.001/coin_history.parquet").where("coin_id IS NOT NULL AND extracted_at IS NOT NULL").limit(1)
    both = row.withColumns({"id": F.lit(1), "name": F.lit("first")}).union(row.withColumns({"id": F.lit(2), "name": F.lit("second")}))
    assert merge_into_state(spark, f"{scratch}/state", both).first()["name"] == "second"


def test_next_load_completes_one_that_broke_off(spark, data_dir, scratch, monkeypatch):
    incoming = typed_enriched(spark.read.parquet(f"{data_dir}/sf0.001/processed_quotes.parquet"))
    path = f"{scratch}/history"
    write = load.write_history_rows
    monkeypatch.setattr(load, "write_history_rows", lambda rows, path: write(rows.where("id % 2 = 0"), path))
    with pytest.raises(load.IncompleteAppendError):
        load.append_history(spark, path, incoming)
    monkeypatch.undo()
    assert load.append_history(spark, path, incoming)[1] == 0
    stored = read_history(spark, path)
    assert stored.count() == stored.select("id").distinct().count() == incoming.count()


def test_each_load_adds_only_its_own_times(spark, data_dir, scratch):
    incoming = typed_enriched(spark.read.parquet(f"{data_dir}/sf0.001/processed_quotes.parquet"))
    middle = incoming.agg(F.percentile_approx("extracted_at", 0.5)).first()[0]
    path = f"{scratch}/history"
    load.append_history(spark, path, incoming.where(F.col("extracted_at") <= F.lit(middle)))
    load.append_history(spark, path, incoming)
    times = spark.read.parquet(f"{path}/_loaded_snapshots/v=1", f"{path}/_loaded_snapshots/v=2")
    assert times.count() == incoming.select("batch_id", "extracted_at").distinct().count()
    assert load.append_history(spark, path, incoming)[1] == 0


@pytest.mark.parametrize("options", [[], ["--all"]])
def test_jobs_read_the_files_of_the_job_before(spark, data_dir, scratch, options):
    main(["extract", "--responses", f"{data_dir}/sf0.001/quote_responses.parquet", "--raw-dir", f"{scratch}/raw"])
    main(["transform", "--raw", f"{scratch}/raw", "--processed", f"{scratch}/processed", *options])
    main(["load", "--processed", f"{scratch}/processed", "--history", f"{scratch}/history"])
    stored, written = read_history(spark, f"{scratch}/history"), read_processed(spark, f"{scratch}/processed")
    assert stored.count() == written.count() > 0
