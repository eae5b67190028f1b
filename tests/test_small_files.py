"""Snapshot files written one per ``batch_id``; ids and texts are made up for these tests."""

from __future__ import annotations

import os

from marketlens.operators.cleaning import clean_snapshot
from marketlens.sources.snapshot_files import read_raw_snapshots, write_raw_snapshots
from tests.rows import raw_frame, raw_row


def test_each_snapshot_is_one_whole_file(spark, scratch):
    ids = ["2026-01-02", "a b=c", "50%:x/y"]
    rows = [raw_row(batch_id=name, src_pos=i, coin_id=f"c{i}", name='é, "x"\n') for name in ids for i in range(3)]
    write_raw_snapshots(clean_snapshot(raw_frame(spark, rows)), f"{scratch}/raw")
    folders = [entry for entry in os.listdir(f"{scratch}/raw") if entry.startswith("batch_id=")]
    assert [os.listdir(f"{scratch}/raw/{folder}") for folder in folders] == [["part-00000.csv"]] * 3
    found = read_raw_snapshots(spark, f"{scratch}/raw").orderBy("batch_id", "src_pos").collect()
    assert [(row.batch_id, row.src_pos, row.name) for row in found] == [(name, i, 'é, "x"\n') for name in sorted(ids) for i in range(3)]
