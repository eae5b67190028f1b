"""Corrections of stored history and alerts on turning signals; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.functions.schemas import HISTORY_COLUMNS
from marketlens.operators.cleaning import clean_snapshot
from marketlens.operators.indicators import enrich_snapshot
from marketlens.plans import load
from marketlens.plans.restate import RESTATED_HISTORY_SQL, restate_history
from marketlens.sources import history as hist
from marketlens.sources.tables import read_table
from tests.compare import assert_same_rows, canonical, duck
from tests.rows import raw_frame, raw_row

NOON = dt.datetime(2026, 3, 16, 12)


def _raw(spark, rows, landed=NOON):
    return raw_frame(spark, rows).withColumn("landed_at", F.lit(landed.isoformat()).cast("timestamp_ntz"))


@pytest.fixture()
def stored(spark, scratch):
    path = os.path.join(scratch, "history")
    rows = [raw_row(), raw_row(src_pos=1, coin_id="other")]
    load.append_history(spark, path, enrich_snapshot(clean_snapshot(raw_frame(spark, rows))), load_time=NOON)
    return path


def _rows(history):
    return canonical(history.select("id", "coin_id", "current_price", "batch_id", "loaded_at").collect())


def test_later_snapshots_correct_and_complete_history(spark, stored):
    again = [raw_row(batch_id="b1", current_price="7"), raw_row(batch_id="b1", src_pos=1, coin_id="new"), raw_row(batch_id="b1", src_pos=2, coin_id=None), raw_row(batch_id="b1", src_pos=3, coin_id="bad", market_cap="abc")]
    later = _raw(spark, again, NOON + dt.timedelta(hours=1)).unionByName(_raw(spark, [raw_row(batch_id="b2", current_price="8")], NOON + dt.timedelta(minutes=1)))
    expected = [("1", "acme", "7", "b1", "2026-03-16 12:00:00.000000"), ("2", "other", "100", "b0", "2026-03-16 12:00:00.000000"), ("3", "new", "100", "b1", "2026-03-17 12:00:00.000000")]
    for day in (1, 2):
        assert _rows(restate_history(spark, stored, later, NOON + dt.timedelta(days=day))) == expected


def test_snapshots_landed_before_the_load_change_nothing(spark, stored):
    before = _rows(hist.read_history(spark, stored))
    assert _rows(restate_history(spark, stored, _raw(spark, [raw_row(batch_id="b1", current_price="7")]))) == before


def test_correction_that_breaks_off_leaves_history_whole(spark, stored, monkeypatch):
    before = _rows(hist.read_history(spark, stored))

    def fail_midway(rows, folder, mode, write=hist._write_rows):
        write(rows.limit(1), folder, mode)
        os.remove(f"{folder}/_SUCCESS")
        raise OSError("lost")

    monkeypatch.setattr(hist, "_write_rows", fail_midway)
    with pytest.raises(OSError):
        restate_history(spark, stored, _raw(spark, [raw_row(current_price="7")], NOON + dt.timedelta(days=1)))
    assert _rows(hist.read_history(spark, stored)) == before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restated_tables_match_their_sql(spark, data_dir, scratch, folder):
    tables, path = f"{data_dir}/{folder}", os.path.join(scratch, "history")
    hist.create_history_table(spark, path, seed=read_table(spark, tables, "coin_history").select(*HISTORY_COLUMNS))
    con = duck(tables)
    restated = restate_history(spark, path, read_table(spark, tables, "raw_quotes"))
    assert_same_rows(restated.select(*con.sql(RESTATED_HISTORY_SQL).columns), con, RESTATED_HISTORY_SQL)


FALLING = {"pct_change_1h": -1.0, "pct_change_24h": -1.0, "pct_change_7d": -1.0}
