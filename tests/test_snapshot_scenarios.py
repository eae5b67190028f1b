"""Multi-row scenarios: dedup order, dominance scope, summaries, report ties."""

from __future__ import annotations

import datetime as dt

from marketlens.functions.schemas import HISTORY_DDL
from marketlens.operators import summaries
from marketlens.operators.cleaning import clean_snapshot, quarantine_bad_quotes
from marketlens.operators.indicators import enrich_snapshot
from tests.rows import raw_frame, raw_row


def _enrich(spark, rows):
    return enrich_snapshot(clean_snapshot(raw_frame(spark, rows)))


def test_first_complete_row_wins_and_copies_collapse(spark):
    rows = [
        raw_row(batch_id="a", src_pos=0, current_price=None),
        raw_row(batch_id="a", src_pos=1, current_price="10"),
        raw_row(batch_id="a", src_pos=2, current_price="20"),
        raw_row(batch_id="a", src_pos=1, current_price="10"),
        raw_row(batch_id="a", src_pos=3, coin_id=None, current_price="7"),
        raw_row(batch_id="a", src_pos=4, coin_id=None, current_price="8"),
    ]
    out = {(r["coin_id"], r["current_price"]) for r in clean_snapshot(raw_frame(spark, rows)).collect()}
    assert out == {("acme", 10.0), (None, 7.0)}


def test_dominance_is_a_share_of_its_own_snapshot(spark):
    rows = [
        raw_row(batch_id="A", src_pos=0, coin_id="x", market_cap="3e9"),
        raw_row(batch_id="A", src_pos=1, coin_id="y", market_cap="1e9",
                extracted_at="2026-03-15 15:47:22"),
        raw_row(batch_id="B", src_pos=0, coin_id="x", market_cap="5e9"),
    ]
    got = {(r["batch_id"], r["coin_id"]): r["market_dominance_pct"]
           for r in _enrich(spark, rows).collect()}
    assert got == {("A", "x"): 75.0, ("A", "y"): 25.0, ("B", "x"): 100.0}


def test_summary_with_and_without_btc(spark):
    rows = [
        raw_row(batch_id="A", src_pos=0, coin_id="x", symbol="BTC", market_cap="3e9"),
        raw_row(batch_id="A", src_pos=1, coin_id="z", symbol="BTC", market_cap="1e9"),
        raw_row(batch_id="B", src_pos=0, coin_id="y", symbol="ETH", market_cap="1e9",
                pct_change_1h=-1.0, pct_change_24h=-1.0, pct_change_7d=-1.0),
    ]
    enriched = _enrich(spark, rows)
    summary = {r["batch_id"]: r.asDict() for r in summaries.snapshot_summary(enriched).collect()}
    assert summary["A"]["btc_dominance_pct"] == 75.0
    assert summary["A"]["asset_count"] == 2 and summary["A"]["strong_buy_count"] == 2
    assert summary["B"]["btc_dominance_pct"] is None and summary["B"]["sell_count"] == 1
    dom = summaries.symbol_dominance(enriched).collect()
    assert [(r["batch_id"], r["coin_id"]) for r in dom] == [("A", "x")]


def test_quarantine_reasons(spark):
    rows = [
        raw_row(batch_id="q", src_pos=0, coin_id="a", market_cap=None),
        raw_row(batch_id="q", src_pos=1, coin_id="b", current_price="abc"),
        raw_row(batch_id="q", src_pos=2, coin_id="b", current_price="5"),
        raw_row(batch_id="q", src_pos=3, coin_id="c", total_volume="1,000"),
        raw_row(batch_id="q", src_pos=4, coin_id="d"),
    ]
    got = {(r["src_pos"], r["reason"]) for r in quarantine_bad_quotes(raw_frame(spark, rows)).collect()}
    assert got == {(0, "missing_required"), (1, "unparsable_number"),
                   (2, "duplicate_asset"), (3, "unparsable_number")}


def _history(spark, rows):
    base = {c.split(" ")[0]: None for c in HISTORY_DDL.split(", ")}
    full = []
    for i, r in enumerate(rows):
        row = dict(base, id=i + 1, batch_id="h", src_pos=i, loaded_at=dt.datetime(2026, 1, 1),
                   pct_change_1h=0.0, pct_change_7d=0.0, price_position="mid_range")
        row.update(r)
        full.append(tuple(row[c.split(" ")[0]] for c in HISTORY_DDL.split(", ")))
    return spark.createDataFrame(full, HISTORY_DDL)


def test_top_k_plans_limit_before_the_shuffle(spark):
    rows = [raw_row(batch_id="A", src_pos=i, coin_id=f"c{i}") for i in range(8)]
    plan = summaries.top_volatility(_enrich(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_a_file_landed_many_times_counts_once(spark):
    rows = [raw_row(batch_id="hot", src_pos=i, coin_id=f"c{i % 3}", current_price=str(10 + i))
            for i in range(6)]
    once = sorted(tuple(r) for r in _enrich(spark, rows).collect())
    many = raw_frame(spark, rows * 40).repartition(16)
    got = sorted(tuple(r) for r in enrich_snapshot(clean_snapshot(many)).collect())
    assert got == once and len(once) == 3
