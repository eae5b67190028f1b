"""Single-row rules of cleaning and the seven indicators (each case its own snapshot)."""

from __future__ import annotations

import math

import pytest

from marketlens.operators.cleaning import clean_snapshot
from marketlens.operators.indicators import enrich_snapshot
from tests.rows import raw_frame, raw_row

NAN = float("nan")

CASES = [
    ("base numbers", {}, {"market_dominance_pct": 100.0, "volatility_score": 20.0,
                          "volume_to_mcap_ratio": 0.02, "ath_distance_pct": -12.34}),
    ("base labels", {}, {"momentum_signal": "strong_buy", "coin_category": "mid_cap",
                         "price_position": "mid_range"}),
    ("exact tie", {"ath_change_pct": -0.125}, {"ath_distance_pct": -0.12}),
    ("tie below binary", {"pct_change_1h": 1.015}, {"pct_change_1h": 1.01}),
    ("gain rounds to zero", {"pct_change_1h": 0.005},
     {"pct_change_1h": 0.0, "momentum_signal": "buy"}),
    ("missing changes", {"pct_change_1h": None, "pct_change_24h": None},
     {"momentum_signal": "neutral", "pct_change_1h": 0.0}),
    ("no movement", {"pct_change_1h": 0.0, "pct_change_24h": 0.0, "pct_change_7d": 0.0},
     {"momentum_signal": "sell"}),
    ("nan input", {"pct_change_7d": NAN, "high_24h": NAN, "low_24h": NAN},
     {"momentum_signal": "buy", "price_position": "mid_range", "high_24h": None}),
    ("negative zero", {"ath_change_pct": -0.001}, {"ath_distance_pct": 0.0}),
    ("zero price", {"current_price": "0"},
     {"volatility_score": None, "price_position": "near_low"}),
    ("zero cap", {"market_cap": "0"},
     {"market_dominance_pct": None, "volume_to_mcap_ratio": None}),
    ("cap lost in coercion", {"market_cap": "abc"},
     {"coin_category": "small_cap", "market_dominance_pct": None, "market_cap": None}),
    ("large boundary", {"market_cap": "1e10"}, {"coin_category": "large_cap"}),
    ("mid boundary", {"market_cap": "1e9"}, {"coin_category": "mid_cap"}),
    ("just below mid", {"market_cap": "999999999"}, {"coin_category": "small_cap"}),
    ("upper threshold", {"current_price": "105"}, {"price_position": "near_high"}),
    ("lower threshold", {"current_price": "95"}, {"price_position": "near_low"}),
    ("above the range", {"current_price": "125"},
     {"price_position": "near_high", "volatility_score": 16.0}),
    ("flat range", {"high_24h": 90.0}, {"price_position": "stable", "volatility_score": 0.0}),
    ("missing range", {"high_24h": None, "low_24h": None},
     {"price_position": "mid_range", "volatility_score": None}),
    ("padded price", {"current_price": " 13.8849 "}, {"current_price": 13.8849}),
    ("thousands comma", {"current_price": "1,514.75"}, {"current_price": None}),
    ("cap with .0", {"market_cap": "84948373488.0"}, {"market_cap": 84948373488.0}),
    ("rank as 42.0", {"market_cap_rank": "42.0"}, {"market_cap_rank": 42}),
    ("scientific price", {"current_price": "6.9e-08"}, {"current_price": 6.9e-08}),
    ("ticker NA survives", {"symbol": "NA"}, {"symbol": "NA"}),
    ("infinity word", {"total_volume": "Infinity"}, {"total_volume": None}),
    ("padded time", {"extracted_at": " 2026-03-15 15:47:21 "},
     {"extracted_at": "2026-03-15 15:47:21"}),
]


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [raw_row(batch_id=f"case{i}", **changes) for i, (_, changes, _) in enumerate(CASES)]
    out = enrich_snapshot(clean_snapshot(raw_frame(spark, rows))).collect()
    return {r["batch_id"]: r.asDict() for r in out}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_single_row_rule(enriched, i):
    _, _, expected = CASES[i]
    row = enriched[f"case{i}"]
    for column, value in expected.items():
        got = row[column]
        if column == "extracted_at":
            got = got.strftime("%Y-%m-%d %H:%M:%S")
        if isinstance(value, float):
            assert got is not None and not math.isnan(got), (column, got)
            assert got == value and math.copysign(1, got) == math.copysign(1, value), (column, got)
        else:
            assert got == value, (column, got)


def test_missing_text_rows_are_dropped(spark):
    # Made-up rows: each lacks one required value in a different spelling.
    rows = [
        raw_row(batch_id="d", src_pos=0, coin_id="a", current_price=None),
        raw_row(batch_id="d", src_pos=1, coin_id="b", current_price=" NA "),
        raw_row(batch_id="d", src_pos=2, coin_id="c", market_cap="#N/A"),
        raw_row(batch_id="d", src_pos=3, coin_id="e", symbol=None),
        raw_row(batch_id="d", src_pos=4, coin_id="f", market_cap="<NA>"),
        raw_row(batch_id="d", src_pos=5, coin_id="g", current_price="abc"),
        raw_row(batch_id="d", src_pos=6, coin_id="h", symbol="   "),
    ]
    kept = {r["coin_id"] for r in clean_snapshot(raw_frame(spark, rows)).collect()}
    assert kept == {"g", "h"}


def test_bad_time_fails_the_job(spark):
    rows = [raw_row(extracted_at="15/03/2026 15:47")]
    with pytest.raises(Exception):
        clean_snapshot(raw_frame(spark, rows)).collect()
