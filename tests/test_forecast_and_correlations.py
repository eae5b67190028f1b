"""Forecasts and correlated pairs on made-up price series."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.correlations import correlated_assets
from marketlens.operators.forecast import next_day_rise_forecast

START = dt.datetime(2026, 1, 1)
DDL = (
    "id long, coin_id string, momentum_signal string, price_position string, coin_category string, "
    "current_price double, market_cap double, extracted_at timestamp_ntz, extract_date date"
)


def _history(spark, prices, signal=lambda coin, day: "buy"):
    """One row per asset and day with a price."""
    rows = []
    for coin, series in prices.items():
        for day, price in enumerate(series):
            at = START + dt.timedelta(days=day)
            if price is not None:
                rows.append((len(rows) + 1, coin, signal(coin, day), "mid_range", None, price, 1.0, at, at.date()))
    return spark.createDataFrame(rows, DDL)


def _walk(seed, days, follow=None, gaps=()):
    chance, price, out = random.Random(seed), 100.0, []
    for day in range(days):
        price *= 1 + (follow[day] if follow else chance.uniform(-0.1, 0.1))
        out.append(None if day in gaps else price)
    return out


@pytest.mark.parametrize("block_assets", [1, 3, 500])
def test_pairs_do_not_depend_on_blocks(spark, block_assets):
    chance = random.Random(5)
    moves = [chance.uniform(-0.1, 0.1) for _ in range(60)]
    shared = _walk(0, 60, moves)
    prices = {
        "a": shared, "B": _walk(0, 60, [-m for m in moves], gaps={7, 30}), "c": [7 * p for p in shared], "noise": _walk(3, 60),
        "flat": [5.0] * 60, "steady": _walk(0, 60, [0.01] * 60), "short": shared[:20], "é": _walk(4, 60),
    }
    found = {(r[0], r[1]): (r[2], r[3]) for r in correlated_assets(_history(spark, prices), block_assets=block_assets).collect()}
    assert set(found) == {("B", "a"), ("B", "c"), ("a", "c")}
    assert found["a", "c"][0] == 59 and found["a", "c"][1] == pytest.approx(1, abs=1e-12)
    assert found["B", "a"][0] == 55 and found["B", "a"][1] == pytest.approx(-1, abs=1e-9)


def test_no_pairs_without_history(spark):
    assert correlated_assets(_history(spark, {"a": [1.0]}).where("false")).count() == 0


def _log_loss(rows):
    kept = [min(max(r.probability, 1e-6), 1 - 1e-6) for r in rows]
    return -np.mean([math.log(p if r.rose else 1 - p) for p, r in zip(kept, rows)])


def _signalled(days, assets, informed):
    """Prices that rise after "buy" and fall after "sell", or as they like."""
    chance, prices, signals = random.Random(1), {}, {}
    for coin in map(str, range(assets)):
        price, prices[coin] = 10.0, []
        for day in range(days):
            prices[coin].append(price)
            rises = chance.random() < 0.4
            signals[coin, day] = ("buy" if rises else "sell") if informed else chance.choice(["buy", "sell"])
            price *= 1.1 if rises else 0.9
    return prices, lambda coin, day: signals[coin, day]


@pytest.mark.parametrize("informed,bound", [(True, 0.25), (False, 1.02)])
def test_forecast_against_the_plain_share_of_rises(spark, informed, bound):
    rows = next_day_rise_forecast(_history(spark, *_signalled(130, 100, informed))).collect()
    assert len(rows) == 31 * 100 and all(0 <= r.probability <= 1 for r in rows)
    plain = -np.mean([math.log(0.4 if r.rose else 0.6) for r in rows])
    assert _log_loss(rows) <= bound * plain


def test_later_prices_do_not_change_a_forecast(spark):
    history = _history(spark, *_signalled(60, 5, False))
    changed = history.withColumn("current_price", F.when(F.col("extracted_at") > START + dt.timedelta(days=40), F.rand(1) + 1).otherwise(F.col("current_price")))
    before, after = ({r.id: r.probability for r in next_day_rise_forecast(rows).where(F.col("extracted_at") <= START + dt.timedelta(days=40)).collect()} for rows in (history, changed))
    assert before == after and before


def test_forecast_without_anything_to_learn(spark):
    rows = _history(spark, {"a": [1.0, 2.0]})
    assert [(r.rose, r.probability) for r in next_day_rise_forecast(rows).collect()] == [(True, 0.5)]
    assert next_day_rise_forecast(rows.where("false")).count() == 0
