"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from marketlens.plans import history_queries as hq
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_volatility_quantiles_rank_error(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = {r["coin_category"]: r for r in
           hq.volatility_quantiles_by_category_from_tables(spark, tables).collect()}
    con = duck(tables)
    values = {}
    for cat, v in con.execute(
        "SELECT coin_category, volatility_score FROM coin_history "
        "WHERE volatility_score IS NOT NULL"
    ).fetchall():
        values.setdefault(cat, []).append(v)
    cats = {c for (c,) in con.execute("SELECT DISTINCT coin_category FROM coin_history").fetchall()}
    assert set(got) == cats
    for cat in cats:
        vs = sorted(values.get(cat, []))
        n = len(vs)
        assert got[cat]["n_values"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            if n == 0:
                assert got[cat][col] is None
                continue
            target = math.ceil(q * n)
            tol = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[cat][col]]
            assert ranks, (cat, col)
            assert min(abs(r - target) for r in ranks) <= tol, (cat, col)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_distinct_assets_error(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = {r["extract_date"]: r["approx_assets"] for r in
           hq.approx_distinct_assets_per_day_from_tables(spark, tables).collect()}
    exact = dict(duck(tables).execute(
        "SELECT extract_date, count(DISTINCT coin_id) FROM coin_history "
        "WHERE extract_date IS NOT NULL AND coin_id IS NOT NULL GROUP BY extract_date"
    ).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(2, 0.05 * n), (day, got[day], n)
