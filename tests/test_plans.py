"""Physical-plan properties the library relies on for large inputs."""

from __future__ import annotations

import re

import pytest

from marketlens.plans import history_queries as hq
from marketlens.plans import snapshot_queries as sq

QUERY_FUNCTIONS = sorted(
    [(m.__name__.rsplit(".", 1)[1], n, getattr(m, n)) for m in (sq, hq)
     for n in dir(m) if n.endswith("_from_tables")],
    key=lambda t: t[1],
)


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_combines_before_the_shuffle(spark, data_dir):
    plan = _final_plan(sq.clean_snapshot_from_tables(spark, f"{data_dir}/sf0.01"))
    exchange_at = plan.index("Exchange hashpartitioning")
    assert "partial_min" in plan[exchange_at:], "dedup must aggregate map-side"


def test_reports_read_only_needed_columns(spark, data_dir):
    df = hq.momentum_summary_from_tables(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == \
        ["momentum_signal", "pct_change_24h", "volatility_score"]


def test_top_k_per_snapshot_limits_each_partition(spark, data_dir):
    plan = _final_plan(sq.top_volatility_from_tables(spark, f"{data_dir}/sf0.01"))
    assert plan.count("WindowGroupLimit") >= 2


def test_stored_times_join_is_an_equi_join(spark, data_dir):
    plan = _final_plan(hq.unloaded_rows_from_tables(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
