"""The skew-safe helpers against plain single-window versions on random data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ids import assign_dense_ids
from marketlens.operators.sequences import time_bucket, with_previous


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot key holds about a third of the rows.
        key = "hot" if rng.random() < 0.35 else f"k{rng.randrange(40)}"
        minute = rng.randrange(0, 60 * 24 * 5)
        rows.append((i, key, minute, rng.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "id long, key string, minute int, v string")
    return df.withColumn("ts", F.timestamp_seconds(F.col("minute") * 60 + 1_760_000_000)
                         .cast("timestamp_ntz"))


@pytest.mark.parametrize("unit", ["minute", "hour", "day"])
def test_with_previous_equals_lag(series, unit):
    w = Window.partitionBy("key").orderBy("ts", "id")
    expected = series.select("id", F.lag("v").over(w).alias("pv"),
                             F.lag("id").over(w).isNotNull().alias("hp"))
    got = with_previous(series, ["key"], ["ts", "id"], time_bucket(F.col("ts"), unit), ["v"])
    a = sorted((r["id"], r["pv"], r["hp"]) for r in expected.collect())
    b = sorted((r["id"], r["prev_v"], r["has_prev"]) for r in got.collect())
    assert a == b


def test_with_previous_global_series(series):
    times = series.select("ts").distinct()
    got = with_previous(times, [], ["ts"], time_bucket(F.col("ts"), "day"), ["ts"])
    expected = times.select("ts", F.lag("ts").over(Window.orderBy("ts")).alias("p"))
    assert sorted(tuple(r) for r in got.select("ts", "prev_ts").collect()) == \
        sorted(tuple(r) for r in expected.collect())


@pytest.mark.parametrize("partitions", [1, 7, 23])
def test_dense_ids_equal_row_number(series, partitions):
    df = series.repartition(partitions)
    got = assign_dense_ids(df, [F.col("key"), F.col("id")], start_after=100, id_col="n")
    w = Window.orderBy("key", "id")
    expected = df.select("id", (F.row_number().over(w) + 100).alias("n"))
    assert sorted((r["id"], r["n"]) for r in got.collect()) == \
        sorted((r["id"], r["n"]) for r in expected.collect())
