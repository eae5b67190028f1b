"""Properties: number parsing against a brute-force parser, partition and batch invariance."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.numeric import MISSING_NUMBER_TOKENS, parse_number_text
from marketlens.operators.cleaning import clean_snapshot
from marketlens.operators.indicators import enrich_snapshot
from marketlens.sources.tables import read_table

_PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def brute_force_parse(text):
    """The parsing rule written directly in Python."""
    if text is None:
        return None
    t = text.strip(" ")
    if t in MISSING_NUMBER_TOKENS or not _PLAIN.fullmatch(t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


number_texts = st.one_of(
    st.from_regex(r"\A *[+-]?[0-9]{0,6}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,3})? *\Z"),
    st.sampled_from(["NaN", "nan", "Infinity", "-inf", "1,234.50", "abc", "0x1p3", "1d",
                     "1e400", "--1", "1.2.3", ".", "e5", " NA ", "<NA>", "#N/A", "", "  "]),
    st.text(alphabet="0123456789.eE+-, x", max_size=8),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(number_texts, min_size=300, max_size=300))
def test_number_parsing_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_number_text(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute_force_parse(t), (t, got[i])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/odd", "raw_quotes")
    base = _rows(enrich_snapshot(clean_snapshot(raw)))
    for n in (1, 13):
        assert _rows(enrich_snapshot(clean_snapshot(raw.repartition(n)))) == base


def test_snapshots_together_equal_one_at_a_time(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/odd", "raw_quotes")
    batches = [r[0] for r in raw.select("batch_id").distinct().orderBy("batch_id").limit(4).collect()]
    chosen = raw.filter(F.col("batch_id").isin(batches))
    together = _rows(enrich_snapshot(clean_snapshot(chosen)))
    alone = []
    for b in batches:
        alone += _rows(enrich_snapshot(clean_snapshot(raw.filter(F.col("batch_id") == b))))
    assert together == sorted(alone)
