"""Indicators recomputed from landed enriched rows equal the indicators stored with them.

The landed enriched snapshots were produced by an earlier transform, so this
checks the rounding and labelling rules against independent output.  The one
deliberate difference: a zero divisor gives NULL here where the earlier
transform stored infinity.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.functions.schemas import INDICATOR_COLUMNS
from marketlens.operators import indicators as K
from marketlens.operators.loading import typed_enriched
from marketlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recomputed_indicators_match_stored(spark, data_dir, folder):
    landed = typed_enriched(read_table(spark, f"{data_dir}/{folder}", "processed_quotes"))
    totals = landed.groupBy("batch_id").agg(F.sum("market_cap").alias("_t"))
    mine = {"market_dominance_pct": K.dominance(F.col("market_cap"), F.col("_t")),
            **K.row_indicators()}
    rows = landed.join(totals, "batch_id").select(
        *INDICATOR_COLUMNS, *[mine[c].alias(f"mine_{c}") for c in INDICATOR_COLUMNS]
    )
    for c in INDICATOR_COLUMNS:
        stored, ours = F.col(c), F.col(f"mine_{c}")
        infinite = F.abs(stored) == F.lit(float("inf")) if c != "momentum_signal" and \
            c not in ("coin_category", "price_position") else F.lit(False)
        agree = ours.eqNullSafe(stored) | (infinite & ours.isNull())
        bad = rows.filter(~agree).count()
        assert bad == 0, (folder, c, bad)
