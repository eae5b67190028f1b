"""How likely an asset's price is to rise, learnt from what followed the same indicators before."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.loading import timestamp_ntz_literal
from marketlens.operators.market_studies import with_exits

#: Indicators that a forecast looks at, the most telling first.
INDICATORS = ["momentum_signal", "price_position", "coin_category"]
#: A rate counts as if this many more rows had followed the coarser rate.
PRIOR_ROWS = 20.0


def _rate(rises: Column, rows: Column, coarser: Column) -> Column:
    return (rises + PRIOR_ROWS * coarser) / (rows + PRIOR_ROWS)


def next_day_rise_forecast(history: DataFrame, test_days: int = 30, horizon_hours: int = 24) -> DataFrame:
    """The probability that the price is higher a day later, for the last ``test_days`` of measured rows.

    It is the share of rises among earlier rows with the same indicators, drawn towards the
    share of the momentum signal alone and that of all rows where few rows are alike.  Only rows
    whose outcome was known when the test period starts are learnt from; without any the
    probability is one half.  ``rose`` tells what happened.
    """
    labels = {name: F.coalesce(F.col(name), F.lit("")) for name in INDICATORS}
    measured = with_exits(history, horizon_hours, *INDICATORS).where("exit IS NOT NULL").withColumns(
        {**labels, "rose": F.col("exit.price") > F.col("price")}
    )
    newest = measured.agg(F.max("at")).first()[0]
    start = timestamp_ntz_literal(newest - _dt.timedelta(days=test_days)) if newest else F.lit(None).cast("timestamp_ntz")
    # One row for each combination of labels, whatever the number of observations.
    alike = measured.where(F.col("exit.at") < start).groupBy(*INDICATORS).agg(F.count_if("rose").alias("rises"), F.count("rose").alias("seen"))
    rises, seen = alike.agg(F.sum("rises"), F.sum("seen")).first()
    share = F.lit(rises / seen if seen else 0.5)
    by_signal = alike.groupBy("momentum_signal").agg(_rate(F.sum("rises"), F.sum("seen"), share).alias("by_signal"))
    by_all = alike.join(by_signal, "momentum_signal").select(*INDICATORS, _rate(F.col("rises"), F.col("seen"), F.col("by_signal")).alias("by_all"))
    return (
        measured.where(F.col("at") >= start)
        .join(by_signal, "momentum_signal", "left").join(by_all, INDICATORS, "left")
        .select("id", "coin_id", F.col("at").alias("extracted_at"), "rose", F.coalesce("by_all", "by_signal", share).alias("probability"))
    )
