"""Pairs of assets whose daily returns move together.

Each asset's returns become one row, no longer than the number of days.  Assets are
spread over blocks of bounded size, and a task compares the assets of two blocks, so
neither the number of assets nor that of their pairs has to fit into one task, and only
pairs that are correlated leave it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.market_studies import _closes, _own_returns

BLOCK_ASSETS = 500
#: Returns that differ by less are equal; computing a return from prices moves its last digits.
SAME_RETURN = 1e-12
_PAIRS = "coin_id_a string, coin_id_b string, days long, correlation double"


def correlated_assets(
    history: DataFrame, min_days: int = 30, min_correlation: float = 0.5, block_assets: int = BLOCK_ASSETS
) -> DataFrame:
    """Pairs of assets with ``min_days`` common returns or more and a strong correlation over them.

    ``correlation`` is Pearson's, over exactly the days on which both assets have a return.
    Pairs with a smaller absolute value than ``min_correlation`` are left out, and so are those
    where one of the two has the same return on all common days.
    """
    day = F.struct(F.unix_date("extract_date").alias("day"), "own_return")
    series = _own_returns(_closes(history)).groupBy("coin_id").agg(F.collect_list(day).alias("returns")).where(F.size("returns") >= min_days)
    blocks = 1 + history.select("coin_id").distinct().count() // block_assets
    own, other = F.pmod(F.xxhash64("coin_id"), F.lit(blocks)).alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    tiles = series.select("coin_id", "returns.day", "returns.own_return", own, other)
    return tiles.groupBy(F.least("own", "other"), F.greatest("own", "other")).applyInPandas(_compared(min_days, min_correlation), _PAIRS)


def _compared(min_days: int, min_correlation: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(assets: pd.DataFrame) -> pd.DataFrame:
        # Python orders texts by code point, as the pairs should be.
        assets = assets.sort_values("coin_id", ignore_index=True)
        names, within = assets["coin_id"].to_numpy(), (assets["own"] == assets["other"]).all()
        days = np.unique(np.concatenate(assets["day"].to_list()))
        returns = np.full((len(assets), len(days)), np.nan)
        for row, (day, value) in enumerate(zip(assets["day"], assets["own_return"])):
            returns[row, np.searchsorted(days, day)] = value
        found = []
        for row in range(len(assets) - 1):
            at = np.flatnonzero(~np.isnan(returns[row]))
            later = np.arange(row + 1, len(assets))
            if not within:
                later = later[assets["own"].to_numpy()[later] != assets["own"][row]]
            theirs = returns[later][:, at]
            common = ~np.isnan(theirs)
            count = common.sum(1)
            later, theirs, common, count = (part[count >= min_days] for part in (later, theirs, common, count))
            if not len(later):
                continue
            sides = [np.where(common, returns[row, at], np.nan), theirs]
            varied = np.all([np.nanmax(side, 1) - np.nanmin(side, 1) > SAME_RETURN for side in sides], 0)
            mine, theirs = (np.where(common, side - np.nanmean(side, 1, keepdims=True), 0.0) for side in sides)
            with np.errstate(invalid="ignore", divide="ignore"):
                value = (mine * theirs).sum(1) / np.sqrt((mine**2).sum(1) * (theirs**2).sum(1))
            for i in np.flatnonzero(varied & (np.abs(value) >= min_correlation)):
                found.append((names[row], names[later[i]], count[i], np.clip(value[i], -1, 1)))
        return pd.DataFrame(found, columns=["coin_id_a", "coin_id_b", "days", "correlation"])

    return compare
