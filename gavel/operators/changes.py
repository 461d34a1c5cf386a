"""When a metric moved to a new level: least-cost segmentation of every series."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.metrics import SERIES, counter_increases, gauge_samples

SHORTEST = 30   # values in a run
PENALTY = 3.0
_EQUAL = 1e-7   # costs this close are equal but for rounding; the cutting with fewer cuts then counts

_CHANGES = "instance string, metric string, subtask int, change_time timestamp, level_before double, level_after double"


def best_cuts(values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the runs of the cheapest cutting begin, the first one aside.

    A cutting costs the squared distances from each run's mean, and per cut
    ``penalty`` * ln(n) times half the mean squared step between neighbours.  The
    cheapest way to cut the values up to each place is built on earlier ones; a
    place is dropped from the search once a later one is a better last cut for good.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    noise = float(np.mean(np.diff(values) ** 2)) / 2
    if noise == 0:
        return []
    values = (values - values.mean()) / math.sqrt(noise)
    per_cut = penalty * math.log(n)
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values ** 2))
    cost, last, count = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0], count[0] = -per_cut, -1
    starts, beaten_from = np.zeros(1, np.int64), np.full(n + 1, n + 1)
    for end in range(shortest, n + 1):
        if end >= 2 * shortest:
            starts = np.append(starts[beaten_from[starts] > end], end - shortest)
        whole = cost[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        cheapest = whole.min() + _EQUAL
        best = starts[np.argmin(np.where(whole <= cheapest, count[starts], n))]
        cost[end], last[end], count[end] = whole.min() + per_cut, best, count[best] + 1
        # Once a run from here on is long enough, it is cheaper to cut here than only at those.
        beaten = starts[whole > cost[end] + _EQUAL]
        beaten_from[beaten] = np.minimum(beaten_from[beaten], end + shortest)
    cuts = []
    while last[n]:
        n = int(last[n])
        cuts.append(n)
    return cuts[::-1]


def _changes_of(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("sample_time", ignore_index=True)
    values = series["value"].to_numpy()
    cuts = best_cuts(values)
    levels = [run.mean() for run in np.split(values, cuts)]
    found = series.loc[cuts, [*SERIES, "sample_time"]].rename(columns={"sample_time": "change_time"})
    return found.assign(level_before=levels[:-1], level_after=levels[1:])


def level_changes(clean: DataFrame) -> DataFrame:
    """One row per change of level: gauges by their values, counters by their increase per second.

    A task holds one series at a time, a time and a value per sample.
    """
    rates = counter_increases(clean).select(*SERIES, "sample_time", (F.col("increase") / F.col("seconds")).alias("value"))
    values = gauge_samples(clean).select(*SERIES, "sample_time", "value").unionAll(rates)
    return values.groupBy(*SERIES).applyInPandas(_changes_of, _CHANGES)
