"""Dates on which the level of a daily series shifts lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import DEFAULT_CONFIG, AnalysisConfig
from transitlens.operators.facts import line_name_of


def best_cuts(x: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where each segment starts in the cheapest cut of ``x`` into segments of ``least`` values or more.

    A cut costs the squared differences from the segments' means plus ``penalty`` for each segment;
    of equally cheap cuts, one with the fewest segments is taken.
    """
    n = len(x)
    total, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)]
    cost, segments, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(min(least, n), n + 1):
        # Every earlier end of a segment that leaves enough values, or none at all.
        s = np.arange(max(end - least, 0) + 1)
        to_here = cost[s] + squares[end] - squares[s] - (total[end] - total[s]) ** 2 / np.maximum(end - s, 1) + penalty
        cheap = np.flatnonzero(to_here <= to_here.min() + 1e-9 * (1 + squares[-1]))
        start[end] = cheap[segments[cheap].argmin()]
        cost[end], segments[end] = to_here[start[end]], segments[start[end]] + 1
    cuts = [n] if n else []
    while cuts and cuts[0]:
        cuts.insert(0, int(start[cuts[0]]))
    return cuts[:-1]


def level_shifts(daily: DataFrame, least_days: int = 90, strictness: float = 3.0) -> DataFrame:
    """Segments of steady level of each series in (series, date, incident_count), one row per date.

    Levels are compared after taking out the mean of each calendar month and weekday. A further
    segment must save more than ``strictness`` times the logarithm of the number of dates times the
    variance from one day to the next. A series is as long as its dates, so it fits one task however
    many incidents it counts.
    """
    usual = Window.partitionBy("series", F.month("date"), F.weekday("date"))
    rows = daily.withColumn("x", F.col("incident_count") - F.avg("incident_count").over(usual))

    def segments(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        x = days["x"].to_numpy()
        noise = float((np.diff(x) ** 2).mean() / 2) if len(x) > 1 else 0.0
        starts = best_cuts(x, least_days, strictness * np.log(len(x)) * noise)
        number = np.searchsorted(starts, np.arange(len(x)), "right")
        out = days.groupby(number).agg(series=("series", "first"), first_date=("date", "first"), last_date=("date", "last"),
                                       day_count=("date", "size"), mean_incidents=("incident_count", "mean"), level=("x", "mean"))
        return out.assign(shift=out["level"].diff()).drop(columns="level")

    return rows.groupBy("series").applyInPandas(
        segments, "series string, first_date date, last_date date, day_count long, mean_incidents double, shift double")


def series_by_day(line_days: DataFrame, days: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """(series, date, incident_count) for the network, ``All``, and each named line on every one of ``days``.

    ``line_days`` counts incidents by date and ``line_id``; those of no single line count for the network.
    """
    name = line_name_of(F.col("line_id"), config)
    counts = (line_days.select("date", F.explode(F.array_compact(F.array(F.lit("All"), name))).alias("series"), "incident_count")
              .groupBy("date", "series").agg(F.sum("incident_count").alias("incident_count")))
    names = ["All", *dict.fromkeys(name for _, name in config.lines.values())]
    every = days.select("date", F.explode(F.array(*map(F.lit, names))).alias("series"))
    return every.join(counts, ["date", "series"], "left").fillna(0, ["incident_count"])
