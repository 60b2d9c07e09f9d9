"""What one condition does to the number of daily incidents when others are held equal."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECT_SCHEMA = "term string, flag_days long, rate_ratio double, ci_low double, ci_high double"


class CountModel:
    """Poisson regression on 0/1 terms with a base rate of its own for every group.

    ``cells`` has a column ``group``, the terms, and for each combination the number of ``days`` and
    the sum of ``events``. The base rates follow from the coefficients, since each group's expected
    sum equals its observed one, so every step needs only sums over groups, which Spark adds up.
    """

    def __init__(self, cells: DataFrame, terms: Sequence[str]):
        self.cells, self.terms = cells, list(terms)

    def sums(self, b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Log-likelihood, score, information, and the summed squares of the groups' scores."""
        terms, k = self.terms, len(self.terms)

        def of_group(cells: pd.DataFrame) -> pd.DataFrame:
            x, y = cells[terms].to_numpy(float), cells["events"].to_numpy(float)
            rate = cells["days"].to_numpy() * np.exp(x @ b)
            share = rate @ x / rate.sum()
            score = y @ x - y.sum() * share
            information = y.sum() * ((x.T * rate) @ x / rate.sum() - np.outer(share, share))
            likelihood = y @ x @ b - y.sum() * np.log(rate.sum())
            return pd.DataFrame({"sums": [np.r_[likelihood, score, information.ravel(), np.outer(score, score).ravel()]]})

        rows = (self.cells.groupBy("group").applyInPandas(of_group, "sums array<double>")
                .select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value")).collect())
        total = np.zeros(1 + k + 2 * k * k)
        for place, value in rows:
            total[place] = value
        return total[0], total[1:1 + k], *total[1 + k:].reshape(2, k, k)

    def fit(self, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients and their standard errors, NaN where the data leave a coefficient open.

        The errors allow for days of one group that are alike.
        """
        b = np.zeros(len(self.terms))
        likelihood, score, information, squares = self.sums(b)
        # Directions in which nothing changes, whatever the coefficients are.
        values, vectors = np.linalg.eigh(information)
        flat = values <= 1e-9 * max(values.max(initial=0), 1e-300)
        open_ = (np.abs(vectors[:, flat]) > 1e-6).any(axis=1)
        seen = vectors[:, ~flat]

        def inverse(matrix: np.ndarray) -> np.ndarray:
            return seen @ np.linalg.inv(seen.T @ matrix @ seen) @ seen.T

        for _ in range(steps):
            step = inverse(information) @ score
            if np.abs(step).max(initial=0) < 1e-10:
                break
            found = self.sums(b + step)
            while found[0] < likelihood - 1e-9 * abs(likelihood):
                step /= 2
                found = self.sums(b + step)
            b = b + step
            likelihood, score, information, squares = found
        spread = inverse(information)
        error = np.sqrt(np.maximum(np.diag(spread @ squares @ spread), 0))
        return np.where(open_, np.nan, b), np.where(open_, np.nan, error)


def adjusted_effects(cells: DataFrame, terms: Sequence[str]) -> DataFrame:
    """(term, flag_days, rate_ratio, ci_low, ci_high): the factor each term puts on the daily count.

    ``cells`` is as in :class:`CountModel`. A term that is never true, or that always goes with
    others, has no factor.
    """
    b, error = CountModel(cells, terms).fit()
    days = cells.agg(*[F.coalesce(F.sum(F.when(F.col(t), F.col("days"))), F.lit(0)) for t in terms]).first()
    rows = [(t, n, *((None,) * 3 if np.isnan(x) else (float(np.exp(x + z * e)) for z in (0, -1.96, 1.96))))
            for t, n, x, e in zip(terms, days, b, error)]
    return cells.sparkSession.createDataFrame(rows, EFFECT_SCHEMA)


def day_cells(days: DataFrame, terms: Sequence[str], count: str = "incident_count") -> DataFrame:
    """The cells of a daily table: its days by year and month and by the terms that hold."""
    return (days.groupBy(F.date_format("date", "yyyy-MM").alias("group"), *terms)
            .agg(F.count(F.lit(1)).alias("days"), F.sum(count).alias("events")))


def matched_effect(days: DataFrame, flag: str, within: int = 28, nearest: int = 3) -> DataFrame:
    """Compare each day on which ``flag`` holds with the most similar days near it on which it does not.

    ``days`` has date, incident_count, is_weekend, is_holiday, max_temp_c and the flag. Candidates lie at
    most ``within`` days away and agree on weekend and holiday; of these the ``nearest`` closest in
    temperature count (ties: fewer days away, then the earlier one), so season and weekday are held equal.
    One row: ``flag_days``, ``matched_days`` (those with a candidate), ``mean_incidents`` on them,
    ``expected_incidents`` from their matches, the mean ``difference`` with its 95% interval, and ``ratio``.
    Days without a temperature match none.
    """
    facts = F.struct("date", "incident_count", "max_temp_c", "is_weekend", "is_holiday")
    chosen = days.where(flag).select(facts.alias("day"))
    around = chosen.withColumn("date", F.explode(F.sequence(F.date_sub("day.date", within), F.date_add("day.date", within))))
    others = days.where(~F.col(flag)).select("date", facts.alias("other"))
    away = F.struct(F.abs(F.col("day.max_temp_c") - F.col("other.max_temp_c")).alias("degrees"),
                    F.abs(F.datediff("day.date", "other.date")).alias("days"), F.col("other.date").alias("date"),
                    F.col("other.incident_count").alias("incident_count"))
    alike = ((F.col("day.is_weekend") == F.col("other.is_weekend")) & (F.col("day.is_holiday") == F.col("other.is_holiday"))
             & F.col("day.max_temp_c").isNotNull() & F.col("other.max_temp_c").isNotNull())
    matches = (around.join(others, "date").where(alike).groupBy("day").agg(F.sort_array(F.collect_list(away)).alias("found"))
               .select(F.col("day.incident_count").alias("seen"), F.slice("found", 1, nearest).alias("found"))
               .withColumn("expected", F.aggregate("found", F.lit(0.0), lambda total, x: total + x.incident_count) / F.size("found"))
               .withColumn("more", F.col("seen") - F.col("expected")))
    margin = 1.96 * F.stddev_samp("more") / F.sqrt(F.count("more"))
    summary = matches.agg(
        F.count(F.lit(1)).alias("matched_days"), F.avg("seen").alias("mean_incidents"), F.avg("expected").alias("expected_incidents"),
        F.avg("more").alias("difference"), (F.avg("more") - margin).alias("ci_low"), (F.avg("more") + margin).alias("ci_high"),
        F.try_divide(F.avg("seen"), F.avg("expected")).alias("ratio"))
    return chosen.agg(F.count(F.lit(1)).alias("flag_days")).crossJoin(summary)
