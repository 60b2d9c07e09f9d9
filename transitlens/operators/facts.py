"""Roll-ups of clean incidents into day-level facts, and the partial-month trim.

These are the only operators that read incident rows; every analysis downstream
works on their output, whose size is bounded by the number of days (times lines
or causes), not by the size of the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import DEFAULT_CONFIG, OTHER_CAUSE, AnalysisConfig
from transitlens.functions.text import canonical_cause


def daily_facts(incidents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Incident count and total disruption minutes per date (no gap filling)."""
    return incidents.groupBy(*keys, "date").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.coalesce(F.sum("duration_min"), F.lit(0.0)).alias("total_disruption_min"),
    )


def line_name_of(line_id: Column, config: AnalysisConfig = DEFAULT_CONFIG) -> Column:
    """The configured name of a line id (the first listed when several texts share the id).

    Aggregates over incident rows group by ``line_id`` only and name the line
    afterwards: a string buffer such as ``first(line_name)`` would turn the hash
    aggregate into a sort of every incident row.
    """
    names: dict[int, str] = {}
    for line_id_value, name in config.lines.values():
        names.setdefault(line_id_value, name)
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in names.items() for x in kv]), line_id)


def line_daily_facts(incidents: DataFrame, keys: Sequence[str] = (),
                     config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """The same per date and single line; multi-line and unknown lines are left out."""
    return (
        incidents.where(F.col("line_id").isNotNull())
        .groupBy(*keys, "date", "line_id")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.coalesce(F.sum("duration_min"), F.lit(0.0)).alias("disruption_min"),
        )
        .select(*keys, "date", "line_id", line_name_of(F.col("line_id"), config).alias("line_name"),
                "incident_count", "disruption_min")
    )


def with_cause(
    incidents: DataFrame,
    config: AnalysisConfig = DEFAULT_CONFIG,
    others: str | None = None,
) -> DataFrame:
    """Add ``cause``: the canonical tracked cause.

    Untracked causes keep their repaired text, or become ``others`` (NULL included)
    when it is given.
    """
    fallback = None if others is None else F.lit(others)
    return incidents.withColumn(
        "cause", canonical_cause(F.col("cause_primary"), config.tracked_causes, fallback)
    )


def cause_daily_counts(
    incidents: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG, keys: Sequence[str] = ()
) -> DataFrame:
    """Incidents per date and canonical cause; no zero rows."""
    return (
        with_cause(incidents, config)
        .groupBy(*keys, "date", "cause")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


def tracked_only(df: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.where(F.col("cause").isin(*config.tracked_causes))


def cause_breakdown(incidents: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Incidents per tracked cause, every other cause grouped as ``Autres``."""
    return (
        with_cause(incidents, config, others=OTHER_CAUSE)
        .groupBy("cause")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


def trim_partial_month(daily: DataFrame, keys: Sequence[str] = (), date_col: str = "date") -> DataFrame:
    """Drop the latest month of each series unless its latest date is a month end.

    The latest date is a window maximum per series key over the daily series,
    which has one row per date and key, so no incident rows are involved.
    """
    latest = F.max(date_col).over(Window.partitionBy(*keys))
    return (
        daily.withColumn("_latest", latest)
        .where((F.col("_latest") == F.last_day("_latest"))
               | (F.col(date_col) < F.trunc("_latest", "month")))
        .drop("_latest")
    )


def line_cause_daily_counts(incidents: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Incidents per date, single line and tracked cause; no zero rows.

    Multi-line and unknown lines are left out, as in :func:`line_daily_facts`.
    """
    rows = with_cause(incidents.where(F.col("line_id").isNotNull()), config)
    return (
        tracked_only(rows, config)
        .groupBy("date", "line_id", "cause")
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .select("date", "line_id", line_name_of(F.col("line_id"), config).alias("line_name"), "cause",
                "incident_count")
    )
