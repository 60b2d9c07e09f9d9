"""The headline comparisons as one long sample, tested in one grouped pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.operators.inference import TEST_COLUMNS, lift_test
from transitlens.operators.weather import lagged_flag
from transitlens.plans.analysis import Analysis


def _sample(df: DataFrame, cid: Column | str, label: Column | str, value: str, flag: Column) -> DataFrame:
    cid = F.lit(cid) if isinstance(cid, str) else cid
    label = F.lit(label) if isinstance(label, str) else label
    return df.select(cid.alias("comparison_id"), label.alias("label"),
                     F.col(value).cast("double").alias("value"),
                     F.coalesce(flag, F.lit(False)).alias("flag"))


def network_snow_sample(a: Analysis) -> DataFrame:
    return _sample(a.trimmed_lookup(), "h3_snow_network", "Snow day or day after, network",
                   "incident_count", F.col("snow_or_prev_flag"))


def line_snow_sample(a: Analysis) -> DataFrame:
    j = a.line_daily.join(F.broadcast(a.weather_lookup.select("date", "snow_or_prev_flag")), "date", "left")
    return j.select(
        F.col("line_name"),
        F.concat(F.lit("snow_"), F.lower("line_name")).alias("comparison_id"),
        F.concat(F.lit("Snow day or day after, "), F.col("line_name"), F.lit(" line")).alias("label"),
        F.col("incident_count").cast("double").alias("value"),
        F.coalesce(F.col("snow_or_prev_flag"), F.lit(False)).alias("flag"))


def line_game_sample(a: Analysis) -> DataFrame:
    j = a.line_daily.join(F.broadcast(a.calendar.select("date", "is_home_game")), "date", "left")
    return j.select(
        F.col("line_name"),
        F.concat(F.lit("home_game_"), F.lower("line_name")).alias("comparison_id"),
        F.concat(F.lit("Home-game day, "), F.col("line_name"), F.lit(" line")).alias("label"),
        F.col("incident_count").cast("double").alias("value"),
        F.coalesce(F.col("is_home_game"), F.lit(False)).alias("flag"))


def headline_sample(a: Analysis) -> DataFrame:
    """(comparison_id, label, value, flag) rows of the fifteen headline comparisons."""
    cfg = a.config
    m = F.month("date")
    parts = [network_snow_sample(a)]
    seasons = a.trimmed.where(m.isin(*cfg.winter_months, *cfg.summer_months))
    parts.append(_sample(seasons, "h1_winter_summer", "Winter against summer, network",
                         "incident_count", m.isin(*cfg.winter_months)))
    cause_flags = a.cause_daily.join(
        F.broadcast(a.trimmed_flags.select("date", "snow_day_flag")), "date", "left")
    for cause in cfg.tracked_causes[:2]:
        cid = "snow_" + cause.lower().replace(" ", "_")
        parts.append(_sample(cause_flags.where(F.col("cause") == cause), cid,
                             f"Snow day, {cause} incidents", "incident_count", F.col("snow_day_flag")))
    parts.append(_sample(a.trimmed_calendar, "home_game_network", "Home-game day, network",
                         "incident_count", F.col("is_home_game")))
    parts.append(_sample(a.trimmed_calendar, "holiday_network", "Holiday, network",
                         "incident_count", F.col("is_holiday")))
    lag2 = a.trimmed_flags.withColumn("_lag2", lagged_flag("snow_day_flag", 2))
    parts.append(_sample(lag2, "snow_lag_d2", "Snow two incident days earlier, network",
                         "incident_count", F.col("_lag2")))
    parts.append(line_game_sample(a).drop("line_name"))
    parts.append(line_snow_sample(a).drop("line_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def significance_table(a: Analysis) -> DataFrame:
    return lift_test(headline_sample(a), by=["comparison_id", "label"], seed_by=["comparison_id"],
                     config=a.config).select(
        "comparison_id", "label", *TEST_COLUMNS)


def significance_ranking(table: DataFrame, significant_only: bool = False, alpha: float = 0.05) -> DataFrame:
    from pyspark.sql import Window
    w = Window.orderBy(F.col("p_value").asc_nulls_last(), F.col("comparison_id"))
    out = table.select("comparison_id", "p_value", "lift",
                       F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("significant_95"),
                       F.row_number().over(w).alias("rank"))
    return out.where("significant_95") if significant_only else out
