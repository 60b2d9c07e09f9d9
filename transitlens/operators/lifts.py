"""Lifts: the mean of a daily value on flagged rows over its mean on baseline rows.

A lift is NULL when an arm is empty or the baseline mean is 0. Several flags are
measured in one pass by unpivoting them into a long ``(flag, value)`` table and
grouping once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import DEFAULT_CONFIG, WEATHER_FLAGS, AnalysisConfig
from transitlens.operators.facts import trim_partial_month
from transitlens.operators.weather import lagged_flag


def lift_aggregates(flag: Column, value: Column, baseline: Column | None = None) -> list[Column]:
    """flag_mean, baseline_mean, flag_days, baseline_days of one grouped lift.

    A NULL flag is baseline unless an explicit ``baseline`` predicate is given.
    """
    f = F.coalesce(flag, F.lit(False))
    b = ~f if baseline is None else F.coalesce(baseline, F.lit(False))
    return [
        F.avg(F.when(f, value)).alias("flag_mean"),
        F.avg(F.when(b, value)).alias("baseline_mean"),
        F.count_if(f).alias("flag_days"),
        F.count_if(b).alias("baseline_days"),
    ]


def lift_ratio() -> Column:
    return F.try_divide(F.col("flag_mean"), F.col("baseline_mean")).alias("lift")


def flag_lift(
    df: DataFrame,
    flag: Column,
    value: str = "incident_count",
    by: Sequence[str] = (),
    baseline: Column | None = None,
) -> DataFrame:
    """Grouped lift of ``value`` on ``flag`` rows against the rest (or ``baseline`` rows)."""
    return df.groupBy(*by).agg(*lift_aggregates(flag, F.col(value), baseline)).select(
        *by, "flag_mean", "baseline_mean", "flag_days", "baseline_days", lift_ratio())


def unpivot_flags(df: DataFrame, flags: Sequence[str], keep: Sequence[str],
                  name: str = "flag", value: str = "flag_value") -> DataFrame:
    """Long form: one row per input row and flag."""
    return df.unpivot(list(keep), list(flags), name, value)


RATIO_COLUMNS = ("flag_mean", "baseline_mean", "flag_days", "baseline_days", "lift")


def season_ratio(trimmed: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Winter over summer mean daily incidents; spring and fall are in neither arm."""
    m = F.month("date")
    return flag_lift(trimmed, m.isin(*config.winter_months), baseline=m.isin(*config.summer_months))


def weekday_ratio(trimmed: DataFrame) -> DataFrame:
    """Monday-Friday over Saturday-Sunday mean daily incidents."""
    return flag_lift(trimmed, F.weekday("date") < 5)


def snow_carryover_lift(lookup_daily: DataFrame) -> DataFrame:
    """Lift on rows with snow on this or the previous incident day."""
    return flag_lift(lookup_daily, F.col("snow_or_prev_flag"))


def weather_lifts(flagged_daily: DataFrame,
                  flags: Sequence[str] = ("heavy_rain_flag", "cold_snap_flag", "freeze_thaw_flag")
                  ) -> DataFrame:
    """Same-day lift per weather flag, in one grouped pass."""
    long = unpivot_flags(flagged_daily, flags, ["date", "incident_count"])
    return flag_lift(long, F.col("flag_value"), by=["flag"])


def lagged_lifts(flagged_daily: DataFrame, lags: Sequence[int] = (0, 1, 2)) -> DataFrame:
    """Lift of the snow flag ``lag`` rows earlier, for each lag, in one grouped pass."""
    withlags = flagged_daily.select(
        "date", "incident_count",
        *[lagged_flag("snow_day_flag", k).alias(f"lag_{k}") for k in lags])
    long = unpivot_flags(withlags, [f"lag_{k}" for k in lags], ["date", "incident_count"],
                         name="lag_name")
    out = flag_lift(long, F.col("flag_value"), by=["lag_name"])
    return out.select(
        F.regexp_extract("lag_name", r"(\d+)$", 1).cast("int").alias("lag"),
        "flag_mean", "baseline_mean", "lift")


def calendar_lifts(trimmed_calendar: DataFrame,
                   flags: Sequence[str] = ("is_holiday", "is_major_event", "is_home_game")
                   ) -> DataFrame:
    """Lift on holidays, major event days and home-game days."""
    long = unpivot_flags(trimmed_calendar, flags, ["date", "incident_count"])
    return flag_lift(long, F.col("flag_value"), by=["flag"]).select(
        "flag", "flag_days", "baseline_days", "flag_mean", "baseline_mean", "lift")


def per_event_lift(trimmed: DataFrame, days: DataFrame) -> DataFrame:
    """Lift per event name against every other trimmed date (other events included).

    The baseline of an event is the series total minus the event's own days. Each
    trimmed date carries the array of its event names (event days are one row per
    date and event); exploding it with one extra total entry feeds a single
    aggregate, so the series is read once. The window that hands the total to
    every event row runs over the grouped result, one row per event.
    """
    names = days.groupBy("date").agg(F.collect_set("event_name").alias("_events"))
    per_date = trimmed.select("date", "incident_count").join(F.broadcast(names), "date", "left")
    events = F.transform(F.coalesce(F.col("_events"), F.array().cast("array<string>")),
                         lambda e: F.struct(F.lit(False).alias("_is_total"), e.alias("event_name")))
    total = F.struct(F.lit(True).alias("_is_total"), F.lit(None).cast("string").alias("event_name"))
    rows = per_date.select(F.explode(F.concat(F.array(total), events)).alias("k"), "incident_count").select(
        "k._is_total", "k.event_name", "incident_count")
    g = rows.groupBy("_is_total", "event_name").agg(
        F.count(F.lit(1)).alias("event_days"),
        F.sum("incident_count").alias("_ev_total"),
    )
    whole = Window.partitionBy()
    all_days = F.max(F.when(F.col("_is_total"), F.col("event_days"))).over(whole)
    all_total = F.max(F.when(F.col("_is_total"), F.col("_ev_total"))).over(whole)
    g = g.withColumns({"_all_days": all_days, "_all_total": all_total}).where(~F.col("_is_total"))
    base_days = F.col("_all_days") - F.col("event_days")
    base_mean = F.try_divide(F.col("_all_total") - F.col("_ev_total"), base_days)
    mean = F.col("_ev_total") / F.col("event_days")
    return g.select(
        "event_name", "event_days",
        mean.alias("mean_incidents_per_day"),
        base_mean.alias("baseline_mean_per_day"),
        F.try_divide(mean, base_mean).alias("lift"),
    )


def cause_day_flags(cause_daily: DataFrame, trimmed_flags: DataFrame,
                    flags: Sequence[str] = tuple(WEATHER_FLAGS)) -> DataFrame:
    """Cause-day rows with their date's flags; dates outside the trimmed series are baseline."""
    j = cause_daily.join(F.broadcast(trimmed_flags.select("date", *flags)), "date", "left")
    return j.withColumns({f: F.coalesce(F.col(f), F.lit(False)) for f in flags})


def trimmed_cause_day_flags(cause_daily: DataFrame, weather: DataFrame,
                            config: AnalysisConfig = DEFAULT_CONFIG,
                            flags: Sequence[str] = tuple(WEATHER_FLAGS)) -> DataFrame:
    """Tracked cause-day rows with same-day weather flags; rows of a partial last month are baseline.

    Equals :func:`cause_day_flags` over the trimmed flags, but reads the trim
    boundary (the latest incident date) from the cause-day rows, which cover
    every incident date, so the incident log is aggregated once. Untracked causes
    count as one first, so the window sees a few rows a day however varied the texts are.
    """
    tracked = F.when(F.col("cause").isin(*config.tracked_causes), F.col("cause")).alias("cause")
    cause_daily = cause_daily.groupBy("date", tracked).agg(F.sum("incident_count").alias("incident_count"))
    latest = F.max("date").over(Window.partitionBy())
    in_trim = (latest == F.last_day(latest)) | (F.col("date") < F.trunc(latest, "month"))
    rows = cause_daily.withColumn("_in_trim", in_trim).where(F.col("cause").isNotNull())
    j = rows.join(F.broadcast(weather.select("date", *flags)), "date", "left")
    return j.select("date", "cause", "incident_count",
                    *[F.coalesce(F.col("_in_trim") & F.col(f), F.lit(False)).alias(f) for f in flags])


def cause_weather_matrix(cause_flagged: DataFrame,
                         flags: Sequence[str] = tuple(WEATHER_FLAGS)) -> DataFrame:
    """Lift of each tracked cause's daily count for each weather flag, in long form."""
    long = unpivot_flags(cause_flagged, flags, ["date", "cause", "incident_count"])
    labels = F.create_map(*[x for k, v in WEATHER_FLAGS.items() for x in (F.lit(k), F.lit(v))])
    return flag_lift(long, F.col("flag_value"), by=["cause", "flag"]).select(
        "cause", "flag", F.try_element_at(labels, F.col("flag")).alias("weather_label"),
        "flag_mean", "baseline_mean", "lift")


def cause_weather_lift(cause_flagged: DataFrame, flag: str = "snow_day_flag") -> DataFrame:
    """Per tracked cause, lift of its daily count on ``flag`` days."""
    return flag_lift(cause_flagged, F.col(flag), by=["cause"]).select(
        "cause", "flag_mean", "baseline_mean", "lift")


def activity_effect(trimmed_calendar: DataFrame) -> DataFrame:
    """High-activity (index >= 3) over quiet (index 0) mean, and index-count correlation."""
    idx = F.col("activity_index")
    n = F.col("incident_count")
    return trimmed_calendar.agg(
        F.avg(F.when(idx >= 3, n)).alias("high_mean"),
        F.avg(F.when(idx == 0, n)).alias("quiet_mean"),
        pearson(idx, n).alias("r"),
    ).select("high_mean", "quiet_mean",
             F.try_divide(F.col("high_mean"), F.col("quiet_mean")).alias("ratio"), "r")


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over complete pairs; NULL for a constant column or fewer than two pairs."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x).cast("double"), F.when(both, y).cast("double")
    sd = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(sd > 0, F.covar_samp(xs, ys) / sd)


def cause_lift_by_line(line_cause_daily: DataFrame, day_flags: DataFrame,
                       contexts: dict[str, str] | None = None) -> DataFrame:
    """Per line, tracked cause and context, the lift of the daily count on flagged days.

    ``line_cause_daily`` holds (date, line, cause) counts on days with at least one
    such incident, as the network cause lifts do; only dates of ``day_flags`` (one
    row per date) are measured, and a NULL flag is baseline. ``contexts`` maps an
    output label to a boolean column of ``day_flags``.
    """
    contexts = contexts or {"snow": "snow_day_flag", "home_game": "is_home_game"}
    days = day_flags.select("date", *[F.col(c).alias(k) for k, c in contexts.items()])
    j = line_cause_daily.join(F.broadcast(days), "date")
    long = unpivot_flags(j, list(contexts), ["date", "line_id", "line_name", "cause", "incident_count"],
                         name="context")
    return flag_lift(long, F.col("flag_value"), by=["line_id", "line_name", "cause", "context"])


def zero_filled_daily(daily: DataFrame, calendar: DataFrame, weather: DataFrame,
                      flags: Sequence[str] = tuple(WEATHER_FLAGS)) -> DataFrame:
    """Every calendar day with its incident count (0 without incidents), flags and trim.

    The calendar is dense over the incident date range, so joining the daily facts
    onto it fills the days the log never mentions. Weather flags are false without
    an observation; the partial last month is dropped as in the trimmed series.
    """
    j = (calendar.select("date", "is_holiday", "is_major_event", "is_home_game")
         .join(daily.select("date", "incident_count"), "date", "left")
         .join(F.broadcast(weather.select("date", *flags)), "date", "left"))
    filled = j.select(
        "date", F.coalesce(F.col("incident_count"), F.lit(0)).alias("incident_count"),
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags],
        "is_holiday", "is_major_event", "is_home_game")
    return trim_partial_month(filled)


def zero_filled_line_daily(line_daily: DataFrame, calendar: DataFrame, weather: DataFrame,
                           lines: dict[int, str], flags: Sequence[str] = tuple(WEATHER_FLAGS)) -> DataFrame:
    """Every calendar day for every configured line, with its count (0 without incidents).

    The grid is the dense calendar with the line list exploded onto each day, so
    it holds days times lines rows; the partial last month of the network range
    is dropped for every line alike.
    """
    line_list = F.array(*[F.struct(F.lit(i).alias("line_id"), F.lit(n).alias("line_name"))
                          for i, n in lines.items()])
    grid = calendar.select("date", "is_holiday", "is_major_event", "is_home_game",
                           F.explode(line_list).alias("_l")).select("date", "_l.*", "is_holiday",
                                                                     "is_major_event", "is_home_game")
    j = (grid.join(line_daily.select("date", "line_id", "incident_count"), ["date", "line_id"], "left")
         .join(F.broadcast(weather.select("date", *flags)), "date", "left"))
    filled = j.select(
        "date", "line_id", "line_name",
        F.coalesce(F.col("incident_count"), F.lit(0)).alias("incident_count"),
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags],
        "is_holiday", "is_major_event", "is_home_game")
    return trim_partial_month(filled)


def calendar_day_lift(filled: DataFrame,
                      flags: Sequence[str] = (*WEATHER_FLAGS, "is_holiday", "is_major_event", "is_home_game"),
                      by: Sequence[str] = ()) -> DataFrame:
    """Lift per weather and calendar flag over a zero-filled daily series.

    Means over incident days only overstate a sparse series; here a day without
    incidents counts as 0 in its arm. ``zero_days`` tells how many such days the
    arms hold together.
    """
    long = unpivot_flags(filled, flags, [*by, "date", "incident_count"])
    f = F.coalesce(F.col("flag_value"), F.lit(False))
    return long.groupBy(*by, "flag").agg(
        *lift_aggregates(f, F.col("incident_count")),
        F.count_if(F.col("incident_count") == 0).alias("zero_days"),
    ).select(*by, "flag", "flag_days", "baseline_days", "zero_days", "flag_mean", "baseline_mean",
             lift_ratio())
