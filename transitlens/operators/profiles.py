"""Counts, shares, medians and top-k profiles of incidents and their daily series.

Medians of durations are exact: durations are counted per distinct value first
(there are at most a few thousand distinct minute values), then ``percentile``
runs over the counted values with their frequencies. The work per group is
bounded by distinct durations, not by rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import DEFAULT_CONFIG, ERAS, MONTH_LABELS, AnalysisConfig
from transitlens.operators.facts import line_name_of, tracked_only, with_cause
from transitlens.sources.store import staged


def monthly_totals(incidents: DataFrame) -> DataFrame:
    """Incidents per ``yyyy-MM`` period present."""
    return incidents.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("incident_count"))


def month_of_year_means(trimmed: DataFrame) -> DataFrame:
    """Mean daily incidents per calendar month, with peak, trough and the mean of means."""
    g = trimmed.groupBy(F.month("date").alias("month")).agg(
        F.avg("incident_count").alias("mean_incidents_per_day"))
    w = Window.partitionBy()
    m = F.col("mean_incidents_per_day")
    peak = F.row_number().over(Window.orderBy(m.desc(), F.col("month"))) == 1
    trough = F.row_number().over(Window.orderBy(m.asc(), F.col("month"))) == 1
    return g.select("month", "mean_incidents_per_day", peak.alias("is_peak"),
                    trough.alias("is_trough"), F.avg(m).over(w).alias("mean_of_monthly_means"))


def month_of_year_counts(incidents: DataFrame, months: Sequence[int] | None = None,
                         config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counts pooled by calendar month, zero-filled over the selected months, with the summer subtotal."""
    months = list(range(1, 13)) if months is None else list(months)
    labels = F.array(*[F.lit(x) for x in MONTH_LABELS])
    m = F.month("date")
    agg = incidents.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(m.isin(*config.summer_months)).alias("summer_count"),
        *[F.count_if(m == k).alias(f"_m{k}") for k in months],
    ).where(F.col("_n") > 0)
    if not months:
        return agg.select(F.lit(None).cast("int").alias("month"), F.lit(None).cast("string").alias(
            "month_label"), F.lit(None).cast("long").alias("incident_count"), "summer_count").limit(0)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(k).alias("month"), F.col(f"_m{k}").alias("incident_count")) for k in months]))
    return agg.select(stacked.alias("s"), "summer_count").select(
        F.col("s.month").alias("month"),
        F.element_at(labels, F.col("s.month")).alias("month_label"),
        F.col("s.incident_count").alias("incident_count"),
        "summer_count",
    )


def yearly_rollup(daily: DataFrame) -> DataFrame:
    """Total incidents, incident days and mean per incident day for each year."""
    return daily.groupBy(F.year("date").alias("year")).agg(
        F.sum("incident_count").alias("total_incidents"),
        F.count(F.lit(1)).alias("day_count"),
    ).select("year", "total_incidents",
             (F.col("total_incidents") / F.col("day_count")).alias("mean_incidents_per_day"),
             "day_count")


def era_means(daily: DataFrame, eras: Sequence[tuple[str, int, int]] = ERAS) -> DataFrame:
    """Mean daily incidents over named year ranges, in one pass."""
    y = F.year("date")
    aggs = []
    for name, a, b in eras:
        inside = y.between(a, b)
        aggs += [F.count_if(inside).alias(f"{name}_days"),
                 F.avg(F.when(inside, F.col("incident_count"))).alias(f"{name}_mean")]
    one = daily.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("era"), F.lit(a).alias("first_year"), F.lit(b).alias("last_year"),
                 F.col(f"{name}_days").alias("day_count"),
                 F.col(f"{name}_mean").alias("mean_incidents_per_day"))
        for name, a, b in eras]))
    return one.select(stacked.alias("e")).select("e.*")


def hourly_profile(incidents: DataFrame) -> DataFrame:
    """Counts by (is_weekday, hour), zero-filled over 0-23, with each group's peak hour."""
    c = incidents.where(F.col("hour").isNotNull()).groupBy("is_weekday", "hour").agg(
        F.count(F.lit(1)).alias("n"))
    wide = c.groupBy("is_weekday").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("m"))
    grid = incidents.sparkSession.range(48).select(
        (F.col("id") < 24).alias("is_weekday"), (F.col("id") % 24).cast("int").alias("hour"))
    j = grid.join(F.broadcast(wide), "is_weekday", "left")
    n = F.coalesce(F.try_element_at(F.col("m"), F.col("hour")), F.lit(0)).cast("long")
    j = j.select("is_weekday", "hour", n.alias("incident_count"))
    w = Window.partitionBy("is_weekday")
    best = F.max_by(F.col("hour"), F.struct(F.col("incident_count"), -F.col("hour"))).over(w)
    total = F.sum("incident_count").over(w)
    return j.select("is_weekday", "hour", "incident_count",
                    F.when(total > 0, best).otherwise(F.lit(-1)).alias("peak_hour"))


def peak_hour(incidents: DataFrame) -> Column:
    """Aggregate: the hour with most rows, the smallest on ties (over a counted table)."""
    return F.max_by(F.col("hour"), F.struct(F.col("n"), -F.col("hour")))


def rush_hour_share(incidents: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekday incidents, the shares in the morning and evening rush windows, and the peak hour."""
    wk = incidents.where(F.col("is_weekday") & F.col("hour").isNotNull())
    per_hour = wk.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    h = F.col("hour")
    total = F.sum("n")
    return per_hour.agg(
        F.coalesce(total, F.lit(0)).cast("long").alias("weekday_incidents"),
        F.try_divide(F.sum(F.when(h.isin(*config.am_rush_hours), F.col("n"))), total).alias("am_rush_share"),
        F.try_divide(F.sum(F.when(h.isin(*config.pm_rush_hours), F.col("n"))), total).alias("pm_rush_share"),
        F.coalesce(peak_hour(per_hour), F.lit(-1)).alias("peak_hour"),
    ).select("weekday_incidents",
             F.when(F.col("weekday_incidents") > 0, F.coalesce("am_rush_share", F.lit(0.0))).alias("am_rush_share"),
             F.when(F.col("weekday_incidents") > 0, F.coalesce("pm_rush_share", F.lit(0.0))).alias("pm_rush_share"),
             "peak_hour")


def line_concentration(line_daily: DataFrame) -> DataFrame:
    """Incidents, minutes and incident share per line, with the leader on each measure."""
    g = line_daily.groupBy("line_name").agg(
        F.sum("incident_count").alias("incident_count"),
        F.sum("disruption_min").alias("disruption_min"))
    w = Window.partitionBy()
    top_n = F.row_number().over(Window.orderBy(F.col("incident_count").desc(), "line_name")) == 1
    top_m = F.row_number().over(Window.orderBy(F.col("disruption_min").desc(), "line_name")) == 1
    return g.select("line_name", "incident_count", "disruption_min",
                    (F.col("incident_count") / F.sum("incident_count").over(w)).alias("incident_share"),
                    top_n.alias("is_top_incidents"), top_m.alias("is_top_minutes"))


def duration_stats(counted: DataFrame, by: Sequence[str], arm: Column | None = None,
                   prefix: str = "") -> list[Column]:
    """Exact median and mean of ``duration_min`` over a table counted per distinct duration."""
    d, n = F.col("duration_min"), F.col("n")
    if arm is not None:
        d, n = F.when(arm, d), F.when(arm, n)
    return [
        F.percentile(d, F.lit(0.5), F.coalesce(n, F.lit(0))).alias(f"median_min{prefix}"),
        (F.sum(d * n) / F.sum(n)).alias(f"mean_min{prefix}"),
        F.sum(n).alias(f"row_count{prefix}"),
    ]


def duration_profile(incidents: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Median and mean duration overall, in winter, in summer and per named line."""
    m = F.col("month")
    seg = F.array(
        F.lit("all"),
        F.when(m.isin(*config.winter_months), F.lit("winter")),
        F.when(m.isin(*config.summer_months), F.lit("summer")),
        F.when(F.col("line_name") != "Multi", F.col("line_name")),
    )
    # Counted before they are spread over segments, so that no incident row is multiplied.
    cells = incidents.where(F.col("duration_min").isNotNull()).groupBy(
        F.month("date").alias("month"), "line_name", "duration_min").agg(F.count(F.lit(1)).alias("n"))
    counted = (cells.select(F.explode(seg).alias("segment"), "duration_min", "n").where(F.col("segment").isNotNull())
               .groupBy("segment", "duration_min").agg(F.sum("n").alias("n")))
    g = counted.groupBy("segment").agg(*duration_stats(counted, ["segment"]))
    is_line = ~F.col("segment").isin("all", "winter", "summer")
    rank = F.row_number().over(Window.orderBy(is_line.desc(), F.col("median_min").desc(), "segment"))
    return g.select("segment", "median_min", "mean_min", "row_count",
                    (is_line & (rank == 1)).alias("is_longest"))


def dataset_snapshot(incidents: DataFrame) -> DataFrame:
    """Row count, multi-line share and date range of the clean incidents."""
    return incidents.agg(
        F.count(F.lit(1)).alias("incident_rows"),
        F.coalesce(F.avg(F.col("is_multi_line").cast("double")), F.lit(0.0)).alias("multi_line_share"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def top_causes(incidents: DataFrame, k: int = 5, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """The k most frequent raw causes overall, in winter and in summer, with shares."""
    m = F.col("month")
    scope = F.array(F.lit("all"), F.when(m.isin(*config.winter_months), F.lit("winter")),
                    F.when(m.isin(*config.summer_months), F.lit("summer")))
    cells = incidents.groupBy(F.month("date").alias("month"), F.col("cause_primary").alias("cause")).agg(F.count(F.lit(1)).alias("n"))
    g = (cells.select(F.explode(scope).alias("scope"), "cause", "n").where(F.col("scope").isNotNull())
         .groupBy("scope", "cause").agg(F.sum("n").alias("incident_count")))
    w = Window.partitionBy("scope")
    ranked = g.select("scope", "cause", "incident_count",
                      (F.col("incident_count") / F.sum("incident_count").over(w)).alias("share"),
                      F.row_number().over(w.orderBy(F.col("incident_count").desc(),
                                                    F.col("cause").asc_nulls_last())).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("scope", "rank", "cause", "incident_count", "share")


def cause_counts_by_year(incidents: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year by tracked-cause counts, zero-filled, always with all four causes."""
    c = with_cause(incidents, config).groupBy(F.year("date").alias("year")).agg(
        *[F.count_if(F.col("cause") == cause).alias(f"_c{i}")
          for i, cause in enumerate(config.tracked_causes)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(cause).alias("cause"), F.col(f"_c{i}").alias("incident_count"))
        for i, cause in enumerate(config.tracked_causes)]))
    return c.select("year", stacked.alias("s")).select("year", "s.cause", "s.incident_count")


def cause_share_by_year(counts: DataFrame) -> DataFrame:
    """Each tracked cause's share of its year's tracked-cause incidents."""
    total = F.sum("incident_count").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.try_divide(F.col("incident_count"), total))


def well_covered_years(incidents: DataFrame, min_rows: int = 300) -> DataFrame:
    """Years with at least ``min_rows`` clean incident rows."""
    return incidents.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("incident_rows")).where(F.col("incident_rows") >= min_rows)


def cause_share_change(shares: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Share of each tracked cause in two years and their difference; empty if a year is absent."""
    y = F.col("year")
    g = shares.groupBy("cause").agg(
        F.max(F.when(y == year_a, F.lit(1))).alias("_has_a"),
        F.max(F.when(y == year_b, F.lit(1))).alias("_has_b"),
        F.max(F.when(y == year_a, F.col("share"))).alias("share_a"),
        F.max(F.when(y == year_b, F.col("share"))).alias("share_b"),
    )
    return g.where(F.col("_has_a").isNotNull() & F.col("_has_b").isNotNull()).select(
        "cause", "share_a", "share_b", (F.col("share_b") - F.col("share_a")).alias("delta"))


def cause_trend(shares: DataFrame, covered: DataFrame) -> DataFrame:
    """Counts and shares of each tracked cause in the first and last well-covered years."""
    span = covered.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                       F.count(F.lit(1)).alias("n_years")).where(F.col("n_years") >= 2)
    j = shares.join(F.broadcast(span), (shares.year == span.first_year) | (shares.year == span.last_year))
    first = F.col("year") == F.col("first_year")
    last = F.col("year") == F.col("last_year")
    g = j.groupBy("cause", "first_year", "last_year").agg(
        F.coalesce(F.sum(F.when(first, F.col("incident_count"))), F.lit(0)).cast("long").alias("count_first"),
        F.coalesce(F.sum(F.when(last, F.col("incident_count"))), F.lit(0)).cast("long").alias("count_last"),
        F.coalesce(F.max(F.when(first, F.col("share"))), F.lit(0.0)).alias("share_first"),
        F.coalesce(F.max(F.when(last, F.col("share"))), F.lit(0.0)).alias("share_last"),
    )
    d = F.col("share_last") - F.col("share_first")
    return g.select(
        "cause", F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
        "count_first", "count_last", "share_first", "share_last",
        F.when(F.col("count_last") > F.col("count_first"), "rose")
        .when(F.col("count_last") < F.col("count_first"), "fell").otherwise("steady").alias("count_direction"),
        F.when(d > 0.02, "rising").when(d < -0.02, "falling").otherwise("stable").alias("share_direction"),
    )


def cause_share_by_flag(incidents: DataFrame, calendar: DataFrame,
                        flags: Sequence[str] = ("is_holiday", "is_home_game"),
                        config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tracked-cause shares on flag days against all other days, per flag."""
    tracked = tracked_only(with_cause(incidents, config), config)
    per_day = tracked.groupBy("date", "cause").agg(F.count(F.lit(1)).alias("n"))
    j = per_day.join(calendar.select("date", *flags), "date", "left")
    long = j.unpivot(["date", "cause", "n"], list(flags), "flag", "flag_value")
    arm = F.when(F.coalesce(F.col("flag_value"), F.lit(False)), "flag").otherwise("baseline")
    g = long.groupBy("flag", arm.alias("arm"), "cause").agg(F.sum("n").alias("incident_count"))
    return g.withColumn("share", F.col("incident_count")
                        / F.sum("incident_count").over(Window.partitionBy("flag", "arm")))


def duration_by_cause(incidents: DataFrame, weather: DataFrame,
                      config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Median and mean duration per tracked cause: all rows, snow days, heavy-rain days."""
    rows = tracked_only(with_cause(incidents.where(F.col("duration_min").isNotNull()), config), config)
    per_day = rows.groupBy("date", "cause", "duration_min").agg(F.count(F.lit(1)).alias("n"))
    j = per_day.join(weather.select("date", "snow_day_flag", "heavy_rain_flag"), "date", "left")
    snow = F.coalesce(F.col("snow_day_flag"), F.lit(False))
    rain = F.coalesce(F.col("heavy_rain_flag"), F.lit(False))
    counted = j.groupBy("cause", "duration_min", snow.alias("snow"), rain.alias("rain")).agg(
        F.sum("n").alias("n"))
    seg = F.explode(F.array(
        F.struct(F.lit("all").alias("segment"), F.lit(True).alias("inside")),
        F.struct(F.lit("snow").alias("segment"), F.col("snow").alias("inside")),
        F.struct(F.lit("heavy_rain").alias("segment"), F.col("rain").alias("inside")),
    )).alias("s")
    long = counted.select("cause", "duration_min", "n", seg).select(
        "cause", "duration_min", "n", "s.segment", "s.inside")
    g = long.groupBy("segment", "cause").agg(
        *duration_stats(long, [], F.col("inside")),
        F.sum(F.when(~F.col("inside"), F.col("n"))).alias("_outside"),
    )
    g = g.where((F.col("segment") == "all") | ((F.col("row_count") > 0) & (F.col("_outside") > 0)))
    all_median = F.max(F.when(F.col("segment") == "all", F.col("median_min"))).over(
        Window.partitionBy("cause"))
    return g.select("segment", "cause", "median_min", "mean_min", "row_count",
                    F.when(F.col("segment") == "snow", F.col("median_min") - all_median).alias("snow_minus_all"))


def duration_weather_lift(incidents: DataFrame, trimmed_flags: DataFrame,
                          flags: Sequence[str], config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Median and mean duration on flag days against other days, network-wide and per tracked cause."""
    rows = with_cause(incidents.where(F.col("duration_min").isNotNull()), config)
    tracked = F.when(F.col("cause").isin(*config.tracked_causes), F.col("cause"))
    per_day = rows.groupBy("date", tracked.alias("cause"), "duration_min").agg(F.count(F.lit(1)).alias("n"))
    return _duration_flag_lift(per_day.join(trimmed_flags.select("date", *flags), "date", "left"), flags)


def duration_weather_lift_trimmed(incidents: DataFrame, weather: DataFrame, flags: Sequence[str],
                                  config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`duration_weather_lift` against same-day weather flags of the trimmed series.

    Rows are counted per (date, cause, duration) over every clean incident and stored;
    the trim boundary (latest incident date) comes from those counts, so the log is
    aggregated once. Rows of the partial last month are baseline, as are dates
    without a weather observation.
    """
    tracked = F.when(F.col("cause").isin(*config.tracked_causes), F.col("cause"))
    per_day = staged(with_cause(incidents, config).groupBy("date", tracked.alias("cause"), "duration_min").agg(
        F.count(F.lit(1)).alias("n")))
    latest = F.lit(per_day.agg(F.max("date")).first()[0]).cast("date")
    in_trim = (latest == F.last_day(latest)) | (F.col("date") < F.trunc(latest, "month"))
    timed = per_day.withColumn("_in_trim", in_trim).where(F.col("duration_min").isNotNull())
    j = timed.join(F.broadcast(weather.select("date", *flags)), "date", "left")
    j = j.select("date", "cause", "duration_min", "n", *[(F.col("_in_trim") & F.col(f)).alias(f) for f in flags])
    return _duration_flag_lift(j, flags)


def _duration_flag_lift(j: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Flag against baseline duration statistics per scope from counted (date, cause, duration) rows."""
    scope = F.array(F.lit("Network"), F.col("cause"))
    j = j.select(F.explode(scope).alias("scope"), "duration_min", "n",
                 *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags]
                 ).where(F.col("scope").isNotNull())
    long = j.unpivot(["scope", "duration_min", "n"], list(flags), "flag", "on")
    counted = long.groupBy("scope", "flag", "on", "duration_min").agg(F.sum("n").alias("n"))
    on = F.col("on")
    g = counted.groupBy("scope", "flag").agg(
        *duration_stats(counted, [], on, "_flag"),
        *duration_stats(counted, [], ~on, "_baseline"),
    )
    return g.where((F.col("row_count_flag") > 0) & (F.col("row_count_baseline") > 0)).select(
        "scope", "flag", "median_min_flag", "median_min_baseline", "mean_min_flag",
        "mean_min_baseline",
        F.try_divide(F.col("median_min_flag"), F.col("median_min_baseline")).alias("median_lift"))


def cause_profile_by_line(incidents: DataFrame, cause: str = "Clientèle",
                          config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per single line, incidents of one canonical cause and their share, with the network share."""
    rows = with_cause(incidents, config)
    is_cause = F.coalesce(F.col("cause") == cause, F.lit(False))
    per_line = rows.groupBy("line_name").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(is_cause).alias("cause_incidents"))
    w = Window.partitionBy()
    net = F.sum("cause_incidents").over(w) / F.sum("incidents").over(w)
    return per_line.select("line_name", "incidents", "cause_incidents",
                           (F.col("cause_incidents") / F.col("incidents")).alias("share"),
                           net.alias("network_share")).where(
        F.col("line_name").isNotNull() & (F.col("line_name") != "Multi"))


def available_years(incidents: DataFrame) -> DataFrame:
    """Distinct years of the clean incidents."""
    return incidents.select(F.year("date").alias("year")).distinct()


def top_and_bottom(df: DataFrame, by: Sequence[str], metric: str, key: str) -> DataFrame:
    """Per group, the row with the largest (``top``) and smallest (``bottom``) metric.

    NULL metrics are not candidates; ties go to the smallest ``key``.
    """
    c = df.where(F.col(metric).isNotNull())
    w = Window.partitionBy(*by)
    top = F.row_number().over(w.orderBy(F.col(metric).desc(), F.col(key)))
    bottom = F.row_number().over(w.orderBy(F.col(metric).asc(), F.col(key)))
    r = c.select(*by, key, metric, top.alias("_t"), bottom.alias("_b"))
    kind = F.explode(F.array(F.when(F.col("_t") == 1, F.lit("top")),
                             F.when(F.col("_b") == 1, F.lit("bottom"))))
    return r.select(*by, kind.alias("kind"), key, metric).where(F.col("kind").isNotNull())


def duration_by_line_day(incidents: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per date and single line: incidents, and the exact median and mean of known durations.

    Rows are first counted per (date, line, duration), so a line-day that holds a
    large share of the log shuffles one partial count per task and distinct
    duration, never its rows. Incidents without a duration count in
    ``incident_count`` only; a line-day without any duration has NULL statistics.
    """
    counted = (
        incidents.where(F.col("line_id").isNotNull())
        .groupBy("date", "line_id", "duration_min")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stats = duration_stats(counted, [], arm=F.col("duration_min").isNotNull())
    return counted.groupBy("date", "line_id").agg(F.sum("n").alias("incident_count"), *stats).select(
        "date", "line_id", line_name_of(F.col("line_id"), config).alias("line_name"),
        "incident_count", "median_min", "mean_min",
             F.coalesce(F.col("row_count"), F.lit(0)).alias("timed_count"))
