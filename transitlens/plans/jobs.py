"""Named analysis jobs: each takes a session and a folder of landed tables.

Jobs that use a result several times, and those whose purpose is a stored table, write it when
called; the others return lazy DataFrames.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from transitlens.config import DEFAULT_CONFIG, AnalysisConfig
from transitlens.operators import (backtest, context, duration_summaries, effects, episodes, faults, lifts, profiles, reliability,
                                   request_activities, row_audit, shifts, slices, unusual)
from transitlens.operators.cleaning import asset_incidents
from transitlens.operators.conditions_forecast import FLAGS as FORECAST_FLAGS
from transitlens.operators.conditions_forecast import conditions_forecast as _conditions_forecast
from transitlens.operators.facts import cause_breakdown as _cause_breakdown
from transitlens.operators.facts import line_cause_daily_counts, trim_partial_month
from transitlens.operators.inference import TEST_COLUMNS, lift_test as _lift_test
from transitlens.operators.quality import quality_gate as _quality_gate
from transitlens.operators.weather import FLAG_COLUMNS
from transitlens.plans import significance as sig
from transitlens.plans.analysis import Analysis
from transitlens.session import lasting_work_dir
from transitlens.sources.schedule import game_type_counts as _game_type_counts
from transitlens.sources.store import (export_csv, input_version, materialize_if_absent, new_version,
                                       read_csv_table, staged, write_layer)
from transitlens.sources.tables import is_single_file
from transitlens.sources.weather_json import flatten_weather_pages as _flatten_weather_pages


HOME_GAMES_SCHEMA = StructType([
    StructField("date", DateType()), StructField("opponent", StringType()),
    StructField("game_type", StringType()), StructField("season_id", StringType()),
])
REQUEST_COUNTS_SCHEMA = StructType([
    StructField("date", DateType()), StructField("complaint_count", LongType()),
    StructField("total_count", LongType()), StructField("information_count", LongType()),
])

_shared: dict[tuple[int, str], Analysis] = {}


def _a(spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG,
       reused: bool = False) -> Analysis:
    """The tables of one run; ``reused`` stores the day-level tables for jobs that read them often."""
    shared = _shared.get((id(spark), data_dir))
    return shared if shared is not None else Analysis(spark, data_dir, config, materialize=reused)


@contextmanager
def shared_analysis(spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG,
                    reused: bool = True, store_incidents: bool = False):
    """Let every job called inside the block reuse one ``Analysis`` of ``data_dir``.

    A report that runs many jobs then builds and stores the day-level tables once.
    """
    key = (id(spark), data_dir)
    if key in _shared:
        yield _shared[key]
        return
    _shared[key] = Analysis(spark, data_dir, config, materialize=reused, store_incidents=store_incidents)
    try:
        yield _shared[key]
    finally:
        del _shared[key]


# --- where jobs keep what they write -------------------------------------------------

def _store_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for tables derived from ``data_dir``, the same in every session."""
    return f"{lasting_work_dir(spark)}/stored/{hashlib.sha1(data_dir.encode('utf-8')).hexdigest()[:16]}"


def _input_version(spark: SparkSession, data_dir: str, table: str) -> str:
    return input_version(spark, f"{data_dir.rstrip('/')}/{table}.parquet")


# --- silver and gold tables -------------------------------------------------------

def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the incident export and write it as the silver incidents table."""
    root = _store_root(spark, data_dir)
    return write_layer(_a(spark, data_dir).incidents, root, "silver", "clean_incidents")


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the daily weather file and write it as the silver weather table."""
    root = _store_root(spark, data_dir)
    return write_layer(_a(spark, data_dir).weather, root, "silver", "clean_weather")


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed row per service request as the silver requests table, and set unusable rows aside."""
    log, root = _a(spark, data_dir).table("request_log"), _store_root(spark, data_dir)
    write_layer(request_activities.rejected_requests(log), root, "quarantine", "request_log")
    return write_layer(request_activities.clean_requests(log), root, "silver", "clean_requests")


def incident_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what became of every row of the incident export, and set the dropped rows aside with the reason."""
    marked = row_audit.with_drop_reason(_a(spark, data_dir).raw_incidents)
    write_layer(marked.where("outcome is not null"), _store_root(spark, data_dir), "quarantine", "incident_log")
    return row_audit.row_outcomes(marked)


def daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _a(spark, data_dir).daily


def line_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    from transitlens.operators.facts import line_daily_facts as _line_daily
    return _line_daily(_a(spark, data_dir).incidents)


def trimmed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return trim_partial_month(_a(spark, data_dir).daily)


def cause_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from transitlens.operators.facts import cause_daily_counts as _cause_daily
    return _cause_daily(_a(spark, data_dir).incidents)


def flatten_weather_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed weather pages and export them as CSV with ISO dates."""
    rows = _flatten_weather_pages(_a(spark, data_dir).table("weather_pages"))
    path = new_version(f"{_store_root(spark, data_dir)}/export/weather_daily_csv")
    export_csv(rows, path)
    return read_csv_table(spark, path, rows.schema)


def extract_home_games(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Home games, stored as CSV and reused until the schedule files change or ``refresh`` is set."""
    a = _a(spark, data_dir)
    path = f"{_store_root(spark, data_dir)}/export/home_games_csv/{_input_version(spark, data_dir, 'schedule_pages')}"
    return materialize_if_absent(spark, path, HOME_GAMES_SCHEMA, lambda: a.home_games, refresh)


def game_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _game_type_counts(_a(spark, data_dir).home_games)


def request_daily_counts(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Daily request counts up to today, stored as CSV.

    They are reused on the same day until the request log changes or ``refresh`` is set.
    """
    a = _a(spark, data_dir)
    version = f"{_input_version(spark, data_dir, 'request_log')}-{dt.date.today():%Y%m%d}"
    path = f"{_store_root(spark, data_dir)}/export/request_daily_counts_csv/{version}"
    return materialize_if_absent(spark, path, REQUEST_COUNTS_SCHEMA, lambda: a.requests, refresh)


def event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _a(spark, data_dir).event_days


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _a(spark, data_dir).calendar


def daily_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _a(spark, data_dir).daily_calendar


def fixed_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily calendar with fixed-day holidays, for folders without a holiday table."""
    from transitlens.operators.calendar import date_spine, fixed_day_holidays, with_calendar
    a = _a(spark, data_dir, reused=True)
    days = date_spine(a.daily.select("date"), a.config.start_date)
    return with_calendar(days, fixed_day_holidays(days), a.table("event_windows"), a.home_games)


def calendar_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _a(spark, data_dir).calendar_lookup


def weather_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _a(spark, data_dir).weather_lookup


def daily_with_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _a(spark, data_dir)
    return context.daily_with_requests(a.trimmed, a.all_requests)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _a(spark, data_dir)
    return _quality_gate(a.raw_incidents, a.incidents, a.raw_weather, a.config.start_date)


# --- causes ---------------------------------------------------------------------

def cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cause_breakdown(_a(spark, data_dir).incidents)


def cause_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cause_counts_by_year(_a(spark, data_dir).incidents)


def cause_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cause_share_by_year(cause_counts_by_year(spark, data_dir))


def well_covered_years(spark: SparkSession, data_dir: str, min_rows: int = 300) -> DataFrame:
    return profiles.well_covered_years(_a(spark, data_dir).incidents, min_rows)


def cause_share_change(spark: SparkSession, data_dir: str, year_a: int = 2019, year_b: int = 2024) -> DataFrame:
    return profiles.cause_share_change(cause_share_by_year(spark, data_dir), year_a, year_b)


def cause_trend(spark: SparkSession, data_dir: str, min_rows: int = 300) -> DataFrame:
    return profiles.cause_trend(cause_share_by_year(spark, data_dir),
                                well_covered_years(spark, data_dir, min_rows))


def cause_share_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _a(spark, data_dir)
    return profiles.cause_share_by_flag(a.incidents, a.calendar)


def top_causes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return profiles.top_causes(_a(spark, data_dir).incidents, k)


def cause_profile_by_line(spark: SparkSession, data_dir: str, cause: str = "Clientèle") -> DataFrame:
    return profiles.cause_profile_by_line(_a(spark, data_dir).incidents, cause)


def duration_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _a(spark, data_dir)
    return profiles.duration_by_cause(a.incidents, a.weather)


def duration_weather_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _a(spark, data_dir)
    return profiles.duration_weather_lift_trimmed(a.incidents, a.weather, FLAG_COLUMNS, a.config)


def _cause_flagged(a: Analysis) -> DataFrame:
    return lifts.trimmed_cause_day_flags(a.cause_daily, a.weather, a.config)


def cause_weather_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifts.cause_weather_lift(_cause_flagged(_a(spark, data_dir)))


def cause_weather_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifts.cause_weather_matrix(_cause_flagged(_a(spark, data_dir)))


def top_cause_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    m = cause_weather_matrix(spark, data_dir)
    return profiles.top_and_bottom(m, ["flag"], "lift", "cause").select("flag", "kind", "cause", "lift")


# --- lifts ---------------------------------------------------------------------------

def season_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifts.season_ratio(_a(spark, data_dir).trimmed)


def weekday_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifts.weekday_ratio(_a(spark, data_dir).trimmed)


def snow_carryover_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifts.snow_carryover_lift(_a(spark, data_dir).trimmed_lookup())


def weather_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifts.weather_lifts(_a(spark, data_dir).trimmed_flags)


def lagged_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifts.lagged_lifts(_a(spark, data_dir).trimmed_flags)


def calendar_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifts.calendar_lifts(_a(spark, data_dir).trimmed_calendar)


def per_event_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _a(spark, data_dir)
    return lifts.per_event_lift(a.trimmed, a.event_days)


def activity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifts.activity_effect(_a(spark, data_dir).trimmed_calendar)


def hypothesis_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """H1-H8 as (hypothesis_id, title, metric, value), each from its own aggregate."""
    a = _a(spark, data_dir, reused=True)
    rush = profiles.rush_hour_share(a.incidents, a.config)
    wl = lifts.weather_lifts(a.trimmed_flags)

    def one(df: DataFrame, hid: str, title: str, metric: str, col: str) -> DataFrame:
        return df.select(F.lit(hid).alias("hypothesis_id"), F.lit(title).alias("title"),
                         F.lit(metric).alias("metric"), F.col(col).cast("double").alias("value"))

    def weather_row(flag: str, hid: str, title: str) -> DataFrame:
        return one(wl.where(F.col("flag") == flag), hid, title, "lift", "lift")

    parts = [
        one(lifts.season_ratio(a.trimmed, a.config), "H1", "Winter days have more incidents than summer days", "ratio", "lift"),
        one(rush, "H2", "Weekday incidents concentrate in the morning rush", "share", "am_rush_share"),
        one(lifts.snow_carryover_lift(a.trimmed_lookup()), "H3", "Snow raises incidents that day and the next", "lift", "lift"),
        weather_row("heavy_rain_flag", "H4", "Heavy rain raises incidents"),
        weather_row("cold_snap_flag", "H5", "Cold snaps raise incidents"),
        weather_row("freeze_thaw_flag", "H6", "Freeze-thaw days raise incidents"),
        one(lifts.weekday_ratio(a.trimmed), "H7", "Weekdays have more incidents than weekends", "ratio", "lift"),
        one(rush, "H8", "Weekday incidents concentrate in the evening rush", "share", "pm_rush_share"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def strongest_weather_hypothesis(spark: SparkSession, data_dir: str) -> DataFrame:
    with shared_analysis(spark, data_dir, reused=True):
        return _strongest(spark, data_dir)


def _strongest(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import Window
    h = hypothesis_suite(spark, data_dir).where(
        F.col("hypothesis_id").isin("H3", "H4", "H5", "H6") & F.col("value").isNotNull())
    top_h = h.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("value").desc(), "hypothesis_id"))).where("_r = 1").select(
        F.lit("weather").alias("kind"), F.col("hypothesis_id").alias("subject"), "value")
    lg = lagged_lifts(spark, data_dir).where(F.col("lift").isNotNull())
    top_l = lg.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("lift").desc(), "lag"))).where("_r = 1").select(
        F.lit("lag").alias("kind"), F.col("lag").cast("string").alias("subject"),
        F.col("lift").alias("value"))
    return top_h.unionByName(top_l)


# --- resampling tests -----------------------------------------------------------

def lift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _a(spark, data_dir)
    return _lift_test(sig.network_snow_sample(a), by=["comparison_id"], config=a.config).select(*TEST_COLUMNS)


def snow_lift_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _a(spark, data_dir)
    return _lift_test(sig.line_snow_sample(a), by=["comparison_id", "line_name"], seed_by=["comparison_id"],
                      config=a.config).select(
        "line_name", F.lit("snow").alias("context"), *TEST_COLUMNS)


def game_lift_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _a(spark, data_dir)
    return _lift_test(sig.line_game_sample(a), by=["comparison_id", "line_name"], seed_by=["comparison_id"],
                      config=a.config).select(
        "line_name", F.lit("home_game").alias("context"), *TEST_COLUMNS)


def cause_lift_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snow-day and home-game lifts of each tracked cause on each single line.

    Shows which line-cause pairs drive the network lifts; measured over the dates
    of the trimmed series.
    """
    a = _a(spark, data_dir)
    days = a.with_calendar(a.trimmed_flags.select("date", "snow_day_flag")).select(
        "date", "snow_day_flag", "is_home_game")
    return lifts.cause_lift_by_line(line_cause_daily_counts(a.incidents, a.config), days)


def calendar_day_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather and calendar lifts over the zero-filled daily series (quiet days count as 0)."""
    a = _a(spark, data_dir)
    return lifts.calendar_day_lift(lifts.zero_filled_daily(a.daily, a.calendar, a.weather))


def line_calendar_day_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather and calendar lifts per single line over zero-filled daily line series.

    Quiet days are far more common per line than network-wide, so means over
    incident days alone overstate each line's level most.
    """
    a = _a(spark, data_dir)
    names: dict[int, str] = {}
    for line_id, name in a.config.lines.values():
        names.setdefault(line_id, name)
    filled = lifts.zero_filled_line_daily(a.line_daily, a.calendar, a.weather, names)
    return lifts.calendar_day_lift(filled, by=["line_id", "line_name"])


def significance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.significance_table(_a(spark, data_dir, reused=True))


def significance_ranking(spark: SparkSession, data_dir: str, significant_only: bool = False) -> DataFrame:
    return sig.significance_ranking(significance_table(spark, data_dir), significant_only)


# --- incidents in time, and conditions held equal -------------------------------------

ADJUSTED_TERMS = ("snow_or_prev_flag", "heavy_rain_flag", "cold_snap_flag", "freeze_thaw_flag",
                  "is_weekend", "is_holiday", "is_major_event", "is_home_game")


def line_disrupted_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per line and day with at least one incident under way, overlaps counted once."""
    return episodes.line_disrupted_time(_a(spark, data_dir).timed_incidents)


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unbroken stretch of disruption per line and day, made of one or more incidents."""
    return episodes.disruption_episodes(_a(spark, data_dir).timed_incidents)


def knock_on_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often an incident on one line is followed within the hour by one on another."""
    a = _a(spark, data_dir)
    return episodes.knock_on_incidents(a.timed_incidents, a.incidents.agg(F.max("date")), a.config)


def _full_series(a: Analysis) -> DataFrame:
    """Daily incidents of the network and each line on every date of the trimmed range."""
    from transitlens.operators.calendar import date_spine
    line_days = staged(a.incidents.groupBy("date", "line_id").agg(F.count(F.lit(1)).alias("incident_count")))
    days = date_spine(trim_partial_month(line_days.select("date").distinct()))
    return shifts.series_by_day(line_days, days, a.config)


def line_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which the daily incident level of the network or a line shifted lastingly."""
    return shifts.level_shifts(_full_series(_a(spark, data_dir)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the flat forecast was off over the whole history, per day ahead."""
    return backtest.forecast_backtest(staged(rolling_mean_daily(spark, data_dir)))


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal smoothing beside the flat forecast for the network and each line, from every start date."""
    return backtest.smoothed_backtest(_full_series(_a(spark, data_dir)))


def conditions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's incidents forecast a month ahead from season, weekday, calendar and weather, beside the flat forecast."""
    a = _a(spark, data_dir, reused=True)
    days = a.day_context.where("in_trimmed").select("date", "max_temp_c", *FORECAST_FLAGS)
    return _conditions_forecast(days.join(reliability.rolling_mean_daily(a.trimmed), "date"))


def adjusted_condition_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect of each weather and calendar condition with the others, season and trend held equal."""
    days = _a(spark, data_dir, reused=True).day_context.where("in_trimmed")
    return effects.adjusted_effects(staged(effects.day_cells(days, ADJUSTED_TERMS)), ADJUSTED_TERMS)


def matched_snow_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snow days, and days after snow, against the most similar days without."""
    days = _a(spark, data_dir, reused=True).day_context.where("in_trimmed")
    return effects.matched_effect(days, "snow_or_prev_flag")


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days far off the same weekday in the weeks around, with their weather and calendar."""
    a = _a(spark, data_dir, reused=True)
    about = a.day_context.select("date", "any_weather_flag", "holiday_name", "event_name", "opponent")
    return unusual.unusual_days(a.trimmed.select("date", "incident_count")).join(about, "date")


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and bad disruption lengths per line and period, from a stored table of daily summaries."""
    summaries = duration_summaries.duration_summaries(_a(spark, data_dir).incidents)
    return duration_summaries.duration_percentiles(
        write_layer(summaries, _store_root(spark, data_dir), "gold", "duration_summaries"))


def recurring_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles and locations with equipment faults, and how soon these come back."""
    a = _a(spark, data_dir)
    return faults.recurring_faults(asset_incidents(a.raw_incidents, a.config), a.config)


# --- profiles ---------------------------------------------------------------------

def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.monthly_totals(_a(spark, data_dir).incidents)


def month_of_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.month_of_year_means(_a(spark, data_dir).trimmed)


def month_of_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.month_of_year_counts(_a(spark, data_dir).incidents)


def yearly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.yearly_rollup(_a(spark, data_dir).daily)


def era_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.era_means(_a(spark, data_dir).daily)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hourly_profile(_a(spark, data_dir).incidents)


def rush_hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.rush_hour_share(_a(spark, data_dir).incidents)


def line_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.line_concentration(_a(spark, data_dir).line_daily)


def duration_by_line_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean disruption minutes per single line and date."""
    a = _a(spark, data_dir)
    return profiles.duration_by_line_day(a.incidents, a.config)


def duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duration_profile(_a(spark, data_dir).incidents)


def dataset_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.dataset_snapshot(_a(spark, data_dir).incidents)


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.available_years(_a(spark, data_dir).incidents)


# --- reliability and forecast ---------------------------------------------------------

def rolling_mean_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.rolling_mean_daily(_a(spark, data_dir).trimmed)


def flat_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 7) -> DataFrame:
    return reliability.flat_forecast(rolling_mean_daily(spark, data_dir), horizon_days)


def reliability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.reliability_daily(_a(spark, data_dir).trimmed)


def reliability_chosen_years(spark: SparkSession, data_dir: str, years: list[int] | None = None) -> DataFrame:
    """Daily reliability scores of chosen years, by default the latest three with incidents.

    The baselines still rest on all years, so the choice never changes a score.
    """
    a = _a(spark, data_dir, reused=True)
    if years is None:
        present = a.daily.select(F.year("date").alias("year")).distinct()
        years = [r["year"] for r in present.orderBy(F.desc("year")).limit(3).collect()]
    return reliability.reliability_daily(a.trimmed).where(F.year("date").isin(years)).select("date", "reliability_score")


def line_reliability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reliability of each single line against its own monthly medians."""
    a = _a(spark, data_dir)
    lines = (a.line_daily.join(a.trimmed.select("date"), "date", "left_semi")
             .withColumnRenamed("disruption_min", "total_disruption_min"))
    return (reliability.reliability_daily(lines, keys=("line_id", "line_name"))
            .withColumnRenamed("total_disruption_min", "disruption_min")
            .select("date", "line_id", "line_name", "month", "incident_count", "baseline_incidents",
                    "disruption_min", "baseline_disruption_min", "reliability_score"))


def reliability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.reliability_index(reliability_daily(spark, data_dir))


def reliability_by_year(spark: SparkSession, data_dir: str, min_days: int = 300) -> DataFrame:
    return reliability.reliability_by_year(reliability_daily(spark, data_dir), min_days)


def best_worst_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.best_worst_year(reliability_by_year(spark, data_dir))


def recent_days(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    return reliability.recent_days(_a(spark, data_dir).trimmed, n)


# --- requests and survey ----------------------------------------------------------------

def complaint_incident_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.guarded_correlation(daily_with_requests(spark, data_dir),
                                       "complaint_count", "incident_count", 30)


def complaint_activity_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of complaint rise and fall with incidents, weekday and season taken out."""
    a = _a(spark, data_dir)
    requests = request_activities.clean_requests(a.table("request_log"), ("created_at", "is_complaint", "acti_nom"))
    complaints = requests.where("is_complaint").select("acti_nom", F.to_date("created_at").alias("date"))
    return request_activities.activity_link(complaints, staged(a.trimmed))


def request_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.request_yearly_summary(daily_with_requests(spark, data_dir))


def request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.request_totals(daily_with_requests(spark, data_dir))


def survey_vs_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.survey_vs_reliability(_a(spark, data_dir).survey, reliability_by_year(spark, data_dir))


def survey_reliability_correlation(spark: SparkSession, data_dir: str, min_pairs: int = 30) -> DataFrame:
    s = survey_vs_reliability(spark, data_dir).where(F.col("is_complete_year"))
    return context.guarded_correlation(s, "experience_pct", "reliability_score", min_pairs)


def survey_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.survey_change(_a(spark, data_dir).survey)


# --- slices ----------------------------------------------------------------------------

EXAMPLE_SLICE = slices.Slice(line="Green", cause="Clientèle", years=(2020, 2021), months=None,
                             weather="Snow", calendar="Weekday", event="Musiques")
SAMPLE_SLICE = slices.Slice(years=tuple(range(2019, 2026)), weather="Any flag", calendar="All days")


def filter_incidents(spark: SparkSession, data_dir: str, sel: slices.Slice = EXAMPLE_SLICE) -> DataFrame:
    a = _a(spark, data_dir, reused=True)
    return slices.filter_incidents(a.incidents, a.weather_lookup, a.calendar_lookup, sel, a.config)


def qualifying_days(spark: SparkSession, data_dir: str, sel: slices.Slice = EXAMPLE_SLICE) -> DataFrame:
    a = _a(spark, data_dir, reused=True)
    return slices.qualifying_days(a.daily, a.weather_lookup, a.calendar_lookup, sel)


def slice_summary(spark: SparkSession, data_dir: str, sel: slices.Slice = EXAMPLE_SLICE) -> DataFrame:
    a = _a(spark, data_dir, reused=True)
    return slices.slice_summary(
        slices.filter_incidents(a.incidents, a.weather_lookup, a.calendar_lookup, sel, a.config),
        slices.qualifying_days(a.daily, a.weather_lookup, a.calendar_lookup, sel))


def slice_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table from which any slice of incidents can be summed."""
    a = _a(spark, data_dir, reused=True)
    return write_layer(slices.slice_facts(a.incidents, a.weather_lookup, a.calendar_lookup, a.config),
                       _store_root(spark, data_dir), "gold", "slice_facts")


def incident_sample(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    a = _a(spark, data_dir, reused=True)
    f = slices.filter_incidents(a.incidents, a.weather_lookup, a.calendar_lookup, SAMPLE_SLICE, a.config)
    return slices.incident_sample(f, a.weather_lookup, a.calendar_lookup, n)


def incidents_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _a(spark, data_dir, reused=True)
    return slices.incidents_with_context(a.incidents, a.weather_lookup, a.calendar_lookup)


def request_daily_counts_range(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                               end: dt.date | None = None) -> DataFrame:
    """Daily request counts between two inclusive dates, for back-filling one period of the log.

    A missing bound leaves that side open, so the default covers every valid creation date,
    including dates before the analysis start and after today. Nothing is stored.
    """
    from transitlens.sources.requests import request_daily_counts as _rdc
    return _rdc(_a(spark, data_dir).table("request_log"), start, end)


# --- streams ----------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, data_dir: str, table: str, result: str = "") -> tuple[str, str]:
    """Result table and checkpoint of the stream over a landed table, the same in every session.

    A folder only gains files. A log that is one file is rewritten as a whole, which starts a new stream.
    """
    source = f"{data_dir.rstrip('/')}/{table}.parquet"
    version = _input_version(spark, data_dir, table) if is_single_file(spark, source) else "folder"
    run = f"{_store_root(spark, data_dir)}/streams/{table}{result}/{version}"
    return f"{run}/table", f"{run}/checkpoint"


def daily_facts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incident stream over what landed since the last call, then read the daily table."""
    from transitlens.streaming.daily import read_daily_facts, start_daily_facts_stream
    table, ckpt = _stream_dirs(spark, data_dir, "incident_log")
    q = start_daily_facts_stream(spark, f"{data_dir.rstrip('/')}/incident_log.parquet", table, ckpt)
    q.awaitTermination()
    return read_daily_facts(spark, table)


def incident_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert stream over what landed since the last call, then read the alerts."""
    from transitlens.streaming.bursts import read_burst_alerts, start_burst_alerts
    table, ckpt = _stream_dirs(spark, data_dir, "incident_log", "-bursts")
    start_burst_alerts(spark, f"{data_dir.rstrip('/')}/incident_log.parquet", table, ckpt).awaitTermination()
    return read_burst_alerts(spark, table)


def request_daily_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request stream over what landed since the last call, then read the daily table."""
    from transitlens.streaming.daily import read_request_counts, start_request_counts_stream
    table, ckpt = _stream_dirs(spark, data_dir, "request_log")
    q = start_request_counts_stream(spark, f"{data_dir.rstrip('/')}/request_log.parquet", table, ckpt)
    q.awaitTermination()
    return read_request_counts(spark, table)


# --- layered refresh and stored side results ---------------------------------------

def layered_refresh(spark: SparkSession, data_dir: str, incident_csv: str | None = None,
                    weather_csv: str | None = None) -> DataFrame:
    """Refresh bronze, silver and gold under the work folder; return gold joined facts.

    The incident log and the daily weather come from ``data_dir`` or, where a path is given, from
    the exported CSV files.
    """
    from transitlens.plans.refresh import run_layers
    from transitlens.sources.incident_csv import read_incident_csv
    from transitlens.sources.weather_csv import read_weather_csv
    a = _a(spark, data_dir)
    incidents = read_incident_csv(spark, incident_csv) if incident_csv else a.raw_incidents
    weather = read_weather_csv(spark, weather_csv) if weather_csv else a.raw_weather
    joined, _ = run_layers(spark, incidents, weather, f"{_store_root(spark, data_dir)}/layers")
    return joined


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from transitlens.plans.findings import findings_report as _findings
    return _findings(spark, data_dir)
