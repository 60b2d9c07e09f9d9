"""The lazily built tables of one analysis over a folder of landed tables.

``Analysis`` wires the operators together: raw tables -> silver incidents and
weather -> daily, line-day and cause-day facts -> one day-context table that
carries, per incident date, the weather flags, the calendar, the partial-month
trim and the previous-row snow flags. Every series analysis reads that one
table, so a report's plan has a handful of stages instead of one rebuild of the
daily series per use.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.config import DEFAULT_CONFIG, AnalysisConfig
from transitlens.operators import calendar as cal
from transitlens.operators import facts
from transitlens.operators import weather as weather_ops
from transitlens.operators.cleaning import clean_incidents, clean_weather, timed_incidents
from transitlens.operators.weather import FLAG_COLUMNS
from transitlens.session import shared_work_dir
from transitlens.sources.requests import request_daily_counts
from transitlens.sources.schedule import extract_home_games
from transitlens.sources.tables import read_table

DAILY_COLUMNS = ("date", "incident_count", "total_disruption_min")
MEASURES = ("max_temp_c", "min_temp_c", "total_precip_mm", "total_snow_cm")
CALENDAR_VALUES = tuple(c for c in cal.CALENDAR_COLUMNS if c != "date")


class Analysis:
    """Named intermediate tables of one run, each a DataFrame.

    With ``materialize`` (the default) the day-level tables are written once to
    the shared work folder and read back; they have at most one row per date
    (and line or cause), so the writes are small. Without it, each table is an
    inline plan over the logs, which suits a job that reads it once. With
    ``store_incidents`` the clean incidents are stored too, for reports that count
    them in many ways.
    """

    def __init__(self, spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG,
                 materialize: bool = True, store_incidents: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.config = config
        self.materialize = materialize
        self.store_incidents = store_incidents
        self.run_id = uuid.uuid4().hex

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a day-level table once to the shared work folder and read it back.

        Every later use in the run reads the stored rows instead of rescanning the
        logs, and the stored copy cuts the lineage, so a lost executor never forces
        a rescan of the logs.
        """
        return self._store(df, name) if self.materialize else df

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{shared_work_dir(self.spark)}/analysis/{self.run_id}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # silver
    @cached_property
    def raw_incidents(self) -> DataFrame:
        return self.table("incident_log")

    @cached_property
    def raw_weather(self) -> DataFrame:
        return self.table("weather_daily")

    @cached_property
    def incidents(self) -> DataFrame:
        rows = clean_incidents(self.raw_incidents, self.config)
        return self._store(rows, "incidents") if self.store_incidents else rows

    @cached_property
    def timed_incidents(self) -> DataFrame:
        return timed_incidents(self.raw_incidents, self.config)

    @cached_property
    def weather(self) -> DataFrame:
        return clean_weather(self.raw_weather, self.config)

    # gold
    @cached_property
    def daily(self) -> DataFrame:
        if not self.materialize:
            return facts.daily_facts(self.incidents)
        return self.day_context.select(*DAILY_COLUMNS)

    @cached_property
    def line_daily(self) -> DataFrame:
        return self._keep(facts.line_daily_facts(self.incidents, config=self.config), "line_daily")

    @cached_property
    def cause_daily(self) -> DataFrame:
        return self._keep(facts.cause_daily_counts(self.incidents, self.config), "cause_daily")

    # calendar parts
    @cached_property
    def home_games(self) -> DataFrame:
        return extract_home_games(self.table("schedule_pages"), self.config.home_team)

    @cached_property
    def event_days(self) -> DataFrame:
        return cal.event_days(self.table("event_windows"))

    def _calendar_over(self, dated: DataFrame) -> DataFrame:
        return cal.calendar_dimension(dated, self.table("holiday_calendar"), self.table("event_windows"),
                                      self.home_games, self.config.start_date)

    def with_calendar(self, dated: DataFrame) -> DataFrame:
        """Rows of a table keyed by incident dates, with their calendar columns."""
        return cal.with_calendar(dated, self.table("holiday_calendar"), self.table("event_windows"),
                                 self.home_games)

    @cached_property
    def calendar(self) -> DataFrame:
        """The dense daily calendar over the incident date range."""
        dated = self.day_context if self.materialize else self.incidents
        return self._calendar_over(dated.select("date"))

    # the day context
    @cached_property
    def day_context(self) -> DataFrame:
        """One row per incident date: daily facts, weather, calendar and trim.

        ``in_trimmed`` marks rows of the trimmed series; ``snow_or_prev_flag`` and
        ``snow_lag_2`` look one and two rows back in date order. Rows dropped by
        the trim all come after the kept ones, so for kept rows these are the
        previous rows of the trimmed series.
        """
        daily = facts.daily_facts(self.incidents)
        wx = self.weather.select("date", *FLAG_COLUMNS, *MEASURES)
        ctx = (self.with_calendar(daily).join(F.broadcast(wx), "date", "left")
               .withColumns({f: F.coalesce(F.col(f), F.lit(False)) for f in FLAG_COLUMNS}))
        whole = Window.partitionBy()
        in_order = Window.orderBy("date")
        latest = F.max("date").over(whole)
        ctx = ctx.withColumns({
            "in_trimmed": (latest == F.last_day(latest)) | (F.col("date") < F.trunc(latest, "month")),
            "snow_or_prev_flag": F.col("snow_day_flag") | F.lag("snow_day_flag", 1, False).over(in_order),
            "snow_lag_2": F.lag("snow_day_flag", 2, False).over(in_order),
        })
        ctx = ctx.withColumn("any_weather_flag",
                             F.col("snow_or_prev_flag") | F.col("heavy_rain_flag")
                             | F.col("cold_snap_flag") | F.col("freeze_thaw_flag"))
        return self._keep(ctx, "day_context")

    @cached_property
    def _trimmed_context(self) -> DataFrame:
        return self.day_context.where("in_trimmed")

    @cached_property
    def trimmed(self) -> DataFrame:
        if not self.materialize:
            return facts.trim_partial_month(self.daily)
        return self._trimmed_context.select(*DAILY_COLUMNS)

    @cached_property
    def trimmed_flags(self) -> DataFrame:
        """Trimmed daily rows with the four same-day weather flags (false without observation)."""
        if not self.materialize:
            return weather_ops.day_flags(self.trimmed, self.weather)
        return self._trimmed_context.select(*DAILY_COLUMNS, *FLAG_COLUMNS)

    def trimmed_lookup(self) -> DataFrame:
        """Trimmed daily rows with ``snow_or_prev_flag``."""
        if not self.materialize:
            flagged = weather_ops.day_flags(self.trimmed, self.weather)
            return flagged.select(*DAILY_COLUMNS,
                                  weather_ops.flag_or_previous("snow_day_flag").alias("snow_or_prev_flag"))
        return self._trimmed_context.select(*DAILY_COLUMNS, "snow_or_prev_flag")

    @cached_property
    def weather_lookup(self) -> DataFrame:
        if not self.materialize:
            return weather_ops.weather_lookup(self.trimmed, self.weather)
        return self._trimmed_context.select(
            "date", *FLAG_COLUMNS, "snow_or_prev_flag", "any_weather_flag", *MEASURES)

    @cached_property
    def daily_calendar(self) -> DataFrame:
        if not self.materialize:
            return self.with_calendar(self.daily)
        return self.day_context.select(*DAILY_COLUMNS, *CALENDAR_VALUES)

    @cached_property
    def trimmed_calendar(self) -> DataFrame:
        if not self.materialize:
            return self.with_calendar(self.trimmed)
        return self._trimmed_context.select(*DAILY_COLUMNS, *CALENDAR_VALUES)

    @cached_property
    def calendar_lookup(self) -> DataFrame:
        if not self.materialize:
            return cal.lookup_columns(self.with_calendar(self.daily.select("date")))
        return self.day_context.select(
            "date", "is_holiday", "is_weekend", "is_major_event", "is_home_game",
            "holiday_name", "event_name", "opponent")

    # side tables
    @cached_property
    def requests(self) -> DataFrame:
        return request_daily_counts(self.table("request_log"), self.config.start_date)

    @cached_property
    def all_requests(self) -> DataFrame:
        """Request counts of every day from the start date on, stored once: they are joined and tested."""
        counts = request_daily_counts(self.table("request_log"), self.config.start_date, end=None)
        return self._store(counts, "request_days")

    @cached_property
    def survey(self) -> DataFrame:
        return self.table("rider_survey")
