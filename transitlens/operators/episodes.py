"""How incidents lie in time on each line: stretches of disruption, and incidents that follow others.

Rows are counted per line and minute first. A day has 1440 minutes, so however many incidents one
day holds, what is sorted or joined afterwards stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import DEFAULT_CONFIG, AnalysisConfig
from transitlens.operators.facts import line_name_of

HOUR, WEEK = 60, 7 * 24 * 60


def disruption_episodes(timed: DataFrame) -> DataFrame:
    """(date, line_id, start_minute, end_minute, incident_count, incident_min): unbroken stretches of disruption.

    An incident covers the time from its ``minute`` for ``duration_min`` minutes, also past midnight;
    incidents without a duration are left out. Stretches that overlap or touch are one. Dates do not
    run into each other.
    """
    # Of the incidents that start in one minute, the longest covers the others.
    minutes = (timed.where("duration_min is not null").groupBy("date", "line_id", "minute")
               .agg(F.max(F.col("minute") + F.col("duration_min")).alias("end"), F.count(F.lit(1)).alias("n"), F.sum("duration_min").alias("total")))
    in_order = Window.partitionBy("date", "line_id").orderBy("minute")
    covered_to = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("minute") > covered_to, F.lit(True)).cast("int")
    return (minutes.withColumn("begins", begins).withColumn("episode", F.sum("begins").over(in_order))
            .groupBy("date", "line_id", "episode")
            .agg(F.min("minute").cast("double").alias("start_minute"), F.max("end").alias("end_minute"),
                 F.sum("n").alias("incident_count"), F.sum("total").alias("incident_min"))
            .drop("episode"))


def line_disrupted_time(timed: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per date and line, the minutes with at least one incident under way beside the plain sum of minutes."""
    length = F.col("end_minute") - F.col("start_minute")
    return (disruption_episodes(timed).groupBy("date", "line_id")
            .agg(F.sum("incident_count").alias("incident_count"), F.sum("incident_min").alias("incident_min"),
                 F.sum(length).alias("disrupted_min"), F.max(length).alias("longest_min"))
            .select("date", "line_id", line_name_of(F.col("line_id"), config).alias("line_name"),
                    "incident_count", "incident_min", "disrupted_min", "longest_min"))


def knock_on_incidents(timed: DataFrame, last_date: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each ordered pair of lines, how many incidents are followed within the hour, and a week later.

    Only incidents at least a week before ``last_date`` (one row, one column) are asked about. The 60
    minutes after a moment lie in its clock hour and the next one, so the first and the last incident
    of each line and hour tell whether any follows; no incident meets another.
    """
    moments = (timed.withColumn("at", F.unix_date("date") * 24 * HOUR + F.col("minute"))
               .groupBy("line_id", "at", "date").agg(F.count(F.lit(1)).alias("n")))
    hours = (moments.groupBy("line_id", F.floor(F.col("at") / HOUR).alias("hour"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    # What each hour needs to know: itself and the next one, now and a week later.
    ahead = F.explode(F.array(*[F.lit(k) for k in (0, 1, WEEK // HOUR, WEEK // HOUR + 1)])).alias("ahead")
    known = (hours.select("hour", "line_id", "first", "last", ahead)
             .groupBy((F.col("hour") - F.col("ahead")).alias("hour"), F.col("line_id").alias("to_id"))
             .agg(*[F.max(F.when(F.col("ahead") == k, F.col(edge))).alias(name) for k, edge, name in (
                 (0, "last", "this_last"), (1, "first", "next_first"),
                 (WEEK // HOUR, "last", "later_last"), (WEEK // HOUR + 1, "first", "later_first"))]))
    asked = (moments.crossJoin(last_date.toDF("last_date")).where(F.col("date") <= F.date_sub("last_date", 7))
             .select(F.col("line_id").alias("from_id"), "at", "n", F.floor(F.col("at") / HOUR).alias("hour")))

    def follows(last: str, first: str, shift: int) -> F.Column:
        at = F.col("at") + shift
        return F.sum(F.when((F.col(last) > at) | (F.col(first) <= at + HOUR), F.col("n")).otherwise(0))

    found = asked.join(known, "hour").groupBy("from_id", "to_id").agg(
        follows("this_last", "next_first", 0).alias("followed"), follows("later_last", "later_first", WEEK).alias("control"))
    spark = timed.sparkSession
    ids = {i: name for i, name in config.lines.values()}
    pairs = spark.createDataFrame([(a, ids[a], b, ids[b]) for a in ids for b in ids], "from_id int, from_line string, to_id int, to_line string")
    totals = asked.groupBy("from_id").agg(F.sum("n").alias("total"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in (
        ("total", "incident_count"), ("followed", "followed_count"), ("control", "control_count"))]
    return (pairs.join(totals, "from_id", "left").join(found, ["from_id", "to_id"], "left").select("from_line", "to_line", *counts)
            .withColumn("lift", F.try_divide("followed_count", "control_count")))
