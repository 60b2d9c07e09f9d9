"""Typed service requests, and which kinds of complaint go with incidents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.config import COMPLAINT_NATURES
from transitlens.functions.dates import decimal_number, parse_iso_timestamp

REQUEST_FIELDS = ("nature", "is_complaint", "acti_nom", "arrondissement", "provenance_originale", "latitude", "longitude", "source_extract")
#: Rows that a task compares, while that makes no more than MOST_PARTS partitions; and at most.
ROWS_A_TASK, MOST_ROWS = 250_000, 2_000_000
#: Up to so many partitions Spark writes rows out as they come, without holding them in memory.
MOST_PARTS = 200
LINK_SCHEMA = "acti_nom string, complaint_count long, pairs long, r double"


def clean_requests(log: DataFrame, fields: tuple[str, ...] = ("created_at", "last_action_at", *REQUEST_FIELDS)) -> DataFrame:
    """One typed row per ``id_unique`` with a valid creation stamp, and of its columns those in ``fields``.

    Of several rows with one id the one whose extract sorts last counts, so corrections replace the archive.
    Texts are compared in sorted rows. They are dealt out by id first, to more tasks the longer the log is, so
    that no task has to sort a whole part of the log.
    """
    typed = log.withColumns({
        "created_at": parse_iso_timestamp(F.col("dds_date_creation")), "last_action_at": parse_iso_timestamp(F.col("date_derniere_action")),
        "is_complaint": F.coalesce(F.col("nature").isin(*COMPLAINT_NATURES), F.lit(False)),
        "latitude": F.nullif(decimal_number(F.col("loc_lat")), F.lit(0.0)), "longitude": F.nullif(decimal_number(F.col("loc_long")), F.lit(0.0))})
    newest = F.max(F.struct(F.col("source_extract").alias("extract"), *fields)).alias("newest")
    rows = log.count()
    parts = max(1, min(-(-rows // ROWS_A_TASK), MOST_PARTS), -(-rows // MOST_ROWS))
    dealt = typed.where("created_at is not null").select("id_unique", *dict.fromkeys(("source_extract", *fields))).repartition(parts, "id_unique")
    return dealt.groupBy("id_unique").agg(newest).select("id_unique", *[f"newest.{c}" for c in fields])


def rejected_requests(log: DataFrame) -> DataFrame:
    """The rows without a valid creation stamp, as they came."""
    return log.where(parse_iso_timestamp(F.col("dds_date_creation")).isNull())


def activity_link(complaints: DataFrame, trimmed: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Per activity, the rank correlation of weekly changes in complaints and in incidents.

    ``complaints`` has acti_nom and date, one row for each; ``trimmed`` is the daily series. A change is
    a day against the same weekday a week before, which takes weekday and season out. The series has one row
    a day and is handed to the tasks, each of which sees an activity's counts by day. Without ``min_pairs``
    days, or if nothing changes, there is no correlation.
    """
    days = trimmed.select("date", "incident_count").toPandas().set_index("date")["incident_count"].sort_index()
    week_ago = [d - pd.Timedelta(days=7) for d in days.index]
    paired = np.isin(week_ago, days.index)
    dates, before = days.index[paired], [d for d, known in zip(week_ago, paired) if known]
    incidents = pd.Series(days[dates].to_numpy() - days[before].to_numpy()).rank()

    def link(counts: pd.DataFrame) -> pd.DataFrame:
        n = counts.set_index("date")["n"]
        change = pd.Series(n.reindex(dates, fill_value=0).to_numpy() - n.reindex(before, fill_value=0).to_numpy()).rank()
        known = len(dates) >= min_pairs and change.nunique() > 1 and incidents.nunique() > 1
        r = float(np.corrcoef(change, incidents)[0, 1]) if known else None
        return pd.DataFrame({"acti_nom": counts["acti_nom"].iloc[:1], "complaint_count": int(n.sum()), "pairs": len(dates), "r": r})

    per_day = complaints.groupBy("acti_nom", "date").agg(F.count(F.lit(1)).alias("n")).join(trimmed.select("date"), "date", "left_semi")
    return per_day.groupBy("acti_nom").applyInPandas(link, LINK_SCHEMA)
