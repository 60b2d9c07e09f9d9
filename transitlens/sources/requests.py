"""The city service-request log rolled up to daily request counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.config import COMPLAINT_NATURES, INFORMATION_NATURE
from transitlens.functions.dates import parse_iso_timestamp

REQUEST_COUNT_COLUMNS = ("date", "complaint_count", "total_count", "information_count")


TODAY = "today"


def request_dates(log: DataFrame, start: dt.date | None, end: dt.date | str | None = TODAY) -> DataFrame:
    """Kept requests with their creation date; bad stamps and dates out of range drop.

    ``end`` is an inclusive date, ``"today"``, or None for no upper bound.
    """
    date = F.to_date(parse_iso_timestamp(F.col("dds_date_creation")))
    keep = date.isNotNull()
    if end is not None:
        upper: Column = F.current_date() if end == TODAY else F.lit(end)
        keep = keep & (date <= upper)
    if start is not None:
        keep = keep & (date >= F.lit(start))
    return log.select(date.alias("date"), "nature", "source_extract").where(keep)


def count_requests(dated: DataFrame) -> DataFrame:
    """Daily total, complaint-class and information counts of dated requests.

    Counting per extract and adding per date equals one grouped count per date;
    Spark's partial aggregation pre-counts each task's rows, so a date that holds
    a large share of the log (such as a bulk-load stamp) shuffles one row per task.
    """
    nature = F.col("nature")
    return dated.groupBy("date").agg(
        F.count_if(nature.isin(*COMPLAINT_NATURES)).alias("complaint_count"),
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(nature == INFORMATION_NATURE).alias("information_count"),
    )


def request_daily_counts(
    log: DataFrame,
    start: dt.date | None = dt.date(2019, 1, 1),
    end: dt.date | str | None = TODAY,
) -> DataFrame:
    """Requests per creation date over both extracts; ids are not deduplicated.

    ``end`` defaults to today (None: unbounded); both bounds are inclusive.
    """
    return count_requests(request_dates(log, start, end))
