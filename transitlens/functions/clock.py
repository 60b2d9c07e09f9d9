"""Clock and duration expressions for service-day times that run past midnight."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$"


def clock_minute_of_day(text: Column) -> Column:
    """Minute of day of ``H:MM``/``HH:MM`` text with optional ``:SS``.

    The hour is folded modulo 24 (``25:26`` is ``01:26``); minutes and seconds must
    lie in 0-59. Anything else gives NULL. Seconds are ignored.
    """
    ok = text.rlike(_CLOCK)
    hour = F.pmod(F.regexp_extract(text, _CLOCK, 1).cast("int"), F.lit(24))
    minute = F.regexp_extract(text, _CLOCK, 2).cast("int")
    sec_text = F.regexp_extract(text, _CLOCK, 3)
    sec_ok = (sec_text == "") | (sec_text.cast("int") < 60)
    return F.when(ok & (minute < 60) & sec_ok, hour * 60 + minute)


def clock_duration(start_minute: Column, end_minute: Column) -> Column:
    """Whole minutes from start to end, wrapping past midnight; NULL if either is NULL."""
    return F.pmod(end_minute - start_minute, F.lit(1440)).cast("double")


def bucket_minutes(text: Column, buckets: Mapping[str, float]) -> Column:
    """Minutes of a duration bucket label, else the first integer in the text, else NULL."""
    lookup = F.create_map(*[x for k, v in buckets.items() for x in (F.lit(k), F.lit(float(v)))])
    first_int = F.regexp_extract(text, r"(\d+)", 1)
    return F.coalesce(
        F.try_element_at(lookup, text),
        F.when(first_int != "", first_int.cast("double")),
    )
