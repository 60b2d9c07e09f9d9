"""Date parsing and labelling expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_date(text: Column) -> Column:
    """Strict ``yyyy-MM-dd`` parse; other shapes and impossible dates give NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` or the same with a space; other text gives NULL."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$")
    return F.when(ok, text.try_cast("timestamp_ntz"))


def monday_zero_weekday(date: Column) -> Column:
    """Day of week with Monday as 0 and Sunday as 6."""
    return F.weekday(date)


def decimal_number(text: Column) -> Column:
    """Trimmed decimal text as a double; blank, ``M``, ``NaN`` and other text give NULL."""
    from transitlens.functions.text import UNICODE_SPACE
    t = F.btrim(text, F.lit(UNICODE_SPACE))
    return F.when(t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), t.cast("double"))
