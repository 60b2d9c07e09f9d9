"""Landed paged weather JSON: ``features[].properties`` flattened to daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.dates import decimal_number, parse_iso_date
from transitlens.operators.cleaning import first_row_per_key

# JSON property of each daily measure.
PROPERTY_OF: dict[str, str] = {
    "max_temp_c": "MAX_TEMPERATURE",
    "min_temp_c": "MIN_TEMPERATURE",
    "total_precip_mm": "TOTAL_PRECIPITATION",
    "total_snow_cm": "TOTAL_SNOW",
    "snow_on_ground_cm": "SNOW_ON_GROUND",
}


def flatten_weather_pages(pages: DataFrame) -> DataFrame:
    """One row per date with five measures.

    Non-numeric measures (``T`` for trace, NULL) are NULL, then missing
    precipitation and snowfall become 0. Of records sharing a date the one on the
    lowest page, then earliest in its page, is kept. A payload without a measure's
    property gives NULL (0 for precipitation and snowfall).
    """
    rec = pages.select("page_no", F.posexplode("features").alias("pos", "f"))
    props = set(pages.schema["features"].dataType.elementType["properties"].dataType.names)

    def measure(name: str):
        prop = PROPERTY_OF[name]
        if prop not in props:
            return F.lit(None).cast("double")
        return decimal_number(F.col(f"f.properties.{prop}"))

    flat = rec.select(
        "page_no", "pos",
        parse_iso_date(F.substring(F.col("f.properties.LOCAL_DATE"), 1, 10)).alias("date"),
        *[measure(m).alias(m) for m in PROPERTY_OF],
    ).where(F.col("date").isNotNull()).withColumns({
        "total_precip_mm": F.coalesce("total_precip_mm", F.lit(0.0)),
        "total_snow_cm": F.coalesce("total_snow_cm", F.lit(0.0)),
    })
    return first_row_per_key(flat, "date", [F.col("page_no"), F.col("pos")],
                             ["date", *PROPERTY_OF])
