"""Equipment faults that keep coming back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import DEFAULT_CONFIG, AnalysisConfig
from transitlens.operators.facts import with_cause

#: Which column names the asset of a fault, by cause.
ASSET_OF_CAUSE = {"Matériel roulant": ("vehicle", "vehicle"), "Équipements fixes": ("location", "location_code")}


def recurring_faults(incidents: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG, soon: int = 7) -> DataFrame:
    """Per vehicle and location, its days with a fault, how many came ``soon`` after another, and the usual gap.

    ``incidents`` has date, cause_primary, vehicle and location_code. Rows are first reduced to one for
    each asset and day, so an asset's history is no longer than the days of the log.
    """
    asset = F.lit(None).cast("struct<asset_type: string, asset_id: string>")
    for cause, (kind, column) in ASSET_OF_CAUSE.items():
        asset = F.when(F.col("cause") == cause, F.struct(F.lit(kind).alias("asset_type"), F.col(column).alias("asset_id"))).otherwise(asset)
    days = with_cause(incidents, config).select("date", asset.alias("asset")).select("asset.*", "date").where("asset_id is not null").distinct()
    before = F.lag("date").over(Window.partitionBy("asset_type", "asset_id").orderBy("date"))
    return (days.withColumn("gap", F.datediff("date", before)).groupBy("asset_type", "asset_id")
            .agg(F.count(F.lit(1)).alias("fault_days"), F.count_if(F.col("gap") <= soon).alias("repeat_days"),
                 F.percentile("gap", 0.5).alias("median_gap_days"), F.max("date").alias("last_fault_date")))
