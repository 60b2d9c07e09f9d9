"""What became of every row of the incident export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.config import DEFAULT_CONFIG, AnalysisConfig
from transitlens.functions.dates import parse_iso_date
from transitlens.functions.text import clean_text

DROPPED = ("other_type", "no_date", "before_start")
OUTCOMES = (*DROPPED, "repeat", "reused_id", "kept")


def with_drop_reason(raw: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """The export's rows with ``outcome``: why the cleaning drops a row, NULL if it keeps it."""
    date = parse_iso_date(clean_text("calendar_date"))
    return raw.withColumn("outcome", F.when(~clean_text("incident_type").eqNullSafe(config.incident_type), "other_type")
                          .when(date.isNull(), "no_date").when(date < F.lit(config.start_date), "before_start"))


def row_outcomes(marked: DataFrame) -> DataFrame:
    """(outcome, row_count) over all rows of :func:`with_drop_reason`, one row for each of :data:`OUTCOMES`.

    Of rows that are equal in every column one counts as kept or ``reused_id`` and the others as
    ``repeat``. ``reused_id`` are rows that differ but share an id. Rows are compared by a digest of
    their values, so long texts are not shuffled, and the dropped ones are counted where they are read.
    """
    stays = F.col("outcome").isNull()
    values = F.to_json(F.struct(*[clean_text(F.col(f"`{c}`")).alias(c) for c in marked.columns if c != "outcome"]), {"ignoreNullFields": "false"})
    rows = (marked.select("outcome", F.when(stays, clean_text("incident_id")).alias("id"), F.when(stays, F.sha2(values, 256)).alias("digest"))
            .groupBy("outcome", "id", "digest").agg(F.count(F.lit(1)).alias("copies")))
    ids = rows.groupBy("outcome", "id").agg(F.sum("copies").alias("rows"), F.count("digest").alias("distinct"))
    shared = F.col("id").isNotNull() & (F.col("distinct") > 1)
    counts = {reason: F.when(F.col("outcome") == reason, F.col("rows")) for reason in DROPPED} | {
        "repeat": F.when(stays, F.col("rows") - F.col("distinct")),
        "reused_id": F.when(stays & shared, F.col("distinct")), "kept": F.when(stays & ~shared, F.col("distinct"))}
    total = ids.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in counts.items()])
    return total.unpivot([], list(OUTCOMES), "outcome", "row_count")
