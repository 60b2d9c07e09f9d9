"""The incident export as landed: a ``;``-separated cp1252 CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Code points U+0080-U+009F that a Latin-1 read yields for cp1252 bytes 0x80-0x9F
# (the five bytes cp1252 leaves undefined are kept as they are), and the cp1252
# characters of those bytes.
_LATIN1_C1 = "".join(chr(b) for b in (
    0x80, 0x82, 0x83, 0x84, 0x85, 0x86, 0x87, 0x88, 0x89, 0x8A, 0x8B, 0x8C, 0x8E,
    0x91, 0x92, 0x93, 0x94, 0x95, 0x96, 0x97, 0x98, 0x99, 0x9A, 0x9B, 0x9C, 0x9E, 0x9F,
))
_CP1252_C1 = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"


def write_incident_csv(rows: DataFrame, path: str, sep: str = ";") -> None:
    """Write text columns the way the export is landed; characters that cp1252 lacks become ``?``."""
    lacking = f"[^\\x{{00}}-\\x{{7F}}\\x{{A0}}-\\x{{FF}}{_CP1252_C1}]"
    as_bytes = [F.translate(F.regexp_replace(F.col(f"`{c}`"), lacking, "?"), _CP1252_C1, _LATIN1_C1).alias(c) for c in rows.columns]
    (rows.select(*as_bytes).write.option("header", True).option("sep", sep).option("encoding", "ISO-8859-1").option("escape", '"')
     .option("quoteAll", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_incident_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read the export with every column as text, decoding cp1252.

    Spark's CSV reader has no cp1252 charset, so the file is read as ISO-8859-1 and
    the 0x80-0x9F block is translated to its cp1252 characters. Quoted values may hold
    separators, doubled quotes and line breaks, so each file is read by one task.
    """
    raw = (
        spark.read.option("header", True).option("sep", sep)
        .option("encoding", "ISO-8859-1").option("inferSchema", False)
        .option("multiLine", True).option("escape", '"').csv(path)
    )
    return raw.select(*[F.translate(F.col(f"`{c}`"), _LATIN1_C1, _CP1252_C1).alias(c)
                        for c in raw.columns])
