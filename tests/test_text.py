import unicodedata

from pyspark.sql import functions as F

from transitlens.config import TRACKED_CAUSES
from transitlens.functions.text import canonical_cause, clean_text, repair_text


def _apply(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_clean_text_strips_unicode_space_and_bom(spark):
    got = _apply(spark, clean_text, ["﻿ abc ", " x　", "\t\n", "", None, "a b"])
    assert got == ["abc", "x", None, None, None, "a b"]


def test_repair_mis_decoded_text(spark):
    # made-up mis-decoded spellings of real cause names
    got = _apply(spark, repair_text, ["ClientÃ¨le", "Ã‰quipements fixes", "MatÃ©riel roulant",
                                      "Clientèle", "Ã plain", None])
    assert got == ["Clientèle", "Équipements fixes", "Matériel roulant", "Clientèle", "Ã plain", None]


def test_canonical_cause_matching(spark):
    nfd = unicodedata.normalize("NFD", "Clientèle")
    values = ["Clientèle", "ClientÃ¨le", "Clientèle - autre", "clientèle", nfd,
              "Exploitation trains", "Autres", None]
    got = _apply(spark, lambda c: canonical_cause(c, TRACKED_CAUSES), values)
    assert got == ["Clientèle", "Clientèle", "Clientèle", "clientèle", nfd,
                   "Exploitation trains", "Autres", None]
    others = _apply(spark, lambda c: canonical_cause(c, TRACKED_CAUSES, F.lit("Autres")), values)
    assert others == ["Clientèle", "Clientèle", "Clientèle", "Autres", "Autres",
                      "Exploitation trains", "Autres", "Autres"]
