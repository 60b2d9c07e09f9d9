"""The language of each document, with rejection of predictions that are more likely wrong than right."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.subword_embeddings import SubwordClassifier
from transitlens.llm.text_blocks import SMALL_BLOCK_BYTES, blocks

SETTINGS = SubwordClassifier(gram_bytes=(2, 4), lower=True, sample_rows=1500)
UNKNOWN = "und"


def fit_languages(docs: DataFrame, model: SubwordClassifier = SETTINGS) -> SubwordClassifier:
    """Learn from the rows of ``docs`` with a text and a ``lang``."""
    return model.fit(docs.select("doc_id", "text", F.col("lang").alias("label")))


def predicted_languages(docs: DataFrame, model: SubwordClassifier, least: float = 0.5) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its calibrated probability) and ``accepted``.

    The whole text decides, and nothing else does. A text that is null or has no letter is ``und``
    with score 0, and so is every text if the model has learned nothing. A prediction is accepted from a probability of ``least`` on; ``und`` never is.
    Input columns named like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted", "scored")
    classes = np.array(model.classes, object)
    learned = model.classes != ("",)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=SMALL_BLOCK_BYTES):
            p = model.probabilities(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(classes[p.argmax(1)], pa.string()), pa.array(p.max(1))],
                names=[*block.schema.names, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    for name in schema.names:
        schema[name].nullable = True
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(learned)
    return (docs.mapInArrow(run, schema)
            .withColumn("lang_pred", F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(lettered, F.col("score")).otherwise(0.0))
            .withColumn("accepted", lettered & (F.col("score") >= least)))
