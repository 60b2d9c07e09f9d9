"""Scoring documents for quality with a classifier over averaged subword vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.subword_embeddings import SubwordClassifier
from transitlens.llm.text_blocks import SMALL_BLOCK_BYTES, blocks


def fit_quality(docs: DataFrame, labels: DataFrame, model: SubwordClassifier = SubwordClassifier()) -> SubwordClassifier:
    """Learn from texts whose ``labels.quality`` is 0 or 1; rows without text or label teach nothing.

    The sample is drawn from the labels, so only its rows, a bounded number, meet the texts.
    """
    good = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    drawn = F.broadcast(model.sample(good))
    return model.learn(docs.where("text is not null").select("doc_id", "text").join(drawn, "doc_id"))


def quality_scores(docs: DataFrame, model: SubwordClassifier, least: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted): the probability of good quality, and 1 where it is ``least`` or more.

    Every row is scored on its whole text and on nothing else, so equal texts get equal scores. Null
    and empty texts, which have no n-gram, score 0.
    """
    good = model.classes.index("1") if "1" in model.classes else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=SMALL_BLOCK_BYTES):
            score = model.probabilities(block.column("text"))[:, good] if good is not None else np.zeros(block.num_rows)
            some = pc.greater(pc.binary_length(block.column("text").fill_null("")), 0)
            score = np.where(some.to_numpy(zero_copy_only=False), score, 0.0)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= least).cast("int")))
