"""Writing a table bounds what Python functions get at a time."""

import pyarrow as pa
from pyspark.sql import functions as F

from transitlens.llm.work_tables import BATCH_BYTES, BATCH_SETTING, written


def test_long_texts_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    usual = spark.conf.get(BATCH_SETTING)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10000).alias("text"))
    found = written(texts.mapInArrow(sizes, "rows long, size long"), "sizes").collect()
    assert sum(r["rows"] for r in found) == 3000
    assert max(r["size"] for r in found) < BATCH_BYTES + 20000
    assert spark.conf.get(BATCH_SETTING) == usual
