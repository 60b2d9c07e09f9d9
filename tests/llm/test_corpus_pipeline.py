"""The pipeline's stages on a small folder: what each drops and keeps, clashing column names and empty tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SYLLABLES = {"aa": "ba de fi go lu".split(), "bb": "xo zé qui jy kw".split()}


def made_up_text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents of two made-up languages with copies, a shared passage and texts that hold no language."""
    rng = np.random.default_rng(3)
    texts = [("aa bb".split()[i % 2], None) for i in range(120)]
    rows = [(i, made_up_text(rng, lang, 60), lang, f"s{i % 3}") for i, (lang, _) in enumerate(texts)]
    passage = made_up_text(rng, "aa", 30)
    rows += [(200, rows[0][1], "aa", "s0"), (201, rows[2][1] + " tail", "aa", None), (202, passage + " " + made_up_text(rng, "aa", 40), "aa", "s1"),
             (203, made_up_text(rng, "aa", 40) + " " + passage, "aa", "s1"), (204, None, None, "s1"), (205, "", "aa", "s2"), (206, "123 456", "bb", "s2")]
    out = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text"))
    docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in ("id", "score", "hashes", "accepted", "n_words")}).write.parquet(f"{out}/documents.parquet")
    return out


def test_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, kept = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), name)
        assert docs.schema == before
        rows = docs.collect()
        assert all(r.id == f"id{r.doc_id}" and r.score == f"score{r.doc_id}" and r.hashes == f"hashes{r.doc_id}" for r in rows)
        assert all(r.n_chars == len(r.text) for r in rows)
        kept[name] = {r.doc_id: r.text for r in rows}
    clean = set(range(120))
    assert kept["language"].keys() == clean | {200, 201, 202, 203}
    assert kept["near_duplicates"].keys() == clean | {202, 203}
    passages = kept["repeated_passages"]
    assert passages.keys() == clean | {202, 203}
    assert passages[202] == kept["language"][202] and len(passages[203].split()) == 40
    assert kept["source_mixture"].keys() <= passages.keys()
    name, stage = corpus_pipeline.STAGES[-1]
    packed = stage(spark, docs, folder).collect()
    assert sum(len(r.ids) for r in packed) == sum(r.length for r in packed) and len(packed) == docs.count()


def test_mixture_counts_rows_that_repeat(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("copies")
    docs = docs.unionAll(docs.where("doc_id < 30")).unionAll(docs.where("doc_id < 30").withColumn("doc_id", F.lit(None).cast("long")))
    sizes = docs.select("doc_id", "source", corpus_pipeline.word_count("text").alias("size"))
    plan = corpus_pipeline.mixed(sizes, share=1.5, weights=(3, 1, 2), most=2).groupBy("doc_id").agg(F.sum("copies")).where("sum(copies) > 0")
    taken = corpus_pipeline.weighted_sources(spark, docs, folder)
    assert taken.schema == docs.schema
    assert {tuple(r) for r in taken.groupBy("doc_id").count().collect()} == {tuple(r) for r in plan.collect()}


def test_empty_table(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
