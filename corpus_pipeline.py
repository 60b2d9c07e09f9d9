"""From raw documents to packed training sequences, one written table after another.

    spark-submit corpus_pipeline.py <folder with documents.parquet>

``TOKENIZER_DIR`` names the folder of the tokenizer.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm.language_id import fit_languages, predicted_languages
from transitlens.llm.minhash_dedup import near_duplicates
from transitlens.llm.mixing import mixed, word_count
from transitlens.llm.packing import packed_sequences, token_pieces
from transitlens.llm.queries import SEQUENCE_TOKENS, tokenizer_path
from transitlens.llm.substring_dedup import without_repeats
from transitlens.llm.work_tables import written
from transitlens.sources.tables import read_table


def aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a struct of all other columns, which steps then leave alone whatever their names are."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def restored(docs: DataFrame, columns: list[str]) -> list[Column]:
    """``columns`` of a table made by :func:`aside`."""
    return [docs[c] if c in ("doc_id", "text") else docs["others"][c].alias(c) for c in columns]


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts without a letter and doubtful ones go."""
    found = predicted_languages(aside(docs), fit_languages(docs)).where("accepted")
    return found.select(*restored(found, docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-copies the document with the smallest id; of a repeated id one row."""
    copies = written(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "near-copies")
    repeated = written(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    single = docs.join(copies, "doc_id", "left_anti")
    return (single.join(repeated, "doc_id", "left_anti")
            .unionByName(single.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns))


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing left go."""
    cut = without_repeats(aside(docs)).where("n_removed = 0 or n_removed < n_words")
    columns = dict(zip(docs.columns, restored(cut, docs.columns)))
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[column.alias(name) for name, column in columns.items()])


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mixture of sources takes it.

    The mixture is drawn from ids, sources and sizes alone. Rows that are equal in these three share out its choice.
    """
    key = F.to_json(F.struct("doc_id", "source", word_count("text").alias("size")))
    sizes = written(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    chosen = (mixed(sizes, share=1.5, weights=(3, 1, 2), most=2)
              .groupBy(F.to_json(F.struct("doc_id", "source", "size")).alias("key")).agg(F.sort_array(F.collect_list("copies")).alias("copies")))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("row.text")))
    return (rows.withColumn("place", place).join(chosen, "key").withColumn("copies", F.col("copies")[F.col("place") - 1]).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))


def packed_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in as few sequences as possible.

    Only lengths are needed to place the pieces, so the ids join them afterwards.
    """
    pieces = written(token_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS, with_ids=True)
                     .withColumn("row_id", F.monotonically_increasing_id()), "token-pieces")
    placed = packed_sequences(pieces.drop("ids"), SEQUENCE_TOKENS)
    return placed.join(pieces.select("row_id", "ids"), "row_id").drop("row_id")


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", new_passages),
    ("source_mixture", weighted_sources),
    ("packing", packed_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``; each one's result is stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy().agg(
        F.countDistinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens")).show()
