"""The preparation steps applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.language_id import fit_languages, predicted_languages
from transitlens.llm.minhash_dedup import near_duplicates
from transitlens.llm.mixing import mixed, word_count
from transitlens.llm.packing import packed_sequences, token_pieces
from transitlens.llm.quality_classifier import fit_quality, quality_scores
from transitlens.llm.quality_rules import learn_rules, text_statistics, verdicts
from transitlens.llm.substring_dedup import without_repeats
from transitlens.llm.subword_embeddings import fold
from transitlens.llm.text_scoring import scored_texts
from transitlens.llm.vector_dedup import linked_vectors
from transitlens.llm.warc import archive_pages, new_archive_folder, read_archives
from transitlens.llm.work_tables import written
from transitlens.sources.tables import read_table

SEQUENCE_TOKENS = 4096


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def minhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copies among all documents: five-word shingles, similarity 0.75 or more."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of all documents once passages of 13 words that earlier ones hold are cut."""
    docs = without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"), words=13)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def quality_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the documents is held out from learning."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit_quality(docs, labels.where(fold("doc_id", 5) != 0))
    return quality_scores(docs, model).withColumn("held_out", fold("doc_id", 5) == 0)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of all documents; a third of the documents is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_languages(docs.where(fold("doc_id", 3) != 1))
    return (predicted_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "accepted"))


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two fixed rules and then learned ones over the word statistics of all documents."""
    statistics = written(text_statistics(read_table(spark, sf_dir, "documents")), "text-statistics")
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 5) != 0)
    rules = learn_rules(statistics, labels)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (verdicts(statistics.withColumn("base_failed", failed), rules)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("passed")).alias("kept"), "rule"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mixture of 1.5 times the size of all documents takes from each of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    docs = written(docs, "document-sizes")
    return mixed(docs, share=1.5, weights=(3, 1, 2), most=2).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as tokens in as few sequences of 4096 as possible."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = written(token_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS), "token-pieces")
    return packed_sequences(pieces, SEQUENCE_TOKENS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to web archives and read back."""
    folder = new_archive_folder(spark)
    archive_pages(read_table(spark, sf_dir, "pages"), folder)

    def page(column: str) -> Column:
        return F.try_element_at(F.split(column, ":"), F.lit(3)).try_cast("long")

    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def near_equal_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links among all vectors of equal label with a cosine of 0.98 or more."""
    return linked_vectors(read_table(spark, sf_dir, "embeddings"), least=0.98)


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely all documents are by word counts and by an attention model; a fifth is held out."""
    docs = read_table(spark, sf_dir, "documents").withColumn("learned", fold("doc_id", 5) != 1)
    return scored_texts(docs, tokenizer_path()).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
