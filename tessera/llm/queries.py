"""Named jobs on the corpus tables.

Each function takes a session and the folder that holds the tables, applies an
operator with the settings used in production and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe_codec import encode_documents
from tessera.llm.filter_audit import audit_filters
from tessera.llm.language_model import score_documents
from tessera.llm.mixing import Weight, plan_mix, word_count
from tessera.llm.ngram_join import similar_documents
from tessera.llm.ranked_search import build_index, search
from tessera.llm.repetition import repetition_rules
from tessera.llm.simhash_dedup import near_duplicates
from tessera.llm.substring_dedup import remove_repeats
from tessera.llm.token_counts import count_tokens
from tessera.llm.toxicity import held_out, score_toxicity, train_toxicity
from tessera.llm.warc_archive import read_archives, write_archives
from tessera.session import new_work_dir
from tessera.store import TableStore


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of repetition in every document, and whether it is kept."""
    return repetition_rules(read(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and hashes of the ids and the decoded text of every document."""
    return encode_documents(read(spark, folder), vocabulary("word_bpe_49k.json"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    documents = read(spark, folder).select("doc_id", "text")
    model = train_toxicity(documents, read(spark, folder, "labels").where(~held_out("doc_id", 3, 1)))
    return score_toxicity(documents, model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report their records."""
    pages = read(spark, folder, "pages")
    archives = new_work_dir(spark, "page-archives")
    write_archives(pages, archives)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, archives, with_payload=False).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    return count_tokens(read(spark, folder), vocabulary("byte_bpe_50k.json"))


#: Curated sources come early in training and rare ones late.
WEIGHTS = [Weight(5, 0.2), Weight(2), Weight(1, -0.5)]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from every document, and when."""
    documents = read(spark, folder)
    return plan_mix(documents, WEIGHTS, ["doc_id"], word_count(F.col("text"))).select(
        "row.doc_id", "size", "source_size", "target", "taken", "position")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, folder), shingle=3, radius=2)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; every seventh id is kept out of training."""
    documents, apart = read(spark, folder), held_out("doc_id", 7, 2)
    return score_documents(documents, ~apart).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    documents = read(spark, folder).select("doc_id", "text")
    return remove_repeats(documents, window=35).select("row.doc_id", "n_words", "n_removed", "kept_sha256")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = TableStore.for_session(spark).materialize(build_index(read(spark, folder)), "index")
    return search(index, read(spark, folder, "benchmark"), k=10)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"), "toxic")
    return audit_filters(read(spark, folder), labels)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of five words."""
    return similar_documents(read(spark, folder), width=5, percent=80)
