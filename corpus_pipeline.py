"""Prepare a corpus for training: filter, deduplicate, mix and tokenise.

Each stage takes the session, the documents that the stage before it left and
the folder of input tables, and returns a DataFrame. :func:`run` writes every
stage's result under the shared work folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe_codec import encode_documents
from tessera.llm.mixing import mixed_documents
from tessera.llm.queries import WEIGHTS, read, vocabulary
from tessera.llm.simhash_dedup import near_duplicates
from tessera.llm.substring_dedup import remove_repeats
from tessera.llm.toxicity import score_toxicity, train_toxicity
from tessera.session import new_work_dir

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit, learned from the labelled ones."""
    model = train_toxicity(docs, read(spark, sf_dir, "labels"))
    score = "_".join(["toxicity", *docs.columns])         # longer than any column's name, so none of them
    return (score_toxicity(docs, model, score_column=score)
            .where(F.col(f"`{score}`") < TOXIC_FROM).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Rows that repeat an id count as one document.
    """
    groups = near_duplicates(docs, shingle=3, radius=2)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere too."""
    left = remove_repeats(docs, window=35).select("row.*", "text")
    return left.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix in curriculum order; documents of wanted sources occur repeatedly."""
    return mixed_documents(docs, WEIGHTS)


def place_in_files(docs: DataFrame) -> list[Column]:
    """A row's place in the sorted files it is read from: ``part``, then ``place``.

    Both are null when the documents do not come straight from Parquet files.
    """
    places = [F.col("_metadata.file_name").alias("part"), F.col("_metadata.row_index").alias("place")]
    try:
        docs.select(*places)
        return places
    except AnalysisException:
        return [F.lit(None).cast("string").alias("part"), F.lit(None).cast("bigint").alias("place")]


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with hashes of the ids and of the decoded text.

    Sorting the result by ``part`` and ``place`` gives the training order.
    """
    placed = docs.select(F.struct("doc_id", *place_in_files(docs)).alias("row"), "text")
    tokens = encode_documents(placed, vocabulary("word_bpe_49k.json"), id_column="row", with_text=True)
    ids = F.when(F.col("n_tokens") > 0, F.split("ids", " ")).otherwise(F.array()).cast("array<int>")
    return tokens.select("row.*", *tokens.drop("row", "decoded").columns).withColumn("ids", ids)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs, folder = read(spark, sf_dir), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
