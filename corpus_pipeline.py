"""From raw documents to training sequences, stage by stage.

Every stage takes (spark, docs, sf_dir) and works on all documents that the one
before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm import jaccard, packing, quality, repeats, secrets
from yardline.llm.expressions import stored, with_neutral_names
from yardline.llm.queries import END_ID, SEQUENCE_TOKENS, documents, tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from the labelled documents."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_neutral_names(
        docs, lambda given: quality.score(given, model).where("quality_score >= 0.5").drop("quality_score"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that share an id are documents of their own, unless their texts are equal too: then one row stays.
    """
    def keep(given: DataFrame) -> DataFrame:
        key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
        keyed = given.withColumn("document_key", key)
        found = jaccard.near_duplicates(keyed.select(F.col("document_key").alias("doc_id"), "text"))
        dropped = found.where("component_id < doc_id").select(F.col("doc_id").alias("document_key"))
        return keyed.join(dropped, "document_key", "left_anti").dropDuplicates(["document_key"]).select(*given.columns)

    return with_neutral_names(docs, keep)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document holds, and documents of which nothing is left."""
    left = with_neutral_names(docs, lambda given: repeats.remove_repeats(given).where(
        "n_removed = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").drop("n_removed"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    masked = secrets.masked(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the tokens of every document into training sequences, with their ids."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("substring dedup", remove_repeated_passages),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. What each stage returns is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
