"""The operators applied to the documents table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm import (
    byte_bpe,
    infill,
    jaccard,
    licenses,
    manifest,
    merkle,
    packing,
    personal,
    quality,
    repeats,
    rules,
    secrets,
    shards,
)
from yardline.llm.expressions import blank_words
from yardline.sources.storage import new_output_dir

N_SHARDS = 40
SEQUENCE_TOKENS = 2048
END_ID = 1


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = quality.score(docs, model).withColumnRenamed("quality_score", "score")
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, and where."""
    found = licenses.scan(documents(spark, data_dir))
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda p: p["label"]))), ",")
    starts = F.transform("phrases", lambda p: p["start"].cast("long"))
    shares = F.transform(F.concat("phrases", "templates"), lambda p: p["share"])
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(F.col("phrases")).alias("base_labels"),
                        labels(F.concat("phrases", "templates")).alias("labels"),
                        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document and whether it passes the current rules."""
    return rules.ledger(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rules.passes("base")).alias("base_failed"), rules.passes("v1").alias("kept"), "failed", "n_lines")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every text and the text they decode to, as digests."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    decoded = byte_bpe.decode(byte_bpe.encode(documents(spark, data_dir), vocabulary), vocabulary)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a place in it for every document, with equal row counts."""
    return shards.shard(documents(spark, data_dir), N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the documents in shards; what each shard holds, so that readers can skip the others."""
    return manifest.store_shards(documents(spark, data_dir), new_output_dir(spark, "document_shards"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose second half comes from the next document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, data_dir).select("doc_id", text.alias("text"))
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = (merkle.with_next(docs, {"text": F.col("text"), "fingerprint": merkle.fingerprint(F.col("text"))})
              .withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), n - half),
                                             F.substring(F.col("next_text"), F.lit(1), half)))
              .select("doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                      "fingerprint", merkle.fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint"))
    return edited.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         merkle.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                         merkle.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with the training sequence that it is."""
    packed = packing.pack(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), END_ID, SEQUENCE_TOKENS)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets."""
    kind = lambda k: F.size(F.filter("strong", lambda s: s["kind"] == secrets.KINDS.index(k))).cast("long")
    return secrets.find(documents(spark, data_dir)).select(
        "doc_id", *[kind(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secrets.written(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
        secrets.written(F.array_sort(F.concat("strong", "linked"))).alias("spans"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.near_duplicates(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without passages that earlier documents hold."""
    left = repeats.remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return left.select("doc_id", blank_words(F.col("text")).alias("words"), "n_removed").select(
        "doc_id", (F.size("words") + F.col("n_removed")).cast("long").alias("n_words"), "n_removed",
        F.sha2(F.array_join("words", " ").cast("binary"), 256).alias("kept_sha256"))


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text cut at line ends with its middle moved last, and the text restored from that, as digests."""
    moved = infill.transform(documents(spark, data_dir))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        digest(F.col("output")).alias("output_sha256"),
                        digest(infill.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, personal.KINDS)), s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("exact", lambda s: s["kind"] == k)).cast("long")
    return personal.find(documents(spark, data_dir)).select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(personal.KINDS)],
        F.sha2(written(F.col("exact")).cast("binary"), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("exact", "scored"))).alias("spans"))
