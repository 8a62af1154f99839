"""Documents stored in shards of about equal size, with a manifest of the values that each shard holds.

A reader who wants one source, language, id or length looks the value up in the
manifest and opens only the shards whose range includes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardline.llm.expressions import stored

ORDER = ["lang", "source", "doc_id"]
RANGES = ["doc_id", "lang", "source", "n_chars"]
SHARD_BYTES = 1_000_000

# What the manifest of the table `documents` holds, with shards of SHARD_BYTES.
SHARD_MANIFEST_SQL = f"""
WITH sized AS (SELECT *, coalesce(strlen(text), 0) AS size FROM documents),
placed AS (
  SELECT *, coalesce(sum(size) OVER (ORDER BY lang NULLS FIRST, source NULLS FIRST, doc_id NULLS FIRST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) // {SHARD_BYTES} AS shard
  FROM sized)
SELECT shard::BIGINT AS shard, count(*) AS rows, sum(size)::BIGINT AS text_bytes,
       {", ".join(f"min({c}) AS {c}_min, max({c}) AS {c}_max" for c in RANGES)}
FROM placed GROUP BY ALL
"""


def with_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """All columns of the documents, and shard: the bytes of all texts before the document, in units of `shard_bytes`.

    Documents are ordered by lang, source and doc_id, nulls first; rows equal in
    all three take any order. A null text has no bytes. A given column shard is
    replaced. Rows are sorted in ranges, one task each; the bytes before a range
    come from the totals of the ranges, one row per task.
    """
    order = [F.col(f"row.{c}").asc_nulls_first() for c in ORDER]
    rows = docs.drop("shard").select(F.struct("*").alias("row"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")), "document_ranges")
    earlier = Window.unboundedPreceding, -1
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).select(
        "range", F.coalesce(F.sum("bytes").over(Window.orderBy("range").rowsBetween(*earlier)), F.lit(0)).alias("bytes_before"))
    within = F.coalesce(F.sum("size").over(Window.partitionBy("range").orderBy("place").rowsBetween(*earlier)), F.lit(0))
    return ranged.withColumn("within", within).join(F.broadcast(totals), "range").select(
        "row.*", F.expr(f"(bytes_before + within) div {int(shard_bytes)}L").alias("shard"))


def store_shards(docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the documents to `path`/shards, one folder per shard, and the manifest to `path`/manifest; returns the manifest."""
    spark, sharded = docs.sparkSession, with_shards(docs, shard_bytes)
    sharded.write.partitionBy("shard").parquet(f"{path}/shards")
    found = spark.read.schema(sharded.schema).parquet(f"{path}/shards").groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).cast("long").alias("text_bytes"),
        *[f(c).alias(f"{c}_{name}") for c in RANGES for name, f in (("min", F.min), ("max", F.max))])
    found.write.parquet(f"{path}/manifest")
    return spark.read.schema(found.schema).parquet(f"{path}/manifest")
