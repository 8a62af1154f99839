"""Sharding along a Hilbert curve over document metadata.

Language, source and size are each quantised into levels, and documents are
sorted by the index of their cell on a Hilbert curve. Neighbours on the curve
are near in every dimension, so a shard, a run of the curve, spans few values of
each, and readers can skip whole files by their minimum and maximum.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.llm.expressions import with_global_rank
from yardline.operators.cells import join_null_safe

BITS = 4
OVERHEAD_BYTES = 16


def hilbert_index(cell: tuple[int, ...], bits: int = BITS) -> int:
    """Place of a cell on the Hilbert curve through a grid of 2**bits levels in each dimension."""
    x, top = list(cell), 1 << (bits - 1)
    level = top
    while level > 1:
        low = level - 1
        for i in range(len(x)):
            if x[i] & level:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, level = 0, top
    while level > 1:
        if x[-1] & level:
            flip ^= level - 1
        level >>= 1
    index = 0
    for bit in reversed(range(bits)):
        for value in x:
            index = index << 1 | (value ^ flip) >> bit & 1
    return index


def with_text_orders(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Replaces each text column by the place of its whole value among the distinct ones; null comes first."""
    for c in columns:
        values = with_global_rank(rows.select(c).distinct(), [F.col(c).asc_nulls_first()], f"{c}_order")
        rows = join_null_safe(rows, values, [c], "left").drop(c)
    return rows


def shard(docs: DataFrame, n_shards: int) -> DataFrame:
    """Puts every document into a shard; row counts of shards differ by one at most.

    Columns doc_id, size (UTF-8 bytes of the text plus a fixed overhead),
    text_crc32, curve (place of the cell), shard, slot (place in the shard, from
    0). Within a cell equal texts are neighbours. A null text has no bytes; null
    lang and source form the first level; repeated rows take a slot each. With
    fewer rows than shards, some shards stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), "lang", "source")
    rows = with_text_orders(rows, ["lang", "source"])
    dimensions = ["lang_order", "source_order", "size"]
    steps = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    cuts = rows.agg(*[F.percentile_approx(d, steps, 1000).alias(d) for d in dimensions]).first()

    def level(dimension: str) -> Column:
        above = [F.when(F.col(dimension) > c, 1).otherwise(0) for c in sorted(set(cuts[dimension] or []))]
        return sum(above, F.lit(0)).alias(f"{dimension}_level")

    levels = [f"{d}_level" for d in dimensions]
    grid = itertools.product(range(1 << BITS), repeat=len(dimensions))
    curve = docs.sparkSession.createDataFrame([(*cell, hilbert_index(cell)) for cell in grid],
                                              ", ".join(f"{name} int" for name in [*levels, "curve"]))
    cells = (rows.select("doc_id", "size", "text_crc32", *map(level, dimensions))
             .join(F.broadcast(curve), levels).select("doc_id", "size", "text_crc32", "curve"))
    ranked = with_global_rank(cells, [F.col("curve"), F.col("text_crc32"), F.col("doc_id")], "place")
    total = ranked.count()
    return (ranked
            .withColumn("shard", F.expr(f"(({n_shards}L * (place + 1) - 1) div {max(total, 1)}L)").cast("int"))
            .withColumn("slot", F.expr(f"place - (shard * {total}L) div {n_shards}L"))
            .drop("place"))
