"""Column expressions and table steps that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.sources.storage import new_output_dir


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_totals(values: Column) -> Column:
    """The sum of each number of an array and all before it.

    A list is copied for every element added to it, so the array is summed in
    blocks of about the square root of its length.
    """
    def sums(numbers: Column, start: Column) -> Column:
        add = lambda seen, x: F.struct((seen["total"] + x).alias("total"), F.array_append(seen["sums"], seen["total"] + x).alias("sums"))
        return F.aggregate(numbers, F.struct(start.alias("total"), F.array().cast("array<int>").alias("sums")), add, lambda seen: seen["sums"])

    def in_blocks(numbers: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
        blocks = let(width, lambda w: F.transform(
            F.sequence(F.lit(1), F.size(numbers), w), lambda first: F.slice(numbers, first, w)))
        totals = lambda b: F.transform(b, lambda block: F.aggregate(block, F.lit(0), lambda a, x: a + x))
        return let(blocks, lambda b: let(sums(totals(b), F.lit(0)), lambda ends: F.flatten(F.transform(
            b, lambda block, i: sums(block, F.coalesce(F.get(ends, i - 1), F.lit(0)))))))

    return let(values, lambda v: F.when(F.size(v) <= 8, sums(v, F.lit(0))).otherwise(in_blocks(v)))


def blank_words(text: Column) -> Column:
    """The runs of characters other than blanks (space, tab to carriage return); null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")


def with_neutral_names(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`step` applied to documents whose columns other than doc_id and text have names that no step uses for its own."""
    names = {c: f"given_column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return step(docs.withColumnsRenamed(names)).withColumnsRenamed({new: old for old, new in names.items()})


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared work folder and read back, so that later steps do not repeat it."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_global_rank(df: DataFrame, order: list[Column], rank: str) -> DataFrame:
    """Adds each row's place (from 0) in the order of all rows.

    Rows are sorted in ranges, one task each, and a range's first place comes
    from the row counts of the ranges before it: a table with one row per task.
    `order` should end in a unique column, so that no range holds ties only.
    """
    sorted_rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("range_id", F.spark_partition_id())
                   .withColumn("range_place", F.monotonically_increasing_id()
                               - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    placed = stored(sorted_rows, rank)
    before = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (placed.groupBy("range_id").count()
              .select("range_id", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("range_first")))
    return (placed.join(F.broadcast(firsts), "range_id")
            .withColumn(rank, F.col("range_first") + F.col("range_place"))
            .drop("range_id", "range_place", "range_first"))
