"""Declarative data tests that return DataFrames of results.

Each check yields rows ``(check, table_name, column_name, failures, status)``.
Row-level checks on one table share one scan: all columns of a table are
counted in a single aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.sources.sinks import publish_table

RESULT_SCHEMA = "check string, table_name string, column_name string, failures bigint, status string"


def _status(failures: F.Column) -> F.Column:
    return F.when(failures == 0, "pass").otherwise("fail")


def _from_counts(df: DataFrame, check: str, table: str, counts: dict[str, F.Column]) -> DataFrame:
    """One aggregate over the table, then one result row per tested column."""
    agg = df.agg(*[c.alias(f"_c{i}") for i, c in enumerate(counts.values())])
    rows = F.inline(F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                 F.lit(col).alias("column_name"), F.col(f"_c{i}").cast("bigint").alias("failures"))
        for i, col in enumerate(counts)]))
    out = agg.select(rows)
    return out.withColumn("status", _status(F.col("failures")))


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Rows where a tested column is NULL."""
    return _from_counts(df, "not_null", table, {c: F.count_if(F.col(c).isNull()) for c in cols})


def check_key_filled(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Rows where any column of a key is NULL."""
    missing = F.lit(False)
    for c in key:
        missing = missing | F.col(c).isNull()
    return _from_counts(df, "not_null", table, {",".join(key): F.count_if(missing)})


def check_accepted_values(df: DataFrame, table: str, tests: dict[str, Sequence]) -> DataFrame:
    """Non-NULL rows outside a declared list; comparison is exact."""
    return _from_counts(df, "accepted_values", table, {
        c: F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(vals))) for c, vals in tests.items()})


def check_range(df: DataFrame, table: str, tests: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Non-NULL values below the lower or above the upper inclusive bound."""
    counts = {}
    for c, (lo, hi) in tests.items():
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col(c) < lo)
        if hi is not None:
            bad = bad | (F.col(c) > hi)
        counts[c] = F.count_if(F.col(c).isNotNull() & bad)
    return _from_counts(df, "range", table, counts)


def check_unique(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Distinct key values (no NULL part) occurring more than once."""
    k = list(key)
    nonnull = df
    for c in k:
        nonnull = nonnull.filter(F.col(c).isNotNull())
    dup = nonnull.groupBy(*k).count().filter(F.col("count") > 1)
    agg = dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    return agg.select(F.lit("unique").alias("check"), F.lit(table).alias("table_name"),
                      F.lit(",".join(k)).alias("column_name"), "failures",
                      _status(F.col("failures")).alias("status"))


def check_relationship(child: DataFrame, table: str, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with a non-NULL key absent from the parent (an anti-join)."""
    orphans = child.filter(F.col(col).isNotNull()).join(
        parent.select(F.col(key).alias("_pk")).distinct(), F.col(col) == F.col("_pk"), "left_anti")
    agg = orphans.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    return agg.select(F.lit("relationship").alias("check"), F.lit(table).alias("table_name"),
                      F.lit(col).alias("column_name"), "failures", _status(F.col("failures")).alias("status"))


def check_row_count(df: DataFrame, table: str, lo: int, hi: int) -> DataFrame:
    """Table size within inclusive bounds."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"))
    fails = F.when(F.col("_n").between(lo, hi), 0).otherwise(1).cast("bigint")
    return agg.select(F.lit("row_count").alias("check"), F.lit(table).alias("table_name"),
                      F.lit(None).cast("string").alias("column_name"), fails.alias("failures"),
                      _status(fails).alias("status"))


def check_freshness(df: DataFrame, table: str, as_of: datetime, col: str = "feed_fetched_at",
                    warn: int = 30, error: int = 120) -> DataFrame:
    """Age in whole days of the newest load, graded pass, warn or error."""
    agg = df.agg(F.max(col).alias("newest"))
    age = F.floor(F.timestamp_diff("SECOND", F.col("newest"), F.lit(as_of.isoformat()).cast("timestamp_ntz")) / 86400.0)
    out = agg.select(F.lit(table).alias("table_name"), "newest", age.cast("bigint").alias("age_days"))
    status = (F.when(F.col("age_days") > error, "error").when(F.col("age_days") > warn, "warn")
              .otherwise("pass"))
    return out.withColumn("status", status)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def check_report(results: DataFrame) -> DataFrame:
    """Number of checks by status, plus 'failed_total' counting fail and error."""
    by = results.groupBy("status").agg(F.count(F.lit(1)).alias("checks"))
    failed = results.agg(F.count_if(F.col("status").isin("fail", "error")).alias("checks")).select(
        F.lit("failed_total").alias("status"), "checks")
    return by.unionByName(failed)


class DataTestFailure(RuntimeError):
    """Raised by the test job when any declared test fails."""


def raise_on_failure(results: DataFrame, scope: str | None = None) -> DataFrame:
    """Write all results, then stop the run if any is 'fail' or 'error'; otherwise return them.

    With ``scope`` only failures in that scope stop the run.
    """
    stored = publish_table(results, "data_test_results")
    failed = stored.filter(F.col("status").isin("fail", "error"))
    if scope is not None:
        failed = failed.filter(F.col("scope") == scope)
    if n_failed := failed.count():
        r = failed.first()
        raise DataTestFailure(f"{n_failed} data tests failed, such as {r['check']}:{r['table_name']}.{r['column_name']}="
                              f"{r['failures']}; the table data_test_results holds them all")
    return stored


def layer_counts(spark: SparkSession, tables: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Rows per table, then tables and rows per layer and in total.

    ``tables`` maps a table name to (layer, DataFrame). Each table is counted
    by its own aggregate; the roll-up runs over the small table of counts.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows")
        for name, (layer, df) in tables.items()]
    counts = union_all(parts)
    rolled = counts.rollup("layer", "table_name").agg(
        F.count(F.lit(1)).alias("tables"), F.sum("rows").cast("bigint").alias("rows"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "table").when(F.col("_g") == 1, "layer").otherwise("all")
    return rolled.select(level.alias("level"), "layer", "table_name",
                         F.col("tables").cast("bigint").alias("tables"), "rows")


def load_summary(ingest_log: DataFrame) -> DataFrame:
    """Latest load time, total rows and number of loads per source."""
    return ingest_log.groupBy("source").agg(
        F.max("fetched_at").alias("last_loaded"), F.sum("rows").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("loads"))
