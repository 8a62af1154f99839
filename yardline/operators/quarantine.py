"""Split a feed into rows fit for the warehouse and rows set aside with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.operators.conform import row_hash

ACCEPTED = "accepted"


def with_reason(rows: DataFrame, key: Sequence[str], filled: Sequence[str] = (), parent_ids: DataFrame | None = None,
                parent_key: str = "game_id") -> DataFrame:
    """Every row with the first ``reason`` that applies to it.

    'null_key': a column of ``key`` or ``filled`` is NULL. 'orphan':
    ``parent_key`` is not in the one column of ``parent_ids``. 'repeated_key':
    another row with the same key is accepted. Of those, one fetched last is
    'accepted'. An empty ``key`` stands for the whole row.

    Equal rows are counted and carried as one row, and which row wins is looked
    up by its fingerprint, so a key that very many rows share stays spread out.
    """
    counted = rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    counted = counted.withColumn("_row", row_hash(rows))
    missing = F.lit(False)
    for c in [*key, *filled]:
        missing = missing | F.col(c).isNull()
    reason = F.when(missing, "null_key")
    if parent_ids is not None:
        parents = parent_ids.distinct().toDF("_parent")
        counted = counted.join(parents, F.col(parent_key) == F.col("_parent"), "left")
        reason = reason.when(F.col("_parent").isNull(), "orphan")
    checked = counted.withColumn("_reason", reason)
    if key:
        best = checked.where("_reason is null").groupBy(*key).agg(F.max(F.struct("feed_fetched_at", "_row")).alias("_best"))
        winners = best.select(F.col("_best._row").alias("_row"), F.lit(True).alias("_wins"))
        checked = checked.join(winners, "_row", "left")
    else:
        checked = checked.withColumn("_wins", F.lit(True))
    # One copy of a winning row is accepted; its other copies repeat the key.
    reasons = F.when(F.col("_reason").isNull() & F.col("_wins"), F.concat(
        F.array(F.lit(ACCEPTED)), F.array_repeat(F.lit("repeated_key"), (F.col("_copies") - 1).cast("int")))).otherwise(
        F.array_repeat(F.coalesce("_reason", F.lit("repeated_key")), F.col("_copies").cast("int")))
    return checked.select(*[F.col(f"`{c}`") for c in rows.columns], F.explode(reasons).alias("reason"))
