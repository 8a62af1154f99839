"""Sparse linear systems whose matrix, right side and solution are distributed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.models.errors import UnsettledSystemError
from yardline.sources.storage import materialize

STATE = ["diagonal", "solution", "residual", "direction", "image"]


def solve(matrix: DataFrame, right: DataFrame, tolerance: float = 1e-10, max_passes: int = 1_000) -> DataFrame:
    """Columns term and solution of a symmetric, positive definite system.

    ``matrix`` has one row (term, other, weight) per non-zero entry, its whole
    diagonal included; ``right`` one row (term, value) per term. Conjugate
    gradients, scaled by the diagonal, read the matrix once per pass, and two
    sums per pass come back to the caller. Independent systems may be solved
    together: they only must not share terms.
    """
    own = F.col("term") == F.col("other")
    zero = F.lit(0.0)
    diagonal = matrix.filter(own).select("term", F.col("weight").alias("diagonal"))
    state = right.join(diagonal, "term").select(
        "term", "diagonal", zero.alias("solution"), F.col("value").cast("double").alias("residual"),
        zero.alias("direction"), zero.alias("image"))
    step = F.col("residual") / F.col("diagonal")
    first = last = alpha = 0.0
    for _ in range(max_passes):
        # The entry of a term with itself carries the term's own state through the product.
        product = materialize(matrix.join(state.withColumnRenamed("term", "other"), "other").groupBy("term").agg(
            F.sum(F.col("weight") * step).alias("product"), *[F.max(F.when(own, F.col(c))).alias(c) for c in STATE]))
        size, curve = product.agg(F.sum(F.col("residual") * step), F.sum(F.col("product") * step)).first()
        size, first = size or 0.0, first or size or 0.0
        if size <= tolerance**2 * first:
            return product.select("term", "solution")
        beta = size / last if last else 0.0
        alpha = size / (curve - (beta * size / alpha if beta else 0.0))
        last = size
        direction, image = step + beta * F.col("direction"), F.col("product") + beta * F.col("image")
        state = product.select("term", "diagonal", (F.col("solution") + alpha * direction).alias("solution"),
                               (F.col("residual") - alpha * image).alias("residual"),
                               direction.alias("direction"), image.alias("image"))
    raise UnsettledSystemError(f"the solution still changes after {max_passes} passes")
