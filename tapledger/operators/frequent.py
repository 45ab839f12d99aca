"""Heavy hitters from fixed-size sketches, without counting every distinct value."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256

# The error of an estimate is at most this factor times the row count, divided by the number of values tracked.
_ERROR_FACTOR = 3.5


def merge_group() -> Column:
    """Return a grouping column that makes each task build a single sketch, for a two-stage merge."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group")


def estimate_frequent_values(
    df: DataFrame, value: Column, min_share: float, max_error: float
) -> DataFrame:
    """Return the values estimated to occur in at least ``min_share`` of the rows, as (``value``, ``estimate``).

    ``max_error`` bounds the error of an estimate as a fraction of all rows, and must be less than ``min_share``.
    """
    top_k = math.ceil(1 / (min_share - max_error))
    max_items_tracked = max(top_k, math.ceil(_ERROR_FACTOR / max_error))
    return (
        df.select(value.alias("value"), merge_group())
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
        )
        # Group by a constant: without a grouping key, Spark fails to combine sketches when a task has none.
        .groupBy(F.lit(True))
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "rows",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimate)",
        )
        .filter(F.col("estimate") >= F.col("rows") * min_share)
        .drop("rows")
    )
