"""Exact quantiles without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.operators.scan import scan, sum_following, sum_before
from tapledger.sources.sizing import stage_for_reuse


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute the named ``percentiles`` of ``value_col`` for each group, using the nearest-rank method.

    Percentile p is the smallest value with at least p percent of the group's values at or below it.
    Nulls are ignored, and a group containing only nulls produces no row.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    ranked = scan(
        stage_for_reuse(histogram, "histogram"),
        group_by,
        [value_col],
        below=sum_before(F.col("count")),
        above=sum_following(F.col("count")),
    )
    meets_percentile_sql = "(below + count) * 100 >= (below + count + above) * {}"
    return ranked.groupBy(*group_by).agg(
        *(
            F.min(
                F.when(
                    F.expr(meets_percentile_sql.format(percentile)), F.col(value_col)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
