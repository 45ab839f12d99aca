"""Staging tables for jobs that shuffle a whole corpus several times."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapledger.session import temporary_settings
from tapledger.sources import scratch

_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Without this, shuffle files stay on the executors until garbage collection triggers their cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stage(df: DataFrame, label: str, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` under ``spark.checkpoint.dir``, free the shuffles that made them, and read them back."""
    with temporary_settings(df.sparkSession, _SETTINGS):
        return scratch.stage(df, label, reader)


def stage_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the result of ``build_fn`` as in :func:`stage`, then delete the intermediate tables it staged."""
    with temporary_settings(spark, _SETTINGS):
        return scratch.stage_outcome(spark, build_fn, label)
