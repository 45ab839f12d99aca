"""Helpers for building small DataFrames for operator tests and inspecting their query plans."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tapledger.sources.scratch import stage

# Forces the large-input code paths (hot key splitting, staged intermediate results) on just a few rows.
TINY_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}


def make_stored_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a file-backed DataFrame so that Spark has size statistics for it."""
    return stage(spark.createDataFrame(list(rows), schema).coalesce(1), "test-rows")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
