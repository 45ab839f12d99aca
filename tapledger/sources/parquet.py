"""Helpers for reading and writing Parquet tables."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tapledger.session import temporary_settings, get_unset_defaults
from tapledger.sources import files
from tapledger.sources.schemas import column_names, parse_column_types
from tapledger.sources.sizing import is_small


def zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Use Zstandard for Parquet writes within the context, unless the session already sets a codec.

    Snappy only compresses identifiers that repeat close together, which gets rarer as device cardinality grows.
    Zstandard also halves the size of hex identifiers that do not repeat.
    """
    return temporary_settings(
        spark,
        get_unset_defaults(spark, {"spark.sql.parquet.compression.codec": "zstd"}),
    )


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with exactly the columns in ``schema``, even if it is partitioned."""
    df = spark.read.schema(schema).parquet(path)
    return (
        df
        if df.columns == column_names(schema)
        else df.selectExpr(*column_names(schema))
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (
        f"CAST(NULL AS {type_}) AS {name}"
        for name, type_ in parse_column_types(schema).items()
    )
    return spark.range(0).selectExpr(*columns).filter("false")


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the entire table at ``path`` with ``rows``."""
    _write(rows, path, partition_by, "static")


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Dynamically overwrite the partitions present in ``rows`` and return the full table at ``path``."""
    _write(repartition_for_write(rows, partition_by), path, partition_by, "dynamic")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle by the partition columns to avoid writing one small file per task in every partition."""
    if is_small(rows):
        # Opening files dominates the cost of small writes, and AQE would coalesce that work into a single task.
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    # Unlike repartition, rebalance splits a skewed partition across several tasks.
    return rows.hint("rebalance", *partition_by)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker written when :func:`write_table` finishes."""
    return files.exists(spark, f"{path}/_SUCCESS")


def _write(
    rows: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path, partitionBy=list(partition_by) or None)
    )
