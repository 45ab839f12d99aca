"""Staging tables in the cluster's shared checkpoint directory.

A result used by several downstream steps is materialized once as Parquet ("staged"). Staging truncates its
lineage, protects it against executor loss, enables column pruning and gives the planner its actual size.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tapledger.sources.files import hadoop_path

_PARQUET_OPTIONS = {
    # Each row group is read by one task. The 128 MB default would limit read parallelism for mid-sized tables.
    "parquet.block.size": 8 << 20,
    # Most columns are identifiers, for which dictionary encoding takes half the write time.
    "parquet.enable.dictionary": False,
}

# In a partitioned write, each task has three files open. Keep their combined buffers within that of a single file.
_PARTITIONED_WRITE_OPTIONS = {
    **_PARQUET_OPTIONS,
    "parquet.block.size": _PARQUET_OPTIONS["parquet.block.size"] // 3,
}

_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a folder under ``spark.checkpoint.dir`` that nobody has used."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/tapledger/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir``, or a new scratch path for a trial run that does not specify one."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark, prefix)
    )


def stage(
    df: DataFrame,
    prefix: str,
    reader: SparkSession | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Write ``df`` to a new staging directory and read it back, using the ``reader`` session if given.

    The directory is deleted when the enclosing :func:`staging_scope` exits, or at application exit if there is none.

    ``split_by`` names a boolean partition column, which comes last in the result. True, false and null rows
    are stored in separate partitions, so filters on that column benefit from partition pruning.
    """
    spark = reader or df.sparkSession
    return _write_and_read(df, create_staging_folder(spark, prefix), spark, split_by)


def stage_outcome(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Stage the result of ``build_df`` and delete any intermediate tables it staged."""
    path = create_staging_folder(spark, prefix)
    with staging_scope(spark):
        return _write_and_read(build_df(), path, spark)


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame | None],
    prefix: str,
    stage_input: bool = True,
) -> DataFrame:
    """Apply ``step`` to its own staged result until it returns None. Only the latest iteration is kept on disk."""
    spark = df.sparkSession
    path = create_staging_folder(spark, prefix)
    current_df = _write_and_read(df, path, spark) if stage_input else df
    while True:
        next_path = create_staging_folder(spark, prefix)
        with staging_scope(spark):
            next_df = step(current_df)
            if next_df is None:
                return current_df
            current_df = _write_and_read(next_df, next_path, spark)
        _remove(spark, path)
        path = next_path


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so they do not accumulate in long-running streams."""
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            _remove(spark, path)


def create_staging_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory, deleted on exit from the enclosing :func:`staging_scope` or else the application."""
    path = new_scratch_path(spark, prefix)
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)
    cleanup_paths = _scoped_paths.get()
    if cleanup_paths is None:
        file_system.deleteOnExit(jvm_path)
    else:
        cleanup_paths.append(path)
    return path


def _write_and_read(
    df: DataFrame, path: str, spark: SparkSession, split_by: str | None = None
) -> DataFrame:
    options = _PARTITIONED_WRITE_OPTIONS if split_by else _PARQUET_OPTIONS
    df.write.mode("append").options(**options).parquet(path, partitionBy=split_by)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, staged_path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, staged_path)
    file_system.delete(jvm_path, True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tapledger-"))
    return context.getCheckpointDir()
