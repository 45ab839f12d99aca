"""Maintenance jobs for the stored logs, device cache and statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import IDENTIFIERS, LOG_KINDS
from tapledger.functions.identifiers import is_unhashed, normalize_to_md5
from tapledger.functions.times import utc_date
from tapledger.operators.devices import load_stored_states, upsert_cache
from tapledger.operators.grouping import union_by_name
from tapledger.operators.recount import repair_aggregates, drop_replayed_rows
from tapledger.operators.statistics import STATISTICS, Statistic, combine_daily_stats
from tapledger.plans.jobs.intake import resolve_job_folder
from tapledger.session import run_concurrently
from tapledger.sources.parquet import overwrite_partitions
from tapledger.sources.scratch import resolve_output_folder
from tapledger.sources.tables import Tables, publish

_ARCHIVE_PARTITION_COLUMNS = ("log_kind", "os", "log_date")


def hash_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize launch log identifiers to lower-case MD5, as in the click tables, and count the raw values per row.

    Existing hashes are only lower-cased and void values become null, so the normalization is idempotent.
    """
    columns = [f"{name}_md5" for name in IDENTIFIERS]
    hashed_count = sum(is_unhashed(column).cast("int") for column in columns)
    launches = Tables(spark, data_dir).read("launch_log")
    return launches.select(
        "log_id",
        *(normalize_to_md5(column).alias(column) for column in columns),
        hashed_count.alias("hashed_count"),
    )


def repair_device_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a device cache with missing and unparseable entries restored from the logs, and return those entries.

    ``outcome`` is ``inserted`` for a missing entry and ``updated`` for an unparseable one. An activation is
    also a launch, so its timestamp is used as the last launch time when the launch log has no later one.
    """
    tables = Tables(spark, data_dir)
    restored = load_stored_states(tables).filter("found_in = 'logs'")
    states = restored.withColumn(
        "last_launch_ts", F.greatest("last_launch_ts", "active_ts")
    )
    folder = resolve_job_folder(spark, data_dir, output_dir, "repaired-cache")
    return publish(
        upsert_cache(tables.read("device_cache"), states), folder, "device_cache"
    ).filter("outcome != 'kept'")


def rebuild_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the three statistics tables from the logs and return them combined per app, plan and day.

    This fixes lost or double-counted increments. Replayed log rows and repeat activations are deduplicated.
    All stored keys are preserved: days and cohorts that predate the logs are carried over unchanged.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_job_folder(spark, data_dir, output_dir, "rebuilt-statistics")

    def rebuild(statistic: Statistic) -> DataFrame:
        return publish(
            statistic.as_stored(repair_aggregates(statistic, tables)),
            folder,
            statistic.name,
        )

    return combine_daily_stats(
        *run_concurrently(
            spark, *(partial(rebuild, statistic) for statistic in STATISTICS)
        )
    )


def archive_event_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the four logs to ``archive/log_kind=/os=/log_date=``, dropping duplicates caused by replays.

    Among rows that differ only in ``log_id``, the lowest ID is kept. Each log's time column is renamed to
    ``log_time``. Partitions that receive rows are overwritten. Returns read and kept row counts per partition.
    """
    tables = Tables(spark, data_dir)
    logs = union_by_name(
        *(
            tables.read(f"{kind}_log")
            .withColumnRenamed(f"{kind}_time", "log_time")
            .withColumn("log_kind", F.lit(kind))
            for kind in LOG_KINDS
        )
    ).withColumn("log_date", utc_date("log_time"))
    deduplicated = drop_replayed_rows(logs)
    archive = overwrite_partitions(
        deduplicated,
        f"{resolve_output_folder(spark, output_dir, 'archive')}/archive",
        _ARCHIVE_PARTITION_COLUMNS,
    )
    source_counts = logs.groupBy(*_ARCHIVE_PARTITION_COLUMNS).agg(
        F.count("*").alias("read_count")
    )
    archive_counts = archive.groupBy(*_ARCHIVE_PARTITION_COLUMNS).agg(
        F.count("*").alias("kept_count"), F.max("log_id").alias("max_id")
    )
    return source_counts.join(
        archive_counts, list(_ARCHIVE_PARTITION_COLUMNS)
    ).selectExpr(
        *source_counts.columns,
        "kept_count",
        "read_count - kept_count AS dropped_count",
        "max_id AS max_kept_log_id",
    )
