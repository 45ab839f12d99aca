"""Jobs that write a standalone data folder for use as input to reports and the service."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import LOG_KINDS
from tapledger.functions.times import utc_date
from tapledger.operators.devices import (
    cache_entries,
    compute_final_states,
    upsert_cache,
)
from tapledger.operators.enrichment import filter_accepted, enrich, filter_rejected
from tapledger.operators.grouping import global_aggregate, union_by_name
from tapledger.operators.logs import to_log_rows, to_stored_log_schema
from tapledger.operators.messages import (
    validate_messages,
    dead_letters,
    deduplicate_messages,
    select_valid_events,
)
from tapledger.operators.scan import scan, sum_before
from tapledger.operators.statistics import BASE_STATS, STATISTICS
from tapledger.plans.jobs.intake import resolve_job_folder, ingest_events
from tapledger.session import run_concurrently
from tapledger.sources import schemas
from tapledger.sources.ledger import Ledger
from tapledger.sources.parquet import (
    repartition_for_write,
    zstd_compression,
    empty_dataframe,
    write_table,
)
from tapledger.sources.scratch import stage, staging_scope
from tapledger.sources.tables import HANDLED_IDS_TABLE, Tables, table_path

_LOG_PARTITION_COLUMNS = ("os", "log_date")


def backfill_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the logs, device cache and statistics from messages and clicks only, and return the base statistics.

    Starts from empty device state. Every table is fully overwritten, so a failed run can safely be
    retried.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_job_folder(spark, data_dir, output_dir, "backfill")
    with staging_scope(spark), zstd_compression(spark):
        validated = deduplicate_messages(validate_messages(tables.messages()))
        empty_states = empty_dataframe(spark, schemas.DEVICE_STATES_SCHEMA)
        # Sort by kind so that reads for each log and statistic can skip the row groups of other kinds.
        enriched = enrich(
            select_valid_events(validated), empty_states, tables.clicks()
        ).sortWithinPartitions("kind", "is_new")
        enriched = stage(enriched, "enriched")
        events = filter_accepted(enriched)
        _write_tables(
            spark,
            folder,
            log=lambda kind: repartition_for_write(
                _with_log_date(
                    to_stored_log_schema(to_log_rows(events, kind), kind), kind
                ),
                _LOG_PARTITION_COLUMNS,
            ),
            others={
                HANDLED_IDS_TABLE: enriched.select("event_id"),
                "dead_letters": dead_letters(validated),
                "unattributed_events": schemas.conform_to_schema(
                    filter_rejected(enriched), schemas.UNATTRIBUTED_EVENTS_SCHEMA
                ),
                "device_cache": cache_entries(compute_final_states(events)),
                **{
                    stat.name: stat.as_stored(stat.add_up(stat.tally_events(events)))
                    for stat in STATISTICS
                },
            },
        )
    return Tables(spark, folder).read(BASE_STATS.name).select(BASE_STATS.columns)


def roll_over_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close a period by merging the output folder's ledger into a full snapshot of the logs, cache and statistics.

    Messages not yet in the ledger are ingested first. The output becomes the data folder for the next period,
    whose jobs start with an empty ledger and deduplicate against its ``handled_event_ids``. Returns the
    row count of each table before and after the merge.
    """
    tables = Tables(spark, data_dir)
    ledger = ingest_events(tables, output_dir)
    merge_ledger(tables, ledger, ledger.folder)
    table_names = [
        *(f"{kind}_log" for kind in LOG_KINDS),
        "device_cache",
        *(stat.name for stat in STATISTICS),
    ]
    snapshots = {"rows_before": tables, "rows_after": Tables(spark, ledger.folder)}
    row_counts = (
        snapshot.read(name).selectExpr(
            f"'{name}' AS table_name", f"count(*) AS {column}"
        )
        for column, snapshot in snapshots.items()
        for name in table_names
    )
    return (
        union_by_name(*row_counts)
        .groupBy("table_name")
        .agg(*(F.sum(column).alias(column) for column in snapshots))
    )


def merge_ledger(tables: Tables, ledger: Ledger, folder: str) -> None:
    """Merge a batch or streaming ledger with the stored logs, cache and statistics, and write them to ``folder``."""
    events = filter_accepted(ledger.handled.read())
    ledger_ids = ledger.handled.read().select("event_id")
    previous_ids = tables.handled_ids()
    other_tables = {
        HANDLED_IDS_TABLE: (
            ledger_ids
            if previous_ids is None
            else union_by_name(previous_ids, ledger_ids)
        ),
        "device_cache": upsert_cache(
            tables.read("device_cache"), compute_final_states(events)
        ),
        **{
            stat.name: stat.upsert(
                tables.counters(stat.name), stat.tally_events(events)
            )
            for stat in STATISTICS
        },
    }
    with zstd_compression(tables.spark):
        _write_tables(
            tables.spark, folder, partial(_extend_log, tables, events), other_tables
        )


def _extend_log(tables: Tables, events: DataFrame, kind: str) -> DataFrame:
    """Union a stored log with rows for the new ``events``, assigning sequential IDs after its maximum ``log_id``."""
    stored_log = tables.read(f"{kind}_log")
    next_id = F.zeroifnull(global_aggregate(stored_log, F.max("log_id"))) + 1
    log_rows = to_log_rows(events, kind).filter(F.col("log_kind") == kind)
    # The shuffle that numbers the new rows also clusters them by date, so only stored rows need repartitioning.
    numbered = scan(
        log_rows,
        ["log_kind"],
        ["log_time", "event_id"],
        long_pieces=True,
        position=sum_before(F.lit(1)),
    )
    new_rows = to_stored_log_schema(numbered, kind, log_id=next_id + F.col("position"))
    return repartition_for_write(
        _with_log_date(stored_log, kind), _LOG_PARTITION_COLUMNS
    ).unionByName(_with_log_date(new_rows, kind))


def _with_log_date(log: DataFrame, kind: str) -> DataFrame:
    return log.withColumn("log_date", utc_date(f"{kind}_time"))


def _write_tables(
    spark: SparkSession,
    folder: str,
    log: Callable[[str], DataFrame],
    others: Mapping[str, DataFrame],
) -> None:
    """Write full tables to a data folder. ``log`` returns each kind's rows, ready to partition by platform and date."""

    def write_log(kind: str) -> None:
        write_table(
            log(kind), table_path(folder, f"{kind}_log"), _LOG_PARTITION_COLUMNS
        )

    run_concurrently(
        spark,
        *(partial(write_log, kind) for kind in LOG_KINDS),
        *(
            partial(write_table, df, table_path(folder, name))
            for name, df in others.items()
        ),
    )
