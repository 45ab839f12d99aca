"""Replay archived tables through a streaming job in time order, to rebuild its output or test a change."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.session import run_concurrently
from tapledger.sources import files, schemas
from tapledger.sources.batches import AppendTable
from tapledger.sources.broker import read_parquet_stream
from tapledger.sources.sizing import (
    shuffle_partitions,
    repartition_if_small,
    estimate_task_count,
)
from tapledger.sources.tables import Tables
from tapledger.streaming.job import StreamJob

# Every batch reads the job's state, so a few large batches are cheapest. Smaller ones lose less work if interrupted.
DEFAULT_BATCHES = 2

_MIN_STATE_PARTITIONS = 4

# The timestamp column used to split each archived table into periods.
_TIMESTAMP_COLUMNS = {
    "device_messages": "arrived_at",
    "android_click_log": "click_ts",
    "ios_click_log": "click_ts",
}


def replay(
    job: StreamJob,
    tables: Tables,
    batches: int = DEFAULT_BATCHES,
    inputs: Sequence[str] = ("device_messages",),
) -> DataFrame:
    """Run ``job`` over all of ``inputs``, split into ``batches`` equal time periods, and return its result.

    Each period's rows are written to the job's source directories between batches, so the job never
    sees a partial period or one table ahead of another. Repeating the call on the same tables
    resumes an interrupted replay and leaves a completed one unchanged.
    """
    spark = job.spark
    primary_df = tables.read(inputs[0])
    ts_micros = F.unix_micros(_TIMESTAMP_COLUMNS[inputs[0]])
    row_count, min_ts, max_ts = primary_df.agg(
        F.count("*"), F.min(ts_micros), F.max(ts_micros)
    ).first()
    # The path ties the checkpoint to this archive and these periods. Restarting with different ones would skip rows.
    replay_dir = (
        f"{job.checkpoint}/replay_{row_count}_from_{min_ts}_to_{max_ts}_in_{batches}"
    )
    if files.list_child_names(spark, job.folder) and not files.exists(
        spark, replay_dir
    ):
        raise ValueError(
            f"{job.folder} is no empty output folder, nor a replay of this archive in {batches} batches"
        )
    boundaries = (
        {min_ts + (max_ts - min_ts) * i // batches for i in range(1, batches)}
        if row_count
        else ()
    )
    periods = list(pairwise([None, *sorted(boundaries), None]))
    sources = {
        name: AppendTable(spark, f"{replay_dir}/{name}", schemas.TABLE_SCHEMAS[name])
        for name in inputs
    }

    def write_table_period(name: str, period_index: int) -> None:
        # An empty period still writes a file, so that its batch runs and triggers the next period.
        sources[name].write_batch(
            repartition_if_small(_read_period(tables, name, *periods[period_index])),
            period_index,
        )

    def write_period(period_index: int) -> None:
        if period_index < len(periods):
            run_concurrently(
                spark,
                *(partial(write_table_period, name, period_index) for name in inputs),
            )

    if job.finished_batches() < len(periods):
        write_period(job.finished_batches())
        job.ties_may_follow = False
        query = job.start(
            *(
                read_parquet_stream(
                    spark, source.path, source.schema, {"recursiveFileLookup": "true"}
                )
                for source in sources.values()
            ),
            interval="0 seconds",
            state_partitions=min(
                shuffle_partitions(spark),
                max(_MIN_STATE_PARTITIONS, estimate_task_count(primary_df)),
            ),
            after_batch=lambda batch_id: write_period(batch_id + 1),
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        for source_table in sources.values():
            source_table.remove_own_folders(before=len(periods))
    return job.result()


def _read_period(
    tables: Tables, name: str, start: int | None, end: int | None
) -> DataFrame:
    df = tables.read(name)
    if start is not None:
        df = df.filter(f"{_TIMESTAMP_COLUMNS[name]} > timestamp_micros({start})")
    if end is not None:
        df = df.filter(f"{_TIMESTAMP_COLUMNS[name]} <= timestamp_micros({end})")
    return df
