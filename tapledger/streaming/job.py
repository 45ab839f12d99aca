"""Base classes for streaming jobs, providing event deduplication and idempotent batch output.

State that grows with history (seen events and per-device state) lives in Spark's RocksDB state store, where a batch
accesses only its own keys. Counters and state that expires within days are stored in Parquet tables written per
batch id.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapledger.operators.grouping import first_per_key, union_by_name
from tapledger.operators.messages import (
    ARRIVAL_ORDER,
    DEDUP_KEY,
    validate_messages,
    select_valid_events,
)
from tapledger.sources import files
from tapledger.sources.batches import AppendTable, OverwriteTable, StateTable
from tapledger.sources.ledger import CHECKPOINT
from tapledger.sources.parquet import empty_dataframe
from tapledger.sources.scratch import stage, staging_scope
from tapledger.streaming.device_store import PROGRESS_KEY, DeviceStore
from tapledger.streaming.state_store import start_stateful_query

DEFAULT_TRIGGER_INTERVAL = "5 seconds"

# State is retained this much longer than strictly ordered input would require, because the
# partitions of a real broker lag behind each other.
OUT_OF_ORDER_TOLERANCE = timedelta(days=1)

# Sentinel arrival time for state entries that must never be evicted.
_FAR_FUTURE = "TIMESTAMP '9000-01-01 00:00:00Z'"


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint, state and output in one directory.

    Messages must be in arrival order across batches; order within a batch does not matter.
    """

    # Deduplication key: prepared rows that match on these columns are duplicates.
    copy_key: Sequence[str] = DEDUP_KEY

    # Boolean column of the prepared rows that partitions the staged batch, so filters on it read only matching rows.
    split_by: str | None = None

    # Number of batches between table compactions.
    compact_every = 50

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.checkpoint = f"{self.folder}/{CHECKPOINT}"
        # Whether the next batch may contain more rows with this batch's latest timestamp. A replay rules that out.
        self.ties_may_follow = True

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = DEFAULT_TRIGGER_INTERVAL,
        state_partitions: int | None = None,
        remember: timedelta | None = None,
        after_batch: Callable[[int], object] | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval``; if None, process available data and stop.

        ``state_partitions`` cannot change after the first start. Each partition commits a file per batch,
        so the default is one per core rather than the session's larger shuffle partition count.
        ``remember``, the retention period for deduplication state, is also fixed by the first start. By default
        state grows without bound; if set, an event is evicted one to two periods after its last duplicate arrived.

        ``after_batch`` is called with the batch id once the output is written, before the stream polls for more input.
        """
        entries = files.list_child_names(self.spark, self.folder)
        if entries and CHECKPOINT not in entries:
            raise ValueError(
                f"{self.folder} holds output but no checkpoint; a new stream needs an empty folder"
            )
        prepared_df = self.prepare(*streams)
        state_input_df, windows = prepared_df, []
        if remember is not None:
            # The sliding windows overlap by half, so duplicates within one retention period always share a window.
            ttl_seconds = int(remember.total_seconds())
            state_input_df = prepared_df.withWatermark(
                "arrived_at", f"{int(OUT_OF_ORDER_TOLERANCE.total_seconds())} seconds"
            )
            windows = [
                F.window(
                    "arrived_at", f"{2 * ttl_seconds} seconds", f"{ttl_seconds} seconds"
                )
            ]
        writer = (
            union_by_name(
                prepared_df.withColumn("counted_in", F.lit(2 if windows else 1)),
                self._running_state(state_input_df, windows),
            )
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(partial(self._run_batch, after_batch=after_batch))
        )
        num_partitions = state_partitions or self.spark.sparkContext.defaultParallelism
        return start_stateful_query(self.spark, writer, interval, num_partitions)

    def finished_batches(self) -> int:
        """Return the number of committed batches, which is also the batch id a restart resumes from."""
        names = files.list_child_names(self.spark, f"{self.checkpoint}/commits")
        return max((int(name) for name in names if name.isdigit()), default=-1) + 1

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Apply stateless preprocessing. The result must include ``copy_key``, ``arrived_at`` and ``msg_id``."""
        return validate_messages(messages)

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch and write its output. Retried with the same rows and id after a failure.

        ``batch_df`` contains the first prepared row per deduplication key. ``is_first`` is false if the key
        appeared in an earlier batch, and ``last_copy_at`` is the arrival time of its last duplicate.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last batch."""

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Return an append-only table in the job's directory."""
        return AppendTable(
            self.spark, f"{self.folder}/{name}", schema, merge_every=self.compact_every
        )

    def state_table(
        self, name: str, schema: str, merge: Callable[[DataFrame], DataFrame]
    ) -> StateTable:
        """Return a keyed state table in the job's directory."""
        return StateTable(
            self.spark, f"{self.folder}/{name}", schema, merge, self.compact_every
        )

    def replaced_table(self, name: str, schema: str) -> OverwriteTable:
        """Return a small table in the job's directory that each batch overwrites."""
        return OverwriteTable(self.spark, f"{self.folder}/{name}", schema)

    def _running_state(self, df: DataFrame, windows: Sequence[Column]) -> DataFrame:
        """Return running row counts for the deduplication keys updated by each batch.

        ``dropDuplicates`` would keep an arbitrary row instead of the first, and send all duplicates of a key
        to one task. A count is partially aggregated before the shuffle and stores only one number per key.
        """
        return (
            df.groupBy(*self.copy_key, *windows)
            .count()
            .selectExpr(*self.copy_key, "count AS copies_so_far")
        )

    def _run_batch(
        self, df: DataFrame, batch_id: int, after_batch: Callable[[int], object] | None
    ) -> None:
        with staging_scope(self.spark):
            self._take_batch(df, batch_id)
        if after_batch:
            after_batch(batch_id)

    def _take_batch(self, df: DataFrame, batch_id: int) -> None:
        self.handle(
            self._stage_batch(self._first_arrivals(df, self.copy_key)), batch_id
        )

    def _first_arrivals(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        # A key is new if this batch accounts for its entire running count. Data rows have a null count and sort first.
        is_first = F.expr(
            "sum(counted_in) >= zeroifnull(sum(copies_so_far)) AS is_first"
        )
        last_copy_at = F.max("arrived_at").alias("last_copy_at")
        deduplicated_df = first_per_key(
            df, key, ["copies_so_far", *ARRIVAL_ORDER], is_first, last_copy_at
        )
        return deduplicated_df.drop("counted_in", "copies_so_far")

    def _stage_batch(self, df: DataFrame) -> DataFrame:
        # Staging evaluates the stateful step exactly once. Reading back through the job's own session
        # restores adaptive query execution, which Spark disables inside a stateful stream.
        return stage(df, "batch", reader=self.spark, split_by=self.split_by)


class DeviceJob(StreamJob):
    """A job that also stores one ``device_schema`` row per device; see :mod:`tapledger.streaming.device_store`."""

    device_schema = "device_key string"

    # Approximate upper bound on the number of earlier batches whose device changes a batch has to read.
    hand_over_every = 4

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.devices = DeviceStore(
            spark,
            f"{self.checkpoint}/devices",
            self.device_schema,
            self.hand_over_every,
        )
        self._progress: int | None = None

    def opening_devices(self) -> DataFrame:
        """Return the initial device state, before the first batch."""
        return empty_dataframe(self.spark, self.device_schema)

    def earlier_events(self) -> DataFrame | None:
        """Return a stream of the ``event_id`` values processed before the first batch, if any.

        Deduplication against these ids works only if the job retains events indefinitely.
        """
        return None

    @abstractmethod
    def handle(
        self, batch_df: DataFrame, batch_id: int, device_states: DataFrame
    ) -> None:
        """See :meth:`StreamJob.handle`; ``device_states`` holds the prior state of at least this batch's devices."""

    def all_devices(self) -> DataFrame:
        """Return the state of every device as of the last committed batch."""
        num_batches = self.finished_batches()
        if not num_batches:
            return empty_dataframe(self.spark, self.device_schema)
        state_store_df = self.spark.read.format("statestore").load(
            self.checkpoint, batchId=num_batches - 1
        )
        entries = (
            state_store_df.filter("key.state_of IS NOT NULL")
            .selectExpr("value.max AS state")
            .distinct()
        )
        entries = stage(entries, "device-entries")
        return self.devices.current(
            entries, entries.agg(_progress()).first()[0], before=num_batches
        )

    def _running_state(self, df: DataFrame, windows: Sequence[Column]) -> DataFrame:
        """Aggregate duplicate counts (null ``state_of``) and device state (null deduplication key) together."""
        state_keys = F.concat(
            F.array(F.lit(None)),
            F.array_compact(F.array("device_key", F.lit(PROGRESS_KEY))),
        )
        far_future = F.expr(f"{_FAR_FUTURE} AS arrived_at")
        is_dedup_entry = F.col("state_of").isNull()
        keys = df.withColumn("state_of", F.explode(state_keys)).select(
            *(
                F.when(is_dedup_entry, F.col(name)).alias(name)
                for name in self.copy_key
            ),
            "state_of",
            # Preserve the column metadata, which carries the watermark.
            F.when(is_dedup_entry, F.col("arrived_at"))
            .otherwise(far_future)
            .alias("arrived_at", metadata=df.schema["arrived_at"].metadata),
        )
        states = self.devices.stream(self.opening_devices)
        inputs = [
            keys,
            states.select(F.expr("state.device_key AS state_of"), "state", far_future),
        ]
        if (processed_ids := self.earlier_events()) is not None:
            inputs.append(
                processed_ids.select(
                    F.expr("event_id AS copy_id"),
                    F.expr("true AS is_valid"),
                    far_future,
                )
            )
        grouped = union_by_name(*inputs).groupBy(*self.copy_key, "state_of", *windows)
        return grouped.agg(
            F.count("*").alias("copies_so_far"), F.max("state").alias("state")
        ).drop("window")

    def _take_batch(self, df: DataFrame, batch_id: int) -> None:
        if self._progress is not None:
            self.devices.release(self._progress)
        df = self._first_arrivals(df, [*self.copy_key, "state_of"])
        # Drop unused entries: devices without state, and previously processed events that were not redelivered.
        df = df.filter("is_first IS NOT NULL OR state IS NOT NULL")
        metrics = Observation()
        df = df.observe(
            metrics,
            _progress().alias("progress"),
            F.count("is_first").alias("arrivals"),
        )
        df = self._stage_batch(df)
        self._progress = metrics.get["progress"]
        # A batch may contain only device states flushed to the state store, with no messages.
        if metrics.get["arrivals"]:
            # All prepared columns are null in device state entries.
            entries = df.filter(F.isnull(self.split_by)) if self.split_by else df
            device_states = self.devices.current(
                entries.select("state"), self._progress, before=batch_id
            )
            self.handle(
                df.filter("is_first IS NOT NULL").drop("state_of", "state"),
                batch_id,
                device_states,
            )


def select_new_events(batch_df: DataFrame) -> DataFrame:
    """Return the valid events in a batch of validated messages, excluding those seen in earlier batches."""
    return select_valid_events(batch_df.filter("is_first"))


def sum_by_key(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a state table merge function that groups by ``key`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in key)
        )

    return merge


def _progress() -> Column:
    return F.max(
        F.when(F.col("state.device_key") == PROGRESS_KEY, F.col("state.version"))
    )
