"""Per-device state in Spark's state store, keeping batch cost independent of the total number of devices.

A stream may have only one aggregation, and a device's new state is known only after a batch is processed, so state
is updated through a feedback loop. Each batch writes its updates to a changelog. Every few batches these are flushed
to an inbox table read by the same stream, where the aggregation keeps the latest ``version`` per device. Each message
updates its device's entry, causing the aggregation to emit it. A batch therefore reads only its own devices' entries
plus the last few batches of changes, and the full state is never scanned or rewritten. Only a catch-up run reads
all of its own changes, because Spark fixes its input, including the inbox, at startup.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.operators.grouping import union_by_name
from tapledger.sources.batches import AppendTable
from tapledger.sources.broker import read_parquet_stream
from tapledger.sources.schemas import column_names, conform_to_schema

# Sentinel key whose entry is updated by every message. Its version is the last batch applied to the state store.
PROGRESS_KEY = ""

_INITIAL_BATCH_ID = -1


class DeviceStore:
    """Stores one ``schema`` row per ``device_key``, flushing once ``flush_interval`` batches of changes are pending."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, flush_interval: int
    ):
        self.spark = spark
        self.schema = schema
        self.every = flush_interval
        self._changes = AppendTable(
            spark, f"{folder}/changes", f"version bigint, {schema}"
        )
        self._inbox = AppendTable(spark, f"{folder}/inbox", f"version bigint, {schema}")

    def stream(self, load_initial_states: Callable[[], DataFrame]) -> DataFrame:
        """Return the stream of ``state`` structs to aggregate, seeded by ``load_initial_states`` on the first run."""
        if self._inbox.is_new():
            self._hand_over(
                self._versioned(load_initial_states(), _INITIAL_BATCH_ID),
                _INITIAL_BATCH_ID,
            )
        inbox_stream = read_parquet_stream(
            self.spark,
            self._inbox.path,
            self._inbox.schema,
            {"recursiveFileLookup": "true"},
        )
        return inbox_stream.select(F.struct("*").alias("state"))

    def current(
        self, entries: DataFrame, store_version: int, before: int | None = None
    ) -> DataFrame:
        """Return current device states by merging the ``state`` structs with changes newer than ``store_version``."""
        stored_states = entries.select("state.*").filter(
            F.col("device_key") != PROGRESS_KEY
        )
        newer_batch_ids = [
            batch_id
            for batch_id in self._changes.batches(before)
            if batch_id > store_version
        ]
        states = (
            _get_latest_states(
                union_by_name(stored_states, self._changes.read_batch(*newer_batch_ids))
            )
            if newer_batch_ids
            else stored_states
        )
        return states.select(*column_names(self.schema))

    def update(self, states: DataFrame, batch_id: int) -> None:
        """Idempotently write the full new state of each device changed by a batch."""
        self._changes.write_batch(self._versioned(states, batch_id), batch_id)
        last_flushed_version = self._inbox.batches()[-1]
        pending_versions = [
            version
            for version in self._changes.batches()
            if version > last_flushed_version
        ]
        if len(pending_versions) >= self.every:
            self._hand_over(
                _get_latest_states(self._changes.read_batch(*pending_versions)),
                batch_id,
            )

    def release(self, store_version: int) -> None:
        """Delete this run's directories that are no longer needed once ``store_version`` is committed."""
        self._changes.remove_own_folders(before=store_version)
        self._inbox.remove_own_folders(before=store_version)

    def _versioned(self, states: DataFrame, version: int) -> DataFrame:
        return conform_to_schema(states, self.schema).withColumn(
            "version", F.lit(version)
        )

    def _hand_over(self, states: DataFrame, version: int) -> None:
        progress_marker = self.spark.sql(
            f"SELECT '{PROGRESS_KEY}' AS device_key, {version} AS version"
        )
        self._inbox.write_batch(
            union_by_name(states, progress_marker), version, at_once=True
        )


def _get_latest_states(versioned_states: DataFrame) -> DataFrame:
    latest_state = F.max_by(F.struct(*versioned_states.columns), "version").alias(
        "state"
    )
    return versioned_states.groupBy("device_key").agg(latest_state).select("state.*")
