"""Buffer out-of-order registrations and payments that arrive before their device's first launch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.times import shift_timestamp
from tapledger.operators.devices import load_stored_states
from tapledger.operators.grouping import salted_join, global_aggregate, union_by_name
from tapledger.operators.messages import ARRIVAL_ORDER
from tapledger.session import run_concurrently
from tapledger.sources import schemas
from tapledger.sources.scratch import resolve_output_folder, stage
from tapledger.sources.sizing import stage_for_reuse
from tapledger.sources.tables import Tables
from tapledger.streaming.job import DeviceJob, select_new_events
from tapledger.streaming.replay import DEFAULT_BATCHES, replay

_PENDING_EVENTS_SCHEMA = (
    f"{schemas.EVENTS_SCHEMA}, status string, released_at timestamp"
)


class PendingEventsJob(DeviceJob):
    """Buffers events until their device's first launch arrives or ``timeout`` elapses.

    Released events are written to ``released`` and timed-out events are quarantined in ``expired``. The current time
    is the latest arrival time of any message, valid or not, so a replay matches the live run exactly. If the launch
    appears in a later batch with an equal or earlier timestamp, the event was in order and is removed from the buffer.
    """

    split_by = "is_follower"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored: Tables,
        timeout: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        self.stored = stored
        self.patience = timeout
        self.waiting = self.state_table(
            "waiting", _PENDING_EVENTS_SCHEMA, self._still_waiting
        )
        self.released = self.append_table("released", _PENDING_EVENTS_SCHEMA)
        self.expired = self.append_table("expired", _PENDING_EVENTS_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        validated_df = (
            super()
            .prepare(messages)
            .withColumn("is_follower", F.expr("is_valid AND kind != 'launch'"))
        )
        required_cols = (
            *self.copy_key,
            *ARRIVAL_ORDER,
            "is_follower",
            "kind",
            "device_key",
        )
        # Only registrations and payments are buffered, so null out other messages' payloads to reduce shuffle size.
        payload_cols = (
            name
            for name in schemas.column_names(schemas.EVENTS_SCHEMA)
            if name not in required_cols
        )
        return validated_df.selectExpr(
            *required_cols,
            *(f"IF(is_follower, {name}, NULL) AS {name}" for name in payload_cols),
        )

    def opening_devices(self) -> DataFrame:
        return load_stored_states(self.stored, with_launches=False)

    def handle(
        self, batch_df: DataFrame, batch_id: int, device_states: DataFrame
    ) -> None:
        first_launches, now = self._launches_and_clock(batch_df)
        changes = stage(
            self._status_changes(
                batch_df, batch_id, device_states, first_launches, now
            ),
            "status-changes",
        )
        run_concurrently(
            self.spark,
            lambda: self.released.write_batch(
                changes.filter("status = 'released'"), batch_id
            ),
            lambda: self.expired.write_batch(
                changes.filter("status = 'expired'"), batch_id
            ),
            lambda: self.waiting.update(changes, batch_id),
            lambda: self.devices.update(first_launches, batch_id),
        )

    def result(self) -> DataFrame:
        return union_by_name(
            self.released.read(), self.expired.read(), self.waiting.read()
        )

    @staticmethod
    def _launches_and_clock(batch_df: DataFrame) -> tuple[DataFrame, Column]:
        """Compute each device's first ``launched_at`` and the latest arrival time in one pass over the batch."""
        # All other messages only advance the current time, so they are grouped under a null device key.
        launch_key = F.expr(
            "IF(is_first AND is_valid AND kind = 'launch', device_key, NULL) AS device_key"
        )
        agg_exprs = F.min("arrived_at").alias("launched_at"), F.max(
            "last_copy_at"
        ).alias("last_copy_at")
        arrivals = stage(batch_df.groupBy(launch_key).agg(*agg_exprs), "arrivals")
        launches = arrivals.filter("device_key IS NOT NULL").select(
            "device_key", "launched_at"
        )
        return launches, global_aggregate(arrivals, F.max("last_copy_at"))

    def _status_changes(
        self,
        batch_df: DataFrame,
        batch_id: int,
        device_states: DataFrame,
        launches: DataFrame,
        now: Column,
    ) -> DataFrame:
        """Return the events that this batch buffers, releases, expires or reclassifies as in order."""
        non_launch_events = select_new_events(batch_df.filter("is_follower"))
        candidates = union_by_name(
            salted_join(non_launch_events, device_states, ["device_key"], "left_anti"),
            self.waiting.read(before=batch_id),
        )
        pending_df = salted_join(
            stage_for_reuse(candidates, "held-events"), launches, ["device_key"], "left"
        )
        deadline = shift_timestamp("arrived_at", self.patience)
        within_deadline = F.col("launched_at") <= deadline
        status = (
            F.when(F.col("launched_at") <= F.col("arrived_at"), "in_order")
            .when(within_deadline, "released")
            .when(now > deadline, "expired")
            .otherwise("waiting")
        )
        status_cols = {
            "old_status": F.coalesce("status", F.lit("in_order")),
            "status": status,
            "released_at": F.when(within_deadline, F.col("launched_at")),
        }
        return pending_df.withColumns(status_cols).filter("status != old_status")

    @staticmethod
    def _still_waiting(changes: DataFrame) -> DataFrame:
        return changes.filter("status = 'waiting'").join(
            changes.filter("status != 'waiting'"), "event_id", "left_anti"
        )


def stream_pending_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the messages through :class:`PendingEventsJob` and return each buffered event with its status."""
    tables = Tables(spark, data_dir)
    buffered_df = replay(
        PendingEventsJob(
            spark, resolve_output_folder(spark, output_dir, "pending"), tables
        ),
        tables,
        batches,
    )
    return buffered_df.select(
        "event_id", "device_key", "kind", "arrived_at", "status", "released_at"
    )
