"""Attribution with both messages and clicks as streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.times import shift_timestamp
from tapledger.operators.attribution import DEFAULT_RULE, MatchRule, attribute
from tapledger.operators.devices import find_new_activations
from tapledger.operators.grouping import global_aggregate, union_by_name
from tapledger.operators.messages import (
    DEDUP_KEY,
    validate_messages,
    with_arrival_timestamps,
)
from tapledger.session import run_concurrently
from tapledger.sources import schemas
from tapledger.sources.parquet import empty_dataframe
from tapledger.sources.scratch import resolve_output_folder, stage
from tapledger.sources.sizing import stage_for_reuse
from tapledger.sources.tables import Tables, unify_clicks
from tapledger.streaming.job import OUT_OF_ORDER_TOLERANCE, DeviceJob, select_new_events
from tapledger.streaming.replay import DEFAULT_BATCHES, replay

_ATTRIBUTION_FIELDS = "active_ts timestamp, match_key string, click_id bigint, plan_id string, channel_id string"
_ACTIVATIONS_SCHEMA = (
    f"device_key string, event_id bigint, os int, {_ATTRIBUTION_FIELDS}"
)
_PENDING_SCHEMA = f"{schemas.EVENTS_SCHEMA}, {_ATTRIBUTION_FIELDS}"


class ClickAttributionJob(DeviceJob):
    """Attributes each device's first launch by arrival time and appends it to ``activations`` exactly once.

    The job takes three streams that advance together: messages, Android clicks and iOS clicks. A
    stream-stream join would pair every click with every launch from a shared IP address and delay organic
    devices until the watermark passes. Instead, recent clicks are kept in a state table for an as-of join,
    and each activation is finalized in the batch it arrives in. Only those at the latest timestamp remain pending in
    ``undecided`` until a later one is seen, since the next batch may contain a click or launch with the same timestamp.
    """

    # Clicks are deduplicated by platform and ID; ``click_os`` is null for messages.
    copy_key = (*DEDUP_KEY, "click_os")

    # ``is_valid`` is null for clicks, so this also partitions them separately from messages.
    split_by = "is_valid"

    def __init__(
        self, spark: SparkSession, folder: str, rule: MatchRule = DEFAULT_RULE
    ):
        super().__init__(spark, folder)
        self.rule = rule
        self.activations = self.append_table("activations", _ACTIVATIONS_SCHEMA)
        self.undecided = self.replaced_table("undecided", _PENDING_SCHEMA)
        self.clicks = self.state_table(
            "recent_clicks", schemas.CLICKS_SCHEMA, merge=lambda df: df
        )

    def prepare(
        self, messages: DataFrame, android_clicks: DataFrame, ios_clicks: DataFrame
    ) -> DataFrame:
        clicks = unify_clicks(android_clicks, ios_clicks).selectExpr(
            "os AS click_os", "click_id AS copy_id", "struct(*) AS click"
        )
        return union_by_name(validate_messages(messages), clicks)

    def handle(self, batch: DataFrame, batch_id: int, device_states: DataFrame) -> None:
        previously_pending = schemas.conform_to_schema(
            self.undecided.read(before=batch_id), schemas.EVENTS_SCHEMA
        )
        events = union_by_name(
            with_arrival_timestamps(select_new_events(batch)), previously_pending
        )
        new_clicks = batch.filter(
            "is_valid IS NULL AND is_first AND click IS NOT NULL"
        ).select("click.*")
        clicks = union_by_name(self.clicks.read(before=batch_id), new_clicks)
        activations = stage_for_reuse(
            find_new_activations(events, device_states), "activations", joined_to=clicks
        )
        attributed = attribute(activations, clicks, "device_key", self.rule).withColumn(
            "active_ts", F.col("ts")
        )
        finalized, pending = attributed, empty_dataframe(self.spark, _PENDING_SCHEMA)
        if self.ties_may_follow:
            is_final = F.col("ts") < global_aggregate(
                batch, F.max(F.coalesce("last_copy_at", "click.click_ts"))
            )
            attributed = stage(attributed.withColumn("is_final", is_final), "credited")
            finalized, pending = attributed.filter("is_final"), attributed.filter(
                "NOT is_final"
            )
        self.activations.write_batch(finalized, batch_id)
        is_expired = None
        if self.rule.lookback is not None:
            eviction_cutoff = shift_timestamp(
                global_aggregate(events, F.min("ts")),
                -(self.rule.lookback + OUT_OF_ORDER_TOLERANCE),
            )
            is_expired = F.col("click_ts") < eviction_cutoff
        run_concurrently(
            self.spark,
            lambda: self.devices.update(
                self.activations.read_batch(batch_id), batch_id
            ),
            lambda: self.undecided.replace(pending, batch_id),
            lambda: self.clicks.update(new_clicks, batch_id, expired=is_expired),
        )

    def result(self) -> DataFrame:
        """Return all activations, including pending ones with their provisional attribution."""
        return union_by_name(
            self.activations.read(),
            schemas.conform_to_schema(self.undecided.read(), _ACTIVATIONS_SCHEMA),
        )


def stream_click_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay messages and clicks together through :class:`ClickAttributionJob` and return attribution per device."""
    job = ClickAttributionJob(
        spark, resolve_output_folder(spark, output_dir, "click-attribution")
    )
    return replay(
        job,
        Tables(spark, data_dir),
        batches,
        ("device_messages", "android_click_log", "ios_click_log"),
    )
