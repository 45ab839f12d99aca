"""Streaming activity metrics per app: running totals and hourly aggregates by event time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import TOPICS
from tapledger.functions.measures import as_money, total
from tapledger.functions.times import shift_timestamp, utc_hour
from tapledger.operators.grouping import global_aggregate, union_by_name
from tapledger.session import run_concurrently
from tapledger.sources.scratch import resolve_output_folder
from tapledger.sources.sizing import stage_for_reuse
from tapledger.sources.tables import Tables
from tapledger.streaming.job import (
    OUT_OF_ORDER_TOLERANCE,
    DeviceJob,
    StreamJob,
    select_new_events,
    sum_by_key,
)
from tapledger.streaming.replay import DEFAULT_BATCHES, replay

_ACTIVITY_FIELDS = (
    "launch_count bigint, reg_count bigint, pay_count bigint, pay_amount decimal(38,2)"
)
_COUNTERS = ("launch_count", "reg_count", "pay_count", "pay_amount")

_TOTALS_SCHEMA = f"appid string, {_ACTIVITY_FIELDS}, last_arrived_at timestamp"
_HOURLY_SCHEMA = f"appid string, hour_start timestamp, {_ACTIVITY_FIELDS}, device_count bigint, too_late_count bigint"


class RunningTotalsJob(StreamJob):
    """Maintains running totals per app and appends the rows updated by each batch to ``changed_totals``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = self.state_table("totals", _TOTALS_SCHEMA, self._merge)
        self.changed = self.append_table("changed_totals", _TOTALS_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        events = select_new_events(batch)
        increments = events.groupBy("appid").agg(
            *_activity_aggregates(), F.max("arrived_at").alias("last_arrived_at")
        )
        self.totals.update(increments, batch_id)
        self.changed.write_batch(
            self.totals.read_for(events, ["appid"], before=batch_id + 1), batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read().withColumn("pay_amount", as_money("pay_amount"))

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in _COUNTERS)
        return df.groupBy("appid").agg(
            *sums, F.max("last_arrived_at").alias("last_arrived_at")
        )


class HourlyActivityJob(DeviceJob):
    """Aggregates activity per app and event-time hour, counting events beyond ``allowed_lateness`` separately.

    Lateness is measured against each event's own arrival time. With a watermark, one device whose clock runs
    ahead could close the windows for all others. Device state holds the open windows the device was counted in.
    """

    device_schema = (
        "device_key string, hours array<struct<appid:string,hour_start:timestamp>>"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lateness: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        self.patience = allowed_lateness
        self.hours = self.state_table(
            "hours", _HOURLY_SCHEMA, sum_by_key("appid", "hour_start")
        )

    def handle(self, batch: DataFrame, batch_id: int, device_states: DataFrame) -> None:
        key = ["appid", "hour_start", "device_key"]
        is_on_time = F.col("arrived_at") <= shift_timestamp("ts", self.patience)
        events = select_new_events(batch).withColumn("hour_start", utc_hour("ts"))
        device_hours = events.groupBy(*key).agg(
            *_activity_aggregates(is_on_time),
            F.count_if(~is_on_time).alias("too_late_count"),
            F.bool_or(is_on_time).alias("in_time"),
        )
        counted_hours = device_states.select(
            "device_key", F.inline("hours"), F.lit(True).alias("counted")
        )
        device_hours = stage_for_reuse(
            device_hours.join(counted_hours, key, "left").withColumn(
                "is_new", F.expr("in_time AND counted IS NULL")
            ),
            "visits",
        )
        increments = device_hours.groupBy("appid", "hour_start").agg(
            *(F.sum(name).alias(name) for name in (*_COUNTERS, "too_late_count")),
            F.count_if("is_new").alias("device_count"),
        )
        # Once a window can no longer receive on-time events, its device deduplication state can be evicted.
        eviction_cutoff = shift_timestamp(
            global_aggregate(batch, F.min("arrived_at")),
            -(self.patience + timedelta(hours=1) + OUT_OF_ORDER_TOLERANCE),
        )
        new_hours = device_hours.filter("is_new").select(key)
        open_hours = counted_hours.filter(F.col("hour_start") >= eviction_cutoff).join(
            new_hours, "device_key", "left_semi"
        )
        hours_agg = F.collect_list(F.struct("appid", "hour_start")).alias("hours")
        run_concurrently(
            self.spark,
            lambda: self.hours.update(increments, batch_id),
            lambda: self.devices.update(
                union_by_name(new_hours, open_hours)
                .groupBy("device_key")
                .agg(hours_agg),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.hours.read().withColumn("pay_amount", as_money("pay_amount"))


def _activity_aggregates(condition: Column | bool = True) -> list[Column]:
    """Build the aggregate expressions for ``_COUNTERS`` over events that satisfy ``condition``."""
    event_counts = [
        F.count_if((F.col("kind") == kind) & condition).alias(f"{kind}_count")
        for kind in TOPICS
    ]
    return [
        *event_counts,
        total(F.when(F.lit(condition), F.col("amount"))).alias("pay_amount"),
    ]


def stream_running_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay messages through :class:`RunningTotalsJob` and return event counts and revenue per app."""
    job = RunningTotalsJob(spark, resolve_output_folder(spark, output_dir, "totals"))
    return replay(job, Tables(spark, data_dir), batches)


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay messages through :class:`HourlyActivityJob` and return event, revenue and device totals per app and hour."""
    job = HourlyActivityJob(spark, resolve_output_folder(spark, output_dir, "hours"))
    return replay(job, Tables(spark, data_dir), batches)
