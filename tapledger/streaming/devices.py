"""Streaming per-device state and the cohort retention derived from it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.times import utc_date
from tapledger.operators.grouping import salted_join, union_by_name
from tapledger.session import run_concurrently
from tapledger.sources.schemas import column_names
from tapledger.sources.scratch import resolve_output_folder
from tapledger.sources.sizing import stage_for_reuse
from tapledger.sources.tables import Tables
from tapledger.streaming.job import DeviceJob, select_new_events, sum_by_key
from tapledger.streaming.replay import DEFAULT_BATCHES, replay

_DEVICES_SCHEMA = (
    "device_key string, active_event_id bigint, active_ts timestamp, last_launch_ts timestamp, "
    "launch_count bigint, older_launch_count bigint"
)
_COHORTS_SCHEMA = (
    "appid string, active_day date, retention_days int, device_count bigint"
)


class DeviceStateJob(DeviceJob):
    """Tracks each device's activation and latest launch.

    The activation is the first launch by *arrival* time. A late-arriving launch with an earlier event time
    does not change it and is counted in ``older_launch_count``. Arrival ties are broken by the lowest event ID,
    even across batches, so the state keeps the event times of all launches tied for first arrival.
    """

    device_schema = f"{_DEVICES_SCHEMA}, first_arrival timestamp, first_times array<struct<ts:timestamp,launches:bigint>>"

    def handle(self, batch: DataFrame, batch_id: int, device_states: DataFrame) -> None:
        new_launches = (
            select_new_events(batch)
            .filter("kind = 'launch'")
            .selectExpr("device_key", "event_id", "ts", "arrived_at")
        )
        device_states = device_states.join(
            new_launches.select("device_key").distinct(), "device_key", "left_semi"
        )
        # Re-evaluate the launches tied for first arrival. Only aggregates are kept for a device's other launches.
        first_arrival_launches = device_states.selectExpr(
            "device_key",
            "first_arrival AS arrived_at",
            "struct(first_arrival AS arrived_at, active_event_id AS event_id, active_ts AS ts) AS claim",
            "inline(first_times)",
        )
        first_arrival_older_count_sql = "reduce(first_times, 0L, (n, one) -> n + IF(one.ts < active_ts, one.launches, 0))"
        other_launch_totals = device_states.selectExpr(
            "device_key",
            "last_launch_ts AS ts",
            "launch_count - reduce(first_times, 0L, (n, one) -> n + one.launches) AS launches",
            f"older_launch_count - {first_arrival_older_count_sql} AS older",
        )
        new_launches = new_launches.groupBy("device_key", "arrived_at", "ts").agg(
            F.min(F.struct("arrived_at", "event_id", "ts")).alias("claim"),
            F.count("*").alias("launches"),
        )
        launches = stage_for_reuse(
            union_by_name(new_launches, first_arrival_launches, other_launch_totals),
            "launches",
        )
        is_first_arrival = F.col("arrived_at") == F.col("first.arrived_at")
        updated_states = (
            salted_join(
                launches,
                launches.groupBy("device_key").agg(F.min("claim").alias("first")),
                ["device_key"],
            )
            .groupBy("device_key", "first")
            .agg(
                F.max("ts").alias("last_launch_ts"),
                F.sum("launches").alias("launch_count"),
                F.expr(
                    "sum(coalesce(older, IF(ts < first.ts, launches, 0))) AS older_launch_count"
                ),
                F.collect_list(
                    F.when(is_first_arrival, F.struct("ts", "launches"))
                ).alias("first_times"),
            )
            .selectExpr(
                "*", "first.event_id AS active_event_id", "first.ts AS active_ts"
            )
            .withColumn("first_arrival", F.col("first.arrived_at"))
        )
        self.devices.update(updated_states, batch_id)

    def result(self) -> DataFrame:
        return self.all_devices().select(*column_names(_DEVICES_SCHEMA))


class RetentionJob(DeviceJob):
    """Maintains cohort retention by event time. A late-arriving older launch moves its device to an earlier cohort.

    For each device in a batch, the job retracts the counts from its previously stored launch days and adds
    the counts from all its current launch days. Unchanged contributions cancel out.
    """

    device_schema = "device_key string, days array<struct<appid:string,day:date>>"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.cohorts = self.state_table("cohorts", _COHORTS_SCHEMA, self._merge)

    def handle(self, batch: DataFrame, batch_id: int, device_states: DataFrame) -> None:
        launches = (
            select_new_events(batch)
            .filter("kind = 'launch'")
            .select("device_key", "appid", utc_date("ts").alias("day"))
        )
        device_states = device_states.join(
            launches.select("device_key").distinct(), "device_key", "left_semi"
        )
        device_states = device_states.select("device_key", F.inline("days"))
        launch_days = union_by_name(
            launches, device_states.withColumn("known_day", F.col("day"))
        )
        launch_days = stage_for_reuse(
            launch_days.groupBy(*launches.columns).agg(
                F.max("known_day").alias("known_day")
            ),
            "launch-days",
        )
        # Each window partition has one row per date, regardless of the device's launch count.
        device_window = Window.partitionBy("device_key")
        cohort_deltas = (
            launch_days.withColumns(
                {
                    "cohort": F.min("day").over(device_window),
                    "old_cohort": F.min("known_day").over(device_window),
                }
            )
            .selectExpr(
                "appid",
                "stack(2, cohort, day, 1, old_cohort, known_day, -1) AS (active_day, day, change)",
            )
            .filter("day IS NOT NULL")
            .selectExpr(
                "appid",
                "active_day",
                "datediff(day, active_day) + 1 AS retention_days",
                "change",
            )
            .withColumnRenamed("change", "device_count")
        )
        updated_states = launch_days.groupBy("device_key").agg(
            F.collect_list(F.struct("appid", "day")).alias("days")
        )
        run_concurrently(
            self.spark,
            lambda: self.cohorts.update(self._merge(cohort_deltas), batch_id),
            lambda: self.devices.update(updated_states, batch_id),
        )

    def result(self) -> DataFrame:
        return self.cohorts.read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return sum_by_key("appid", "active_day", "retention_days")(df).filter(
            "device_count != 0"
        )


def stream_device_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay messages through :class:`DeviceStateJob` and return each device's activation and launch statistics."""
    job = DeviceStateJob(spark, resolve_output_folder(spark, output_dir, "devices"))
    return replay(job, Tables(spark, data_dir), batches)


def stream_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay messages through :class:`RetentionJob` and return device counts per app, cohort and retention day."""
    job = RetentionJob(spark, resolve_output_folder(spark, output_dir, "retention"))
    return replay(job, Tables(spark, data_dir), batches)
