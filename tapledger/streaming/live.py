"""The live attribution service, connected to a broker, a database and a cache."""

import math
import time
from dataclasses import replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapledger.domain import LOG_KINDS
from tapledger.functions.identifiers import device_id
from tapledger.functions.times import day_number, shift_timestamp
from tapledger.operators.devices import (
    cache_entries,
    coalesce_states,
    compute_final_states,
    load_stored_states,
)
from tapledger.operators.enrichment import filter_accepted, enrich
from tapledger.operators.grouping import union_by_name
from tapledger.operators.logs import to_stored_log_schema
from tapledger.operators.messages import validate_messages
from tapledger.operators.statistics import STATISTICS, Statistic
from tapledger.settings import (
    AttributionSettings,
    BrokerSettings,
    DatabaseSettings,
    ServiceSettings,
)
from tapledger.sources.broker import read_message_stream, require_starting_position
from tapledger.sources.cache import KeyValueCache
from tapledger.sources.database import Database
from tapledger.sources.parquet import empty_dataframe
from tapledger.sources.scratch import resolve_output_folder, stage
from tapledger.sources.tables import table_path
from tapledger.streaming.click_mirror import ClickMirror
from tapledger.streaming.service import AttributionService

_STATE_TIMESTAMP_COLUMNS = ("active_ts", "last_launch_ts")


class LiveService(AttributionService):
    """An :class:`AttributionService` that uses processing time and keeps a database and a cache in sync.

    Devices are looked up in the cache, then in the service's own state, and only if both miss, by key in the
    database's log tables. Each click is fetched from the database only once.

    The service's directory remains the source of truth for restarts. After each batch, new log rows,
    statistics increments and changed device states are exported with idempotent writes.
    Statistics dates and cached timestamps use the configured ``time_zone``.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: ServiceSettings,
        cache: KeyValueCache | None = None,
    ):
        super().__init__(
            spark,
            settings.output,
            settings.database.open(spark),
            settings.attribution.rule(),
        )
        self.settings = settings
        self.cache = cache or (
            KeyValueCache.redis(settings.cache) if settings.cache else None
        )
        self.database = self.stored if isinstance(self.stored, Database) else None
        self.mirror = self.database and ClickMirror(self, self.database)
        # Events take their batch's processing time, so there is no need to wait for others with the same timestamp.
        self.ties_may_follow = False

    def serve(self, catch_up_only: bool = False) -> StreamingQuery:
        """Start or resume consuming from the configured broker; with ``catch_up_only``, stop once caught up."""
        settings = self.settings
        broker = self.settings.broker
        if not self.finished_batches():
            # Otherwise old messages retained by the broker would be counted again as today's traffic.
            require_starting_position(broker.source, broker.options)
        messages = read_message_stream(
            self.spark, broker.source, broker.topics, broker.options
        )
        interval = None if catch_up_only else broker.interval
        retention = (
            timedelta(days=settings.remember_days) if settings.remember_days else None
        )
        return self.start(
            messages,
            interval=interval,
            state_partitions=settings.state_partitions,
            remember=retention,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return validate_messages(messages, self.settings.broker.accept_unstamped)

    def opening_devices(self) -> DataFrame:
        return (
            empty_dataframe(self.spark, self.device_schema)
            if self.database
            else super().opening_devices()
        )

    def judge(
        self, events: DataFrame, batch_id: int, device_states: DataFrame
    ) -> DataFrame:
        # Use a literal because current_timestamp() would differ between the queries of one batch.
        now = F.timestamp_seconds(F.lit(int(time.time())))
        device_states = self._look_up(events, device_states)
        clicks = self._clicks(batch_id, now)
        return enrich(events.withColumn("ts", now), device_states, clicks, self.rule)

    def increments(self, statistic: Statistic, events: DataFrame) -> DataFrame:
        local_time_df = self._on_local_clock(
            events, "ts", "active_ts", "prev_launch_ts"
        )
        return super().increments(
            statistic,
            local_time_df.withColumn("day_number", day_number("ts", "active_ts")),
        )

    def handle(
        self, batch_df: DataFrame, batch_id: int, device_states: DataFrame
    ) -> None:
        super().handle(batch_df, batch_id, device_states)
        events = filter_accepted(self.ledger.handled.read_batch(batch_id))
        if self.cache:
            self.cache.put(
                cache_entries(
                    self._on_local_clock(
                        compute_final_states(events), *_STATE_TIMESTAMP_COLUMNS
                    )
                )
            )
        if self.database:
            self._copy_to_database(events, batch_id)

    def _look_up(self, events: DataFrame, device_states: DataFrame) -> DataFrame:
        device_id_col = device_id(F.col("os"), F.col("oaid"), F.col("uuid")).alias(
            "device_id"
        )
        devices = events.select("device_key", "appid", device_id_col).distinct()
        if self.cache:
            cached_states = stage(
                self.cache.get(devices.select("device_key").distinct()), "cache-entries"
            )
            time_zone = F.when(
                F.col("found_in") == "cache", self.settings.time_zone
            ).otherwise("UTC")
            device_states = coalesce_states(cached_states, device_states).withColumns(
                {
                    ts: F.to_utc_timestamp(ts, time_zone)
                    for ts in _STATE_TIMESTAMP_COLUMNS
                }
            )
        device_states = stage(device_states, "known-devices")
        missing_devices = devices.join(device_states, "device_key", "left_anti")
        if not self.database or missing_devices.isEmpty():
            return device_states
        return union_by_name(
            device_states,
            stage(
                load_stored_states(self.database.logs_of(missing_devices)),
                "logged-devices",
            ),
        )

    def _clicks(self, batch_id: int, now: Column) -> DataFrame:
        if not self.mirror:
            return self.stored.clicks()
        return self.mirror.refresh(
            batch_id,
            (
                None
                if self.rule.lookback is None
                else shift_timestamp(now, -self.rule.lookback)
            ),
        )

    def _on_local_clock(self, df: DataFrame, *timestamp_cols: str) -> DataFrame:
        return df.withColumns(
            {
                name: F.from_utc_timestamp(name, self.settings.time_zone)
                for name in timestamp_cols
            }
        )

    @cached_property
    def _stream_id(self) -> str:
        """The query id that Spark assigned on first start, which is stable across restarts."""
        return (
            self.spark.read.schema("id string")
            .json(f"{self.checkpoint}/metadata")
            .first()["id"]
        )

    def _copy_to_database(self, events: DataFrame, batch_id: int) -> None:
        logs_df = self.ledger.logs.read_batch(batch_id)
        idempotency_key = f"{self._stream_id}/{batch_id}"
        for kind in LOG_KINDS:
            self.database.append_once(
                f"{kind}_log",
                to_stored_log_schema(logs_df, kind).drop("log_id"),
                idempotency_key,
            )
        for statistic in STATISTICS:
            increments = statistic.as_table(self.increments(statistic, events))
            self.database.add_once(
                statistic.name,
                increments,
                [*statistic.key],
                [*statistic.counters],
                idempotency_key,
            )


def live_service_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Run :class:`LiveService` until caught up, using a data directory in place of external services.

    All other settings come from ``settings_file``, if given, so this can be used to test that file. Returns
    statistics per app, plan and day, with all messages counted under today's date. The lookback window is
    unlimited by default, since archived clicks would fall outside any window measured from today.
    """
    output = resolve_output_folder(spark, output_dir, "live")
    source = table_path(data_dir, "device_messages")
    overrides = {
        "output": output,
        "database": DatabaseSettings(url=str(data_dir)),
        "cache": None,
    }
    if settings_file:
        settings = ServiceSettings.load(settings_file)
        settings = replace(
            settings, **overrides, broker=replace(settings.broker, source=source)
        )
    else:
        unlimited_lookback = AttributionSettings(lookback_days=math.inf)
        settings = ServiceSettings(
            **overrides, broker=BrokerSettings(source), attribution=unlimited_lookback
        )
    service = LiveService(spark, settings)
    service.serve(catch_up_only=True).awaitTermination()
    return service.result()
