"""Test that batch boundaries between rows with equal timestamps do not affect results, and that state is keyed by device."""

from datetime import timedelta
from pathlib import Path

import pytest

from tapledger.sources import schemas
from tapledger.sources.broker import read_parquet_stream
from tapledger.sources.tables import Tables
from tapledger.streaming.clicks import ClickAttributionJob
from tapledger.streaming.devices import DeviceStateJob
from tapledger.streaming.job import DeviceJob, StreamJob
from tapledger.streaming.pending import PendingEventsJob
from tapledger.streaming.service import AttributionService
from tests.support.compare import assert_matches_sql, to_tuples
from tests.support.data import START, time_at

MESSAGE_AND_CLICK_TABLES = ("device_messages", "android_click_log", "ios_click_log")


def make_input_streams(spark, data, tables=("device_messages",), **options):
    return [
        read_parquet_stream(
            spark, data.deliver(name), schemas.TABLE_SCHEMAS[name], options
        )
        for name in tables
    ]


def run_one_batch(job: StreamJob, data, tables=("device_messages",)) -> StreamJob:
    job.start(
        *make_input_streams(job.spark, data, tables), interval=None, state_partitions=2
    ).awaitTermination()
    return job


def test_service_waits_for_activating_launch_with_same_timestamp(
    spark, data, output_dir
):
    def run_batch() -> AttributionService:
        service = run_one_batch(
            AttributionService(spark, output_dir, Tables(spark, data.write())), data
        )
        assert_matches_sql(service.result(), "stream_attribution_job", data.write())
        return service

    data.click(time_at(hours=-1), "7", imei="i")
    data.event("pay", "p", event_id=5, amount=6)
    assert run_batch().result().isEmpty()
    data.event("launch", "p", event_id=9)
    assert to_tuples(run_batch().result(), "plan_id", "active_count", "pay_amount") == [
        ("0", 1, 6)
    ]
    data.event("launch", "p", event_id=3, imei="i")
    data.message(None, arrived=time_at(seconds=1))
    service = run_batch()
    assert to_tuples(
        service.result(), "plan_id", "launch_count", "active_count", "pay_amount"
    ) == [("7", 2, 1, 6)]
    logs = to_tuples(service.ledger.logs.read(), "log_kind", "event_id", "plan_id")
    assert logs == [
        ("active", 3, "7"),
        ("launch", 3, "7"),
        ("launch", 9, "7"),
        ("pay", 5, "7"),
    ]
    assert service.ledger.unattributed.read().isEmpty()


def test_known_device_event_is_processed_immediately_even_before_activation(
    spark, data, output_dir
):
    data.cached("app-p", time_at(hours=1), time_at(hours=1))
    data.event("launch", "p")
    service = run_one_batch(
        AttributionService(spark, output_dir, Tables(spark, data.write())), data
    )
    assert to_tuples(service.ledger.unattributed.read(), "reason") == [
        ("before_activation",)
    ]


def test_pending_event_is_cleared_by_launch_with_same_timestamp(
    spark, data, output_dir
):
    def run_batch() -> list[tuple]:
        job = PendingEventsJob(spark, output_dir, Tables(spark, data.write()))
        return to_tuples(run_one_batch(job, data).result(), "status")

    data.event("pay", "p")
    assert run_batch() == [("waiting",)]
    data.event("launch", "p")
    assert run_batch() == []
    data.message(None, arrived=time_at(days=2))
    assert run_batch() == []


def test_activation_breaks_arrival_ties_by_lowest_event_id_across_batches(
    spark, data, output_dir
):
    data.event("launch", "p", time_at(hours=-2), arrived=START, event_id=9)
    data.event("launch", "p", time_at(hours=-3), arrived=START, event_id=10)
    run_one_batch(DeviceStateJob(spark, output_dir), data)
    data.event("launch", "p", time_at(hours=-1), arrived=START, event_id=3)
    result = run_one_batch(DeviceStateJob(spark, output_dir), data).result()
    assert to_tuples(result) == [
        ("app-p", 3, time_at(hours=-1), time_at(hours=-1), 3, 2)
    ]


def test_attributes_to_click_with_same_timestamp_from_later_batch(
    spark, data, output_dir
):
    def run_batch() -> tuple[list, list]:
        job = run_one_batch(
            ClickAttributionJob(spark, output_dir), data, MESSAGE_AND_CLICK_TABLES
        )
        return to_tuples(job.result(), "plan_id"), to_tuples(
            job.activations.read(), "plan_id"
        )

    data.event("launch", "p")
    assert run_batch() == ([("0",)], [])
    data.click(START, "7", oaid="p")
    assert run_batch() == ([("7",)], [])
    data.click(time_at(seconds=1), "too late", oaid="p")
    assert run_batch() == ([("7",)], [("7",)])


@pytest.mark.parametrize("remember", [None, timedelta(days=1)])
def test_batch_receives_latest_state_for_only_its_own_devices(
    spark, data, output_dir, monkeypatch, remember
):
    known_keys_per_batch = []

    class SpyDeviceStateJob(DeviceStateJob):
        def handle(self, batch_df, batch_id, state_df):
            known_keys_per_batch.append(
                {key for (key,) in to_tuples(state_df, "device_key")}
            )
            super().handle(batch_df, batch_id, state_df)

    monkeypatch.setattr(DeviceJob, "hand_over_every", 1)
    job = SpyDeviceStateJob(spark, output_dir)
    for device in range(50):
        data.event("launch", f"p{device}")
    query = job.start(
        *make_input_streams(spark, data),
        interval="0 seconds",
        state_partitions=2,
        remember=remember,
    )
    try:
        for day, device in [(10, "p1"), (20, "p2"), (30, "p1")]:
            query.processAllAvailable()
            data.event("launch", device, time_at(days=day))
            data.deliver()
        query.processAllAvailable()
    finally:
        query.stop()
    assert known_keys_per_batch == [set(), {"app-p1"}, {"app-p2"}, {"app-p1"}]
    assert_matches_sql(job.result(), "stream_device_state", data.write())
    assert len(list(Path(job.checkpoint, "devices").glob("*/batch=*"))) <= 4


def test_catch_up_reads_changes_not_yet_flushed_to_state_store(
    spark, data, output_dir, monkeypatch
):
    monkeypatch.setattr(DeviceJob, "hand_over_every", 2)
    for days in (range(3), range(3, 4)):
        for day in days:
            data.event("launch", "p", time_at(days=day))
            data.deliver()
        job = DeviceStateJob(spark, output_dir)
        job.start(
            *make_input_streams(spark, data, maxFilesPerTrigger="1"),
            interval=None,
            state_partitions=2,
        ).awaitTermination()
    assert to_tuples(job.result(), "active_ts", "launch_count") == [(START, 4)]
