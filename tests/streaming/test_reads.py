"""Each micro-batch step scans only the rows it needs, and edge-case rows are still routed correctly."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tapledger.operators.messages import dead_letters, decode_events
from tapledger.operators.statistics import BASE_STATS
from tapledger.sources.batches import StateTable
from tapledger.sources.broker import read_message_stream
from tapledger.sources.tables import Tables
from tapledger.streaming.clicks import stream_click_attribution
from tapledger.streaming.job import select_new_events
from tapledger.streaming.pending import PendingEventsJob, stream_pending_events
from tapledger.streaming.replay import replay
from tapledger.streaming.service import AttributionService
from tests.support.compare import assert_matches_sql, to_tuples
from tests.support.data import START, time_at
from tests.support.frames import get_physical_plan


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, DataFrame]]:
    """Capture the path and DataFrame of every Parquet write during the test."""
    captured_writes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, *args, **options):
        captured_writes.append((path, writer._df))
        original_write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return captured_writes


def rows_scanned(rows: DataFrame) -> int:
    """Execute a shuffle-free, single-table plan and return the output row count of its scan."""
    assert "Exchange" not in get_physical_plan(rows)
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_service_scans_events_dead_letters_and_state_separately(
    spark, data, output_dir, writes
):
    scan_counts = []

    class ScanCountingService(AttributionService):
        def handle(self, batch_df, batch_id, state_df):
            scan_counts.extend(
                map(
                    rows_scanned,
                    (select_new_events(batch_df), dead_letters(batch_df), state_df),
                )
            )

    for i in range(40):
        data.event("launch", f"p{i}")
    for i in range(20):
        data.cached(f"app-p{i}", START, START)
    for _ in range(10):
        data.message(None)
    replay(
        ScanCountingService(spark, output_dir, Tables(spark, data.write())),
        Tables(spark, data.write()),
        batches=1,
    )
    event_count, dead_letter_count, state_count = scan_counts
    assert (event_count, dead_letter_count) == (40, 10)
    # The store's progress marker is stored alongside the state rows.
    assert state_count <= 20 + 1
    (batch_df,) = (df for path, df in writes if "/batch-" in path)
    assert (
        int(batch_df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        > 3
    )


def test_service_handles_all_invalid_all_duplicate_and_empty_batches(
    spark, data, output_dir
):
    data.log("active", "without an app", appid=None)
    data.add("device_messages", **data.message(None))
    data.add(
        "device_messages", **data.event("launch", "p", time_at(days=3), event_id=1)
    )
    data.event("pay", None, time_at(days=3))
    data.event("pay", "resent", time_at(days=8), event_id=1)
    tables = Tables(spark, data.write())
    service = AttributionService(spark, output_dir, tables)
    assert_matches_sql(
        replay(service, tables, batches=4), "stream_attribution_job", data.write()
    )
    assert to_tuples(service.ledger.handled.read(), "event_id", "kind") == [
        (1, "launch")
    ]
    assert to_tuples(service.ledger.dead_letters.read(), "reason") == [
        ("bad_json",),
        ("no_device",),
    ]


def test_stored_and_pending_counts_are_merged_in_one_aggregation(
    spark, data, output_dir
):
    for count in (5, 5, None):
        data.add(
            "base_stats",
            app_id="app",
            plan_id="0",
            channel_id="old",
            stat_date=START.date(),
            launch_count=count,
        )
    data.event("launch", "decided")
    data.event("launch", "undecided", time_at(seconds=1))
    service = AttributionService(spark, output_dir, Tables(spark, data.write()))
    service.start(
        read_message_stream(spark, data.deliver()), interval=None, state_partitions=2
    ).awaitTermination()
    # The other aggregation rolls the pending events up into counts.
    assert (
        get_physical_plan(service.statistic(BASE_STATS)).count(
            "partial_sum(launch_count"
        )
        == 2
    )
    assert to_tuples(
        service.statistic(BASE_STATS), "channel_id", "launch_count", "reg_count"
    ) == [("old", 12, 0)]


def test_click_state_update_does_not_scan_messages(
    spark, data, output_dir, monkeypatch
):
    scan_counts = []
    original_update = StateTable.update

    def spy_update(table, changes_df, *args, **options):
        scan_counts.append(rows_scanned(changes_df))
        original_update(table, changes_df, *args, **options)

    monkeypatch.setattr(StateTable, "update", spy_update)
    for i in range(40):
        data.event("launch", f"p{i}")
    for i in range(10):
        data.click(time_at(hours=-1), "7", oaid=f"p{i}")
    attributed_df = stream_click_attribution(spark, data.write(), output_dir, batches=1)
    assert to_tuples(attributed_df.groupBy("plan_id").count()) == [("0", 30), ("7", 10)]
    # The store's progress marker is stored alongside the click rows.
    assert 10 <= sum(scan_counts) <= 10 + 1


def test_replay_writes_activation_attribution_once(spark, data, output_dir, writes):
    data.click(START, "7", oaid="p")
    data.event("launch", "p")
    assert to_tuples(
        stream_click_attribution(spark, data.write(), output_dir, batches=1), "plan_id"
    ) == [("7",)]
    attribution_paths = {path for path, df in writes if "match_key" in df.columns}
    assert attribution_paths == {
        f"{output_dir}/{table}/batch=0" for table in ("activations", "undecided")
    }


def test_click_attribution_handles_batches_without_events_or_without_clicks(
    spark, data, output_dir
):
    data.message(None)
    data.add("android_click_log", **data.click(START, "7", oaid="p"))
    data.click(START, None, None, os=2, idfa="i")
    data.click(START, "no identifiers", appid=None)
    data.add("device_messages", **data.event("launch", "p", time_at(days=1)))
    data.event("launch", "u", time_at(days=1), os=2, idfa="i")
    data.event("launch", "organic", time_at(days=1))
    attributed_df = stream_click_attribution(spark, data.write(), output_dir)
    expected = [
        ("app-organic", "organic", "0"),
        ("app-p", "oaid", "7"),
        ("app-u", "idfa", "0"),
    ]
    assert to_tuples(attributed_df, "device_key", "match_key", "plan_id") == expected


def test_pending_events_job_scans_launches_once_per_batch(
    spark, data, output_dir, writes
):
    data.event("pay", "p")
    data.event("launch", "p", time_at(hours=1))
    assert to_tuples(
        stream_pending_events(spark, data.write(), output_dir, batches=1), "status"
    ) == [("released",)]
    scans = [
        line
        for _, df in writes
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line
    ]
    message_scans = [scan for scan in scans if re.search(r"\bis_first#", scan)]
    assert sorted("PartitionFilters: []" in scan for scan in message_scans) == [
        False,
        True,
    ]


def test_only_bufferable_events_retain_detail_columns(spark, data, output_dir):
    data.event("pay", "p", imei="i", ip="10.0.0.1")
    data.event("launch", "p", time_at(hours=1), imei="i")
    data.event("reg", "p", imei="i", ts="")
    tables = Tables(spark, data.write())
    job = PendingEventsJob(spark, output_dir, tables)
    assert to_tuples(
        job.prepare(tables.messages()).filter("imei IS NOT NULL"), "kind"
    ) == [("pay",)]
    payment_df = decode_events(tables.messages()).filter("kind = 'pay'")
    assert to_tuples(replay(job, tables), *payment_df.columns) == to_tuples(payment_df)


def test_invalid_and_duplicate_launches_advance_stream_time_without_releasing_events(
    spark, data, tmp_path
):
    def run_replay(output_name: str) -> list[tuple]:
        return to_tuples(
            stream_pending_events(spark, data.write(), tmp_path / output_name),
            "device_key",
            "status",
        )

    data.add("device_messages", **data.event("pay", "first", event_id=1))
    data.event("reg", "second", time_at(hours=2))
    data.event("pay", None)
    data.event("launch", "first", time_at(hours=20), event_id=1)
    data.event("launch", "second", time_at(hours=25), ts="")
    assert run_replay("rejected") == [
        ("app-first", "expired"),
        ("app-second", "waiting"),
    ]
    data.event("launch", "first", time_at(hours=27), event_id=1)
    assert run_replay("resent") == [("app-first", "expired"), ("app-second", "expired")]
