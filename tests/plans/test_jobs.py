"""Tests for job output, including reruns, recovery after a failure and chained jobs."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tapledger.operators import bloom, devices
from tapledger.operators.grouping import first_per_key
from tapledger.plans.attribution.activations import attribute_unknown_payments
from tapledger.plans.attribution.postbacks import conversion_postbacks
from tapledger.plans.audits.devices import (
    activations_without_launch,
    audit_device_cache,
    audit_event_logs,
)
from tapledger.plans.audits.statistics import (
    reconcile_base_stats,
    reconcile_pay_stats,
    reconcile_retention_stats,
)
from tapledger.plans.ingest.decoding import dead_letter_messages, route_events
from tapledger.plans.jobs import topics
from tapledger.plans.jobs.folders import backfill_job, roll_over_job
from tapledger.plans.jobs.maintenance import archive_event_logs
from tapledger.session import temporary_settings
from tapledger.sources.ledger import Ledger
from tapledger.sources.tables import Tables
from tapledger.streaming.service import stream_attribution_job
from tests.support.compare import assert_matches_sql, to_tuples
from tests.support.data import START, time_at

AUDITS = (
    activations_without_launch,
    audit_device_cache,
    audit_event_logs,
    reconcile_base_stats,
    reconcile_retention_stats,
    reconcile_pay_stats,
)


def list_batch_files(output_dir: str) -> set[Path]:
    return set(Path(output_dir).glob("*/batch=*/**/*.parquet"))


def test_job_resumes_after_failed_run(spark, data, output_dir, monkeypatch):
    def fail_publish(*_):
        raise OSError("disk full")

    data.click(time_at(hours=-2), "first", oaid="p")
    data.event("launch", "p", START)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(topics, "publish", fail_publish)
        topics.launch_job(spark, data.write(), output_dir)

    data.click(time_at(hours=-1), "reported too late to win", oaid="p")
    data.event("launch", "p", time_at(days=1))
    data.event("launch", "p", time_at(days=-1), arrived=time_at(days=1))
    base_stats_df = topics.launch_job(spark, data.write(), output_dir)
    assert to_tuples(
        base_stats_df, "stat_date", "plan_id", "launch_count", "active_count"
    ) == [
        (START.date(), "first", 1, 1),
        (time_at(days=1).date(), "first", 1, 0),
    ]


def test_backfill_overwrites_output_and_passes_all_audits(
    spark, data, awkward_dir, output_dir
):
    data.event("launch", "from an earlier run", time_at(days=-400))
    backfill_job(spark, data.write(), output_dir)
    assert_matches_sql(
        backfill_job(spark, awkward_dir, output_dir), "backfill_job", awkward_dir
    )
    assert (Path(output_dir) / "pay_log.parquet/os=2").is_dir()
    assert {
        audit.__name__: to_tuples(audit(spark, output_dir)) for audit in AUDITS
    } == {a.__name__: [] for a in AUDITS}


def test_rollover_continues_log_id_sequence_and_is_idempotent(spark, data, output_dir):
    data.log("active", "p", time_at(days=-1), plan_id="1")
    data.log("launch", "p", time_at(days=-1), plan_id="1", log_id=40)
    data.event("launch", "p", time_at(hours=1))
    data.event("launch", "p", START)
    for _ in range(2):
        roll_over_job(spark, data.write(), output_dir)
    launches_df = Tables(spark, output_dir).log("launch")
    assert to_tuples(launches_df, "log_id", "ts", "plan_id") == [
        (40, time_at(days=-1), "1"),
        (41, START, "1"),
        (42, time_at(hours=1), "1"),
    ]


def test_large_rollover_writes_each_log_row_once_with_ids_in_timestamp_order(
    spark, data, output_dir, tiny_tasks, monkeypatch
):
    write_parquet = DataFrameWriter.parquet
    written_log_tables = []

    def parquet_spy(writer, path, **options):
        if "oaid_md5" in writer._df.columns:
            written_log_tables.append(Path(path).name)
        write_parquet(writer, path, **options)

    data.log("launch", "old", time_at(days=-1), log_id=40)
    launches = [(time_at(hours=n * 7 % 50), n, f"p{n % 9}") for n in range(60)]
    for ts, event_id, device_id in [*launches, *launches[:5]]:
        data.event("launch", device_id, ts, event_id=event_id)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    roll_over_job(spark, data.write(), output_dir)

    sorted_launches = [(ts, device_id) for ts, _, device_id in sorted(launches)]
    first_launches = dict.fromkeys(
        next(row for row in sorted_launches if row[1] == device_id)
        for _, device_id in sorted_launches
    )
    expected = {
        "launch": enumerate([(time_at(days=-1), "old"), *sorted_launches], 40),
        "active": enumerate(first_launches, 1),
    }
    for kind, rows in expected.items():
        assert to_tuples(
            Tables(spark, output_dir).log(kind), "log_id", "ts", "oaid"
        ) == [(n, *row) for n, row in rows]
    assert sorted(written_log_tables) == [
        f"{kind}_log.parquet" for kind in ("active", "launch", "pay", "reg")
    ]


def test_large_rollover_shuffles_identifier_columns_only_for_new_activations(
    spark, data, output_dir, tiny_tasks, monkeypatch
):
    identifier_row_counts = []

    def first_per_key_spy(df, *args):
        if "oaid" in df.columns:
            identifier_row_counts.append(df.count())
        return first_per_key(df, *args)

    data.log("active", "p0", time_at(days=-1))
    for n in reversed(range(30)):
        data.event("launch", f"p{n % 3}", time_at(hours=n))
    monkeypatch.setattr(devices, "first_per_key", first_per_key_spy)
    roll_over_job(spark, data.write(), output_dir)
    activations = to_tuples(Tables(spark, output_dir).log("active"), "oaid", "ts")
    assert activations == [
        ("p0", time_at(days=-1)),
        ("p1", time_at(hours=1)),
        ("p2", time_at(hours=2)),
    ]
    assert identifier_row_counts == [2]


def test_activations_are_exact_with_saturated_bloom_filter(
    spark, data, output_dir, tiny_tasks, monkeypatch
):
    data.log("active", "p0", time_at(days=-1))
    for n in reversed(range(120)):
        data.event("launch", f"p{n % 60}", time_at(seconds=n))
    monkeypatch.setattr(bloom, "_BROADCAST_WORDS", 1)
    roll_over_job(spark, data.write(), output_dir)
    activations = to_tuples(
        Tables(spark, output_dir).log("active"), "log_id", "oaid", "ts"
    )
    assert activations == [
        (1, "p0", time_at(days=-1)),
        *((n + 1, f"p{n}", time_at(seconds=n)) for n in range(1, 60)),
    ]


@pytest.mark.parametrize(
    ("job", "chosen", "expected"),
    [
        (roll_over_job, None, "ZSTD"),
        (backfill_job, None, "ZSTD"),
        (roll_over_job, "snappy", "SNAPPY"),
    ],
)
def test_jobs_default_to_zstd_unless_session_codec_is_set(
    spark, data, monkeypatch, job, chosen, expected
):
    write_parquet = DataFrameWriter.parquet
    conf_key = "spark.sql.parquet.compression.codec"
    codecs = set()

    def parquet_spy(writer, path, **options):
        write_parquet(writer, path, **options)
        footers = map(
            pq.read_metadata, Path(path.removeprefix("file:")).rglob("part-*")
        )
        codecs.update(
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        )

    data.event("launch", "p")
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with temporary_settings(spark, {conf_key: chosen} if chosen else {}):
        job(spark, data.write())
        assert spark.conf.get(conf_key, None) == chosen
    assert codecs == {expected}


def start_next_period(spark, data, data_dir: str, folder: Path) -> str:
    """Roll ``data_dir`` over into ``folder`` and clear the builder's messages to start a new period."""
    roll_over_job(spark, data_dir, str(folder))
    data.rows["device_messages"].clear()
    return str(folder)


def write_input(data, folder: str) -> str:
    for table_name in ("device_messages", "android_click_log", "ios_click_log"):
        shutil.copy(f"{data.write()}/{table_name}.parquet", folder)
    return folder


def test_batch_and_streaming_jobs_deduplicate_resent_events_across_rollovers(
    spark, data, tmp_path
):
    def send_events(days: int) -> None:
        for event_id, topic in enumerate(("launch", "reg", "pay")):
            data.event(
                topic,
                "p",
                START,
                arrived=time_at(days=days),
                event_id=event_id,
                amount=6,
            )

    send_events(days=0)
    second_period_dir = start_next_period(
        spark, data, data.write(), tmp_path / "second"
    )
    send_events(days=1)
    third_period_dir = start_next_period(
        spark, data, write_input(data, second_period_dir), tmp_path / "third"
    )
    send_events(days=2)
    data.event("pay", "p", event_id=9, amount=1)
    write_input(data, third_period_dir)
    assert to_tuples(
        topics.payment_job(spark, third_period_dir), "pay_amount", "pay_count"
    ) == [(7, 2)]
    assert to_tuples(
        topics.launch_job(spark, third_period_dir),
        "launch_count",
        "active_count",
        "reg_count",
    ) == [(1, 1, 1)]
    assert to_tuples(stream_attribution_job(spark, third_period_dir)) == [
        ("app", "0", START.date(), 1, 1, 1, 0, 2, 7)
    ]


def test_revenue_overflowing_decimal_type_is_preserved_until_refunds_bring_it_in_range(
    spark, data, tmp_path
):
    for amount in ("9e15", "9e15", "5"):
        data.event("pay", "p", amount=amount)
    data.log("active", "p")
    second_period_dir = start_next_period(
        spark, data, data.write(), tmp_path / "second"
    )
    pay_stats_df = Tables(spark, second_period_dir).counters("pay_stats")
    assert to_tuples(pay_stats_df, "pay_amount", "oversized_amount") == [
        (None, 18 * 10**15 + 5)
    ]
    for event_id in (8, 9):
        data.event("pay", "p", event_id=event_id, amount="-9e15")
    assert to_tuples(
        topics.payment_job(spark, write_input(data, second_period_dir)),
        "pay_amount",
        "pay_count",
    ) == [(5, 5)]


def test_jobs_reject_input_or_streaming_directory_as_output(spark, data, output_dir):
    with pytest.raises(ValueError, match="data folder"):
        backfill_job(spark, data.write(), f"file://{data.folder}/")
    (Path(output_dir) / "checkpoint").mkdir(parents=True)
    with pytest.raises(ValueError, match="stream"):
        topics.launch_job(spark, data.write(), output_dir)


def test_dead_letters_preserve_payload_and_are_written_once(spark, data, output_dir):
    # The payload is intentionally invalid UTF-8.
    data.message(b"\xff\x00{", msg_id=5)
    data.message(b"\xff\x00{", msg_id=5)
    for _ in range(2):
        dead_letter_messages(spark, data.write(), output_dir)
    assert to_tuples(
        Ledger(spark, output_dir).dead_letters.read(), "payload", "reason"
    ) == [(b"\xff\x00{", "bad_json")]


def test_recovered_payments_are_written_once_with_pay_log_schema(
    spark, data, output_dir
):
    data.click(START, "1", oaid="p")
    data.event("pay", "p", amount=6)
    for _ in range(2):
        attribute_unknown_payments(spark, data.write(), output_dir)
    recovered_df = Ledger(spark, output_dir).rescued_payments.read()
    assert recovered_df.dtypes == Tables(spark, data.write()).read("pay_log").dtypes
    assert to_tuples(recovered_df, "oaid_md5", "plan_id", "pay_time", "pay_amount") == [
        ("p", "1", START, 6)
    ]


def test_postback_is_emitted_once_per_milestone(spark, data, output_dir):
    def run_postbacks() -> list[tuple]:
        return to_tuples(
            conversion_postbacks(spark, data.write(), output_dir), "milestone", "amount"
        )

    data.click(START, "1", oaid="p")
    data.log("active", "p")
    data.log("active", "organic")
    data.log("reg", "p", time_at(seconds=-1))
    data.log("pay", "p", amount="-1")
    assert run_postbacks() == [("activated", None)]
    for days in (1, 2):
        data.log("launch", "p", time_at(days=days))
        data.log("pay", "p", time_at(days=days), amount=str(days))
    assert [run_postbacks(), run_postbacks()] == [[("paid", 1), ("returned", None)], []]


def test_late_arriving_click_does_not_reattribute_device_to_another_channel(
    spark, data, output_dir
):
    data.click(time_at(hours=-2), "1", "told first", oaid="p")
    data.log("active", "p")
    conversion_postbacks(spark, data.write(), output_dir)
    data.click(time_at(hours=-1), "2", "reported late", oaid="p")
    data.log("pay", "p", amount="6")
    postbacks_df = conversion_postbacks(spark, data.write(), output_dir)
    assert to_tuples(postbacks_df, "milestone", "channel_id", "click_id") == [
        ("paid", "told first", 1)
    ]


def test_route_events_overwrites_only_partitions_with_new_events(
    spark, data, output_dir
):
    data.event("launch", "kept", time_at(days=-1))
    data.event("launch", "replaced", START)
    route_events(spark, data.write(), output_dir)
    data.rows["device_messages"].clear()
    data.event("launch", "new", START)
    route_events(spark, data.write(), output_dir)
    assert to_tuples(spark.read.parquet(f"{output_dir}/events"), "oaid") == [
        ("kept",),
        ("new",),
    ]
    assert (Path(output_dir) / "events/kind=launch/os=1/event_date=2024-03-08").is_dir()


def test_archive_deduplicates_rows_keeping_lowest_log_id(spark, data, output_dir):
    for log_id, imei in [(3, None), (1, None), (2, "")]:
        data.log("pay", None, amount="1", log_id=log_id, imei=imei)
    data.log("reg", None, log_id=7)
    for _ in range(2):
        archive_event_logs(spark, data.write(), output_dir)
    archive_df = spark.read.parquet(f"{output_dir}/archive")
    assert to_tuples(archive_df, "log_kind", "log_id", "pay_amount") == [
        ("pay", 1, 1),
        ("pay", 2, 1),
        ("reg", 7, None),
    ]
