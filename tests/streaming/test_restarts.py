"""Batch borders, restarts and repeated batches do not change what a streaming job stores."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tapledger.catalog import AREAS
from tapledger.operators.statistics import BASE_STATS
from tapledger.sources.broker import read_message_stream
from tapledger.sources.tables import Tables
from tapledger.streaming.activity import RunningTotalsJob
from tapledger.streaming.devices import DeviceStateJob, RetentionJob
from tapledger.streaming.ingest import EventFeedJob, IngestJob, stream_ingest_job
from tapledger.streaming.job import DeviceJob, StreamJob
from tapledger.streaming.pending import PendingEventsJob
from tapledger.streaming.replay import replay
from tapledger.streaming.service import AttributionService
from tests.support.compare import assert_matches_sql, to_tuples
from tests.support.data import START, time_at

REPLAY_QUERIES = [
    query for query in AREAS["streaming"] if query.__name__.startswith("stream_")
]


def catch_up(job: StreamJob, data, **options) -> StreamJob:
    """Deliver the messages added since last time, and run the job until it has handled them."""
    job.start(
        read_message_stream(job.spark, data.deliver()), interval=None, **options
    ).awaitTermination()
    return job


@pytest.mark.parametrize("query", REPLAY_QUERIES)
def test_other_borders_with_restarts_repeated_batches_and_compaction(
    spark, awkward_dir, output_dir, monkeypatch, query
):
    batches = 3
    run_batch = StreamJob._run_batch
    attempts = []

    def fail_once_before_the_commit(job, rows, batch_id, after_batch):
        run_batch(job, rows, batch_id, after_batch)
        attempts.append(batch_id)
        if attempts.count(batch_id) == 1:
            raise OSError("power cut")

    monkeypatch.setattr(StreamJob, "_run_batch", fail_once_before_the_commit)
    monkeypatch.setattr(StreamJob, "compact_every", 2)
    monkeypatch.setattr(DeviceJob, "hand_over_every", 2)
    for _ in range(batches):
        with pytest.raises(StreamingQueryException, match="power cut"):
            query(spark, awkward_dir, output_dir, batches)
    for _ in range(2):
        assert_matches_sql(
            query(spark, awkward_dir, output_dir, batches), query.__name__, awkward_dir
        )
    assert attempts == [0, 0, 1, 1, 2, 2]


def test_a_replay_goes_on_through_periods_without_messages(spark, data, output_dir):
    data.event("launch", "early", START)
    data.event("launch", "late", time_at(days=100))
    job = EventFeedJob(spark, output_dir)
    replay(job, Tables(spark, data.write()), batches=4)
    assert [job.events.read_batch(batch_id).count() for batch_id in range(4)] == [
        1,
        0,
        0,
        1,
    ]
    assert not list(Path(job.checkpoint).rglob("*.parquet"))
    with pytest.raises(ValueError, match="in 3 batches"):
        replay(job, Tables(spark, data.write()), batches=3)
    data.event("launch", "added since", time_at(days=1))
    with pytest.raises(ValueError, match="this archive"):
        replay(job, Tables(spark, data.write()), batches=4)


def test_a_batch_that_failed_halfway_is_completed_with_its_first_verdicts(
    spark, data, output_dir, monkeypatch
):
    def fail(*_):
        raise OSError("disk full")

    def service() -> AttributionService:
        return AttributionService(spark, output_dir, Tables(spark, data.write()))

    data.click(time_at(hours=-2), "first", oaid="p")
    for topic in ("launch", "reg", "pay"):
        data.event(topic, "p")
    data.event("pay", "never launched")
    data.message(b"", arrived=time_at(seconds=1))
    failing = service()
    monkeypatch.setattr(failing.tallies[BASE_STATS.name], "update", fail)
    with pytest.raises(StreamingQueryException, match="disk full"):
        catch_up(failing, data)

    data.click(time_at(hours=-1), "reported in between", oaid="p")
    data.event("launch", "p", time_at(days=1))
    resumed = catch_up(service(), data)
    assert to_tuples(resumed.result().drop("app_id")) == [
        ("first", START.date(), 1, 1, 1, 0, 1, 1),
        ("first", time_at(days=1).date(), 1, 0, 0, 1, 0, 0),
    ]
    logged = [kind for (kind,) in to_tuples(resumed.ledger.logs.read(), "log_kind")]
    assert logged == ["active", "launch", "launch", "pay", "reg"]
    assert to_tuples(resumed.ledger.unattributed.read(), "reason") == [
        ("no_activation",)
    ]
    assert to_tuples(resumed.ledger.dead_letters.read(), "reason") == [("bad_json",)]


def test_the_feed_drops_a_resend_a_year_later_but_not_the_retry_of_an_invalid_message(
    spark, data, output_dir
):
    data.event("launch", "first", event_id=1)
    data.event("launch", "invalid", event_id=2, ts="")
    catch_up(EventFeedJob(spark, output_dir), data)
    data.event("pay", "resend", time_at(days=365), event_id=1)
    data.event("launch", "retry", time_at(days=-9000), time_at(days=365), event_id=2)
    assert to_tuples(
        catch_up(EventFeedJob(spark, output_dir), data).result(), "oaid"
    ) == [("first",), ("retry",)]


def test_a_bounded_memory_drops_resends_within_its_span_and_frees_the_state(
    spark, data, output_dir
):
    job = EventFeedJob(spark, output_dir)
    for day, event_ids in [
        (0, (1, 1, 2)),
        (7, (1, 3)),
        (30, (4,)),
        (31, (2,)),
        (-30, (5,)),
    ]:
        for event_id in event_ids:
            data.event("launch", "p", time_at(days=day), event_id=event_id)
        catch_up(job, data, remember=timedelta(days=7), state_partitions=2)
    days = [
        (event_id, (ts - START).days)
        for event_id, ts in to_tuples(job.result(), "event_id", "ts")
    ]
    assert days == [(1, 0), (2, 0), (2, 31), (3, 7), (4, 30), (5, -30)]
    assert set(
        to_tuples(
            spark.read.format("statestore").load(job.checkpoint).select("key.copy_id")
        )
    ) == {(2,), (4,)}


def test_a_late_older_launch_moves_the_cohort_but_not_the_activation(
    spark, data, tmp_path
):
    def run() -> list[list[tuple]]:
        jobs = DeviceStateJob(spark, tmp_path / "state"), RetentionJob(
            spark, tmp_path / "retention"
        )
        return [to_tuples(catch_up(job, data).result()) for job in jobs]

    data.event("launch", "p", START)
    assert run() == [[("app-p", 1, START, START, 1, 0)], [("app", START.date(), 1, 1)]]
    data.event("launch", "p", time_at(days=-2), arrived=time_at(hours=1))
    earlier = time_at(days=-2).date()
    assert run() == [
        [("app-p", 1, START, START, 2, 1)],
        [("app", earlier, 1, 1), ("app", earlier, 3, 1)],
    ]


def test_held_events_are_released_or_expire_by_the_clock_of_any_message(
    spark, data, output_dir
):
    def run() -> PendingEventsJob:
        return catch_up(
            PendingEventsJob(spark, output_dir, Tables(spark, data.write())), data
        )

    data.cached("app-known", START, START)
    for phone in ("known", "just in time", "never"):
        data.event("pay", phone)
    data.event("reg", "not yet", time_at(seconds=1))
    assert to_tuples(run().result(), "status") == [("waiting",)] * 3
    data.event("launch", "just in time", time_at(hours=24))
    data.message(None, topic="heartbeat", arrived=time_at(hours=24, seconds=1))
    job = run()
    statuses = to_tuples(job.result(), "oaid", "status")
    assert statuses == [
        ("just in time", "released"),
        ("never", "expired"),
        ("not yet", "waiting"),
    ]
    assert to_tuples(job.expired.read(), "oaid") == [("never",)]


def test_each_batch_publishes_the_totals_that_it_changed(spark, data, output_dir):
    data.event("pay", "p", appid="busy")
    data.event("pay", "p", appid="idle")
    catch_up(RunningTotalsJob(spark, output_dir), data)
    data.event("pay", "p", appid="busy")
    job = catch_up(RunningTotalsJob(spark, output_dir), data)
    assert to_tuples(job.changed.read_batch(1), "appid", "pay_count") == [("busy", 2)]


def test_a_running_ingest_job_picks_up_new_files_and_records_failures(
    spark, data, output_dir
):
    job = IngestJob(spark, output_dir, topics=["heartbeat"])
    data.message(b"{}", topic="heartbeat")
    data.message(b"{}", topic="launch")
    query = job.start(
        read_message_stream(spark, data.deliver()), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        data.message(b"[]", topic="heartbeat")
        data.deliver()
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_tuples(job.result()) == [("heartbeat", START.date(), 2, 1, 1)]
    assert to_tuples(job.failed.read(), "payload") == [(b"[]",)]


def test_a_new_stream_refuses_a_folder_with_other_output(spark, data, output_dir):
    (Path(output_dir) / "events").mkdir(parents=True)
    with pytest.raises(ValueError, match="no checkpoint"):
        catch_up(EventFeedJob(spark, output_dir), data)
    with pytest.raises(ValueError, match="empty output folder"):
        stream_ingest_job(spark, data.write(), output_dir)
