"""Tests for device lifecycle rules, using small datasets with hand-computed results."""

from decimal import Decimal

from tapledger.plans.jobs.topics import (
    launch_job,
    payment_job,
    retention_job,
    upsert_device_cache,
)
from tapledger.plans.lifecycle.devices import known_devices
from tapledger.plans.lifecycle.events import enrich_events, unattributed_events
from tests.support.compare import to_tuples
from tests.support.data import START, time_at

DAY1, DAY2 = START.date(), time_at(days=1).date()


def test_valid_cache_entry_takes_precedence_over_logs(spark, data):
    for device_id in ("cached", "garbled", "logged"):
        data.log("active", device_id, time_at(days=-1), plan_id="second")
        data.log("active", device_id, time_at(days=-2), plan_id="logged")
    data.log("launch", "logged", START)
    data.log("launch", "never activated", START)
    data.cached("app-cached", time_at(days=-9), time_at(days=-8), plan="cached")
    # Both cache values are intentionally truncated.
    data.add("device_cache", cache_key="app-garbled", cache_value='{"activetime":')
    data.add("device_cache", cache_key="app-only garbled", cache_value="")
    assert to_tuples(
        known_devices(spark, data.write()),
        "device_key",
        "found_in",
        "plan_id",
        "last_launch_ts",
    ) == [
        ("app-cached", "cache", "cached", time_at(days=-8)),
        ("app-garbled", "logs", "logged", None),
        ("app-logged", "logs", "logged", START),
    ]


def test_events_inherit_attribution_from_activation_or_are_unattributed(spark, data):
    data.click(time_at(hours=-1), "won", oaid="new")
    data.click(time_at(minutes=1), "too late", oaid="new")
    data.event("reg", "new", time_at(seconds=-1), event_id=1)
    data.event("reg", "new", START, event_id=2)
    data.event("launch", "new", START, event_id=4)
    data.event("launch", "new", START, event_id=3)
    data.event("launch", "new", time_at(hours=1), event_id=5, os=2)
    data.event("pay", "new", time_at(hours=2), event_id=6)
    data.event("pay", "new", time_at(hours=12), event_id=7)
    data.event("launch", "new", START, event_id=8, appid="second app")
    data.event("pay", "never launched", START, event_id=9)
    data.cached("app-old", time_at(days=-3), time_at(days=-1), plan="stored")
    data.event("launch", "old", time_at(days=-4), event_id=10)
    data.event("launch", "old", time_at(days=-2), event_id=11)
    data_dir = data.write()
    assert to_tuples(
        enrich_events(spark, data_dir),
        "event_id",
        "plan_id",
        "is_new",
        "prev_launch_ts",
        "day_number",
    ) == [
        (2, "won", 0, START, 1),
        (3, "won", 1, START, 1),
        (4, "won", 0, START, 1),
        (5, "won", 0, START, 1),
        (6, "won", 0, time_at(hours=1), 1),
        (7, "won", 0, time_at(hours=1), 2),
        (8, "won", 1, START, 1),
        (11, "stored", 0, time_at(days=-1), 2),
    ]
    assert to_tuples(unattributed_events(spark, data_dir), "event_id", "reason") == [
        (1, "before_activation"),
        (9, "no_activation"),
        (10, "before_activation"),
    ]


def test_events_are_merged_into_existing_tables(spark, data, output_dir):
    data.click(START, "1", "first channel", oaid="a")
    data.click(START, "1", "second channel", oaid="b")
    for hours in (0, 1, 24, 25, 72):
        data.event("launch", "a", time_at(hours=hours))
    data.event("launch", "b", time_at(minutes=1))
    data.event("pay", "a", time_at(hours=1), amount="5.005")
    data.event("pay", "a", time_at(hours=24), amount=-2)
    plan_key = {"app_id": "app", "plan_id": "1"}
    data.add(
        "base_stats",
        stat_id=9,
        **plan_key,
        channel_id="later row",
        stat_date=DAY2,
        launch_count=10,
        reg_count=3
    )
    data.add(
        "base_stats",
        stat_id=2,
        **plan_key,
        channel_id="stored",
        stat_date=DAY2,
        launch_count=20
    )
    data.add(
        "pay_stats",
        **plan_key,
        channel_id="stored",
        active_date=DAY1,
        pay_days=1,
        pay_date=DAY1,
        pay_count=4
    )
    data_dir = data.write()

    assert to_tuples(launch_job(spark, data_dir, output_dir).drop(*plan_key)) == [
        (DAY1, "first channel", 3, 2, 0),
        (DAY2, "stored", 32, 0, 3),
        (time_at(days=3).date(), "first channel", 1, 0, 0),
    ]
    assert to_tuples(
        retention_job(spark, data_dir, output_dir), "retention_days", "retention_count"
    ) == [(2, 1), (4, 1)]
    assert to_tuples(payment_job(spark, data_dir, output_dir).drop(*plan_key)) == [
        (DAY1, 1, DAY1, "stored", Decimal("5.01"), 5),
        (DAY1, 2, DAY2, "first channel", Decimal("-2.00"), 1),
    ]
    assert to_tuples(upsert_device_cache(spark, data_dir, output_dir))[0] == (
        "app-a",
        '{"activetime":"2024-03-08 12:00:00","launchtime":"2024-03-11 12:00:00",'
        '"planid":"1","channelid":"first channel"}',
        "inserted",
    )
