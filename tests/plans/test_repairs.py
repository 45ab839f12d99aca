"""Tests for jobs that detect and repair corrupt data. All corruption here is synthetic."""

import hashlib
from datetime import timedelta
from decimal import Decimal

from tapledger.domain import IOS
from tapledger.operators.messages import decode_events
from tapledger.plans.attribution.activations import attribute_cleaned_values
from tapledger.plans.audits.clicks import audit_click_values
from tapledger.plans.ingest.repair import repair_dead_letters
from tapledger.plans.jobs.maintenance import rebuild_statistics, repair_device_cache
from tapledger.plans.lifecycle.returning import recognize_returning_phones
from tapledger.sources.ledger import Ledger
from tapledger.sources.tables import Tables
from tests.support.compare import assert_matches_sql, to_tuples
from tests.support.data import START, time_at


def test_repairs_only_unambiguous_errors_and_stores_decodable_messages(
    spark, data, output_dir
):
    epoch = int(START.timestamp())
    data.event("Launch", "topic")
    data.event("reg", "seconds", ts=epoch)
    data.event("PAY", "all at once", ts=epoch * 1000 + 999, amount="-6,5")
    data.event("pay", "trailing text", amount="6,00", sdk={"note": '}"{'})[
        "payload"
    ] += b' x} "'
    data.event("pay", "thousands", amount="6,000")
    data.event("pay_test", "other topic")
    data.event("Launch", "still without an app", appid="")
    data.event("Launch", "resent", event_id=99)
    data.event("launch", "resent", event_id=99)
    for _ in range(2):
        repaired_df = repair_dead_letters(spark, data.write(), output_dir)
    assert_matches_sql(repaired_df, "repair_dead_letters", data.write())
    stored_df = Ledger(spark, output_dir).repaired_messages.read()
    assert stored_df.count() == 4
    assert to_tuples(decode_events(stored_df), "oaid", "kind", "ts", "amount") == [
        ("all at once", "pay", START, Decimal("-6.50")),
        ("seconds", "reg", START, None),
        ("topic", "launch", START, None),
        ("trailing text", "pay", START, 6),
    ]


def test_malformed_click_values_are_reported_and_match_after_normalization(spark, data):
    digest = hashlib.md5(b"860001").hexdigest()
    for name, match_key, click_value, event_value in [
        ("raw", "imei", "860001", digest),
        ("upper_case", "mac", digest.upper(), "860001"),
        ("macro", "androidid", "__ANDROIDID__", "__ANDROIDID__"),
        ("chain", "external_ip", "192.0.2.1 , 192.0.2.2", "192.0.2.1"),
        ("clean", "external_ip", "192.0.2.3", "192.0.2.3"),
    ]:
        data.click(START, name, name, **{match_key: click_value})
        data.event("launch", name, **{match_key.replace("_", ""): event_value})
    data_dir = data.write()
    attributed_df = attribute_cleaned_values(spark, data_dir)
    audit_df = audit_click_values(spark, data_dir)
    assert to_tuples(attributed_df, "device_key", "plan_id", "changed") == [
        ("app-chain", "chain", True),
        ("app-clean", "clean", False),
        ("app-macro", "0", True),
        ("app-raw", "raw", True),
        ("app-upper_case", "upper_case", True),
    ]
    assert [
        row[f"{row.channel_id}_count"]
        for row in audit_df.filter("void_count = 0").collect()
    ] == [1] * 5
    assert_matches_sql(attributed_df, "attribute_cleaned_values", data_dir)
    assert_matches_sql(audit_df, "audit_click_values", data_dir)


def test_rebuild_deduplicates_events_and_preserves_statistics_not_covered_by_logs(
    spark, data, output_dir
):
    plan = {"app_id": "app", "plan_id": "0", "channel_id": "0"}
    today = START.date()
    old_day = time_at(days=-30).date()
    for event_time in (START, START, time_at(days=1)):
        data.log("active", "p", event_time)
        data.log("launch", "p", event_time)
        data.log("pay", "p", event_time, amount="6")
    data.cached("app-activation lost", START, START)
    data.cached("app-older than the logs", time_at(days=-30), START)
    for device in ("activation lost", "older than the logs"):
        data.log("pay", device, amount="1")
    data.add("base_stats", **plan, stat_date=today, launch_count=9, active_count=9)
    data.add("base_stats", **plan, stat_date=old_day, active_count=40)
    data.add(
        "retention_stats",
        **plan,
        active_day=old_day,
        retention_days=31,
        retention_count=4,
    )
    for cohort, day, amount in [
        (today, 1, 99),
        (old_day, 31, 20),
        (old_day, 31, 30),
        (today, 5, 3),
    ]:
        key = {
            "active_date": cohort,
            "pay_days": day,
            "pay_date": cohort + timedelta(days=day - 1),
        }
        data.add("pay_stats", **plan, **key, pay_amount=amount, pay_count=1)

    assert_matches_sql(
        rebuild_statistics(spark, data.write(), output_dir),
        "rebuild_statistics",
        data.write(),
    )
    rebuilt = Tables(spark, output_dir)
    base = to_tuples(
        rebuilt.read("base_stats"), "stat_date", "launch_count", "active_count"
    )
    assert base == [(old_day, 0, 40), (today, 1, 1), (time_at(days=1).date(), 1, 0)]
    retention = to_tuples(
        rebuilt.read("retention_stats"),
        "active_day",
        "retention_days",
        "retention_count",
    )
    assert retention == [(old_day, 31, 4), (today, 2, 1)]
    revenue = to_tuples(
        rebuilt.read("pay_stats"), "active_date", "pay_days", "pay_amount", "pay_count"
    )
    assert revenue == [
        (old_day, 31, 50, 2),
        (today, 1, 7, 2),
        (today, 2, 6, 1),
        (today, 5, 0, 0),
    ]


def test_cache_repair_restores_only_missing_and_corrupt_entries(
    spark, data, output_dir
):
    for device in ("missing", "cut off", "readable"):
        data.log("active", device, time_at(hours=1), plan_id="second activation")
        data.log("active", device, START, plan_id="7", channel_id="c")
    data.log("launch", "missing", time_at(days=2))
    data.log("launch", "cut off", time_at(days=-1))
    data.log("launch", "never activated")
    data.add("device_cache", cache_key="app-cut off", cache_value='{"activetime":')
    data.cached("app-readable", time_at(days=-5), time_at(days=-5), "disagrees")
    template = '{"activetime":"2024-03-08 12:00:00","launchtime":"2024-03-%s 12:00:00","planid":"7","channelid":"c"}'
    assert to_tuples(repair_device_cache(spark, data.write(), output_dir)) == [
        ("app-cut off", template % "08", "updated"),
        ("app-missing", template % "10", "inserted"),
    ]
    assert Tables(spark, output_dir).read("device_cache").count() == 3


def test_returning_device_matches_on_most_reliable_rare_identifier(spark, data):
    data.log("active", "by imei", time_at(days=-1), imei="i")
    data.log("active", "by mac", time_at(days=-2), mac="m")
    data.event("launch", "reset", imei="i", mac="m")
    data.event("launch", "other app", imei="i", appid="other")
    data.event("launch", "came first", time_at(days=-3), imei="i")
    data.log(
        "active",
        "at home",
        time_at(days=-1),
        os=IOS,
        ip="local",
        model="A",
        external_ip="home",
    )
    for device, model in [("reinstalled", "A"), ("housemate", "B"), ("no model", None)]:
        data.event(
            "launch",
            device,
            os=IOS,
            ipAddress="local",
            deviceModel=model,
            externalip="home",
        )
    for device in "xyz":
        data.log(
            "active",
            device,
            time_at(days=-1),
            mac="stock",
            appid="app" if device == "x" else "other",
        )
    data.event("launch", "stock value", mac="stock")
    returning_df = recognize_returning_phones(spark, data.write(), max_holders=2)
    assert to_tuples(
        returning_df, "device_key", "recognized_by", "earlier_device_key"
    ) == [
        ("app-reinstalled", "network", "app-at home"),
        ("app-reset", "imei", "app-by imei"),
    ]
