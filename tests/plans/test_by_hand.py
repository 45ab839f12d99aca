"""Compare reports and change sets with hand-computed results, covering ties, nulls and boundary values."""

from datetime import date
from decimal import Decimal

import pytest

from tapledger.plans.attribution.shared_credit import multi_touch_credit
from tapledger.plans.lifecycle.events import (
    base_stats_change_set,
    late_data_restatement,
)
from tapledger.plans.reports.campaigns import running_plan_totals
from tapledger.plans.reports.cohorts import ltv_curve, retention_rate
from tests.support.compare import to_tuples
from tests.support.data import START, time_at

MARCH = {day: date(2024, 3, day) for day in range(1, 32)}


def stored(
    data, table_name: str, plan: str = "1", channel: str = "a", **columns
) -> None:
    data.add(table_name, app_id="app", plan_id=plan, channel_id=channel, **columns)


def test_change_set_updates_existing_keys_once_and_inserts_new_keys_with_first_channel(
    spark, data
):
    for device_id in "ab":
        data.cached(
            f"app-{device_id}",
            time_at(days=-1),
            time_at(days=-1),
            "1",
            f"channel of {device_id}",
        )
        stored(data, "base_stats", stat_date=MARCH[8], launch_count=50)
    data.event("launch", "a", time_at(hours=12, seconds=-1), event_id=1)
    data.event("launch", "a", time_at(hours=12), event_id=9)
    data.event("reg", "b", time_at(hours=12), event_id=8)
    data.event("pay", "a", time_at(days=2), event_id=2)
    data.event("launch", "new", event_id=3)
    data.event("reg", "never launched", event_id=4)
    assert to_tuples(base_stats_change_set(spark, data.write())) == [
        ("app", "0", MARCH[8], "insert", "0", 1, 1, 0),
        ("app", "1", MARCH[8], "update", None, 1, 0, 0),
        ("app", "1", MARCH[9], "insert", "channel of b", 1, 0, 1),
    ]


def test_running_totals_sum_duplicate_keys_treat_nulls_as_zero_and_skip_missing_days(
    spark, data
):
    stored(data, "base_stats", stat_date=MARCH[5], launch_count=10, reg_count=1)
    stored(data, "base_stats", stat_date=MARCH[1], launch_count=1, active_count=1)
    stored(data, "base_stats", channel="b", stat_date=MARCH[1], launch_count=2)
    stored(data, "base_stats", plan="0", stat_date=MARCH[3])
    assert to_tuples(running_plan_totals(spark, data.write())) == [
        ("app", "0", MARCH[3], 0, 0, 0),
        ("app", "1", MARCH[1], 3, 1, 0),
        ("app", "1", MARCH[5], 13, 1, 1),
    ]


def test_retention_rate_is_uncapped_and_null_for_empty_cohort(spark, data):
    for day, channel, activations in [(1, "a", 1), (1, "b", 3), (2, "a", None)]:
        stored(
            data,
            "base_stats",
            channel=channel,
            stat_date=MARCH[day],
            active_count=activations,
        )
    for day, day_number, count in [
        (1, 2, 1),
        (1, 2, 2),
        (1, 7, 5),
        (1, 8, None),
        (2, 2, 1),
        (3, 2, 1),
    ]:
        stored(
            data,
            "retention_stats",
            active_day=MARCH[day],
            retention_days=day_number,
            retention_count=count,
        )
    assert to_tuples(retention_rate(spark, data.write()).drop("app_id", "plan_id")) == [
        (MARCH[1], 2, 3, 4, 0.75),
        (MARCH[1], 7, 5, 4, 1.25),
        (MARCH[1], 8, 0, 4, 0.0),
        (MARCH[2], 2, 1, 0, None),
        (MARCH[3], 2, 1, 0, None),
    ]


def test_ltv_decreases_after_refund_and_is_null_for_empty_cohort(spark, data):
    for activations in (5, 3, None):
        stored(data, "base_stats", stat_date=MARCH[1], active_count=activations)
    for day, day_number, amount in [
        (1, 1, 6),
        (1, 1, 4),
        (1, 2, None),
        (1, 9, Decimal("-0.25")),
        (2, 1, 3),
    ]:
        stored(
            data,
            "pay_stats",
            active_date=MARCH[day],
            pay_days=day_number,
            pay_amount=amount,
        )
    assert to_tuples(ltv_curve(spark, data.write()).drop("app_id", "plan_id")) == [
        (MARCH[1], 1, 10, 10, 8, 1.25),
        (MARCH[1], 2, 0, 10, 8, 1.25),
        (MARCH[1], 9, -0.25, 9.75, 8, 1.21875),
        (MARCH[2], 1, 3, 3, 0, None),
    ]


def test_restatement_corrects_date_and_plan_of_late_activation_and_recovers_payment(
    spark, data
):
    data.click(time_at(days=-7), "7", oaid="late")
    data.event("launch", "late", START, arrived=time_at(days=1))
    data.event("pay", "late", time_at(hours=1), amount=6)
    data.event("launch", "same day", START, arrived=time_at(hours=12, seconds=-1))
    assert to_tuples(late_data_restatement(spark, data.write())) == [
        ("app", "0", MARCH[9], -1, -1, 0, 0, 0),
        ("app", "7", MARCH[8], 1, 1, 0, 1, 6),
    ]


def test_multi_touch_credit_is_split_across_clicks_on_highest_priority_key_within_lookback(
    spark, data
):
    data.log("active", "p", START, mac="m")
    data.log("active", "p", time_at(days=1))
    data.log("active", "organic")
    data.log("active", None, mac="m")
    data.click(time_at(days=-7, microseconds=-1), "too early", oaid="p")
    data.click(time_at(microseconds=1), "too late", oaid="p")
    data.click(START, "weaker key", mac="m")
    for click_ts, plan_id in [
        (time_at(days=-7), None),
        (START, "twice"),
        (START, "twice"),
        (START, "highest id"),
    ]:
        data.click(click_ts, plan_id, oaid="p")
    assert to_tuples(multi_touch_credit(spark, data.write())) == [
        ("0", 1, pytest.approx(0.25), 0),
        ("highest id", 1, pytest.approx(0.25), 1),
        ("twice", 2, pytest.approx(0.5), 0),
    ]
