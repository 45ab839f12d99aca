"""Tests for message decoding and validation. The malformed payloads are intentional."""

from decimal import Decimal

import pytest

from tapledger.operators import bloom, messages
from tapledger.operators.grouping import first_per_key
from tapledger.operators.messages import (
    ARRIVAL_ORDER,
    DEDUP_KEY,
    validate_messages,
    decode_events,
    deduplicate_messages,
)
from tapledger.session import temporary_settings
from tapledger.sources.tables import Tables
from tests.support.compare import assert_tables_equal, to_records, to_tuples
from tests.support.data import ABSENT, START, time_at

VALID_FIELDS = (
    b'"os":1,"appid":"app","oaid":"p","event_id":1,"ts":"2024-03-08 12:00:00"'
)


def test_rejection_reason_is_first_failed_validation_rule(spark, data):
    cases = [
        (data.message(None, topic="Launch"), "unknown_topic"),
        *(
            (data.message(payload), "bad_json")
            for payload in (
                None,
                b"",
                b" ",
                b"null",
                b"7",
                b"os=1",
                b"{" + VALID_FIELDS,
            )
        ),
        (data.message(b"[{" + VALID_FIELDS + b"}]"), "bad_json"),
        (data.message(b"{" + VALID_FIELDS.replace(b'"', b"'") + b"}"), "bad_json"),
        (data.message(b"{" + VALID_FIELDS + b',"mac":"\xff"}'), "bad_json"),
        (data.message(b"{" + VALID_FIELDS + b',"x":NaN}'), "bad_json"),
        (data.message(b"{}"), "bad_os"),
        *(
            (data.event("launch", None, os=os, appid=""), "bad_os")
            for os in (3, "android", " 1", 1.5, None, ABSENT)
        ),
        *(
            (data.event("launch", None, appid=appid), "no_appid")
            for appid in ("", None, ABSENT)
        ),
        *(
            (data.event("launch", device_id, event_id=""), "no_device")
            for device_id in ("", "00-00", None, ABSENT)
        ),
        (data.event("launch", ABSENT, os=2, oaid="p"), "no_device"),
        *(
            (data.event("launch", "p", event_id=n, ts=""), "bad_event_id")
            for n in (-1, 1.5, "1\n", 10**18, "", None)
        ),
        *(
            (data.event("pay", "p", ts=ts, amount=""), "bad_ts")
            for ts in ("2024-02-30 00:00:00", 1700000000, None)
        ),
        *(
            (data.event("pay", "p", amount=amount), "bad_amount")
            for amount in ("6,00", 1e16, True, [1], None, ABSENT)
        ),
        (data.event("launch", "p", amount="free"), None),
        (data.event("pay", "p", os="2", appid=7, event_id="9" * 18, amount=-3), None),
        (data.message(b'{"amount":{"x":1,"x":2},' + VALID_FIELDS + b"}"), None),
        (
            data.message(b'{"amount":{"x":1,"x":2},' + VALID_FIELDS + b"}", "pay"),
            "bad_amount",
        ),
        (
            data.message(
                b'{"amount":{"x":1,"x":2},' + VALID_FIELDS + b',"amount":6}', "pay"
            ),
            None,
        ),
        (
            data.message(
                b'{"amount":6,' + VALID_FIELDS + b',"amount":{"x":1,"x":2}}', "pay"
            ),
            "bad_amount",
        ),
        (data.message(b" {" + VALID_FIELDS + b"} trailing text"), None),
    ]
    validated_df = validate_messages(Tables(spark, data.write()).messages())
    assert to_tuples(validated_df, "msg_id", "reason") == [
        (message["msg_id"], reason) for message, reason in cases
    ]


def test_decoding_preserves_field_values(spark, data):
    data.event(
        "pay",
        " Ph ",
        os=2,
        appid=12,
        idfa="00-00",
        deviceModel='样机 "9"',
        ip="a",
        ipAddress="b",
        externalip="c",
    )
    (event,) = to_records(decode_events(Tables(spark, data.write()).messages()))
    assert event == {
        **{
            "event_id": 1,
            "msg_id": 1,
            "arrived_at": START,
            "kind": "pay",
            "ts": START,
            "os": 2,
            "appid": "12",
        },
        **{
            "device_key": "12- Ph ",
            "uuid": " Ph ",
            "idfa": "00-00",
            "model": '样机 "9"',
            "ip": "b",
            "external_ip": "c",
        },
        **{
            "amount": Decimal("1.00"),
            **dict.fromkeys(["imei", "oaid", "androidid", "mac"]),
        },
    }


def test_decoding_uses_last_duplicate_json_key_and_preserves_decimal_precision(
    spark, data
):
    data.message(
        b"{"
        + VALID_FIELDS
        + b',"appid":"last","sdk":{"appid":"nested"},"amount":9007199254740993.01}',
        "pay",
    )
    events_df = decode_events(Tables(spark, data.write()).messages(), "appid", "amount")
    assert to_tuples(events_df) == [("last", Decimal("9007199254740993.01"))]


def test_decoding_keeps_first_valid_message_per_event(spark, data):
    data.event(
        "launch", "invalid first try", event_id=7, ts="", arrived=time_at(seconds=0)
    )
    data.event("launch", "later resend", event_id=7, arrived=time_at(seconds=2))
    data.event("launch", "kept", event_id="007", arrived=time_at(seconds=1))
    data.event(
        "reg", "same time, higher msg_id", event_id=7, arrived=time_at(seconds=1)
    )
    assert to_tuples(
        decode_events(Tables(spark, data.write()).messages(), "event_id", "oaid")
    ) == [(7, "kept")]


def test_accept_unstamped_allows_missing_but_not_malformed_event_id_and_ts(spark, data):
    for seconds in (1, 2):
        data.event(
            "launch", "p", arrived=time_at(seconds=seconds), event_id=ABSENT, ts=ABSENT
        )
    data.event("launch", "p", arrived=time_at(seconds=3), event_id=1)
    data.event("launch", "p", event_id="x")
    data.event("launch", "p", ts="x")
    validated_df = validate_messages(
        Tables(spark, data.write()).messages(), accept_unstamped=True
    )
    assert to_tuples(validated_df.filter("is_valid"), "event_id", "ts") == [
        (1 - 2**63, time_at(seconds=1)),
        (2 - 2**63, time_at(seconds=2)),
        (1, START),
    ]
    assert to_tuples(validated_df.filter("NOT is_valid"), "reason") == [
        ("bad_event_id",),
        ("bad_ts",),
    ]


def test_payload_is_parsed_once_with_extra_parse_for_payment_amount(spark, data):
    with temporary_settings(spark, {"spark.sql.debug.maxToStringFields": "200"}):
        plan = (
            decode_events(Tables(spark, data.write()).messages())
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )
    assert (plan.count("from_json("), plan.count("from_json(StructField(amount")) == (
        2,
        1,
    )


@pytest.fixture
def with_copies(spark, data):
    """Return validation results for 43 distinct messages, four of which appear twice."""
    sent_messages = [data.event("launch", f"p{n % 5}") for n in range(40)]
    data.event("launch", "another phone", arrived=time_at(seconds=-1), event_id=1)
    data.add("device_messages", **sent_messages[1])
    data.event("launch", "p", event_id=99)
    for msg_id in (99, 99, None, None):
        data.message(b"{", msg_id=msg_id)
    return validate_messages(Tables(spark, data.write()).messages())


def test_deduplication_of_large_input_shuffles_only_duplicated_messages(
    with_copies, tiny_tasks, monkeypatch
):
    shuffled_row_counts = []

    def first_per_key_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return first_per_key(df, *args)

    monkeypatch.setattr(messages, "first_per_key", first_per_key_spy)
    assert_tables_equal(
        deduplicate_messages(with_copies),
        first_per_key(with_copies, DEDUP_KEY, ARRIVAL_ORDER),
    )
    assert shuffled_row_counts == [8]


def test_deduplication_is_exact_with_saturated_bloom_filter(
    with_copies, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(bloom, "_BROADCAST_WORDS", 1)
    duplicated_df = with_copies.union(with_copies.filter("msg_id <= 30"))
    deduplicated_df = deduplicate_messages(duplicated_df)
    assert deduplicated_df.count() == 43
    assert_tables_equal(
        deduplicated_df, first_per_key(with_copies, DEDUP_KEY, ARRIVAL_ORDER)
    )
