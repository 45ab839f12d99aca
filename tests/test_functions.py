import hashlib
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tapledger.functions.identifiers import is_usable, normalize_to_md5
from tapledger.functions.measures import as_money, parse_money
from tapledger.functions.times import (
    day_number,
    format_time,
    parse_time,
    seconds_between,
    shift_timestamp,
    utc_date,
    utc_hour,
)
from tests.support.compare import to_records


def assert_evaluates_to(spark, expression, input_type, cases: dict) -> None:
    """Assert that ``expression``, evaluated on column ``x``, maps each key of ``cases`` to its value."""
    input_df = spark.createDataFrame([(value,) for value in cases], f"x {input_type}")
    assert {
        row["x"]: row["y"] for row in to_records(input_df.withColumn("y", expression))
    } == cases


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    out_of_range = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2024-1-1 0:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00\n",
        "2024-01-01",
        "1700000000",
        "",
    ]
    invalid = [*out_of_range, *malformed, None]
    assert_evaluates_to(
        spark,
        parse_time("x"),
        "string",
        {text: parse_utc(text) for text in valid} | dict.fromkeys(invalid),
    )


def test_format_time_uses_utc_and_drops_fractional_seconds(spark):
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-11-03 09:30:00.999",
        "1969-12-31 23:59:59.5",
    ]
    assert_evaluates_to(
        spark,
        format_time("x"),
        "timestamp",
        {parse_utc(text): text.partition(".")[0] for text in timestamps},
    )


def test_date_and_hour_truncation_use_utc(spark):
    before_epoch = parse_utc("1969-12-31 23:59:59.5")
    midnight = parse_utc("2024-03-10 00:00:00")
    assert_evaluates_to(
        spark,
        utc_date("x"),
        "timestamp",
        {before_epoch: date(1969, 12, 31), midnight: date(2024, 3, 10)},
    )
    assert_evaluates_to(
        spark,
        utc_hour("x"),
        "timestamp",
        {before_epoch: parse_utc("1969-12-31 23:00"), midnight: midnight},
    )


def test_day_number_counts_calendar_days_across_year_boundary_and_dst(spark):
    cases = {
        parse_utc("2023-12-31 23:59:59"): 1,
        parse_utc("2024-01-01 00:00:00"): 2,
        parse_utc("2024-03-11 00:00:00"): 72,
    }
    assert_evaluates_to(
        spark,
        day_number("x", F.lit(parse_utc("2023-12-31 23:00:00"))),
        "timestamp",
        cases,
    )


def test_shift_timestamp_uses_24_hour_days_across_dst(spark):
    assert_evaluates_to(
        spark,
        shift_timestamp("x", timedelta(days=-7)),
        "timestamp",
        {parse_utc("2024-03-12 12:00"): parse_utc("2024-03-05 12:00")},
    )


def test_seconds_between_floors_to_whole_seconds(spark):
    start = parse_utc("2024-01-01 00:00:00.7")
    cases = {
        start + timedelta(seconds=seconds): floored
        for seconds, floored in [(0.5, 0), (-0.5, -1), (1, 1), (0, 0)]
    }
    assert_evaluates_to(spark, seconds_between(F.lit(start), "x"), "timestamp", cases)


def test_is_usable_rejects_placeholder_identifiers(spark):
    placeholder_cases = dict.fromkeys(
        ["", " ", "0", "00:00:00", "0.0.0.0", "0000-00"], False
    )
    assert_evaluates_to(
        spark,
        is_usable("x"),
        "string",
        placeholder_cases | dict.fromkeys(["10", "0a0", "\t"], True) | {None: None},
    )


def test_normalize_to_md5_hashes_raw_values_and_is_idempotent(spark):
    raw = [
        "860000000000001",
        " Ünï ",
        "a" * 31,
        "a" * 32 + "\n",
        "a" * 31 + "g",
        "é" * 16,
        "a" * 34,
    ]
    cases = {value: hashlib.md5(value.encode()).hexdigest() for value in raw} | {
        "AB" * 16: "ab" * 16,
        "0" * 32: None,
    }
    assert_evaluates_to(spark, normalize_to_md5("x"), "string", cases)
    assert_evaluates_to(spark, normalize_to_md5(normalize_to_md5("x")), "string", cases)


def test_parse_money_accepts_only_decimal_strings_within_range(spark):
    valid = {
        "6": "6.00",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1e2": "100.00",
        "9" * 16 + ".99": "9" * 16 + ".99",
    }
    invalid = [
        "6,00",
        " 6",
        "free",
        "NaN",
        "٣",
        "",
        "9" * 16 + ".995",
        "1e999999999",
        None,
    ]
    cases = {text: Decimal(amount) for text, amount in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_evaluates_to(spark, parse_money(F.col("x")), "string", cases)


def test_as_money_returns_null_on_overflow(spark):
    assert_evaluates_to(
        spark,
        as_money("x"),
        "decimal(38,2)",
        {Decimal(10) ** 16: None, None: Decimal(0), Decimal(5): Decimal(5)},
    )
