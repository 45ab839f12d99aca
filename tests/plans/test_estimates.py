"""Check that each estimate is within its documented error bound of the exact result."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tapledger.operators.frequent import estimate_frequent_values
from tapledger.plain_sql import plain_sql
from tapledger.plans.estimates.audiences import (
    approx_active_devices,
    approx_channel_overlap,
    estimate_devices_per_period,
)
from tapledger.plans.estimates.spending import approx_payer_value_quantiles
from tapledger.plans.estimates.traffic import (
    approx_heavy_addresses,
    approx_known_device_filter,
)
from tests.support.compare import to_records, run_sql, to_tuples

LOG_ROWS_SQL = plain_sql("device_log_rows")


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, samples, awkward_dir, data) -> str:
    return {
        "sample": str(samples / "sf0.1"),
        "awkward": awkward_dir,
        "empty": data.write(),
    }[request.param]


def index_by_key(table, key_length: int) -> dict:
    return {
        row[:key_length]: row[key_length:]
        for row in (tuple(record.values()) for record in to_records(table))
    }


def test_active_devices_per_period_are_estimated_from_stored_sketches(
    spark, data_dir, output_dir
):
    exact_sql = f"""
        SELECT appid, channel_id, period, date_trunc(period, day)::DATE, count(*), count(DISTINCT device_key)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM ({LOG_ROWS_SQL}) WHERE log_kind = 'launch')
        GROUP BY ALL
    """
    expected = index_by_key(run_sql(data_dir, exact_sql), 4)
    actual = index_by_key(approx_active_devices(spark, data_dir, output_dir), 4)
    assert actual.keys() == expected.keys()
    for period_key, (launch_count, device_count) in expected.items():
        assert actual[period_key] == (
            launch_count,
            pytest.approx(device_count, rel=0.05, abs=2),
        )
    assert (
        index_by_key(
            estimate_devices_per_period(
                spark.read.parquet(f"{output_dir}/device_sketches")
            ),
            4,
        ).keys()
        == actual.keys()
    )


def test_channel_reach_and_overlap(spark, data_dir):
    reach_sql = f"""
        SELECT channel_id, list(DISTINCT os || person)
        FROM (SELECT *, IF(os = 1, oaid, idfa) AS person FROM ({plain_sql("all_clicks")}))
        WHERE channel_id IS NOT NULL AND regexp_matches(person, '[^0:. -]')
        GROUP BY ALL
    """
    reach = {
        channel: set(ids) for channel, ids in to_tuples(run_sql(data_dir, reach_sql))
    }
    actual = index_by_key(approx_channel_overlap(spark, data_dir), 2)
    assert actual.keys() == set(combinations(sorted(reach), 2))
    for (a, b), (reach_a, reach_b, overlap) in actual.items():
        assert (reach_a, reach_b) == pytest.approx(
            (len(reach[a]), len(reach[b])), rel=0.05, abs=2
        )
        assert overlap == pytest.approx(
            len(reach[a] & reach[b]), abs=max(2, 0.03 * len(reach[a] | reach[b]))
        )


def test_heavy_hitter_ip_addresses(spark, data_dir):
    exact_sql = "SELECT sender_ip, count(*) FROM device_messages WHERE regexp_matches(sender_ip, '[^0:. -]') GROUP BY ALL"
    exact_counts = dict(to_tuples(run_sql(data_dir, exact_sql)))
    actual = dict(to_tuples(approx_heavy_addresses(spark, data_dir)))
    error_bound = sum(exact_counts.values()) / 1000
    assert {
        address for address, count in exact_counts.items() if count >= 2 * error_bound
    } <= actual.keys()
    for address, estimate in actual.items():
        assert (
            exact_counts[address] >= error_bound
            and abs(estimate - exact_counts[address]) <= error_bound
        )


def test_merging_many_full_sketches_preserves_heavy_hitters(spark):
    df = spark.range(600_000, numPartitions=300)
    value = F.expr("CASE WHEN id % 3 = 0 THEN -1 WHEN id < 60000 THEN -2 ELSE id END")
    actual = dict(
        to_tuples(estimate_frequent_values(df, value, min_share=0.05, max_error=0.01))
    )
    assert actual == pytest.approx({-1: 200_000, -2: 40_000}, abs=6000)


def test_known_device_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    exact_sql = f"""
        SELECT device_key, count(*), device_key IN (SELECT device_key FROM ({LOG_ROWS_SQL}) WHERE log_kind = 'active')
        FROM ({plain_sql("decode_messages")})
        GROUP BY device_key
    """
    expected = index_by_key(run_sql(data_dir, exact_sql), 2)
    actual = index_by_key(approx_known_device_filter(spark, data_dir), 2)
    assert actual.keys() == expected.keys()
    assert all(
        actual[device] == (True,)
        for device, (is_known,) in expected.items()
        if is_known
    )
    false_positive_flags = [
        actual[device][0] for device, (is_known,) in expected.items() if not is_known
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_payer_value_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT appid, os, list(value)
        FROM (SELECT appid, os, device_key, sum(amount) AS value FROM ({LOG_ROWS_SQL}) GROUP BY ALL HAVING value > 0)
        GROUP BY ALL
    """
    expected = index_by_key(run_sql(data_dir, exact_sql), 2)
    actual = index_by_key(approx_payer_value_quantiles(spark, data_dir), 2)
    assert actual.keys() == expected.keys()
    for group_key, (values,) in expected.items():
        count, *estimates = actual[group_key]
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * count - 1
            )
