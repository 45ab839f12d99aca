"""Compare the skew-safe operators with brute-force results on data where one key holds half the rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tapledger.functions.times import shift_timestamp
from tapledger.operators.grouping import first_per_key, salted_join
from tapledger.operators.hot_keys import split_hot_keys, build_hot_key_predicate
from tapledger.operators.quantiles import exact_percentiles
from tapledger.operators.scan import (
    next_non_null,
    previous_non_null,
    scan,
    sum_following,
    sum_before,
)
from tapledger.operators.timeline import (
    sum_covering_ranges,
    summarize_facts_in_range,
    join_latest_fact,
)
from tapledger.session import temporary_settings
from tests.support.compare import to_records, to_tuples
from tests.support.data import time_at
from tests.support.frames import make_stored_df

SPAN = timedelta(minutes=5)


@pytest.fixture(params=["whole groups", "hot groups in pieces"])
def either_path(request):
    if request.param == "hot groups in pieces":
        request.getfixturevalue("tiny_tasks")


def make_skewed_rows(count: int, seed: int) -> list[tuple]:
    """Generate skewed (id, key, ts, value) rows. Null is also a hot key, most values are null, and many timestamps tie."""
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"key{rng.randrange(40)}"]),
            time_at(minutes=rng.choice([7, rng.randrange(60)])),
            rng.randrange(-5, 50) if rng.random() < 0.1 else None,
        )
        for row_id in range(count)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return make_skewed_rows(600, seed=1)


@pytest.fixture(scope="module")
def table(spark, rows):
    return make_stored_df(spark, rows, "id bigint, key string, ts timestamp, value int")


@pytest.fixture(scope="module")
def fact_rows() -> list[tuple]:
    return sorted(make_skewed_rows(300, seed=2), key=lambda row: (row[2], row[0]))


@pytest.fixture(scope="module")
def facts(spark, fact_rows):
    return make_stored_df(
        spark, fact_rows, "tie bigint, key string, ts timestamp, value int"
    ).withColumn("fact", F.col("tie"))


def largest_partition_share(rows) -> float:
    sizes = [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_scan_aggregates_preceding_and_following_rows(table, rows, either_path):
    groups = defaultdict(list)
    for row_id, key, _, value in sorted(rows, key=lambda row: (row[2], row[0])):
        groups[key].append((row_id, value))
    expected = []
    for group in groups.values():
        for index, (row_id, _) in enumerate(group):
            preceding = [value for _, value in group[:index] if value is not None]
            following = [value for _, value in group[index + 1 :] if value is not None]
            expected.append(
                (
                    row_id,
                    (preceding or [None])[-1],
                    (following or [None])[0],
                    sum(preceding),
                    sum(following),
                )
            )

    value = F.col("value")
    aggregates = {
        "a": previous_non_null(value),
        "b": next_non_null(value),
        "c": sum_before(value),
        "d": sum_following(value),
    }
    assert to_tuples(
        scan(table, ["key"], ["ts", "id"], **aggregates), "id", *aggregates
    ) == sorted(expected)


def test_join_latest_fact_matches_as_of_join(
    table, rows, facts, fact_rows, either_path
):
    expected = [
        (
            row_id,
            (
                [None]
                + [fact[0] for fact in fact_rows if fact[1] == key and fact[2] <= ts]
            )[-1],
        )
        for row_id, key, ts, _ in rows
    ]
    assert (
        to_tuples(join_latest_fact(table, facts, ["key"], F.col("ts")), "id", "latest")
        == expected
    )


def test_summarize_facts_in_range_uses_inclusive_bounds(
    table, rows, facts, fact_rows, either_path
):
    expected = []
    for row_id, key, ts, _ in rows:
        ids_in_range = [
            fact[0]
            for fact in fact_rows
            if fact[1] == key and ts - SPAN <= fact[2] <= ts
        ]
        expected.append(
            (
                row_id,
                len(ids_in_range),
                (ids_in_range or [None])[0],
                (ids_in_range or [None])[-1],
            )
        )
    actual_df = summarize_facts_in_range(
        table, facts, ["key"], shift_timestamp("ts", -SPAN), F.col("ts")
    )
    assert to_tuples(actual_df, "id", "fact_count", "earliest", "latest") == expected


def test_sum_covering_ranges_adds_weights_of_ranges_containing_each_fact(
    table, rows, facts, fact_rows, either_path
):
    expected = [
        (
            fact_id,
            sum(
                row[0]
                for row in rows
                if row[1] == key and row[2] <= ts <= row[2] + SPAN
            ),
        )
        for fact_id, key, ts, _ in fact_rows
    ]
    totals_df = sum_covering_ranges(
        facts,
        table,
        ["key"],
        F.col("ts"),
        shift_timestamp("ts", SPAN),
        weight=F.col("id"),
    )
    assert to_tuples(totals_df) == sorted(expected)


def test_exact_percentiles(table, rows, either_path):
    groups = defaultdict(list)
    for _, key, _, value in rows:
        if value is not None:
            groups[key].append(value)
    expected = {
        key: [
            sorted(group)[math.ceil(len(group) * percentile / 100) - 1]
            for percentile in (50, 90)
        ]
        for key, group in groups.items()
    }
    actual = to_records(exact_percentiles(table, ["key"], "value", p50=50, p90=90))
    assert {row["key"]: [row["p50"], row["p90"]] for row in actual} == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, table, tiny_tasks, how):
    dim_df = make_stored_df(
        spark,
        [("hot", 1), ("hot", 2), ("key3", 3), (None, 4), ("unused", 5)],
        "key string, extra int",
    )
    assert to_tuples(salted_join(table, dim_df, ["key"], how)) == to_tuples(
        table.join(dim_df, "key", how)
    )


def test_salted_join_matches_hot_keys_of_different_types(spark, tiny_tasks):
    fact_df = make_stored_df(
        spark, [(n, 7 if n % 2 else n) for n in range(3000)], "id int, key int"
    )
    dim_df = make_stored_df(
        spark, [(7, "hot"), (8, "rare"), (2**40, "unused")], "key bigint, name string"
    )
    assert to_tuples(salted_join(fact_df, dim_df, ["key"])) == to_tuples(
        fact_df.join(dim_df, "key")
    )


def test_first_per_key(table, rows):
    first_ids = {}
    for row_id, key, _, _ in sorted(rows, key=lambda row: (row[2], row[0])):
        first_ids.setdefault(key, row_id)
    sizes = Counter(row[1] for row in rows)
    actual = to_records(
        first_per_key(table, ["key"], ["ts", "id"], F.count("*").alias("size"))
    )
    assert {row["key"]: (row["id"], row["size"]) for row in actual} == {
        key: (first_ids[key], sizes[key]) for key in first_ids
    }


def test_hot_key_is_split_across_partitions_even_with_identical_timestamps(
    spark, tiny_tasks
):
    tied_rows = [(n, "hot" if n < 3000 else str(n), time_at()) for n in range(4000)]
    skewed_df = make_stored_df(spark, tied_rows, "id bigint, key string, ts timestamp")
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, spark_conf):
        numbered_df = scan(
            skewed_df, ["key"], ["ts", "id"], position=sum_before(F.lit(1))
        )
        assert largest_partition_share(numbered_df.filter("position >= 0")) < 0.4
        assert (
            largest_partition_share(
                salted_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            )
            < 0.4
        )


def test_uniformly_distributed_keys_are_not_hot(spark, tiny_tasks):
    uniform_df = spark.range(5000).selectExpr("id", "id DIV 10 AS key")
    assert (
        build_hot_key_predicate(uniform_df, ["key"]) is None
        and split_hot_keys(uniform_df, ["key"], ["id"]) is None
    )


def test_sparse_sample_splits_hot_key_into_balanced_contiguous_ranges(spark):
    # All rows have the same timestamp, so they can only be split by id.
    skewed_df = spark.range(3_000_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "timestamp_micros(1001) AS ts"
    )
    splits = split_hot_keys(skewed_df, ["key"], ["ts", "id"])
    buckets = skewed_df.groupBy(F.when(splits.is_hot, splits.piece).alias("piece"))
    (cold_bucket, *_, cold_row_count), *hot_buckets = to_tuples(
        buckets.agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert (cold_bucket, cold_row_count) == (None, 2_000_000)
    assert all(previous[2] < current[1] for previous, current in pairwise(hot_buckets))
    assert max(size for *_, size in hot_buckets) < 50_000
