"""Validate queries with no plain SQL equivalent against brute-force results or held-out ground truth."""

from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tapledger.plain_sql import plain_sql
from tapledger.plans.attribution.markov import markov_channel_credit
from tapledger.plans.attribution.probabilistic import probabilistic_attribution
from tapledger.plans.fraud.identities import device_farm_core
from tapledger.plans.reports.overlap import cross_app_overlap
from tests.operators.test_graphs import brute_force_core
from tests.support.compare import assert_matches_sql, to_records, run_sql, to_tuples
from tests.support.data import START, time_at


def is_void(value: str | None) -> bool:
    return not (value or "").strip("0-:. ")


def click_paths(data_dir: str) -> dict[str, list[list]]:
    """Return each user's path, grouped by app: None (start state), clicked channels, then a conversion flag."""

    def get_user_key(row: dict) -> tuple:
        return row["os"], row["appid"], {1: row["oaid"], 2: row["idfa"]}.get(row["os"])

    activations_sql = (
        f"FROM ({plain_sql('all_log_rows')}) WHERE log_kind = 'active' ORDER BY ts"
    )
    activations = to_records(run_sql(data_dir, activations_sql))
    conversion_times = {get_user_key(row): row["ts"] for row in reversed(activations)}
    channels_by_user = defaultdict(list)
    for click in to_records(
        run_sql(
            data_dir, f"FROM ({plain_sql('all_clicks')}) ORDER BY click_ts, click_id"
        )
    ):
        user_key = get_user_key(click)
        path_end = conversion_times.get(user_key, activations[-1]["ts"])
        if (
            user_key[1] is not None
            and not is_void(user_key[2])
            and click["click_ts"] <= path_end
        ):
            channels_by_user[user_key].append(
                "0" if click["channel_id"] is None else click["channel_id"]
            )
    paths_by_app = defaultdict(list)
    for user_key, path in channels_by_user.items():
        paths_by_app[user_key[1]].append([None, *path, user_key in conversion_times])
    return paths_by_app


def conversion_probability(
    paths: list[list], removed_channel: str | None = None
) -> float:
    """Compute the conversion probability by iterating the Markov chain until nearly all mass is absorbed."""
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    mass, converted_mass = {None: 1.0}, 0.0
    while sum(mass.values()) > 1e-13:
        next_mass = Counter()
        for (state, target), count in transition_counts.items():
            next_mass[target] += mass.get(state, 0) * count / outgoing_counts[state]
        converted_mass += next_mass[True]
        mass = {
            state: prob
            for state, prob in next_mass.items()
            if isinstance(state, str) and state != removed_channel
        }
    return converted_mass


@pytest.fixture(params=["sample", "awkward, hot groups in pieces"])
def data_dir(request, samples, awkward_dir) -> str:
    if request.param == "sample":
        return str(samples / "sf0.01")
    request.getfixturevalue("tiny_tasks")
    return awkward_dir


def test_markov_credit_matches_brute_force(spark, data_dir):
    expected = {
        (app, channel): pytest.approx(
            (
                sum(channel in path for path in paths),
                conversion_probability(paths),
                conversion_probability(paths, channel),
            )
        )
        for app, paths in click_paths(data_dir).items()
        for channel in {state for path in paths for state in path[1:-1]}
    }
    assert {
        row[:2]: row[2:] for row in to_tuples(markov_channel_credit(spark, data_dir))
    } == expected


def test_markov_probability_is_exactly_zero_when_conversion_is_unreachable(spark, data):
    for minutes, channel in enumerate("aba"):
        data.click(time_at(minutes=minutes), "1", channel, oaid="converts")
    data.click(START, "1", "a", oaid="stays away", appid="unloved")
    data.log("active", "converts", time_at(minutes=2))
    actual = to_tuples(
        markov_channel_credit(spark, data.write()),
        "appid",
        "channel_id",
        "probability_without",
    )
    assert actual == [("app", "a", 0.0), ("app", "b", 0.5), ("unloved", "a", 0.0)]


def test_device_farm_core_matches_brute_force(spark, data_dir):
    launches = to_records(
        run_sql(
            data_dir, f"FROM ({plain_sql('device_log_rows')}) WHERE log_kind = 'launch'"
        )
    )
    edges = {
        ((row["device_key"], row["appid"]), row["external_ip"]) for row in launches
    }
    edges = {(device, ip) for device, ip in edges if not is_void(ip)}
    degree, core_degree = (
        Counter(device for device, _ in pairs)
        for pairs in (edges, brute_force_core(edges, 3, 5))
    )
    assert core_degree
    assert to_tuples(device_farm_core(spark, data_dir)) == sorted(
        (*d, core_degree[d], degree[d]) for d in core_degree
    )


def test_app_overlap_matches_sql_when_device_apps_are_split_into_blocks(
    spark, awkward_dir
):
    assert_matches_sql(
        cross_app_overlap(spark, awkward_dir, block_size=2),
        "cross_app_overlap",
        awkward_dir,
    )


def test_click_probability_depends_on_recency_and_ip_click_volume(spark, data):
    for name, ts in [
        ("quiet", time_at(minutes=-2)),
        ("stale", time_at(days=-6)),
        ("crowded", time_at(minutes=-2)),
    ]:
        data.log("active", name, external_ip=name)
        data.click(ts, name, external_ip=name)
    for hours in range(1, 500):
        data.click(time_at(hours=-hours), "stranger", external_ip="crowded")
    data.log("active", "void address", external_ip="0.0.0.0")
    data.click(START, "1", external_ip="0.0.0.0")
    data.log("active", "confirmed", external_ip="elsewhere")
    data.click(START, "1", oaid="confirmed")

    predictions = to_records(probabilistic_attribution(spark, data.write()))
    rows_by_device = {
        row["device_key"].removeprefix("app-"): row for row in predictions
    }
    assert {
        name: (row["plan_id"], row["candidate_count"])
        for name, row in rows_by_device.items()
    } == {
        "quiet": ("quiet", 1),
        "stale": ("stale", 1),
        "crowded": ("crowded", 169),
        "void address": ("0", 0),
    }
    probs = {name: row["click_probability"] for name, row in rows_by_device.items()}
    assert (
        probs["quiet"] > 0.99 > max(probs["stale"], probs["crowded"])
        and probs["void address"] == 0
    )
    assert probs["stale"] + rows_by_device["stale"][
        "organic_probability"
    ] == pytest.approx(1)


def test_high_probability_clicks_match_held_out_identifiers(spark, samples, data):
    sample_dir = samples / "sf0.1"
    ground_truth_sql = f"""
        WITH requests AS (FROM ({plain_sql("past_activations")}) WHERE os = 2)
        SELECT request_id, click_id FROM ({plain_sql("click_candidates")}) WHERE match_key = 'idfa'
    """
    ground_truth = set(to_tuples(run_sql(str(sample_dir), ground_truth_sql)))
    held_out = {device for device, _ in ground_truth}
    for table in ("active_log", "android_click_log", "ios_click_log"):
        data.rows[table] = pq.read_table(sample_dir / f"{table}.parquet").to_pylist()
    for row in data.rows["active_log"]:
        row["idfa_md5"] = None

    # Clicks without an identifier have no ground truth: they may or may not belong to the device.
    verifiable_ids = {
        row["click_id"]
        for row in data.rows["ios_click_log"]
        if not is_void(row["idfa_md5"])
    }
    predictions = to_records(probabilistic_attribution(spark, data.write()))
    predictions = [
        row
        for row in predictions
        if row["device_key"] in held_out and row["click_id"] in verifiable_ids
    ]

    def precision(rows: list[dict]) -> float:
        return sum(
            (row["device_key"], row["click_id"]) in ground_truth for row in rows
        ) / len(rows)

    confident_predictions = [
        row for row in predictions if row["click_probability"] >= 0.5
    ]
    assert len(confident_predictions) > 0.5 * len(held_out)
    assert precision(confident_predictions) > 0.95
    assert (
        precision([row for row in predictions if row["click_probability"] < 0.2]) < 0.5
    )
