"""Every query with an exact result matches its reference SQL and uses a scalable physical plan."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

import tapledger
from tapledger.catalog import QUERIES
from tests.support.compare import assert_matches_sql
from tests.support.frames import TINY_PARTITION_SETTINGS, get_physical_plan

QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if any(Path(tapledger.__file__).parent.rglob(f"{name}.sql"))
]

# Together, these queries cover every operator that uses a different plan for large inputs.
LARGE_INPUT_QUERIES = {
    "attribute_first_click",
    "attribute_within_app",
    "audit_event_logs",
    "activation_bursts",
    "contested_activations",
    "conversion_funnel",
    "cross_app_overlap",
    "enrich_events",
    "identity_clusters",
    "launch_gaps",
    "multi_touch_credit",
    "plan_scorecard",
    "recognize_returning_phones",
    "repeated_clicks",
    "route_events",
    "stream_attribution_job",
    "stream_pending_events",
}

UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|CollectLimit|\bSample\b"
)


def assert_scalable_plan(df: DataFrame) -> None:
    assert not UNSCALABLE_OPERATORS.findall(get_physical_plan(df))


@pytest.fixture(scope="module")
def checks(
    request, spark, samples, awkward_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, because a single small query leaves most cores idle."""
    data_dirs = {"sample": str(samples / "sf0.01"), "awkward": awkward_dir}
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def check_query(name: str, data_set: str) -> None:
        session = spark.newSession()
        if data_set == "awkward" and name in LARGE_INPUT_QUERIES:
            for setting in TINY_PARTITION_SETTINGS.items():
                session.conf.set(*setting)
        result_df = QUERIES[name](session, data_dirs[data_set])
        assert_matches_sql(result_df, name, data_dirs[data_set])
        assert_scalable_plan(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield {
            (case["name"], case["data_set"]): pool.submit(check_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data_set", ["sample", "awkward"])
def test_query_matches_reference_sql(checks, name, data_set):
    checks[name, data_set].result()
