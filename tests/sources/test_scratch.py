from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tapledger.session import run_concurrently, temporary_settings
from tapledger.sources.scratch import (
    new_scratch_path,
    stage,
    stage_outcome,
    staging_scope,
)
from tapledger.sources.sizing import (
    is_small,
    prefilter_by_keys,
    estimate_source_bytes,
    target_partition_bytes,
)
from tests.support.frames import get_physical_plan


def get_input_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def fake_cluster_session(checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_cluster_checkpoint_dir():
    assert new_scratch_path(
        fake_cluster_session("hdfs:///shared/"), "events"
    ).startswith("hdfs:///shared/tapledger/events-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session(None), "events")


def test_staging_scope_cleans_up_its_own_tables_across_threads(spark):
    unscoped_dir = get_input_folder(stage(spark.range(1), "outside"))
    with staging_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_input_folder(stage(spark.range(1), "inside"))
        )
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


@pytest.mark.parametrize(
    ("setting", "size"),
    [("100", 100), ("2k", 2048), ("64MB", 64 << 20), ("1g", 1 << 30)],
)
def test_target_partition_bytes_uses_session_config(spark, setting, size):
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": setting}
    ):
        assert target_partition_bytes(spark) == size


def test_staged_result_is_readable_after_intermediate_tables_are_deleted(spark):
    intermediate_dirs = []

    def build_result():
        intermediate_df = stage(spark.range(3), "step")
        intermediate_dirs.append(get_input_folder(intermediate_df))
        return intermediate_df

    assert stage_outcome(spark, build_result, "outcome").count() == 3
    assert not intermediate_dirs[0].exists()


def test_source_of_unknown_size_is_not_small(spark):
    assert is_small(spark.range(10))
    assert not is_small(spark.sparkContext.parallelize([(1,)]).toDF("id bigint"))


def test_keys_are_broadcast_only_within_target_partition_size(
    spark, tiny_tasks, monkeypatch
):
    history_df = spark.range(100_000)
    assert (
        estimate_source_bytes(prefilter_by_keys(history_df, spark.range(10), ["id"]))
        < estimate_source_bytes(history_df) / 100
    )
    monkeypatch.setattr("tapledger.sources.sizing.stage", lambda df, purpose: df)
    filtered_df = prefilter_by_keys(history_df, spark.range(10), ["id"])
    assert (
        "BroadcastHashJoin" in get_physical_plan(filtered_df)
        and filtered_df.count() == 10
    )
    assert prefilter_by_keys(history_df, spark.range(200), ["id"]) is history_df
    assert (
        prefilter_by_keys(
            history_df, spark.range(10).selectExpr("CAST(id AS int)"), ["id"]
        ).count()
        == 10
    )
    assert (
        prefilter_by_keys(
            history_df.selectExpr("CAST(id AS int)"), spark.range(10), ["id"]
        ).count()
        == 10
    )
