from pathlib import Path

from pyspark.sql import functions as F

from tapledger.sources.batches import AppendTable, OverwriteTable, StateTable
from tapledger.streaming.job import sum_by_key
from tests.support.compare import to_tuples

SCHEMA = "key string, n bigint"


def one_row(spark, key: str, n: int = 1):
    return spark.sql("SELECT :key AS key, :n AS n", args={"key": key, "n": n})


def list_folders(path: str) -> set[str]:
    return {entry.name for entry in Path(path).iterdir()}


def simulate_failed_commit(df, path: str) -> None:
    """Write data files without a _SUCCESS marker to simulate a failed commit."""
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)


def test_committed_batch_is_not_overwritten(spark, output_dir):
    table = AppendTable(spark, output_dir, SCHEMA)
    assert table.read().isEmpty()
    table.write_batch(one_row(spark, "first"), 0)
    table.write_batch(one_row(spark, "replay"), 0)
    assert to_tuples(table.read()) == [("first", 1)]


def test_uncommitted_batch_is_ignored_then_overwritten(spark, output_dir):
    table = AppendTable(spark, output_dir, SCHEMA, partition_by=["key"])
    table.append(one_row(spark, "first"))
    simulate_failed_commit(one_row(spark, "half"), f"{output_dir}/batch=1")
    assert to_tuples(table.read()) == [("first", 1)]
    table.append(one_row(spark, "second"))
    assert to_tuples(table.read()) == [("first", 1), ("second", 1)]


def test_only_missing_keys_are_appended(spark, output_dir):
    table = AppendTable(spark, output_dir, SCHEMA)
    both_df = one_row(spark, "a").union(one_row(spark, "b"))
    appended = [
        to_tuples(table.append_missing(df, ["key"]), "key")
        for df in (one_row(spark, "a"), both_df, both_df)
    ]
    assert appended == [[("a",)], [("b",)], []]
    assert list_folders(output_dir) == {"batch=0", "batch=1"}


def test_compaction_limits_directory_count_and_preserves_rows_across_restarts(
    spark, output_dir
):
    for batch_ids in (range(0, 8), range(7, 13)):
        table = AppendTable(
            spark, output_dir, SCHEMA, partition_by=["key"], merge_every=2
        )
        for batch_id in batch_ids:
            table.write_batch(one_row(spark, "ab"[batch_id % 2], batch_id), batch_id)
            assert to_tuples(table.read_batch(batch_id), "n") == [(batch_id,)]
    assert list_folders(output_dir) == {
        "batch=0-3",
        "batch=4-5",
        "batch=6",
        "batch=7",
        "batch=8-11",
        "batch=12",
    }
    # Simulate a compaction that was interrupted before deleting its source batches.
    one_row(spark, "a", 2).write.partitionBy("key").parquet(f"{output_dir}/batch=2")
    assert to_tuples(table.read(), "n", "key") == [(n, "ab"[n % 2]) for n in range(13)]


def test_overwrite_table_retains_previous_version_for_batch_replay(spark, output_dir):
    table = OverwriteTable(spark, output_dir, SCHEMA)
    for batch_id, key in [(0, "first"), (2, "second"), (3, "third"), (3, "repeated")]:
        latest_df = table.replace(one_row(spark, key), batch_id)
    assert to_tuples(latest_df, "key") + to_tuples(table.read(before=3), "key") == [
        ("third",),
        ("second",),
    ]
    assert list_folders(output_dir) == {"batch=2", "batch=3"}


def test_state_updates_apply_once_across_replays_restarts_and_compactions(
    spark, output_dir
):
    def open_table() -> StateTable:
        return StateTable(spark, output_dir, SCHEMA, sum_by_key("key"), compact_every=2)

    open_table().start_from(lambda: one_row(spark, "a", 100))
    open_table().start_from(lambda: one_row(spark, "ignored"))
    for batch_id in range(5):
        for _ in range(2):
            assert to_tuples(open_table().read(before=batch_id)) == [
                ("a", 100 + batch_id)
            ]
            open_table().update(one_row(spark, "a"), batch_id)
    assert to_tuples(open_table().read()) == [("a", 105)]


def test_compaction_drops_expired_rows_and_deletes_only_current_run_directories(
    spark, output_dir
):
    StateTable(spark, output_dir, SCHEMA, sum_by_key("key"), compact_every=2).update(
        one_row(spark, "old"), 0
    )
    table = StateTable(spark, output_dir, SCHEMA, sum_by_key("key"), compact_every=2)
    simulate_failed_commit(one_row(spark, "half"), f"{output_dir}/snapshot=1")
    for batch_id in range(1, 6):
        table.update(one_row(spark, "new"), batch_id, expired=F.col("key") == "old")
    assert to_tuples(table.read()) == [("new", 5)]
    assert list_folders(output_dir) == {
        "batch=0",
        "snapshot=3",
        "batch=4",
        "snapshot=5",
    }
