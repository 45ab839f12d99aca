"""Parquet tables with idempotent writes keyed by batch ID.

Each batch is written to its own directory and is committed only once that directory is complete. A
partially written batch is overwritten on retry.
"""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tapledger.sources import files, parquet
from tapledger.sources.schemas import column_names, conform_to_schema
from tapledger.sources.scratch import stage
from tapledger.sources.sizing import prefilter_by_keys

# Two compaction levels bound write amplification: no row is rewritten more than twice.
_MERGE_LEVELS = 2


class _BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: dict[int, str] = {}

    def remove_own_folders(self, before: int) -> None:
        """Delete directories this instance wrote for batch IDs below ``before``. Output of earlier runs is kept."""
        for batch_id in [batch_id for batch_id in self._written if batch_id < before]:
            self._remove(self._written.pop(batch_id))

    def _remove(self, path: str) -> None:
        file_system, jvm_path = files.hadoop_path(self.spark, path)
        file_system.delete(jvm_path, True)

    def _write(
        self,
        df: DataFrame,
        prefix: str,
        batch_id: int,
        partition_by: Sequence[str] = (),
    ) -> None:
        path = self._folder(prefix, batch_id)
        parquet.write_table(conform_to_schema(df, self.schema), path, partition_by)
        self._written[batch_id] = path

    def _folder(self, prefix: str, batch_id: int | str) -> str:
        return f"{self.path}/{prefix}={batch_id}"

    def _complete(self, prefix: str, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order. Only the latest directory can be incomplete."""
        matches = (
            re.fullmatch(rf"{prefix}=(-?\d+)", name)
            for name in files.list_child_names(self.spark, self.path)
        )
        batch_ids = sorted(int(match[1]) for match in matches if match)
        batch_ids = [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]
        if batch_ids and not parquet.is_complete(
            self.spark, self._folder(prefix, batch_ids[-1])
        ):
            batch_ids.pop()
        return batch_ids

    def _read(self, paths: Sequence[str], **options: str) -> DataFrame:
        if not paths:
            return parquet.empty_dataframe(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).options(**options).parquet(*paths)
        return df.selectExpr(*column_names(self.schema))


class OverwriteTable(_BatchTable):
    """A small table that each batch replaces to carry rows over to the next batch."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, optionally considering only batch IDs below ``before``."""
        return self._read(
            [
                self._folder("batch", batch_id)
                for batch_id in self._complete("batch", before)[-1:]
            ]
        )

    def replace(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Replace the contents with ``df`` unless the batch is already committed, and return the current table."""
        committed_ids = self._complete("batch")
        if batch_id not in committed_ids:
            self._write(df, "batch", batch_id)
            # Retain the previous version in case this batch is retried.
            self.remove_own_folders(before=max(committed_ids, default=0))
        return self.read()


class AppendTable(_BatchTable):
    """An append-only table, such as a log, laid out as ``batch=N/[partition directories]``.

    If ``merge_every`` is set, that many directories written by this instance are compacted into ``batch=FIRST-LAST``,
    and that many of those are compacted once more. At 50, a five-second trigger leaves seven directories per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        merge_every: int | None = None,
    ):
        super().__init__(spark, path, schema)
        self.partition_by = partition_by
        self.merge_every = merge_every
        self._unmerged: list[list[tuple[int, int]]] = [[] for _ in range(_MERGE_LEVELS)]

    def read(self) -> DataFrame:
        """Read all committed batches."""
        matches = (
            re.fullmatch(r"batch=(\d+)-(\d+)", name)
            for name in files.list_child_names(self.spark, self.path)
        )
        compacted_ranges = [
            (int(match[1]), int(match[2])) for match in matches if match
        ]
        paths, max_covered_id = [], None
        # An interrupted compaction leaves its inputs behind, so skip ranges that are already covered.
        for first_id, last_id in sorted(
            [*compacted_ranges, *((n, n) for n in self.batches())],
            key=lambda r: (r[0], -r[1]),
        ):
            if max_covered_id is None or last_id > max_covered_id:
                paths.append(self._span_folder(first_id, last_id))
                max_covered_id = last_id
        return self._read(paths, basePath=self.path)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed, uncompacted batch IDs in ascending order. The latest batch is never compacted."""
        return self._complete("batch", before)

    def is_new(self) -> bool:
        """Return whether the table has no committed batches."""
        return not self.batches()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is committed and not yet compacted."""
        return parquet.is_complete(self.spark, self._folder("batch", batch_id))

    def read_batch(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, which must be among those returned by :meth:`batches`."""
        return self._read(
            [self._folder("batch", batch_id) for batch_id in batch_ids],
            basePath=self.path,
        )

    def write_batch(self, df: DataFrame, batch_id: int, at_once: bool = False) -> None:
        """Write ``df`` as a batch, unless that batch is already committed.

        ``at_once`` publishes the directory by renaming it after the write, so streaming readers see no partial batch.
        """
        if self.has_batch(batch_id):
            return
        if at_once:
            self._written[batch_id] = self._write_at_once(df, batch_id, batch_id)
        else:
            self._write(df, "batch", batch_id, self.partition_by)
        if self.merge_every:
            self._merge_full_levels()
            self._unmerged[0].append((batch_id, batch_id))

    def append(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next batch and return the stored rows."""
        batch_id = max(self.batches(), default=-1) + 1
        self.write_batch(df, batch_id)
        return self.read_batch(batch_id)

    def missing(self, df: DataFrame, key: Sequence[str]) -> DataFrame | None:
        """Return the rows whose key is not in the table, or None if the table has batches and no rows are new."""
        if self.is_new():
            return df
        df = stage(df.join(self.read(), list(key), "left_anti"), "missing-rows")
        return None if df.isEmpty() else df

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append and return the rows of ``df`` whose key is not in the table."""
        new_rows = self.missing(df, key)
        return (
            parquet.empty_dataframe(self.spark, self.schema)
            if new_rows is None
            else self.append(new_rows)
        )

    def _merge_full_levels(self) -> None:
        compacted_ranges = []
        for pending_ranges in self._unmerged:
            pending_ranges += compacted_ranges
            if len(pending_ranges) < self.merge_every:
                return
            source_paths, compacted_ranges = [
                self._span_folder(*r) for r in pending_ranges
            ], [(pending_ranges[0][0], pending_ranges[-1][1])]
            self._write_at_once(
                self._read(source_paths, basePath=self.path), *compacted_ranges[0]
            )
            for source_path in source_paths:
                self._remove(source_path)
            self._written = {
                batch_id: path
                for batch_id, path in self._written.items()
                if path not in source_paths
            }
            pending_ranges.clear()

    def _write_at_once(self, df: DataFrame, first_id: int, last_id: int) -> str:
        temp_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        target_path = self._span_folder(first_id, last_id)
        parquet.write_table(
            conform_to_schema(df, self.schema), temp_path, self.partition_by
        )
        files.rename(self.spark, temp_path, target_path)
        return target_path

    def _span_folder(self, first_id: int, last_id: int) -> str:
        return self._folder(
            "batch", first_id if first_id == last_id else f"{first_id}-{last_id}"
        )


class StateTable(_BatchTable):
    """Keyed state, such as counters, stored as a snapshot plus per-batch deltas.

    ``merge`` reduces the rows for each key to one row with the same schema. Each batch writes only its
    delta. Every ``compact_every`` batches, the deltas are compacted into a new snapshot, which bounds
    the number of directories a reader opens.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int,
    ):
        super().__init__(spark, path, schema)
        self.merge = merge
        self.compact_every = compact_every

    def read(
        self, before: int | None = None, changes: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state prior to batch ``before``, merged with any uncommitted ``changes``."""
        df = self.versions(before)
        return self.merge(
            df
            if changes is None
            else df.unionByName(conform_to_schema(changes, self.schema))
        )

    def read_for(
        self, lookup_keys: DataFrame, key: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Read the state for ``lookup_keys``. For small batches, other keys are filtered out before the shuffle."""
        prefiltered_state = self.merge(
            prefilter_by_keys(self.versions(before), lookup_keys, key)
        )
        return prefiltered_state.join(
            lookup_keys.select(*key).distinct(), list(key), "left_semi"
        )

    def versions(self, before: int | None) -> DataFrame:
        """Read the unmerged snapshot and delta rows prior to batch ``before``."""
        snapshot_ids, delta_ids = self._parts(before)
        paths = [self._folder("snapshot", n) for n in snapshot_ids] + [
            self._folder("batch", n) for n in delta_ids
        ]
        return self._read(paths, recursiveFileLookup="true")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch's changes are committed."""
        snapshot_ids, delta_ids = self._parts(None)
        return batch_id <= max(snapshot_ids + delta_ids, default=-1)

    def start_from(self, load_initial_state: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot that precedes batch 0, unless a snapshot already exists."""
        if not self._complete("snapshot"):
            self._write(load_initial_state(), "snapshot", -1)

    def update(
        self, changes: DataFrame, batch_id: int, expired: Column | None = None
    ) -> None:
        """Write a batch's changes idempotently. Rows matching ``expired`` are dropped if this triggers compaction."""
        if self.has_batch(batch_id):
            return
        snapshot_ids, delta_ids = self._parts(None)
        if len(delta_ids) + 1 < self.compact_every:
            self._write(changes, "batch", batch_id)
            return
        state = self.read(batch_id, changes)
        self._write(
            state if expired is None else state.filter(~expired.eqNullSafe(True)),
            "snapshot",
            batch_id,
        )
        if snapshot_ids:
            # Retain the previous snapshot because a slow reader may still be using it.
            self.remove_own_folders(before=snapshot_ids[0])

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID (as a list of at most one) and the IDs of the deltas after it."""
        snapshot_ids = self._complete("snapshot", before)[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._complete("batch", before)
            if [batch_id] > snapshot_ids
        ]
