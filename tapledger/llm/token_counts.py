"""Locate documents in flat token files, which have no index and delimit documents with an end-of-document id.

Files are split into blocks so that a large file can be processed in parallel. Each block is searched for the
separator with a single vectorised comparison. A prefix scan over one summary row per block then gives each block
the number of preceding documents and the start offset of the document that continues into it.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.llm.staging import stage
from tapledger.llm.tasks import iter_rows, resolve_file_system
from tapledger.operators.scan import previous_non_null, scan, sum_before
from tapledger.sources.sizing import shuffle_partitions

BLOCK_TOKENS = 1 << 22


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and byte ``length`` of matching files in ``folder`` without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup="true"
    )
    return reader.load(str(folder)).select("path", "length")


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document in ``files`` (``path`` and ``length``), reading token ids as NumPy type ``dtype``.

    Returns ``path``, ``document`` (zero-based index in the file), ``start`` (token offset), ``n_tokens``
    (excluding the separator) and ``terminated``, which is false for tokens after a file's last separator.

    Consecutive separators yield an empty document, and a document may span any number of blocks. Empty files, rows
    with a null path or length, and trailing bytes after the last complete id are skipped. A file listed twice is read
    once, and extra columns are ignored.
    """
    file_tokens = F.expr(f"max(length) div {np.dtype(dtype).itemsize} AS file_tokens")
    blocks_df = (
        files.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(file_tokens)
        .filter("file_tokens > 0")
        .withColumn(
            "block_start",
            F.explode(
                F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
            ),
        )
        .repartition(shuffle_partitions(files.sparkSession), "path", "block_start")
    )
    find_ends = partial(
        _find_document_ends,
        separator=separator,
        dtype=np.dtype(dtype),
        block_tokens=block_tokens,
    )
    ends_df = blocks_df.mapInArrow(
        find_ends, "path string, file_tokens long, block_start long, ends array<long>"
    )
    ends_df = stage(ends_df, "separators")

    summaries_df = ends_df.selectExpr(
        "path",
        "block_start",
        "size(ends) AS n_ends",
        "try_element_at(ends, -1) AS last_end",
    )
    scan_specs = {
        "earlier": sum_before(F.col("n_ends")),
        "end_before": previous_non_null(F.col("last_end")),
    }
    prefix_df = scan(summaries_df, ["path"], ["block_start"], **scan_specs)
    starts_expr = "transform(ends, (end, i) -> coalesce(get(ends, i - 1), end_before, -1) + 1) AS starts"
    # Force a sort-merge join: both sides grow with the input but compress so well that Spark would broadcast either.
    return (
        ends_df.join(prefix_df.hint("merge"), ["path", "block_start"])
        .selectExpr("path", "file_tokens", "earlier", "ends", starts_expr)
        .select(
            "path",
            "file_tokens",
            "earlier",
            F.posexplode(F.arrays_zip("starts", "ends")).alias("place", "span"),
        )
        .selectExpr(
            "path",
            "earlier + place AS document",
            "span.starts AS start",
            "span.ends - span.starts AS n_tokens",
            "span.ends < file_tokens AS terminated",
        )
    )


def _find_document_ends(
    batches: Iterable[pa.RecordBatch],
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Add an ``ends`` column with the file-level token offsets at which documents end in each block."""
    for block in iter_rows(batches):
        file_system, path = resolve_file_system(block["path"])
        start = block["block_start"]
        stop = min(block["block_start"] + block_tokens, block["file_tokens"])
        with file_system.open_input_file(path) as file:
            data = file.read_at((stop - start) * dtype.itemsize, start * dtype.itemsize)
        ids = np.frombuffer(data, dtype, count=stop - start)
        ends = start + np.flatnonzero(ids == separator)
        if stop == block["file_tokens"] and ids[-1] != separator:
            ends = np.append(ends, stop)
        yield pa.RecordBatch.from_pylist([block]).append_column(
            "ends", pa.array([ends], pa.list_(pa.int64()))
        )
