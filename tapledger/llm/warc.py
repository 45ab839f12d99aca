"""Write pages to WARC files that are byte-identical regardless of input partitioning or order.

Records are range-partitioned and sorted by ``page_id`` into shards whose boundaries depend only on the data. Each
task streams a shard to files, rolling over before the compressed size would exceed a limit. Files are written
under a temporary name and renamed when complete, so failed or duplicate task attempts cannot corrupt the output.
The manifest is committed last in the same way: an archive exists once it has a manifest, and consists of the files
listed there.

Tasks access the folder through ``pyarrow.fs``: a shared mount, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapledger.llm.staging import stage
from tapledger.llm.tasks import iter_rows, resolve_file_system
from tapledger.llm.warc_records import build_warcinfo_record, page_record, parse_pages
from tapledger.operators.grouping import salted_join
from tapledger.operators.hot_keys import find_range_index
from tapledger.sources import files

# File size recommended by the WARC standard.
FILE_BYTES = 10**9

_MANIFEST_SCHEMA = "file string, bytes long, sha256 string, records long, first_page_id long, last_page_id long"
_PAGE_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, refers_to_record string, "
    "payload_bytes long, payload_digest string, payload binary, file string"
)
_SORT_COLUMNS = ["page_id", "url", "content"]

_HEADER_BYTES = 600
_SAMPLES_PER_SHARD = 16
_READ_BATCH_BYTES = 4 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), captured at ``date``, into ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes the
    response record and the rest become revisit records. Ties go to the largest ``url``, and only one of several
    identical rows is the response. A file exceeds ``file_bytes`` only if it holds a single page. Returns the manifest.

    A null ``html`` is an empty payload, and null ids sort first. A null or empty ``url`` is written as
    ``about:blank``, and invalid URI characters are percent-encoded. Other columns are ignored, and empty input
    produces an archive with no files. A failed write can be retried; a completed archive is never overwritten.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds an archive")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
        F.sha2(payload, 256).alias("content"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        payload.alias("payload"),
    )
    page_index = stage(hashed_pages.drop("payload"), "page-index")
    n_shards, shard_id = _plan_shards(page_index)
    write_partition = partial(
        _write_shard,
        folder=folder,
        date=date,
        file_bytes=file_bytes,
        schema=_ddl_to_arrow_schema(_MANIFEST_SCHEMA),
    )
    manifest = (
        _deduplicate_payloads(
            hashed_pages, page_index.where(F.col("payload_bytes") >= min_revisit_bytes)
        )
        .withColumn("shard", shard_id)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    temp_path = f"{folder}/_manifest-{uuid.uuid4().hex}"
    # The manifest has one small row per file, so it is safe to sort in a single partition.
    manifest.repartition(1).sortWithinPartitions("file").write.json(temp_path)
    files.rename(spark, temp_path, f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file``: ``bytes``, ``sha256``, ``records``, ``first_page_id`` and ``last_page_id``."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page record. A file that differs from the manifest, or a wrong digest, is an error.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32) describe the full payload for a revisit too. Its
    ``payload`` is null, and ``refers_to`` and ``refers_to_record`` name the response that has it.
    """
    manifest = read_manifest(spark, folder)
    read_partition = partial(
        _read_files,
        folder=files.qualify_path(spark, folder),
        schema=_ddl_to_arrow_schema(_PAGE_SCHEMA),
    )
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, _PAGE_SCHEMA
    )


def _deduplicate_payloads(pages: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the ``original`` page for each duplicated payload, and replace the payload with its digest on other pages."""
    page_key = F.struct("page_id", "url")
    payload_groups = candidates.groupBy("content").agg(
        F.max(page_key).alias("original"), F.count("*").alias("rows")
    )
    duplicate_payloads = stage(
        payload_groups.where("rows > 1").drop("rows"), "shared-payloads"
    )
    is_revisit = F.coalesce(page_key != F.col("original"), F.lit(False))
    return salted_join(pages, duplicate_payloads, ["content"], "left").withColumns(
        {
            "sha1": F.when(is_revisit, F.sha1("payload")),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )


def _plan_shards(page_index: DataFrame) -> tuple[int, Column]:
    """Return the shard count and a shard id expression that is non-decreasing in record sort order.

    Spark's range partitioner samples per partition. This samples rows by hash instead, weighted by size.
    Shard count and shard size both grow with the square root of the input: 10,000 shards of 10 GB for 100 TB.
    """
    record_bytes = F.col("payload_bytes") + _HEADER_BYTES
    sort_key = F.struct(*_SORT_COLUMNS)
    total_bytes = page_index.agg(F.sum(record_bytes)).first()[0] or 1
    bytes_per_sample = math.isqrt(total_bytes << 20) // _SAMPLES_PER_SHARD
    sampled = page_index.where(
        F.pmod(F.xxhash64(sort_key), F.lit(bytes_per_sample)) < record_bytes
    )
    sampled_keys_json = sampled.agg(
        F.to_json(F.sort_array(F.collect_set(sort_key)))
    ).first()[0]
    boundaries = json.loads(sampled_keys_json)[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]
    boundaries_col = F.from_json(
        F.lit(json.dumps(boundaries)),
        "array<struct<page_id: long, url: string, content: string>>",
    )
    return len(boundaries) + 1, find_range_index(
        boundaries_col, len(boundaries) + 1, sort_key
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_file_system(folder)
    fs.create_dir(root)
    records = (
        (page, page_record(page, duplicate_index, date))
        for _, duplicates in groupby(iter_rows(batches), itemgetter(*_SORT_COLUMNS))
        for duplicate_index, page in enumerate(duplicates)
    )
    page, record = next(records, (None, None))
    for part in count():
        if page is None:
            return
        file_name = f"pages-{page['shard']:05d}-{part:05d}.warc.gz"
        temp_path = f"{root}/_{file_name}.{uuid.uuid4().hex}.open"
        warcinfo = build_warcinfo_record(file_name, date)
        entry = {
            "file": file_name,
            "bytes": len(warcinfo),
            "records": 0,
            "first_page_id": page["page_id"],
        }
        checksum = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            file.write(warcinfo)
            while page is not None and (
                not entry["records"] or entry["bytes"] + len(record) <= file_bytes
            ):
                file.write(record)
                checksum.update(record)
                entry["bytes"] += len(record)
                entry["records"] += 1
                entry["last_page_id"] = page["page_id"]
                page, record = next(records, (None, None))
        fs.move(temp_path, f"{root}/{file_name}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"sha256": checksum.hexdigest()}], schema
        )


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_file_system(folder)
    for entry in iter_rows(batches):
        pages, batch_bytes = [], 0
        with fs.open_input_stream(
            f"{root}/{entry['file']}", compression=None, buffer_size=1 << 20
        ) as file:
            reader = _ChecksumReader(file)
            for page in parse_pages(gzip.GzipFile(fileobj=reader, mode="rb")):
                pages.append(page | {"file": entry["file"]})
                batch_bytes += page["payload_bytes"] + _HEADER_BYTES
                if batch_bytes >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, batch_bytes = [], 0
        if reader.checksum.hexdigest() != entry["sha256"]:
            raise ValueError(f"{entry['file']} differs from the manifest")
        yield pa.RecordBatch.from_pylist(pages, schema)


class _ChecksumReader:
    """File wrapper that computes a running SHA-256 of the bytes read."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.checksum = file, hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._file.read(size)
        self.checksum.update(data)
        return data


def _ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))
