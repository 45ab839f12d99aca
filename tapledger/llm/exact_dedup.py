"""Exact document deduplication as a stateful stream over a directory of incoming Parquet files.

Spark's RocksDB state store retains one entry per digest indefinitely: the id of the first document with that digest
and its *location* (file and row index). A later document with the same digest is a *hit*. Both texts are then
fetched by location and compared byte for byte, so a hash collision never causes data loss.

Tasks run only built-in functions. The state uses map-side partial aggregation and the joins salt frequent
digests, so a large group of duplicates does not cause data skew.
"""

import math
import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapledger.llm.documents import document_id, select_documents_by_key, text_or_empty
from tapledger.llm.staging import stage, stage_result
from tapledger.operators.grouping import salted_join, union_by_name
from tapledger.sources.batches import AppendTable
from tapledger.sources.broker import read_parquet_stream
from tapledger.sources.scratch import create_staging_folder, staging_scope
from tapledger.sources.sizing import prefilter_by_keys, shuffle_partitions
from tapledger.streaming.state_store import start_stateful_query

_DOCUMENT_SCHEMA = "doc_id long, text string"
_ROW_LOCATION_COLUMNS = ["file", "row"]
_BATCHES_PER_FOLDER = 50

# ``other_text`` is set only on a hash collision, when the text differs from the first one with the same digest.
_LEDGER_SCHEMA = "doc_id long, file string, row long, digest string, first_id long, is_new boolean, other_text string"


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of UTF-8 text as lowercase hex."""
    return F.sha2(text, 256)


class ExactDedupStream:
    """Checks each document in the Parquet ``source`` for duplicates once, storing state and a ledger in ``folder``.

    Texts are compared byte for byte, and null is treated as an empty string. Processed files must not be moved or
    deleted, because the state references them. Only the ``doc_id`` and ``text`` columns are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = str(source)
        self.folder = str(folder).rstrip("/")
        self.digest = digest
        self.ledger = AppendTable(
            spark,
            f"{self.folder}/ledger",
            _LEDGER_SCHEMA,
            merge_every=_BATCHES_PER_FOLDER,
        )

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the stream with trigger ``interval``; if None, process the available files and stop.

        The number of state partitions is fixed on the first run to the session's shuffle partition count.
        """
        options = (
            {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
        )
        num_partitions = shuffle_partitions(self.spark)
        hashed_docs = (
            read_parquet_stream(
                self.spark, self.source, _DOCUMENT_SCHEMA, options
            ).select(
                "doc_id",
                *_row_location_columns(),
                self.digest(text_or_empty()).alias("digest"),
            )
            # Both branches below reuse this shuffle of narrow rows, so the texts are scanned only once.
            .repartition(num_partitions, *_ROW_LOCATION_COLUMNS)
        )
        # This is the micro-batch timestamp, so a digest's state entry never changes once stored.
        timestamped = hashed_docs.withColumn("seen_at", F.current_timestamp())
        state = timestamped.groupBy("digest").agg(
            F.min(F.struct("seen_at", "doc_id", *_ROW_LOCATION_COLUMNS)).alias("first")
        )
        writer = (
            union_by_name(hashed_docs, state)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._record)
        )
        return start_stateful_query(self.spark, writer, interval, num_partitions)

    def arrivals(self) -> DataFrame:
        """Return the results recorded at ingestion: ``doc_id``, ``digest``, its ``first_id``, and ``is_new``.

        A document is new unless it is a byte-for-byte duplicate of the first document with the same digest.
        """
        return self.ledger.read().select("doc_id", "digest", "first_id", "is_new")

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and location per processed document.

        Within each group of identical texts, the row with the largest ``doc_id`` is kept; null ids sort first. Ties
        are broken by keeping the last row in location order.
        """
        text_key = F.struct("digest", "other_text").alias("text")
        ledger_df = self.ledger.read().select(
            "doc_id", *_ROW_LOCATION_COLUMNS, text_key
        )
        sort_key = F.struct("doc_id", *_ROW_LOCATION_COLUMNS)
        groups = ledger_df.groupBy("text").agg(
            F.max(sort_key).alias("keeper"), F.count("*").alias("group_size")
        )
        return salted_join(ledger_df, groups, ["text"]).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (sort_key == F.col("keeper")).alias("kept"),
            "text.digest",
            *_ROW_LOCATION_COLUMNS,
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(self.spark):
            # Staging runs the stateful step exactly once; reading back via self.spark enables adaptive execution.
            staged_df = stage(batch_df, "digests", reader=self.spark)
            state_entries = staged_df.filter("first IS NOT NULL").select(
                "digest", "first"
            )
            is_hit = (F.col("file") != F.col("first.file")) | (
                F.col("row") != F.col("first.row")
            )
            matched = salted_join(
                staged_df.filter("first IS NULL").drop("first"),
                state_entries,
                ["digest"],
            )
            matched = stage(matched.withColumn("is_hit", is_hit), "matched")
            results = matched.join(
                self._false_hits(matched.filter("is_hit")),
                _ROW_LOCATION_COLUMNS,
                "left",
            ).withColumns(
                {
                    "first_id": F.col("first.doc_id"),
                    "is_new": ~F.col("is_hit") | F.col("other_text").isNotNull(),
                }
            )
            self.ledger.write_batch(results, batch_id)

    def _false_hits(self, hits: DataFrame) -> DataFrame:
        """Return the location and ``other_text`` of hash collisions: hits that differ from the first-seen text."""
        stack_expr = "stack(2, file, row, true, first.file, first.row, false) AS (file, row, is_hit)"
        texts = self._fetch(
            stage(hits.selectExpr("digest", stack_expr).distinct(), "locators")
        )
        first_texts = texts.filter("NOT is_hit").select(
            "digest", F.col("text").alias("first_text")
        )
        text_pairs = salted_join(texts.filter("is_hit"), first_texts, ["digest"])
        is_collision = F.col("text").cast("binary") != F.col("first_text").cast(
            "binary"
        )
        return text_pairs.filter(is_collision).select(
            *_ROW_LOCATION_COLUMNS, F.col("text").alias("other_text")
        )

    def _fetch(self, locations: DataFrame) -> DataFrame:
        """Add the ``text`` at each row location, reading only the referenced files."""
        uris = [file for (file,) in locations.select("file").distinct().collect()]
        if not uris:
            return locations.withColumn("text", F.lit(""))
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
        texts = (
            self.spark.read.schema(_DOCUMENT_SCHEMA)
            .parquet(*paths)
            .select(*_row_location_columns(), text_or_empty())
        )
        return stage(
            prefilter_by_keys(texts, locations, _ROW_LOCATION_COLUMNS).join(
                locations, _ROW_LOCATION_COLUMNS
            ),
            "fetched",
        )


def group_exact_duplicates(
    spark: SparkSession, source: str, num_batches: int = 2
) -> DataFrame:
    """Group duplicates by streaming the Parquet table at ``source`` with fresh state in about ``num_batches`` batches.

    Returns :meth:`ExactDedupStream.groups`: one row per input row, including duplicates, and no rows for an empty
    table. Each batch may need to read all earlier files, so a few large batches are most efficient.
    """
    num_files = len(spark.read.schema(_DOCUMENT_SCHEMA).parquet(source).inputFiles())
    stream = ExactDedupStream(
        spark, source, create_staging_folder(spark, "exact-dedup")
    )
    stream.start(files_per_batch=math.ceil(num_files / num_batches)).awaitTermination()
    return stream.groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, returning the rows kept by :meth:`ExactDedupStream.groups` with all columns unchanged."""
    spark = docs.sparkSession

    def find_retained_keys() -> DataFrame:
        # Write the DataFrame to Parquet, since the stream needs files to read and to reference from its state.
        source = create_staging_folder(spark, "documents")
        docs.select(document_id(), text_or_empty()).write.mode("append").parquet(
            source, compression="zstd"
        )
        return (
            group_exact_duplicates(spark, source)
            .filter("kept")
            .select(F.struct("doc_id", "digest").alias("key"))
        )

    key = F.struct(document_id(), sha256(text_or_empty()).alias("digest"))
    return select_documents_by_key(
        docs, key, stage_result(spark, find_retained_keys, "keepers")
    )


def _row_location_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ]
