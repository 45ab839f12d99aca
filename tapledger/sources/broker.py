"""Streaming sources for broker messages, backed by Kafka or a Parquet landing directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import TOPICS
from tapledger.sources import files, schemas

KAFKA_SCHEME = "kafka://"

# Kafka reader options that set the starting position when there is no checkpoint.
_STARTING_POSITION_OPTIONS = (
    "startingOffsets",
    "startingTimestamp",
    "startingOffsetsByTimestamp",
)

# A Kafka record's msg_id packs its offset, partition and topic, in that order, into one integer.
_PARTITION_SLOTS = 1 << 14
_TOPIC_SLOTS = 1 << 6


def read_message_stream(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] = TOPICS,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a stream with ``MESSAGES_SCHEMA`` from ``kafka://host:port[,host:port]`` or a Parquet path.

    A Kafka source subscribes to ``topics`` and requires Spark's Kafka connector on the classpath. ``options``
    are passed to the reader, for example ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``.
    """
    if source.startswith(KAFKA_SCHEME):
        records = (
            spark.readStream.format("kafka")
            .options(**build_kafka_options(source, topics, options))
            .load()
        )
        return from_kafka_records(records, topics)
    return read_parquet_stream(spark, source, schemas.MESSAGES_SCHEMA, options)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).options(**(options or {}))
    if not files.is_file(spark, path):
        return reader.parquet(path)
    # The file source only accepts directories and globs, so use a glob that matches just this file.
    # A single file may load as one partition, so repartition to spread decoding across cores.
    parent_dir, file_name = files.qualify_path(spark, path).rsplit("/", 1)
    return reader.parquet(f"{parent_dir}/{{{file_name}}}").repartition(
        spark.sparkContext.defaultParallelism
    )


def require_starting_position(source: str, options: Mapping[str, str]) -> None:
    """Raise ``ValueError`` if a Kafka source has no starting position in ``options``."""
    option_names = {name.lower() for name in options}
    if source.startswith(KAFKA_SCHEME) and not any(
        name.lower() in option_names for name in _STARTING_POSITION_OPTIONS
    ):
        raise ValueError(
            f"a first start needs one of the broker options {', '.join(_STARTING_POSITION_OPTIONS)}"
        )


def build_kafka_options(
    source: str, topics: Sequence[str], options: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build the options for Spark's Kafka reader. New queries start from the earliest offsets by default."""
    return {
        "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        **(options or {}),
    }


def from_kafka_records(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka records to ``MESSAGES_SCHEMA``, taking the sender from the ``sender_ip`` header.

    ``msg_id`` encodes the topic's position in ``topics``, so add new topics at the end of the list.
    """
    topic_position = F.array_position(F.lit(list(topics)), F.col("topic"))
    msg_id = (
        F.col("offset") * _PARTITION_SLOTS + F.col("partition")
    ) * _TOPIC_SLOTS + topic_position
    return records.withColumn("msg_id", msg_id).selectExpr(
        "msg_id",
        "topic",
        "CAST(get(filter(headers, header -> header.key = 'sender_ip'), 0).value AS string) AS sender_ip",
        "value AS payload",
        "timestamp AS arrived_at",
    )
