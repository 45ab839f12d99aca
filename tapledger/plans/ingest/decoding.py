"""Split archived messages into valid events and dead letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.times import utc_date
from tapledger.operators.messages import validate_messages, dead_letters, decode_events
from tapledger.sources.ledger import Ledger
from tapledger.sources.parquet import overwrite_partitions
from tapledger.sources.scratch import resolve_output_folder
from tapledger.sources.tables import Tables

_ROUTING_COLUMNS = ("kind", "os", "event_date")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, validated row per event across both platforms, decoded from its first valid message."""
    return decode_events(Tables(spark, data_dir).messages())


def dead_letter_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append invalid messages to the dead-letter table and return all its entries with their rejection reasons.

    The table retains every message column so that messages can be repaired and replayed.
    """
    dead_letter_table = Ledger(
        spark, resolve_output_folder(spark, output_dir, "dead-letters")
    ).dead_letters
    rejected = dead_letters(validate_messages(Tables(spark, data_dir).messages()))
    dead_letter_table.append_missing(rejected.dropDuplicates(["msg_id"]), ["msg_id"])
    return dead_letter_table.read().selectExpr(
        "msg_id",
        "topic",
        "arrived_at",
        "reason",
        "CAST(octet_length(payload) AS bigint) AS payload_bytes",
    )


def route_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write events to ``events/kind=/os=/event_date=`` and return event and device counts per partition.

    Only partitions that receive events are overwritten. The others are preserved and included in the counts.
    """
    events = decode_events(Tables(spark, data_dir).messages()).withColumn(
        "event_date", utc_date("ts")
    )
    routed = overwrite_partitions(
        events,
        f"{resolve_output_folder(spark, output_dir, 'routed')}/events",
        _ROUTING_COLUMNS,
    )
    return routed.groupBy(*_ROUTING_COLUMNS).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("device_key").alias("device_count"),
    )
