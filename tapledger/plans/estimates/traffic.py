"""Approximate heavy-hitter and membership queries on incoming traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.identifiers import is_usable
from tapledger.operators.bloom import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filter,
    with_membership,
)
from tapledger.operators.frequent import estimate_frequent_values
from tapledger.operators.messages import decode_events
from tapledger.sources.parquet import read_table, write_table
from tapledger.sources.scratch import resolve_output_folder
from tapledger.sources.tables import Tables

# Estimation error is at most 0.04% of the total row count, so a 0.15% threshold includes every IP
# with at least 0.2% of the rows and excludes those with less than 0.1%.
_HEAVY_HITTER_SHARE = 0.0015
_MAX_ERROR = 0.0004


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP addresses that send at least 0.2% of all messages, with their estimated message counts."""
    messages = (
        Tables(spark, data_dir).read("device_messages").filter(is_usable("sender_ip"))
    )
    heavy_hitters = estimate_frequent_values(
        messages, F.col("sender_ip"), _HEAVY_HITTER_SHARE, _MAX_ERROR
    )
    return heavy_hitters.toDF("sender_ip", "approx_messages")


def approx_known_device_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the devices in the messages against a Bloom filter of all logged activations.

    If ``maybe_known`` is false, the device is definitely new and the history lookup can be skipped. The filter
    is written to ``activated_filter`` for reuse with :func:`tapledger.operators.bloom.with_membership`.
    """
    tables = Tables(spark, data_dir)
    path = (
        f"{resolve_output_folder(spark, output_dir, 'device-filter')}/activated_filter"
    )
    write_table(build_bloom_filter(tables.device_log("active"), "device_key"), path)
    events = decode_events(tables.messages(), "device_key")
    devices = events.groupBy("device_key").agg(F.count("*").alias("event_count"))
    return with_membership(
        devices,
        "device_key",
        read_table(spark, path, BLOOM_FILTER_SCHEMA),
        "maybe_known",
    )
