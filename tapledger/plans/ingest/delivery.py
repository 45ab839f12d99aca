"""Event delivery quality reports: duplicates, latency and payload field completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.json_text import evaluate_once, object_entries, decode_utf8
from tapledger.functions.times import SECONDS_PER_DAY, seconds_between, utc_date
from tapledger.operators.messages import validate_messages, decode_events
from tapledger.sources.tables import Tables

_ON_TIME_SECONDS = 60

# The fields array is reversed, so the first occurrence of a duplicate key holds its effective value.
_EMPTY_FIELDS_SQL = """
    filter(fields, (field, i) -> coalesce(field.value, '') = '' AND array_position(fields.key, field.key) = i + 1).key
"""


def resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events delivered in multiple valid messages, flagging any difference in topic or payload bytes."""
    digest = F.expr("concat(CAST(topic AS binary), unhex(sha2(payload, 256)))")
    messages = validate_messages(
        Tables(spark, data_dir).messages().withColumn("digest", digest)
    )
    deliveries = (
        messages.filter("is_valid")
        .select("event_id", "msg_id", "arrived_at", "digest")
        .distinct()
    )
    return (
        deliveries.groupBy("event_id")
        .agg(
            F.count("*").alias("copy_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.min_by("msg_id", F.struct("arrived_at", "msg_id")).alias("kept_msg_id"),
            (F.min("digest") != F.max("digest")).alias("conflicting"),
        )
        .filter("copy_count > 1")
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level payload fields per topic: message count, empty count, and first and last seen times.

    Includes every message with a JSON object, valid or not, so that new and misspelled fields are reported.
    """
    fields = evaluate_once(F.reverse(object_entries(decode_utf8(F.col("payload")))))
    messages = (
        Tables(spark, data_dir)
        .messages()
        .withColumn("fields", fields)
        .filter("fields IS NOT NULL")
        .selectExpr(
            "msg_id",
            "topic",
            "arrived_at",
            "array_distinct(fields.key) AS names",
            f"{_EMPTY_FIELDS_SQL} AS empty",
        )
        .distinct()
    )
    return (
        messages.withColumn("field_name", F.explode("names"))
        .groupBy("topic", "field_name")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.array_contains("empty", F.col("field_name"))).alias(
                "empty_count"
            ),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between event time and arrival time per event kind and arrival date.

    Use this to decide how long daily statistics must accept late data. Events are bucketed as *ahead* (the
    device clock is fast), *prompt* (under a minute), *late* (under a day) or *very late*.
    """
    events = decode_events(
        Tables(spark, data_dir).messages(), "kind", "ts", "arrived_at"
    ).select(
        "kind",
        utc_date("arrived_at").alias("arrival_date"),
        utc_date("ts").alias("event_date"),
        seconds_between("ts", "arrived_at").alias("delay"),
    )
    delay = F.col("delay")
    return events.groupBy("kind", "arrival_date").agg(
        F.count("*").alias("event_count"),
        F.count_if(delay < 0).alias("ahead_count"),
        F.count_if(delay.between(0, _ON_TIME_SECONDS - 1)).alias("prompt_count"),
        F.count_if(delay.between(_ON_TIME_SECONDS, SECONDS_PER_DAY - 1)).alias(
            "late_count"
        ),
        F.count_if(delay >= SECONDS_PER_DAY).alias("very_late_count"),
        F.count_if(F.expr("event_date < arrival_date")).alias("earlier_day_count"),
        F.max(delay).alias("max_delay_seconds"),
    )
