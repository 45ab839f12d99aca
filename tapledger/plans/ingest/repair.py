"""Recover rejected messages that have unambiguous formatting errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.json_text import (
    evaluate_once,
    extract_leading_object,
    parse_object,
    decode_utf8,
)
from tapledger.functions.times import format_time
from tapledger.operators.grouping import first_per_key
from tapledger.operators.messages import ARRIVAL_ORDER, validate_messages
from tapledger.sources.ledger import Ledger
from tapledger.sources.schemas import DEAD_LETTERS_SCHEMA, column_names
from tapledger.sources.scratch import resolve_output_folder, stage
from tapledger.sources.tables import Tables

# Matches Unix epoch seconds or milliseconds; group 1 captures the seconds.
_EPOCH_PATTERN = r"\A(\d{10})(?:\d{3})?\z"

# Allow at most two decimals: a comma followed by three digits could be a thousands separator.
_DECIMAL_COMMA_PATTERN = r"\A-?\d+,\d{1,2}\z"


def repair_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair messages rejected only for formatting errors and return the recovered events.

    Fixes topic casing, timestamps sent as epoch seconds or milliseconds, and amounts with a decimal
    comma. Events that were also delivered in a valid message are skipped. Repaired messages are
    appended to ``repaired_messages`` using the message schema that batch and streaming jobs read.
    """
    validated = validate_messages(Tables(spark, data_dir).messages()).select(
        *column_names(DEAD_LETTERS_SCHEMA), "event_id"
    )
    validated = stage(validated, "checked-messages")
    repaired = _repair_dead_letters(
        validated.filter("reason IS NOT NULL").drop("event_id")
    )
    valid_repaired = validate_messages(
        repaired.withColumn("repaired_payload", F.col("payload"))
    ).filter("is_valid")
    delivered_ids = validated.filter("reason IS NULL").select("event_id").distinct()
    recovered = first_per_key(valid_repaired, ["event_id"], ARRIVAL_ORDER).join(
        delivered_ids, "event_id", "left_anti"
    )
    recovered = stage(
        recovered.withColumn("payload", F.col("repaired_payload")), "repaired-messages"
    )
    Ledger(
        spark, resolve_output_folder(spark, output_dir, "repaired")
    ).repaired_messages.append_missing(recovered, ["msg_id"])
    return recovered.select(
        "event_id", "msg_id", "rejected_for", "kind", "device_key", "ts", "amount"
    )


def _repair_dead_letters(rejected: DataFrame) -> DataFrame:
    payload_text = decode_utf8(F.col("payload"))
    epoch_seconds = F.regexp_extract("sent.ts", _EPOCH_PATTERN, 1).try_cast("bigint")
    amount = F.col("sent.amount")
    # The last value of a duplicate JSON key takes precedence, so append corrections to preserve the original values.
    corrections = F.concat(
        _format_json_field("ts", format_time(F.timestamp_seconds(epoch_seconds))),
        _format_json_field(
            "amount",
            F.when(amount.rlike(_DECIMAL_COMMA_PATTERN), F.translate(amount, ",", ".")),
        ),
        F.lit("}"),
    )
    return (
        rejected.withColumn(
            "sent",
            evaluate_once(parse_object(payload_text, "ts string, amount string")),
        )
        .withColumn(
            "payload",
            F.regexp_replace(
                extract_leading_object(payload_text), F.lit(r"\}\z"), corrections
            ).cast("binary"),
        )
        .withColumn("topic", F.lower("topic"))
        .withColumnRenamed("reason", "rejected_for")
        .drop("sent")
    )


def _format_json_field(name: str, value: Column) -> Column:
    """Return a JSON field with a leading comma, or an empty string if ``value`` is null."""
    return F.coalesce(F.concat(F.lit(f',"{name}":"'), value, F.lit('"')), F.lit(""))
