"""Parse raw broker records into typed events and dead letters.

A *message* is a broker record; redelivery duplicates it under the same ``msg_id``. An *event* is what
happened on a device; a resend duplicates it in a new message with the same ``event_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.domain import ANDROID, IDENTIFIERS, IOS, TOPICS
from tapledger.functions.identifiers import device_id, device_key
from tapledger.functions.json_text import (
    evaluate_once,
    is_object,
    parse_object,
    decode_utf8,
)
from tapledger.functions.measures import parse_money
from tapledger.functions.times import parse_time
from tapledger.operators.bloom import split_duplicate_candidates
from tapledger.operators.grouping import first_per_key, union_by_name
from tapledger.sources.schemas import DEAD_LETTERS_SCHEMA, EVENTS_SCHEMA, column_names
from tapledger.sources.scratch import stage
from tapledger.sources.sizing import is_small

# Validated messages that match on these columns are duplicates; the first to arrive is kept.
# The id comes first because Spark sorts much faster when the leading column has high cardinality.
DEDUP_KEY = ("copy_id", "is_valid")
ARRIVAL_ORDER = ("arrived_at", "msg_id")

# Session config key that makes all jobs and queries accept messages without ``event_id`` or ``ts``.
ACCEPT_UNSTAMPED = "spark.tapledger.acceptUnstamped"

# The fields that devices send.
_PAYLOAD_SCHEMA = (
    "os string, appid string, event_id string, ts string, externalip string, amount string, "
    "imei string, oaid string, androidid string, mac string, ip string, "
    "uuid string, idfa string, deviceModel string, ipAddress string"
)

_EVENT_ID_PATTERN = r"\A\d{1,18}\z"

# A message's rejection reason is the first validation check that it fails.
_REJECTION_REASON_SQL = """
    CASE
        WHEN kind IS NULL THEN 'unknown_topic'
        WHEN NOT is_json THEN 'bad_json'
        WHEN os IS NULL THEN 'bad_os'
        WHEN appid IS NULL OR appid = '' THEN 'no_appid'
        WHEN device_key IS NULL THEN 'no_device'
        WHEN event_id IS NULL THEN 'bad_event_id'
        WHEN ts IS NULL THEN 'bad_ts'
        WHEN kind = 'pay' AND amount IS NULL THEN 'bad_amount'
    END
"""


def is_decodable(payload: Column) -> Column:
    """Check whether a payload is a UTF-8 JSON object, regardless of its fields."""
    return is_object(parse_object(decode_utf8(payload), "os string"))


def validate_messages(messages: DataFrame, accept_unstamped: bool = False) -> DataFrame:
    """Decode and validate each message, in a batch or a stream.

    Adds the columns of ``EVENTS_SCHEMA`` and ``DEDUP_KEY``, and ``reason``, which is null for a valid message.
    Only rejected messages keep their ``payload``, to reduce the size of downstream shuffles.

    With ``accept_unstamped`` or the ``ACCEPT_UNSTAMPED`` setting, two fields become optional. A missing ``ts``
    defaults to the arrival time, and a message without ``event_id`` is treated as a distinct event, with a
    synthetic negative id that no app can send.
    """
    body = F.col("body")
    parsed = messages.withColumn(
        "body", parse_object(decode_utf8(F.col("payload")), _PAYLOAD_SCHEMA)
    )
    os = F.expr(
        f"CASE body.os WHEN '{ANDROID}' THEN {ANDROID} WHEN '{IOS}' THEN {IOS} END"
    )
    topic = F.col("topic")
    event_id = F.when(
        body["event_id"].rlike(_EVENT_ID_PATTERN), body["event_id"].try_cast("bigint")
    )
    ts = parse_time("body.ts")
    # A JSON number parsed as a string passes through a double and can lose cents. A variant preserves precision but
    # rejects some objects, so the payment amount is parsed separately from the other fields.
    exact_amount = parse_object(decode_utf8(F.col("payload")), "amount variant")[
        "amount"
    ].try_cast("string")
    amount = F.when(
        ~body["amount"].rlike(r"\A[\[{]"), F.coalesce(exact_amount, body["amount"])
    )
    if (
        accept_unstamped
        or messages.sparkSession.conf.get(ACCEPT_UNSTAMPED, "false").lower() == "true"
    ):
        event_id = event_id.when(
            body["event_id"].isNull(), F.expr("msg_id | shiftleft(1L, 63)")
        )
        ts = F.when(body["ts"].isNull(), F.col("arrived_at")).otherwise(ts)
    fields = F.struct(
        is_object(body).alias("is_json"),
        event_id.alias("event_id"),
        F.when(topic.isin(*TOPICS), topic).alias("kind"),
        ts.alias("ts"),
        os.alias("os"),
        "body.appid",
        device_key("body.appid", device_id(os, body["oaid"], body["uuid"])).alias(
            "device_key"
        ),
        *(f"body.{name}" for name in IDENTIFIERS),
        F.expr("body.deviceModel AS model"),
        F.when(os == ANDROID, body["ip"]).otherwise(body["ipAddress"]).alias("ip"),
        F.expr("body.externalip AS external_ip"),
        F.when(topic == "pay", F.transform(F.array(amount), parse_money)[0]).alias(
            "amount"
        ),
    )
    return (
        parsed.withColumn("fields", evaluate_once(fields))
        .selectExpr(*messages.columns, "fields.*")
        .selectExpr("* EXCEPT (is_json)", f"{_REJECTION_REASON_SQL} AS reason")
        .selectExpr(
            "* EXCEPT (payload)",
            "IF(reason IS NULL, NULL, payload) AS payload",
            "reason IS NULL AS is_valid",
            "IF(reason IS NULL, event_id, msg_id) AS copy_id",
        )
    )


def deduplicate_messages(validated: DataFrame) -> DataFrame:
    """Keep the first valid message per event and one copy of each rejected message, staged for reuse.

    For a large input, only possible duplicates are shuffled.
    """

    def keep_first_arrivals(df: DataFrame) -> DataFrame:
        return stage(first_per_key(df, DEDUP_KEY, ARRIVAL_ORDER), "messages")

    if is_small(validated):
        return keep_first_arrivals(validated)
    # Sorting by device compresses its repeated identifiers to little more than one copy, in later shuffles too.
    sorted_messages = stage(
        validated.sortWithinPartitions("device_key"), "checked-messages"
    )
    unique_rows, candidates = split_duplicate_candidates(sorted_messages, DEDUP_KEY)
    return union_by_name(keep_first_arrivals(candidates), unique_rows)


def select_valid_events(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation, with the columns of ``EVENTS_SCHEMA``."""
    return validated.filter("is_valid").selectExpr(*column_names(EVENTS_SCHEMA))


def dead_letters(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, unchanged and with their rejection reason."""
    return validated.filter("NOT is_valid").selectExpr(
        *column_names(DEAD_LETTERS_SCHEMA)
    )


def decode_events(messages: DataFrame, *columns: str) -> DataFrame:
    """Decode valid events and deduplicate them by ``event_id``, keeping the first message to arrive.

    Pass only the ``columns`` you need to keep the others out of the shuffle; the default is all columns.
    """
    columns = columns or column_names(EVENTS_SCHEMA)
    required_columns = dict.fromkeys(["event_id", *ARRIVAL_ORDER, *columns])
    valid_messages = (
        validate_messages(messages).filter("is_valid").selectExpr(*required_columns)
    )
    return first_per_key(valid_messages, ["event_id"], ARRIVAL_ORDER).selectExpr(
        *columns
    )


def with_arrival_timestamps(events: DataFrame) -> DataFrame:
    """Replace each event's device timestamp with its arrival time, as live processing does."""
    return events.withColumn("ts", F.col("arrived_at"))
