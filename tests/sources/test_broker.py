from tapledger.domain import TOPICS
from tapledger.sources.broker import from_kafka_records, build_kafka_options
from tapledger.sources.schemas import MESSAGES_SCHEMA, parse_column_types
from tests.support.compare import to_records
from tests.support.data import START

KAFKA_RECORDS_SCHEMA = (
    "topic string, partition int, offset bigint, value binary, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)


def test_kafka_options_subscribe_to_all_topics_and_apply_overrides():
    options = build_kafka_options(
        "kafka://a.example.com:9092,b.example.com:9092",
        TOPICS,
        {"startingOffsets": "latest"},
    )
    assert options["kafka.bootstrap.servers"] == "a.example.com:9092,b.example.com:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "launch,reg,pay",
        "latest",
    )


def test_message_ids_are_unique_and_increase_with_offset(spark):
    positions = [
        (topic, partition, offset)
        for offset in (0, 1, 10**12)
        for topic in TOPICS
        for partition in (0, 1, 9999)
    ]
    rows = [(*position, b"{}", START, None) for position in positions]
    rows.append(
        (
            "pay",
            0,
            10**12 + 1,
            None,
            START,
            [("other", b"x"), ("sender_ip", b"192.0.2.1")],
        )
    )
    messages_df = from_kafka_records(
        spark.createDataFrame(rows, KAFKA_RECORDS_SCHEMA), TOPICS
    )
    assert dict(messages_df.dtypes) == parse_column_types(MESSAGES_SCHEMA)
    actual = to_records(messages_df)
    assert len({row["msg_id"] for row in actual}) == len(rows)
    assert max(actual, key=lambda row: row["msg_id"])["sender_ip"] == "192.0.2.1"
