"""Streaming ingestion: decode messages and produce a deduplicated event feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import TOPICS
from tapledger.functions.times import utc_date
from tapledger.operators.messages import is_decodable
from tapledger.session import run_concurrently
from tapledger.sources import schemas
from tapledger.sources.scratch import resolve_output_folder
from tapledger.sources.tables import Tables
from tapledger.streaming.job import StreamJob, select_new_events, sum_by_key
from tapledger.streaming.replay import DEFAULT_BATCHES, replay

_COUNTS_SCHEMA = "topic string, arrival_date date, message_count bigint, decoded_count bigint, failed_count bigint"


class IngestJob(StreamJob):
    """Decodes messages from ``topics``, writes failures to ``failed_messages``, and counts successes and failures."""

    copy_key = ("msg_id",)

    def __init__(
        self, spark: SparkSession, folder: str, topics: Sequence[str] = TOPICS
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.failed = self.append_table("failed_messages", schemas.MESSAGES_SCHEMA)
        self.counts = self.state_table(
            "message_counts", _COUNTS_SCHEMA, sum_by_key("topic", "arrival_date")
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        flagged_messages = messages.filter(
            F.col("topic").isin(*self.topics)
        ).withColumn("decoded", is_decodable(F.col("payload")))
        return flagged_messages.withColumn(
            "payload", F.expr("IF(decoded, NULL, payload)")
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        messages = batch.filter("is_first").withColumn(
            "arrival_date", utc_date("arrived_at")
        )
        counts = messages.groupBy("topic", "arrival_date").agg(
            F.count("*").alias("message_count"),
            F.count_if("decoded").alias("decoded_count"),
            F.count_if(~F.col("decoded")).alias("failed_count"),
        )
        run_concurrently(
            self.spark,
            lambda: self.failed.write_batch(messages.filter("NOT decoded"), batch_id),
            lambda: self.counts.update(counts, batch_id),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class EventFeedJob(StreamJob):
    """Appends each valid event to ``events`` exactly once, no matter how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = self.append_table("events", schemas.EVENTS_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.events.write_batch(select_new_events(batch), batch_id)

    def result(self) -> DataFrame:
        return self.events.read()


def stream_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay messages through :class:`IngestJob` and return decoded and failed message counts per topic and day."""
    return replay(
        IngestJob(spark, resolve_output_folder(spark, output_dir, "ingest")),
        Tables(spark, data_dir),
        batches,
    )


def stream_dedup_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay messages through :class:`EventFeedJob` and return one row per event, from its first valid message."""
    events = replay(
        EventFeedJob(spark, resolve_output_folder(spark, output_dir, "feed")),
        Tables(spark, data_dir),
        batches,
    )
    return events.select(
        "event_id",
        "msg_id",
        "arrived_at",
        "kind",
        "device_key",
        "ts",
        "external_ip",
        "amount",
    )
