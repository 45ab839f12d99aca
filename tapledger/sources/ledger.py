"""Append-only tables that record the events processed by jobs and the streaming service."""

from pyspark.sql import SparkSession

from tapledger.sources import schemas
from tapledger.sources.batches import AppendTable

# Name of the streaming checkpoint directory. Its presence also marks an output directory as owned by that stream.
CHECKPOINT = "checkpoint"


class Ledger:
    """The append-only tables in one output directory.

    ``handled`` stores each event exactly once with its processing outcome. It is written first and all
    other output is derived from it, so any downstream step can be retried after a failure.
    """

    def __init__(
        self, spark: SparkSession, folder: str, merge_every: int | None = None
    ):
        def open_table(name: str, schema: str, *partition_by: str) -> AppendTable:
            return AppendTable(
                spark, f"{folder}/{name}", schema, partition_by, merge_every
            )

        self.folder = folder
        self.handled = open_table("handled_events", schemas.ENRICHED_EVENTS_SCHEMA)
        self.logs = open_table("logs", schemas.LOG_ROWS_SCHEMA, "log_kind", "os")
        self.dead_letters = open_table("dead_letters", schemas.DEAD_LETTERS_SCHEMA)
        self.unattributed = open_table(
            "unattributed_events", schemas.UNATTRIBUTED_EVENTS_SCHEMA
        )
        self.rescued_payments = open_table(
            "rescued_payments", schemas.TABLE_SCHEMAS["pay_log"]
        )
        self.repaired_messages = open_table(
            "repaired_messages", schemas.MESSAGES_SCHEMA
        )
