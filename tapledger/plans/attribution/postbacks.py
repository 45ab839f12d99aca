"""Telling channels what became of the clicks that won, which is what their bidding learns from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import LOG_KINDS, ORGANIC_ID
from tapledger.functions.times import day_number
from tapledger.operators.attribution import winning_clicks
from tapledger.operators.devices import filter_since_activation
from tapledger.operators.grouping import first_per_key, union_by_name
from tapledger.plans.attribution.history import past_activations
from tapledger.sources.batches import AppendTable
from tapledger.sources.scratch import resolve_output_folder, staging_scope
from tapledger.sources.tables import Tables

_POSTBACKS_SCHEMA = (
    "device_key string, milestone string, reached_at timestamp, amount decimal(18,2), "
    "os int, click_id bigint, plan_id string, channel_id string"
)
_POSTBACK_KEY = ("device_key", "milestone")

_MILESTONE_SQL = """
    CASE
        WHEN log_kind = 'active' THEN 'activated'
        WHEN log_kind = 'reg' THEN 'registered'
        WHEN log_kind = 'launch' AND day_number = 2 THEN 'returned'
        WHEN log_kind = 'pay' AND amount > 0 THEN 'paid'
    END
"""


def conversion_postbacks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue a notice to the winning channel for each milestone of a logged device; return this run's notices.

    A device is ``activated``, ``registered``, ``returned`` on its second day, or ``paid`` for the first
    time. Each run appends the milestones that are not in ``postbacks`` yet as a new batch, so a sender
    that works through the batches reports none twice. Clicks without a channel have nobody to tell. Once a
    channel has been told of an activation, the device stays its own, whatever clicks are reported later.
    """
    tables = Tables(spark, data_dir)
    outbox = AppendTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'postbacks')}/postbacks",
        _POSTBACKS_SCHEMA,
    )
    with staging_scope(spark):
        winners = winning_clicks(
            past_activations(tables), tables.clicks(), "device_key"
        )
        winners = winners.select(
            "device_key",
            "os",
            "ts",
            "click.click_id",
            "click.plan_id",
            "click.channel_id",
        )
        told = (
            outbox.read()
            .filter("milestone = 'activated'")
            .withColumnRenamed("reached_at", "ts")
        )
        claims = union_by_name(
            told.selectExpr(*winners.columns, "1 AS choice"),
            winners.withColumn("choice", F.lit(2)),
        )
        credited = (
            winners
            if outbox.is_new()
            else first_per_key(claims, ["device_key"], ["choice"])
        )
        rows = tables.device_log(*LOG_KINDS).select(
            "device_key", "log_kind", "log_id", "ts", "amount"
        )
        reached = (
            filter_since_activation(
                rows, credited.filter(F.col("channel_id") != ORGANIC_ID)
            )
            .withColumn("day_number", day_number("ts", "active_ts"))
            .withColumn("milestone", F.expr(_MILESTONE_SQL))
            .filter("milestone IS NOT NULL")
        )
        firsts = first_per_key(
            reached, _POSTBACK_KEY, ["ts", "log_id"]
        ).withColumnRenamed("ts", "reached_at")
        return outbox.append_missing(firsts, _POSTBACK_KEY)
