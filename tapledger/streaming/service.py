"""The end-to-end attribution service as a single restartable streaming query."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.operators.attribution import DEFAULT_RULE, MatchRule
from tapledger.operators.devices import compute_final_states, load_stored_states
from tapledger.operators.enrichment import filter_accepted, enrich, filter_rejected
from tapledger.operators.grouping import salted_join, global_aggregate, union_by_name
from tapledger.operators.logs import to_log_rows
from tapledger.operators.messages import dead_letters, with_arrival_timestamps
from tapledger.operators.statistics import STATISTICS, Statistic, combine_daily_stats
from tapledger.session import run_concurrently
from tapledger.sources import schemas
from tapledger.sources.broker import read_parquet_stream
from tapledger.sources.ledger import Ledger
from tapledger.sources.scratch import resolve_output_folder
from tapledger.sources.sizing import stage_for_reuse
from tapledger.sources.tables import HANDLED_IDS_TABLE, Tables, table_path
from tapledger.streaming.job import DeviceJob, select_new_events
from tapledger.streaming.replay import DEFAULT_BATCHES, replay


class AttributionService(DeviceJob):
    """Processes batches of raw messages into attributed logs, device state and the three statistics tables.

    The first start bootstraps device state and statistics from the ``stored`` tables, and every
    batch re-reads the clicks. Events are timestamped with their arrival time.

    Each batch first persists the attribution result of every event. All other tables derive from those results,
    so a batch retried after a failure completes them consistently, even if new clicks have arrived since.

    Events at the latest timestamp whose device is still unknown are *provisional*: the next batch
    may contain a launch that activates the device at that same timestamp. They are included in the statistics
    as they are, and written to the ledger once a later timestamp is seen.
    """

    device_schema = schemas.DEVICE_STATES_SCHEMA
    split_by = "is_valid"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored: Tables,
        rule: MatchRule = DEFAULT_RULE,
    ):
        super().__init__(spark, folder)
        self.stored = stored
        self.rule = rule
        self.ledger = Ledger(spark, self.folder, self.compact_every)
        self.verdicts = self.replaced_table(
            "latest_verdicts", f"{schemas.ENRICHED_EVENTS_SCHEMA}, is_final boolean"
        )
        self.tallies = {
            stat.name: self.state_table(stat.name, stat.tally_schema, stat.add_up)
            for stat in STATISTICS
        }

    def opening_devices(self) -> DataFrame:
        return load_stored_states(self.stored)

    def earlier_events(self) -> DataFrame | None:
        if self.stored.handled_ids() is None:
            return None
        return read_parquet_stream(
            self.spark,
            table_path(self.stored.location, HANDLED_IDS_TABLE),
            "event_id bigint",
        )

    def handle(
        self, batch_df: DataFrame, batch_id: int, device_states: DataFrame
    ) -> None:
        run_concurrently(
            self.spark,
            lambda: self._record_verdicts(batch_df, batch_id, device_states),
            lambda: self.ledger.dead_letters.write_batch(
                dead_letters(batch_df.filter("is_first")), batch_id
            ),
            *(partial(self._take_over, statistic) for statistic in STATISTICS),
        )
        processed_df = self.ledger.handled.read_batch(batch_id)
        events = filter_accepted(processed_df)
        run_concurrently(
            self.spark,
            lambda: self.ledger.unattributed.write_batch(
                filter_rejected(processed_df), batch_id
            ),
            lambda: self.ledger.logs.write_batch(to_log_rows(events), batch_id),
            lambda: self.devices.update(compute_final_states(events), batch_id),
            *(
                partial(self._count, statistic, events, batch_id)
                for statistic in STATISTICS
            ),
        )

    def statistic(self, statistic: Statistic) -> DataFrame:
        """Return a statistics table as of the last batch, including stored rows and provisional events."""
        provisional_df = self.increments(
            statistic, filter_accepted(self.verdicts.read().filter("NOT is_final"))
        )
        return statistic.as_table(
            self.tallies[statistic.name].read(changes=provisional_df)
        )

    def result(self) -> DataFrame:
        """Return the three statistics combined by app, plan and event date."""
        return combine_daily_stats(*map(self.statistic, STATISTICS))

    def judge(
        self, events: DataFrame, batch_id: int, device_states: DataFrame
    ) -> DataFrame:
        """Assign timestamps to a batch's events and enrich them with device state."""
        return enrich(
            with_arrival_timestamps(events),
            stage_for_reuse(device_states, "known-devices"),
            self.stored.clicks(),
            self.rule,
        )

    def increments(self, statistic: Statistic, events: DataFrame) -> DataFrame:
        """Aggregate accepted events into one row of counter increments per key of the statistic."""
        return statistic.add_up(statistic.tally_events(events))

    def _record_verdicts(
        self, batch_df: DataFrame, batch_id: int, device_states: DataFrame
    ) -> None:
        if self.ledger.handled.has_batch(batch_id):
            return
        if not self.ties_may_follow:
            self.ledger.handled.write_batch(
                self.judge(select_new_events(batch_df), batch_id, device_states),
                batch_id,
            )
            return
        provisional_df = schemas.conform_to_schema(
            self.verdicts.read(before=batch_id).filter("NOT is_final"),
            schemas.EVENTS_SCHEMA,
        )
        known_keys = device_states.selectExpr("device_key", "true AS is_known")
        events = salted_join(
            union_by_name(select_new_events(batch_df), provisional_df),
            known_keys,
            ["device_key"],
            "left",
        )
        enriched_df = self.judge(events, batch_id, device_states)
        is_final = F.col("is_known").isNotNull() | (
            F.col("ts") < global_aggregate(batch_df, F.max("last_copy_at"))
        )
        enriched_df = self.verdicts.replace(
            enriched_df.withColumn("is_final", is_final), batch_id
        )
        self.ledger.handled.write_batch(enriched_df.filter("is_final"), batch_id)

    def _take_over(self, statistic: Statistic) -> None:
        self.tallies[statistic.name].start_from(
            lambda: statistic.tally_stored(self.stored.counters(statistic.name))
        )

    def _count(self, statistic: Statistic, events: DataFrame, batch_id: int) -> None:
        self.tallies[statistic.name].update(
            self.increments(statistic, events), batch_id
        )


def stream_attribution_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the messages through :class:`AttributionService` and return statistics per app, plan and day."""
    tables = Tables(spark, data_dir)
    return replay(
        AttributionService(
            spark, resolve_output_folder(spark, output_dir, "service"), tables
        ),
        tables,
        batches,
    )
