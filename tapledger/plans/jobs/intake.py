"""Ingestion step shared by all incremental jobs: load new messages into an output folder's ledger.

The stored tables are the base snapshot and the ledger holds all later changes. Each job derives its
tables from both, so jobs can share an output folder and run in any order, be retried after a failure,
or process additional messages later. Only one job may write to a folder at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import TOPICS
from tapledger.operators.devices import (
    merge_states,
    find_new_activations_prefiltered,
    compute_final_states,
    load_stored_states,
)
from tapledger.operators.enrichment import filter_accepted, enrich, filter_rejected
from tapledger.operators.grouping import union_by_name
from tapledger.operators.messages import (
    validate_messages,
    dead_letters,
    deduplicate_messages,
    select_valid_events,
)
from tapledger.session import run_concurrently
from tapledger.sources import files
from tapledger.sources.ledger import CHECKPOINT, Ledger
from tapledger.sources.parquet import zstd_compression
from tapledger.sources.scratch import resolve_output_folder, stage, staging_scope
from tapledger.sources.sizing import is_small, prefilter_by_keys
from tapledger.sources.tables import Tables


def resolve_job_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None, purpose: str
) -> str:
    """Resolve and validate the output folder for a job whose output tables have the same names as stored tables."""
    folder = resolve_output_folder(spark, output_dir, purpose)
    if files.qualify_path(spark, folder) == files.qualify_path(spark, data_dir):
        raise ValueError(
            f"the output folder must not be the data folder, whose tables it would replace: {folder}"
        )
    if files.exists(spark, f"{folder}/{CHECKPOINT}"):
        raise ValueError(
            f"{folder} belongs to a stream, whose batch numbers a batch job would upset"
        )
    return folder


def ingest_events(
    tables: Tables, output_dir: str | None, kinds: Sequence[str] = TOPICS
) -> Ledger:
    """Process events of the given ``kinds`` that are not yet in the ledger, and quarantine those that are rejected."""
    spark = tables.spark
    ledger = Ledger(
        spark, resolve_job_folder(spark, tables.location, output_dir, "ledger")
    )
    # Filter a large history to the devices in the messages. Read a small one in full, concurrently with decoding.
    is_small_history = is_small(tables.read("launch_log"))
    with staging_scope(spark), zstd_compression(spark):
        validated, states = run_concurrently(
            spark,
            lambda: deduplicate_messages(validate_messages(tables.messages())),
            lambda: (
                _load_current_states(tables, ledger, kinds)
                if is_small_history
                else None
            ),
        )
        events = _drop_processed_events(select_valid_events(validated), tables)
        states = (
            states
            if is_small_history
            else _load_current_states(tables, ledger, kinds, events)
        )
        run_concurrently(
            spark,
            lambda: ledger.dead_letters.append_missing(
                dead_letters(validated), ["msg_id"]
            ),
            lambda: _process_events(
                _filter_by_kinds(events, kinds, states), states, tables.clicks(), ledger
            ),
        )
    return ledger


def _drop_processed_events(events: DataFrame, tables: Tables) -> DataFrame:
    """Drop events that were already processed in previous periods."""
    previous_ids = tables.handled_ids()
    if previous_ids is None:
        return events
    return stage(
        events.join(
            prefilter_by_keys(previous_ids, events, ["event_id"]),
            "event_id",
            "left_anti",
        ),
        "new-events",
    )


def _load_current_states(
    tables: Tables,
    ledger: Ledger,
    kinds: Sequence[str],
    target_devices: DataFrame | None = None,
) -> DataFrame:
    """Load the current state of all devices, or of at least ``target_devices`` if given.

    Launch history is only needed when processing launch events.
    """
    states = load_stored_states(tables, target_devices, with_launches="launch" in kinds)
    if not ledger.handled.is_new():
        states = merge_states(
            union_by_name(
                states, compute_final_states(filter_accepted(ledger.handled.read()))
            )
        )
    return stage(states, "known-devices")


def _filter_by_kinds(
    events: DataFrame, kinds: Sequence[str], states: DataFrame
) -> DataFrame:
    """Return events of the given ``kinds`` plus the new activations they inherit attribution from.

    This skips most of the high-volume launch events unless launches are requested.
    """
    filtered = events.filter(F.col("kind").isin(*kinds))
    return (
        filtered
        if "launch" in kinds
        else stage(
            union_by_name(filtered, find_new_activations_prefiltered(events, states)),
            "events",
        )
    )


def _process_events(
    events: DataFrame, states: DataFrame, clicks: DataFrame, ledger: Ledger
) -> None:
    new_events = ledger.handled.missing(events, ["event_id"])
    if new_events is not None:
        ledger.handled.append(enrich(new_events, states, clicks))
    ledger.unattributed.append_missing(
        filter_rejected(ledger.handled.read()), ["event_id"]
    )
