"""Device state: when a device was activated, under which plan, and when it last launched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.json_text import evaluate_once, is_object, parse_object
from tapledger.functions.times import format_time, parse_time
from tapledger.operators.bloom import bloom_semi_join
from tapledger.operators.grouping import first_per_key, salted_join
from tapledger.sources.schemas import DEVICE_STATES_SCHEMA, column_names
from tapledger.sources.sizing import is_small, prefilter_by_keys
from tapledger.sources.tables import Tables

STATE_FIELDS = ("active_ts", "last_launch_ts", "plan_id", "channel_id")


def logged_activations(tables: Tables, *columns: str) -> DataFrame:
    """Return ``device_key``, ``ts`` and ``columns`` from each device's earliest row in the activation log."""
    output_columns = dict.fromkeys(["device_key", "ts", *columns])
    activation_log = tables.device_log("active").selectExpr(
        *{**output_columns, "log_id": None}
    )
    return first_per_key(activation_log, ["device_key"], ["ts", "log_id"]).selectExpr(
        *output_columns
    )


def filter_since_activation(log_rows: DataFrame, activations: DataFrame) -> DataFrame:
    """Keep log rows at or after their device's activation, adding its columns and its timestamp as ``active_ts``."""
    return salted_join(
        log_rows, activations.withColumnRenamed("ts", "active_ts"), ["device_key"]
    ).filter("ts >= active_ts")


def get_last_logged_launches(tables: Tables) -> DataFrame:
    """Return each device's ``last_launch_ts`` from the launch log."""
    return (
        tables.device_log("launch")
        .groupBy("device_key")
        .agg(F.max("ts").alias("last_launch_ts"))
    )


def parse_cache(cache: DataFrame) -> DataFrame:
    """Parse cache entries into ``device_key`` and ``cached``, a struct of the state fields (null if malformed)."""
    entry_schema = (
        "activetime string, launchtime string, planid string, channelid string"
    )
    state = F.struct(
        is_object(F.col("entry")).alias("is_json"),
        parse_time("entry.activetime").alias("active_ts"),
        parse_time("entry.launchtime").alias("last_launch_ts"),
        F.expr("entry.planid AS plan_id"),
        F.expr("entry.channelid AS channel_id"),
    )
    entries = cache.withColumn(
        "entry", parse_object("cache_value", entry_schema)
    ).withColumn("state", evaluate_once(state))
    parsed = entries.selectExpr("cache_key AS device_key", "state.*")
    is_valid_sql = " AND ".join(
        ["is_json", *(f"{field} IS NOT NULL" for field in STATE_FIELDS)]
    )
    return parsed.selectExpr(
        "device_key",
        f"IF({is_valid_sql}, struct({', '.join(STATE_FIELDS)}), NULL) AS cached",
    )


def cache_entries(states: DataFrame) -> DataFrame:
    """Serialize device states as key-value cache entries."""
    value = F.struct(
        format_time("active_ts").alias("activetime"),
        format_time("last_launch_ts").alias("launchtime"),
        F.col("plan_id").alias("planid"),
        F.col("channel_id").alias("channelid"),
    )
    return states.select(
        F.col("device_key").alias("cache_key"), F.to_json(value).alias("cache_value")
    )


def upsert_cache(cache: DataFrame, states: DataFrame) -> DataFrame:
    """Upsert ``states`` into the cache and return every entry with its ``outcome``."""
    updates = cache_entries(states).withColumnRenamed("cache_value", "new_value")
    return cache.join(updates, "cache_key", "full").selectExpr(
        "cache_key",
        "coalesce(new_value, cache_value) AS cache_value",
        "CASE WHEN new_value IS NULL THEN 'kept' WHEN cache_value IS NULL THEN 'inserted' ELSE 'updated' END outcome",
    )


def load_stored_states(
    tables: Tables, device_keys: DataFrame | None = None, with_launches: bool = True
) -> DataFrame:
    """Load each known device's state from the cache, falling back to the logs; ``found_in`` records the source.

    Devices not in ``device_keys`` may be filtered out to avoid shuffling their history. If ``with_launches`` is
    false, the large launch log is not read, and devices loaded from the logs have a null ``last_launch_ts``.
    """

    def prefilter(df: DataFrame) -> DataFrame:
        return (
            df
            if device_keys is None
            else prefilter_by_keys(df, device_keys, ["device_key"])
        )

    activations = prefilter(
        tables.device_log("active").select(
            "device_key", "ts", "log_id", "plan_id", "channel_id"
        )
    )
    launches = tables.device_log("launch").select("device_key", "ts")
    launches = prefilter(launches) if with_launches else launches.filter("false")
    logged = (
        first_per_key(activations, ["device_key"], ["ts", "log_id"])
        .withColumnRenamed("ts", "active_ts")
        .join(
            launches.groupBy("device_key").agg(F.max("ts").alias("last_launch_ts")),
            "device_key",
            "left",
        )
    )
    return coalesce_states(
        prefilter(
            tables.read("device_cache").withColumn("device_key", F.col("cache_key"))
        ),
        logged,
    )


def coalesce_states(cache: DataFrame, logged: DataFrame) -> DataFrame:
    """Return each device's state from its valid ``cache`` entry, falling back to its ``logged`` state."""
    valid_entries = parse_cache(cache).filter("cached IS NOT NULL")
    return logged.join(valid_entries, "device_key", "full").selectExpr(
        "device_key",
        "IF(cached IS NULL, 'logs', 'cache') AS found_in",
        *(f"coalesce(cached.{field}, {field}) AS {field}" for field in STATE_FIELDS),
    )


def get_first_launches(events: DataFrame) -> DataFrame:
    """Return each device's earliest launch in ``events``."""
    return first_per_key(
        events.filter("kind = 'launch'"), ["device_key"], ["ts", "event_id"]
    )


def find_new_activations(events: DataFrame, known_devices: DataFrame) -> DataFrame:
    """Return the earliest launch of each device that is not in ``known_devices``."""
    return get_first_launches(events).join(
        known_devices.select("device_key"), "device_key", "left_anti"
    )


def find_new_activations_prefiltered(
    events: DataFrame, known_devices: DataFrame
) -> DataFrame:
    """Run :func:`find_new_activations` on wide events. Both inputs are read twice, so stage them if expensive.

    With many devices, each task sees few launches per device, so partial aggregation leaves nearly all of them to
    be shuffled. Activations are therefore found from keys and timestamps first, and a Bloom filter keeps almost
    all other launches from being shuffled with their identifier columns.
    """
    if not is_small(events):
        activation_keys = find_new_activations(
            events.select("device_key", "kind", "ts", "event_id"), known_devices
        )
        events = bloom_semi_join(events, activation_keys, ["event_id"])
    return find_new_activations(events, known_devices)


def compute_final_states(enriched: DataFrame) -> DataFrame:
    """Compute the final state of each device that launched, from accepted, enriched events."""
    launches = enriched.filter("kind = 'launch'")
    return merge_states(
        launches.withColumn("last_launch_ts", F.greatest("ts", "prev_launch_ts"))
    )


def merge_states(versions: DataFrame) -> DataFrame:
    """Deduplicate device states, keeping the version with the latest launch for each device."""
    latest_state = F.expr(
        "max(struct(last_launch_ts, active_ts, plan_id, channel_id)) AS newest"
    )
    merged = (
        versions.groupBy("device_key")
        .agg(latest_state)
        .selectExpr("device_key", "newest.*")
    )
    return merged.selectExpr(*column_names(DEVICE_STATES_SCHEMA))
