"""Detect known phones that reappear under a new device id, for example after a reinstall or a reset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import ANDROID, IOS
from tapledger.functions.identifiers import is_usable
from tapledger.operators.devices import (
    logged_activations,
    find_new_activations,
    load_stored_states,
)
from tapledger.operators.grouping import first_per_key, salted_join
from tapledger.operators.messages import decode_events
from tapledger.sources.sizing import stage_for_reuse
from tapledger.sources.tables import Tables

# Identifiers that persist across device id changes, most reliable first: (name, platform, fields that must all match).
_TRAITS = (
    ("imei", ANDROID, ("imei",)),
    ("androidid", ANDROID, ("androidid",)),
    ("mac", ANDROID, ("mac",)),
    ("idfa", IOS, ("idfa",)),
    ("network", IOS, ("ip", "model", "external_ip")),
)
_TRAIT_FIELDS = tuple(field for *_, fields in _TRAITS for field in fields)


def recognize_returning_phones(
    spark: SparkSession, data_dir: str, max_holders: int = 10
) -> DataFrame:
    """Return new devices in the messages whose phone already activated the same app, with that first activation.

    A channel should not be paid for these. Android phones are matched on ``imei``, ``androidid`` or
    ``mac``, and iOS phones on ``idfa``, falling back to ``network``: a composite key of local IP, model and
    public IP. Values shared by more than ``max_holders`` logged phones are ignored as unreliable.
    """
    tables = Tables(spark, data_dir)
    events = decode_events(
        tables.messages(),
        "device_key",
        "event_id",
        "kind",
        "ts",
        "appid",
        "os",
        *_TRAIT_FIELDS,
    )
    new_traits = _explode_traits(
        find_new_activations(events, load_stored_states(tables))
    )
    new_traits = stage_for_reuse(
        new_traits.selectExpr("device_key", "appid", "ts AS active_ts", "trait"),
        "new-traits",
    )
    matches = salted_join(
        new_traits, _first_activation_per_trait(tables, max_holders), ["trait", "appid"]
    )
    return first_per_key(
        matches.filter("earlier_active_ts <= active_ts"), ["device_key"], ["trait.rank"]
    ).selectExpr(
        *("device_key", "appid", "active_ts", "trait.name AS recognized_by"),
        *(
            "earlier_device_key",
            "earlier_active_ts",
            "earlier_plan_id",
            "earlier_channel_id",
        ),
    )


def _first_activation_per_trait(tables: Tables, max_holders: int) -> DataFrame:
    """Return the earliest logged activation per app and trait, excluding traits on over ``max_holders`` phones."""
    activations = logged_activations(
        tables,
        "log_id",
        "device_id",
        "appid",
        "os",
        "plan_id",
        "channel_id",
        *_TRAIT_FIELDS,
    )
    traits = _explode_traits(stage_for_reuse(activations, "activations"))
    common_traits = (
        traits.groupBy("trait")
        .agg(F.count_distinct("device_id").alias("phones"))
        .filter(f"phones > {max_holders}")
    )
    first_activations = first_per_key(
        salted_join(traits, common_traits, ["trait"], "left_anti"),
        ["trait", "appid"],
        ["ts", "log_id"],
    )
    return first_activations.selectExpr(
        "trait",
        "appid",
        "ts AS earlier_active_ts",
        *(
            f"{name} AS earlier_{name}"
            for name in ("device_key", "plan_id", "channel_id")
        ),
    )


def _explode_traits(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``trait`` of its platform, skipping traits with an unusable field."""
    traits = (
        F.when(
            (F.col("os") == os) & F.forall(F.array(*fields), is_usable),
            F.struct(
                F.array(*fields).alias("values"),
                F.lit(rank).alias("rank"),
                F.lit(name).alias("name"),
            ),
        )
        for rank, (name, os, fields) in enumerate(_TRAITS)
    )
    return (
        df.withColumn("trait", F.explode(F.array(*traits)))
        .filter("trait IS NOT NULL")
        .drop(*_TRAIT_FIELDS)
    )
