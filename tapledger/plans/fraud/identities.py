"""Detect devices linked by shared identifiers or IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import IDENTIFIERS
from tapledger.functions.identifiers import is_usable
from tapledger.operators.attribution import DEFAULT_RULE, explode_match_keys
from tapledger.operators.graphs import find_bipartite_core, find_connected_components
from tapledger.operators.grouping import salted_join
from tapledger.sources.scratch import stage
from tapledger.sources.sizing import stage_for_reuse
from tapledger.sources.tables import Tables


def shared_identifiers(
    spark: SparkSession, data_dir: str, min_phones: int = 3
) -> DataFrame:
    """Return match key values shared by at least ``min_phones`` phones. These cause false matches and join skew."""
    tables = Tables(spark, data_dir)
    join_key = DEFAULT_RULE.join_key
    shared_keys = (
        explode_match_keys(tables.device_log("launch"))
        .groupBy(*join_key)
        .agg(
            F.count_distinct("device_id").alias("phone_count"),
            F.count("*").alias("launch_count"),
        )
        .filter(F.col("phone_count") >= min_phones)
    )
    click_counts = (
        explode_match_keys(tables.clicks())
        .groupBy(*join_key)
        .agg(F.count("*").alias("click_count"))
    )
    return shared_keys.join(click_counts, join_key, "left").select(
        "os",
        DEFAULT_RULE.key_name().alias("match_key"),
        "key_value",
        "phone_count",
        "launch_count",
        F.zeroifnull("click_count").alias("click_count"),
    )


def identity_clusters(
    spark: SparkSession, data_dir: str, max_holders: int = 10
) -> DataFrame:
    """Cluster activated devices transitively by shared identifiers to find resets counted as new installs.

    Values reported by more than ``max_holders`` phones are treated as defaults and ignored. A device is
    a reinstall if another device in its cluster activated the same app earlier.
    """
    activations = Tables(spark, data_dir).device_log("active")
    components = find_connected_components(
        _build_identifier_edges(activations, max_holders)
    ).toDF("device_key", "root")
    devices = activations.groupBy("device_key").agg(
        F.min_by("appid", "ts").alias("appid"), F.min("ts").alias("ts")
    )
    clustered = devices.join(components, "device_key", "left").withColumn(
        "cluster_key", F.coalesce("root", "device_key")
    )
    members = stage_for_reuse(clustered, "cluster-members")
    cluster_sizes = members.groupBy("cluster_key").agg(
        F.count("*").alias("cluster_size")
    )
    first_installs = members.groupBy("cluster_key", "appid").agg(
        F.min("ts").alias("first_install_ts")
    )
    return salted_join(
        members,
        salted_join(first_installs, cluster_sizes, ["cluster_key"]),
        ["cluster_key", "appid"],
    ).selectExpr(
        "device_key",
        "cluster_key",
        "cluster_size",
        "ts > first_install_ts AS is_reinstall",
    )


def device_farm_core(
    spark: SparkSession, data_dir: str, min_addresses: int = 3, min_devices: int = 5
) -> DataFrame:
    """Return devices in the dense core of the device-IP graph, typical of install farms using rotating proxies.

    Within the core, each device is linked to at least ``min_addresses`` IPs and each IP to at least
    ``min_devices`` devices.
    """
    launches = (
        Tables(spark, data_dir).device_log("launch").filter(is_usable("external_ip"))
    )
    device_ips = stage(
        launches.select("device_key", "external_ip", "appid").distinct(),
        "address-visits",
    )
    core_edges = find_bipartite_core(
        device_ips.drop("appid"),
        {"external_ip": min_devices, "device_key": min_addresses},
    )
    core_devices = core_edges.groupBy("device_key").agg(
        F.count("*").alias("core_addresses")
    )
    devices = device_ips.groupBy("device_key").agg(
        F.min("appid").alias("appid"), F.count("*").alias("all_addresses")
    )
    return core_devices.join(devices, "device_key").select(
        "device_key", "appid", "core_addresses", "all_addresses"
    )


def _build_identifier_edges(activations: DataFrame, max_holders: int) -> DataFrame:
    """Build an edge from each device to the minimum device key with the same identifier value.

    This star topology yields the same connected components as linking all pairs.
    """
    key_columns = ["identifier", "value"]
    identifiers = activations.select(
        "log_id",
        "device_key",
        "device_id",
        F.posexplode(F.array(*IDENTIFIERS)).alias(*key_columns),
    )
    identifiers = identifiers.filter(is_usable("value"))
    shared_values = (
        identifiers.groupBy(*key_columns)
        .agg(
            F.count_distinct("device_id").alias("holders"),
            F.min("device_key").alias("hub"),
            F.max("device_key").alias("last_key"),
        )
        .filter((F.col("holders") <= max_holders) & F.expr("hub != last_key"))
    )
    return salted_join(identifiers, shared_values, key_columns).select(
        "device_key", "hub"
    )
