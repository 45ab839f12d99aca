"""Audience overlap between apps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.operators.grouping import salted_join
from tapledger.operators.scan import scan, sum_following, sum_before
from tapledger.sources.sizing import stage_for_reuse, shuffle_partitions
from tapledger.sources.tables import Tables

_PHONE_KEY = ("os", "device_id")


def cross_app_overlap(
    spark: SparkSession, data_dir: str, block_size: int = 256
) -> DataFrame:
    """Count the phones shared by each pair of apps, and how often each app was activated first.

    Activations are deduplicated per phone and app, so the work per phone is bounded by the result size.
    To limit skew, phones with more than ``block_size`` apps (such as test devices) are split into
    blocks, and the block pairs are distributed across tasks.
    """
    activations = Tables(spark, data_dir).device_log("active")
    first_activations = stage_for_reuse(
        activations.groupBy(*_PHONE_KEY, "appid").agg(F.min("ts").alias("ts")),
        "app-starts",
    )
    app_pairs = (
        _build_block_pairs(first_activations, block_size)
        .selectExpr("explode(apps) AS a", "later_apps")
        .selectExpr("a", "explode(later_apps) AS b")
        .filter("a.appid < b.appid")
        .groupBy(F.col("a.appid").alias("appid_a"), F.col("b.appid").alias("appid_b"))
        .agg(
            F.count("*").alias("shared_phones"),
            F.count_if(F.expr("a.ts < b.ts")).alias("a_first_count"),
            F.count_if(F.expr("b.ts < a.ts")).alias("b_first_count"),
        )
    )
    audience_sizes = first_activations.groupBy("appid").count()
    for side in "ab":
        side_sizes = audience_sizes.toDF(f"appid_{side}", f"phones_{side}")
        app_pairs = salted_join(
            stage_for_reuse(app_pairs, "app-pairs"), side_sizes, [f"appid_{side}"]
        )
    return app_pairs.selectExpr(
        "appid_a",
        "appid_b",
        "shared_phones",
        "a_first_count",
        "b_first_count",
        "shared_phones / (phones_a + phones_b - shared_phones) AS jaccard",
    )


def _build_block_pairs(first_activations: DataFrame, block_size: int) -> DataFrame:
    """Split each phone's apps into blocks ordered by app ID, and pair each block with itself and all later blocks."""
    indexed_apps = scan(
        first_activations,
        _PHONE_KEY,
        ["appid"],
        position=sum_before(F.lit(1)),
        remaining=sum_following(F.lit(1)),
    )
    blocks = (
        indexed_apps.filter("position + remaining > 0")
        .groupBy(*_PHONE_KEY, F.floor(F.col("position") / block_size).alias("block"))
        .agg(F.collect_list(F.struct("appid", "ts")).alias("apps"))
    )
    blocks = stage_for_reuse(blocks, "app-blocks")
    later_blocks = blocks.withColumnsRenamed(
        {"block": "later_block", "apps": "later_apps"}
    )
    block_pairs = blocks.join(later_blocks, list(_PHONE_KEY)).filter(
        "block <= later_block"
    )
    # These rows are few but expensive to process, so set the partition count to stop AQE from coalescing by size.
    return block_pairs.repartition(
        shuffle_partitions(first_activations.sparkSession),
        *_PHONE_KEY,
        "block",
        "later_block",
    )
