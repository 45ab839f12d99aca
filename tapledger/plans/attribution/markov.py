"""The removal effect of each channel in a first-order Markov chain of click paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.identifiers import advertising_id, coalesce_organic
from tapledger.operators.grouping import global_aggregate, union_by_name
from tapledger.operators.scan import next_non_null, scan, sum_before
from tapledger.sources.sizing import stage_for_reuse, shuffle_partitions
from tapledger.sources.tables import Tables

_PERSON_KEY = ("person_id", "os", "appid")

# Transition probabilities between an app's channels. The last row is the start state; the last column is conversion.
_TRANSITION_MATRIX_SQL = """
    array_append(
        transform(channels, source -> array_append(
            transform(channels, target -> zeroifnull(source.onward[target.channel_id]) / source.visits),
            source.conversions / source.visits
        )),
        array_append(transform(channels, target -> target.starts / all_paths), 0D)
    )
"""

# The probability of reaching conversion from the start state using only the channels at the given matrix indices.
# This is Kleene's algorithm: for each channel, add the paths through it, including loops, to every transition.
# Probabilities are only added and multiplied, so an impossible outcome stays exactly 0.
_CONVERSION_PROBABILITY_SQL = """
    aggregate({places}, matrix, (chances, via) ->
        transform(chances, source -> zip_with(source, chances[via], (direct, onward) ->
            direct + source[via] * onward / (1 - chances[via][via])
        ))
    )[size(channels)][size(channels)]
"""


def markov_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's per-person conversion probability with and without each channel.

    A person is an advertising ID in one app. Their path is the sequence of channels they clicked, up to
    their first activation or else the end of the activation log. The larger the drop from
    ``base_probability`` to ``probability_without``, the more the app depends on the channel.
    """
    app_transitions = _count_transitions(
        stage_for_reuse(_build_path_steps(Tables(spark, data_dir)), "path-steps")
    )
    return (
        app_transitions.selectExpr(
            "appid",
            "channels",
            f"{_TRANSITION_MATRIX_SQL} AS matrix",
            "sequence(0, size(channels) - 1) AS places",
        )
        .withColumn(
            "base_probability",
            F.expr(_CONVERSION_PROBABILITY_SQL.format(places="places")),
        )
        .selectExpr("*", "posexplode(channels) AS (place, channel)")
        .withColumn(
            "probability_without",
            F.expr(
                _CONVERSION_PROBABILITY_SQL.format(places="array_remove(places, place)")
            ),
        )
        .select(
            "appid",
            "channel.channel_id",
            "channel.path_count",
            "base_probability",
            "probability_without",
        )
    )


def _count_transitions(steps: DataFrame) -> DataFrame:
    """Return one row per app, with one transition count per pair of ``channels`` regardless of click volume."""
    transitions = steps.groupBy("appid", "channel_id", "next_channel_id").agg(
        F.count("*").alias("visits"),
        F.count_if("starts").alias("starts"),
        F.count_if("converts").alias("conversions"),
    )
    transition_entry = F.when(
        F.col("next_channel_id").isNotNull(), F.struct("next_channel_id", "visits")
    )
    outgoing_transitions = transitions.groupBy("appid", "channel_id").agg(
        *(F.sum(name).alias(name) for name in ("visits", "starts", "conversions")),
        F.map_from_entries(F.collect_list(transition_entry)).alias("onward"),
    )
    path_counts = steps.groupBy("appid", "channel_id").agg(
        F.count_distinct("person_id", "os").alias("path_count")
    )
    return (
        outgoing_transitions.join(path_counts, ["appid", "channel_id"])
        # These rows are few but compute-heavy, so stop adaptive query execution from coalescing partitions by size.
        .repartition(shuffle_partitions(steps.sparkSession), "appid")
        .groupBy("appid")
        .agg(
            F.collect_list(F.struct("*")).alias("channels"),
            F.sum("starts").alias("all_paths"),
        )
    )


def _build_path_steps(tables: Tables) -> DataFrame:
    """Return one row per click on a path, with the next channel and flags for path start and conversion."""

    def identify_persons(df: DataFrame) -> DataFrame:
        return df.withColumn("person_id", advertising_id()).filter(
            "person_id IS NOT NULL AND appid IS NOT NULL"
        )

    activation_log = tables.log("active")
    clicks = identify_persons(tables.clicks()).filter(
        F.col("click_ts") <= global_aggregate(activation_log, F.max("ts"))
    )
    timeline = scan(
        union_by_name(
            clicks.withColumn("channel_id", coalesce_organic("channel_id")).selectExpr(
                *_PERSON_KEY,
                "click_ts AS ts",
                "0 AS is_activation",
                "click_id AS row_id",
                "channel_id",
            ),
            identify_persons(activation_log).selectExpr(
                *_PERSON_KEY, "ts", "1 AS is_activation", "log_id AS row_id"
            ),
        ),
        _PERSON_KEY,
        ["ts", "is_activation", "row_id"],
        rows_before=sum_before(F.lit(1)),
        activations_before=sum_before(F.col("is_activation")),
        next_row=next_non_null(F.struct("channel_id", "is_activation")),
    )
    return timeline.filter("is_activation = 0 AND activations_before = 0").selectExpr(
        *_PERSON_KEY,
        "channel_id",
        "next_row.channel_id AS next_channel_id",
        "rows_before = 0 AS starts",
        "next_row.is_activation <=> 1 AS converts",
    )
