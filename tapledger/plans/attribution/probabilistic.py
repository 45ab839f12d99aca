"""Probabilistic attribution by IP address and timing, for activations with no identifier match.

The model assumes that other users click an app's ads from an address at a constant background rate, which is
high for a carrier gateway and near zero for a home. If an ad caused the activation, one additional click
precedes it, with the same delay distribution as identifier-matched activations. By Bayes' rule, the odds
for a click are then the density of its delay divided by the background rate of the address.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import ADDRESS_KEY, MATCH_KEYS
from tapledger.functions.identifiers import coalesce_organic
from tapledger.functions.times import SECONDS_PER_DAY, seconds_between
from tapledger.operators.attribution import (
    DEFAULT_RULE,
    MatchRule,
    attribute,
    build_click_facts,
    build_request_probes,
)
from tapledger.operators.grouping import salted_join, global_aggregate
from tapledger.operators.timeline import summarize_facts_in_range
from tapledger.plans.attribution.history import past_activations
from tapledger.sources.scratch import stage
from tapledger.sources.tables import Tables

_IDENTIFIER_RULE = MatchRule(
    {os: [key for key in keys if key != ADDRESS_KEY] for os, keys in MATCH_KEYS.items()}
)
_ADDRESS_RULE = MatchRule({os: [ADDRESS_KEY] for os in MATCH_KEYS}, same_app=True)

# The delay density is modeled as piecewise constant between these boundaries, in seconds.
_LOOKBACK_SECONDS = int(DEFAULT_RULE.lookback.total_seconds())
_DELAY_BANDS = list(
    pairwise((0, 600, 3600, 6 * 3600, SECONDS_PER_DAY, _LOOKBACK_SECONDS + 1))
)

# Pseudocount: background clicks expected over the full history for an address where none were observed.
_UNSEEN_CLICKS = 0.1


def probabilistic_attribution(
    spark: SparkSession, data_dir: str, paid_prior: float = 0.5
) -> DataFrame:
    """Return the most likely click and its probability for each logged activation without an identifier match.

    Candidates are the clicks on the same app's ads from the same IP address within the lookback window.
    ``paid_prior`` is the prior probability that an ad caused such an activation, and
    ``organic_probability`` is the posterior probability that none of the candidates caused it.
    """
    if not 0 < paid_prior < 1:
        raise ValueError("paid_prior must lie strictly between 0 and 1")
    tables = Tables(spark, data_dir)
    clicks = tables.clicks()
    attributed = stage(
        attribute(
            past_activations(tables, "appid"), clicks, "device_key", _IDENTIFIER_RULE
        ),
        "activations",
    )
    unmatched = attributed.filter("click_id IS NULL").select(
        "device_key", "appid", "os", "ts", ADDRESS_KEY
    )
    candidate_scores = _score_candidates_by_delay(
        unmatched,
        clicks,
        _estimate_delay_densities(attributed.filter("click_id IS NOT NULL")),
    )

    clicks_per_address = clicks.groupBy("os", "appid", ADDRESS_KEY).agg(
        F.count("*").alias("address_clicks")
    )
    history_seconds = global_aggregate(
        clicks, seconds_between(F.min("click_ts"), F.max("click_ts"))
    )
    background_rate = (F.col("address_clicks") - 1 + _UNSEEN_CLICKS) / F.greatest(
        history_seconds, F.lit(_LOOKBACK_SECONDS)
    )
    weighted = (
        salted_join(unmatched, clicks_per_address, ["os", "appid", ADDRESS_KEY], "left")
        .join(candidate_scores, "device_key", "left")
        .withColumn("organic_weight", background_rate * ((1 - paid_prior) / paid_prior))
    )
    return weighted.select(
        "device_key",
        "appid",
        "os",
        F.col("ts").alias("active_ts"),
        ADDRESS_KEY,
        F.zeroifnull("address_clicks").alias("address_clicks"),
        F.zeroifnull("candidate_count").alias("candidate_count"),
        "best.click.click_id",
        coalesce_organic("best.click.plan_id").alias("plan_id"),
        coalesce_organic("best.click.channel_id").alias("channel_id"),
        seconds_between("best.click.click_ts", "ts").alias("delay_seconds"),
        F.expr(
            "coalesce(best.density / (total_density + organic_weight), 0) AS click_probability"
        ),
        F.expr(
            "coalesce(organic_weight / (total_density + organic_weight), 1) AS organic_probability"
        ),
    )


def _estimate_delay_densities(matched: DataFrame) -> list[float]:
    """Estimate each delay band's density per second from identifier-matched activations, with add-one smoothing."""
    delay = seconds_between("click_ts", "ts")
    counts = matched.agg(
        *(F.count_if((delay >= low) & (delay < high)) + 1 for low, high in _DELAY_BANDS)
    ).first()
    return [
        count / sum(counts) / (high - low)
        for count, (low, high) in zip(counts, _DELAY_BANDS)
    ]


def _score_candidates_by_delay(
    activations: DataFrame, clicks: DataFrame, densities: list[float]
) -> DataFrame:
    """Return the candidate count, total density and ``best`` candidate for each activation with candidates."""
    bands_sql = ", ".join(
        f"({low}L, {high}L, {density!r}D)"
        for (low, high), density in zip(_DELAY_BANDS, densities)
    )
    probes = build_request_probes(activations, "device_key", _ADDRESS_RULE)
    band_summaries = summarize_facts_in_range(
        probes.selectExpr("*", f"inline(array({bands_sql})) AS (low, high, density)"),
        build_click_facts(clicks, probes, _ADDRESS_RULE),
        _ADDRESS_RULE.join_key,
        start=F.greatest(
            F.expr("timestamp_micros(unix_micros(ts) - high * 1000000 + 1)"),
            _ADDRESS_RULE.window_start(),
        ),
        end=F.expr("timestamp_micros(unix_micros(ts) - low * 1000000)"),
    )
    return (
        band_summaries.filter("fact_count > 0")
        .groupBy("device_key")
        .agg(
            F.sum("fact_count").alias("candidate_count"),
            F.expr("sum(fact_count * density) AS total_density"),
            F.expr("max(struct(density, latest AS click)) AS best"),
        )
    )
