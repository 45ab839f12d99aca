"""Crediting events to the ad clicks that led to them.

A *request* is a row that asks for attribution, usually an activation. It has a unique id column, ``os``,
a time ``ts`` and a column for each match key. Its *candidates* are the clicks of its platform that share
the value of a key with it and lie in the lookback window, both ends included. The first key in order of
priority that has a candidate decides, however recent the clicks on weaker keys are.

Instead of one join per key, both sides are unfolded into (key, value) rows and meet in a single as-of
join. No pairs of requests and clicks are formed, so a shared address costs no more than any other rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.domain import ADDRESS_KEY, MATCH_KEYS, ORGANIC_KEY
from tapledger.functions.identifiers import clean_match_key, is_usable, coalesce_organic
from tapledger.functions.times import shift_timestamp
from tapledger.operators.grouping import first_per_key
from tapledger.operators.timeline import summarize_facts_in_range, join_latest_fact
from tapledger.sources.sizing import is_small, prefilter_by_keys


@dataclass(frozen=True)
class MatchRule:
    """Which clicks are candidates for a request.

    ``keys`` lists each platform's match keys by priority. A ``lookback`` of None admits clicks of any
    age. With ``same_app``, only clicks on ads for the request's own ``appid`` count. Values must be
    exactly equal, unless ``clean_values`` first brings both sides into one form.
    """

    keys: Mapping[int, Sequence[str]] = field(default_factory=lambda: MATCH_KEYS)
    lookback: timedelta | None = timedelta(days=7)
    same_app: bool = False
    clean_values: bool = False

    def __post_init__(self) -> None:
        for os, names in self.keys.items():
            if not names or not set(names) <= set(MATCH_KEYS.get(os, ())):
                raise ValueError(
                    f"the match keys of platform {os} must be among {MATCH_KEYS.get(os)}, not {names}"
                )

    @property
    def request_columns(self) -> list[str]:
        """The columns that a request needs besides its id and ``ts``."""
        names = dict.fromkeys(
            name for platform in self.keys.values() for name in platform
        )
        return ["os", *names, *self._scope]

    @property
    def join_key(self) -> list[str]:
        """The columns in which an unfolded request and an unfolded click must be equal."""
        return ["key_value", "os", "priority", *self._scope]

    @property
    def _scope(self) -> list[str]:
        return ["appid"] if self.same_app else []

    def key_name(self) -> Column:
        """The name of the key that has the row's ``priority`` on its platform."""
        return F.get(self._per_platform("'{}'"), "priority")

    def key_values(self) -> Column:
        """The row's values for the keys of its platform, as an array indexed by ``priority``."""
        return self._per_platform("`{}`")

    def window_start(self) -> Column:
        """The time of a request's oldest possible candidate; null, which sorts first, without a limit."""
        return (
            F.lit(None).cast("timestamp")
            if self.lookback is None
            else shift_timestamp("ts", -self.lookback)
        )

    def _per_platform(self, element: str) -> Column:
        branches = (
            f"WHEN {os} THEN array({', '.join(map(element.format, names))})"
            for os, names in self.keys.items()
        )
        return F.expr(f"CASE os {' '.join(branches)} END")


DEFAULT_RULE = MatchRule()


def attribute(
    requests: DataFrame,
    clicks: DataFrame,
    id_column: str,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Last-click attribution: the latest candidate on the deciding key wins (ties: highest id).

    Sets ``match_key``, ``click_id``, ``click_ts``, ``plan_id`` and ``channel_id`` on every request;
    one without candidates is organic. ``requests`` are read several times, so stage costly ones.
    """
    winners = winning_clicks(requests, clicks, id_column, rule).drop("os", "ts")
    return _apply_attribution(requests, winners, id_column, rule)


def attribute_to_first(
    requests: DataFrame,
    clicks: DataFrame,
    id_column: str,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Like :func:`attribute`, but the earliest candidate wins (ties: lowest id).

    Also adds ``candidate_count``, the number of candidates on the deciding key.
    """
    candidates = find_candidate_ranges(requests, clicks, id_column, rule).selectExpr(
        id_column, "priority", "earliest AS click", "fact_count AS candidate_count"
    )
    return _apply_attribution(
        requests, select_highest_priority(candidates, id_column), id_column, rule
    ).fillna({"candidate_count": 0})


def winning_clicks(
    requests: DataFrame,
    clicks: DataFrame,
    id_column: str,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Id, ``os`` and ``ts`` of each request that is not organic, the deciding ``priority`` and its ``click``."""
    candidates = find_latest_candidates(requests, clicks, id_column, rule)
    return select_highest_priority(
        candidates.selectExpr(id_column, "os", "ts", "priority", "click"), id_column
    )


def find_latest_candidates(
    requests: DataFrame,
    clicks: DataFrame,
    id_column: str,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """One row per request and key that has candidates, with the latest of them as struct ``click``."""
    probes = build_request_probes(requests, id_column, rule)
    return join_latest_click_in_window(
        probes, build_click_facts(clicks, probes, rule), rule.join_key, rule
    )


def join_latest_click_in_window(
    probes: DataFrame, facts: DataFrame, key: Sequence[str], rule: MatchRule
) -> DataFrame:
    """The probes that have a click of the same ``key`` in the lookback window, with the latest ``click``."""
    matched = join_latest_fact(probes, facts, key, F.col("ts")).withColumnRenamed(
        "latest", "click"
    )
    if rule.lookback is None:
        return matched.filter("click IS NOT NULL")
    # If the latest click is too old, all others are too.
    return matched.filter(F.col("click.click_ts") >= rule.window_start())


def find_candidate_ranges(
    requests: DataFrame,
    clicks: DataFrame,
    id_column: str,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """One row per request and key that has candidates: ``fact_count`` of them, ``earliest`` to ``latest``."""
    probes = build_request_probes(requests, id_column, rule)
    facts = build_click_facts(clicks, probes, rule)
    ranges = summarize_facts_in_range(
        probes, facts, rule.join_key, rule.window_start(), F.col("ts")
    )
    return ranges.filter("fact_count > 0")


def select_highest_priority(candidates: DataFrame, id_column: str) -> DataFrame:
    """Of a request's rows for several keys, the row of the deciding key."""
    return first_per_key(candidates, [id_column], ["priority"])


def explode_match_keys(rows: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Repeat each row once per match key that is not void, with its ``priority`` (from 0) and ``key_value``."""
    unfolded = rows.select(
        "*", F.posexplode(rule.key_values()).alias("priority", "key_value")
    )
    if rule.clean_values:
        unfolded = unfolded.withColumn(
            "key_value",
            clean_match_key(F.col("key_value"), rule.key_name() == ADDRESS_KEY),
        )
    return unfolded.filter(is_usable("key_value"))


def build_request_probes(
    requests: DataFrame, id_column: str, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Requests in the form that the timeline operators take as probes."""
    return explode_match_keys(requests, rule).selectExpr(
        id_column, "ts", *rule.join_key
    )


def build_click_facts(
    clicks: DataFrame, probes: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """The clicks that may matter to ``probes``, in the form that the timeline operators take as facts."""
    if rule.same_app:
        clicks = clicks.filter("appid IS NOT NULL")
    if not is_small(clicks):
        clicks = _filter_to_lookback_range(clicks, probes, rule)
    facts = explode_match_keys(clicks, rule).select(
        *rule.join_key,
        F.expr("click_ts AS ts"),
        F.expr("click_id AS tie"),
        F.struct(
            "click_ts",
            "click_id",
            coalesce_organic("plan_id").alias("plan_id"),
            coalesce_organic("channel_id").alias("channel_id"),
        ).alias("fact"),
    )
    return prefilter_by_keys(facts, probes, rule.join_key)


def _filter_to_lookback_range(
    clicks: DataFrame, probes: DataFrame, rule: MatchRule
) -> DataFrame:
    """Cut the click history to the period that any probe looks at, by literal bounds that reach the scan."""
    start, end = probes.agg(
        F.unix_micros(F.min(rule.window_start())), F.unix_micros(F.max("ts"))
    ).first()
    if start is not None:
        clicks = clicks.filter(F.col("click_ts") >= F.timestamp_micros(F.lit(start)))
    return clicks.filter(
        F.col("click_ts") <= F.timestamp_micros(F.lit(end).cast("bigint"))
    )


def _apply_attribution(
    requests: DataFrame, winners: DataFrame, id_column: str, rule: MatchRule
) -> DataFrame:
    credit = {
        "match_key": F.coalesce(rule.key_name(), F.lit(ORGANIC_KEY)),
        "click_id": F.col("click.click_id"),
        "click_ts": F.col("click.click_ts"),
        "plan_id": coalesce_organic("click.plan_id"),
        "channel_id": coalesce_organic("click.channel_id"),
    }
    return (
        requests.join(winners, id_column, "left")
        .withColumns(credit)
        .drop("priority", "click")
    )
