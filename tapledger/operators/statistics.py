"""Definitions of the three statistics tables, with upserts implemented as a single aggregation.

Stored rows and new events are both converted to partial aggregates (*tallies*): rows of key, counters and
channel. Merging them is associative and commutative, so an upsert is one ``groupBy`` over stored and new
partial aggregates, and a stream can store them per batch to be merged on read.

A key's channel is set once, by its first partial aggregate ordered by ``first_ts`` and ``first_id``. Stored
rows have a null ``first_ts`` and therefore sort before all events.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.measures import as_money, total, sum_money
from tapledger.functions.times import utc_date
from tapledger.operators.grouping import union_by_name

_COUNT_TYPE = "bigint"
_AMOUNT_TYPE = "decimal(38,2)"

_EVENT_COLUMNS = (
    "appid AS app_id",
    "plan_id",
    "channel_id",
    "ts AS first_ts",
    "event_id AS first_id",
)


@dataclass(frozen=True)
class Statistic:
    """A statistics table: its typed key and counter columns, and how accepted, enriched events are counted."""

    name: str
    key: Mapping[str, str]
    counters: Mapping[str, str]
    tally_events: Callable[[DataFrame], DataFrame]
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The stored table's columns except ``stat_id``, which is redundant with one row per key."""
        return [*self.key, *self.derived, "channel_id", *self.counters]

    @property
    def tally_schema(self) -> str:
        """The DDL schema of the aggregates returned by :meth:`add_up`."""
        first_event_fields = {
            "first_ts": "timestamp",
            "first_id": "bigint",
            "channel_id": "string",
        }
        return ", ".join(
            f"{name} {data_type}"
            for name, data_type in {
                **self.key,
                **first_event_fields,
                **self.counters,
            }.items()
        )

    def tally_stored(self, stored: DataFrame) -> DataFrame:
        """Convert stored table rows to partial aggregates."""
        restored_amounts = {
            name: F.coalesce(name, "oversized_amount") for name in self._amounts
        }
        return stored.withColumns(restored_amounts).selectExpr(
            *self.key,
            "CAST(NULL AS timestamp) AS first_ts",
            "stat_id AS first_id",
            "channel_id",
            *self.counters,
        )

    def add_up(self, *partial_aggs: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key, treating null counters as 0."""
        sums = (
            total(name).cast(data_type).alias(name)
            for name, data_type in self.counters.items()
        )
        first_event = F.expr("min(struct(first_ts, first_id, channel_id)) AS first")
        aggregated = (
            union_by_name(*partial_aggs).groupBy(*self.key).agg(first_event, *sums)
        )
        return aggregated.selectExpr(*self.key, "first.*", *self.counters)

    def as_table(self, aggregated: DataFrame) -> DataFrame:
        """Project merged aggregates to the table's ``columns``."""
        return self.as_stored(aggregated).selectExpr(*self.columns)

    def as_stored(self, aggregated: DataFrame) -> DataFrame:
        """Format merged aggregates for writing. An overflowing amount is nulled and kept in ``oversized_amount``."""
        overflow = {
            "oversized_amount": F.when(as_money(name).isNull(), F.col(name))
            for name in self._amounts
        }
        amounts = {name: as_money(name) for name in self._amounts}
        derived = {
            name: F.expr(expression) for name, expression in self.derived.items()
        }
        return aggregated.withColumns({**overflow, **amounts, **derived}).selectExpr(
            *self.columns, *overflow
        )

    def upsert(self, stored: DataFrame, partial_aggs: DataFrame) -> DataFrame:
        """Merge ``partial_aggs`` into the ``stored`` rows and return the full table, ready for writing."""
        return self.as_stored(self.add_up(self.tally_stored(stored), partial_aggs))

    @property
    def _amounts(self) -> list[str]:
        return [
            name
            for name, data_type in self.counters.items()
            if data_type == _AMOUNT_TYPE
        ]


def tally_log_rows(log_rows: DataFrame) -> DataFrame:
    """Build partial aggregates for the base statistics from log rows, where each activation is a separate row."""
    events = log_rows.filter("log_kind != 'pay'").selectExpr(
        "*",
        "log_kind AS kind",
        "log_time AS ts",
        "CAST(log_kind = 'active' AS int) AS is_new",
    )
    return _tally_activity(events)


def _tally_activity(events: DataFrame) -> DataFrame:
    activity = events.filter("kind != 'pay'").withColumn("stat_date", utc_date("ts"))
    return activity.selectExpr(
        *_EVENT_COLUMNS,
        "stat_date",
        "CAST(kind = 'launch' AS bigint) AS launch_count",
        "CAST(is_new AS bigint) AS active_count",
        "CAST(kind = 'reg' AS bigint) AS reg_count",
    )


def _tally_retention(events: DataFrame) -> DataFrame:
    # The previous launch never precedes the activation, so this also excludes the activation day.
    retention_launches = events.filter("kind = 'launch'").filter(
        utc_date("ts") > utc_date("prev_launch_ts")
    )
    return retention_launches.withColumn(
        "active_day", utc_date("active_ts")
    ).selectExpr(
        *_EVENT_COLUMNS,
        "active_day",
        "day_number AS retention_days",
        "1L AS retention_count",
    )


def _tally_payments(events: DataFrame) -> DataFrame:
    payments = events.filter("kind = 'pay'").withColumn(
        "active_date", utc_date("active_ts")
    )
    return payments.selectExpr(
        *_EVENT_COLUMNS,
        "active_date",
        "day_number AS pay_days",
        "amount AS pay_amount",
        "1L AS pay_count",
    )


_PLAN_KEY = {"app_id": "string", "plan_id": "string"}

# Launches, activations and registrations per plan and day.
BASE_STATS = Statistic(
    name="base_stats",
    key={**_PLAN_KEY, "stat_date": "date"},
    counters={
        "launch_count": _COUNT_TYPE,
        "active_count": _COUNT_TYPE,
        "reg_count": _COUNT_TYPE,
    },
    tally_events=_tally_activity,
)

# Day-N retention per plan and daily cohort. Counts a device's first launch on each day after its activation day.
RETENTION_STATS = Statistic(
    name="retention_stats",
    key={**_PLAN_KEY, "active_day": "date", "retention_days": "int"},
    counters={"retention_count": _COUNT_TYPE},
    tally_events=_tally_retention,
)

# Day-N revenue per plan and daily cohort.
PAY = Statistic(
    name="pay_stats",
    key={**_PLAN_KEY, "active_date": "date", "pay_days": "int"},
    counters={"pay_amount": _AMOUNT_TYPE, "pay_count": _COUNT_TYPE},
    tally_events=_tally_payments,
    derived={"pay_date": "date_add(active_date, pay_days - 1)"},
)

STATISTICS = (BASE_STATS, RETENTION_STATS, PAY)


def combine_daily_stats(
    base_stats: DataFrame, retention_stats: DataFrame, pay_stats: DataFrame
) -> DataFrame:
    """Combine the three statistics tables into one row per app, plan and event date."""
    combined = union_by_name(
        base_stats,
        retention_stats.selectExpr(
            "*", "date_add(active_day, retention_days - 1) AS stat_date"
        ),
        pay_stats.withColumnRenamed("pay_date", "stat_date"),
    )
    count_cols = (*BASE_STATS.counters, "retention_count", "pay_count")
    return combined.groupBy(*BASE_STATS.key).agg(
        *(total(name).alias(name) for name in count_cols),
        sum_money("pay_amount").alias("pay_amount"),
    )
