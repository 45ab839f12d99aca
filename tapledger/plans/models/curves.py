"""Extrapolate retention and revenue curves beyond the days that the statistics cover."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.measures import as_money, total
from tapledger.operators.grouping import salted_join, global_aggregate, union_by_name
from tapledger.operators.statistics import BASE_STATS, PAY, RETENTION_STATS
from tapledger.sources.tables import Tables

_MIN_POINTS = 3
_REPORTED_DAYS = (2, 30, 90)


def fit_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to retention per app and channel, and return the fitted rates for days 2, 30 and 90.

    The day-n rate pools the cohorts that have completed day n, and the fit is a least-squares regression of
    ln(rate) on ln(n - 1).
    """
    tables = Tables(spark, data_dir)
    base_stats = tables.read(BASE_STATS.name)
    group_keys = ["app_id", "channel_id"]
    cohorts = (
        base_stats.groupBy(*group_keys, F.col("stat_date").alias("active_day"))
        .agg(F.sum("active_count").alias("size"))
        .filter("size > 0")
        .withColumn(
            "days_over",
            F.datediff(global_aggregate(base_stats, F.max("stat_date")), "active_day"),
        )
    )
    retention = (
        tables.read(RETENTION_STATS.name)
        .groupBy(*group_keys, "active_day", "retention_days")
        .agg(F.sum("retention_count").alias("retained"))
        .join(cohorts, [*group_keys, "active_day"])
        .filter("retention_days BETWEEN 2 AND days_over")
    )
    # A cohort counts towards the denominator of every day it has completed, so use a reverse cumulative sum.
    pooled_size = F.sum("size").over(
        Window.partitionBy(*group_keys).orderBy(F.desc("day"))
    )
    points = (
        union_by_name(
            retention.selectExpr(*group_keys, "retention_days AS day", "retained"),
            cohorts.selectExpr(*group_keys, "days_over AS day", "size"),
        )
        .groupBy(*group_keys, "day")
        .agg(F.sum("retained").alias("retained"), F.sum("size").alias("size"))
        .withColumn("pool", pooled_size)
        .filter("retained > 0")
        .selectExpr(*group_keys, "ln(day - 1) AS x", "ln(retained / pool) AS y")
    )
    coefficients = points.groupBy(*group_keys).agg(
        F.count("*").cast("int").alias("point_count"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
    )
    return coefficients.filter(F.col("point_count") >= _MIN_POINTS).selectExpr(
        *group_keys,
        "point_count",
        *(
            f"exp(intercept + slope * ln({day - 1})) AS day{day}_rate"
            for day in _REPORTED_DAYS
        ),
    )


def forecast_cohort_revenue(
    spark: SparkSession, data_dir: str, horizon: int = 30
) -> DataFrame:
    """Project each cohort's revenue to day ``horizon`` by the chain-ladder method.

    Recent cohorts are assumed to have the same day-over-day growth as older cohorts of the same app.
    """
    pay_stats = Tables(spark, data_dir).read(PAY.name)
    cohort_age = (
        F.datediff(global_aggregate(pay_stats, F.max("pay_date")), "active_date") + 1
    )
    daily_revenue = pay_stats.withColumn(
        "known_days", F.greatest(F.least(cohort_age, F.lit(horizon)), F.lit(1))
    ).withColumn(
        "amount", F.expr("IF(pay_days BETWEEN 1 AND known_days, pay_amount, NULL)")
    )
    cohorts = daily_revenue.groupBy(
        "app_id", "plan_id", "active_date", "known_days"
    ).agg(total("amount").alias("known_amount"))
    cumulative_factor = F.expr(
        "aggregate(filter(factors, f -> f.day >= known_days), CAST(1 AS double), (product, f) -> product * f.factor)"
    )
    return salted_join(
        cohorts, _compute_growth_factors(daily_revenue), ["app_id"], "left"
    ).select(
        "app_id",
        "plan_id",
        "active_date",
        "known_days",
        as_money("known_amount").alias("known_amount"),
        (
            F.col("known_amount").cast("double")
            * F.coalesce(cumulative_factor, F.lit(1.0))
        ).alias("forecast_amount"),
    )


def _compute_growth_factors(daily_revenue: DataFrame) -> DataFrame:
    """Compute each app's day-over-day growth ``factors`` for cumulative revenue, at most one per day."""
    amounts = (
        daily_revenue.filter("amount IS NOT NULL AND known_days > 1")
        .groupBy("app_id", "known_days", "pay_days")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        amounts.withColumn(
            "day",
            F.expr("explode(sequence(greatest(pay_days - 1, 1), known_days - 1))"),
        )
        .groupBy("app_id", "day")
        .agg(
            F.expr("sum(amount) FILTER (WHERE pay_days <= day) AS to_day"),
            F.sum("amount").alias("to_next_day"),
        )
        .filter("to_day > 0")
        .selectExpr(
            "app_id",
            "struct(day, CAST(to_next_day AS double) / CAST(to_day AS double) AS factor) AS step",
        )
        .groupBy("app_id")
        .agg(F.sort_array(F.collect_list("step")).alias("factors"))
    )
