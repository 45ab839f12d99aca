"""Performance reports for plans and channels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.measures import as_money, safe_divide, total, sum_money
from tapledger.functions.times import seconds_between
from tapledger.operators.devices import logged_activations, filter_since_activation
from tapledger.operators.grouping import salted_join, global_aggregate, union_by_name
from tapledger.operators.quantiles import exact_percentiles
from tapledger.operators.scan import scan, sum_following
from tapledger.operators.statistics import BASE_STATS, PAY, RETENTION_STATS
from tapledger.sources.scratch import stage
from tapledger.sources.sizing import stage_for_reuse
from tapledger.sources.tables import Tables


def running_plan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's cumulative launches, activations and registrations through each of its dates."""
    daily_stats = (
        Tables(spark, data_dir)
        .read(BASE_STATS.name)
        .groupBy(*BASE_STATS.key)
        .agg(*(total(c).alias(c) for c in BASE_STATS.counters))
    )
    cumulative_window = Window.partitionBy("app_id", "plan_id").orderBy("stat_date")
    return daily_stats.select(
        *BASE_STATS.key,
        F.sum("launch_count").over(cumulative_window).alias("launches_to_date"),
        F.sum("active_count").over(cumulative_window).alias("activations_to_date"),
        F.sum("reg_count").over(cumulative_window).alias("regs_to_date"),
    )


def channel_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report per app and channel: activity, revenue and share of the app's activations."""
    tables = Tables(spark, data_dir)
    combined_stats = union_by_name(
        tables.read(BASE_STATS.name).withColumnRenamed("stat_date", "report_date"),
        tables.read(PAY.name).withColumnRenamed("pay_date", "report_date"),
    )
    report = combined_stats.groupBy("app_id", "channel_id", "report_date").agg(
        *(total(name).alias(name) for name in (*BASE_STATS.counters, "pay_count")),
        sum_money("pay_amount").alias("pay_amount"),
    )
    app_activations = F.sum("active_count").over(
        Window.partitionBy("app_id", "report_date")
    )
    return report.withColumn(
        "activation_share", F.try_divide("active_count", app_activations)
    )


def plan_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each app's plans by revenue, and report day-2 and day-7 retention and 7-day lifetime value.

    The rates use only *mature* cohorts, whose seventh day is covered by the statistics.
    """
    tables = Tables(spark, data_dir)
    base_stats = tables.read(BASE_STATS.name)
    cohorts = (
        union_by_name(
            base_stats.withColumnRenamed("stat_date", "cohort_day").withColumn(
                "in_base", F.lit(True)
            ),
            tables.read(RETENTION_STATS.name)
            .withColumnRenamed("active_day", "cohort_day")
            .filter("retention_days IN (2, 7)"),
            tables.read(PAY.name).withColumnRenamed("active_date", "cohort_day"),
        )
        .groupBy("app_id", "plan_id", "cohort_day")
        .agg(
            F.expr("bool_or(in_base) AS in_base"),
            F.expr("sum(active_count) AS size"),
            F.expr(
                "sum(retention_count) FILTER (WHERE retention_days = 2) AS back_on_day2"
            ),
            F.expr(
                "sum(retention_count) FILTER (WHERE retention_days = 7) AS back_on_day7"
            ),
            F.expr(
                "sum(pay_amount) FILTER (WHERE pay_days BETWEEN 1 AND 7) AS first_week_revenue"
            ),
            F.expr("sum(pay_amount) AS revenue"),
        )
    )
    is_mature = (F.col("size") > 0) & (
        F.date_add("cohort_day", 6) <= global_aggregate(base_stats, F.max("stat_date"))
    )

    def sum_mature_cohorts(col_name: str) -> Column:
        return total(F.when(F.col("is_mature"), F.col(col_name))).alias(col_name)

    plans = (
        cohorts.withColumn("is_mature", is_mature)
        .groupBy("app_id", "plan_id")
        .agg(
            F.bool_or("in_base").alias("in_base"),
            total("size").alias("activations"),
            total("revenue").alias("revenue"),
            *map(
                sum_mature_cohorts,
                ("size", "back_on_day2", "back_on_day7", "first_week_revenue"),
            ),
        )
        .filter("in_base")
    )
    return _with_revenue_rank(stage(plans, "plans")).select(
        "app_id",
        "plan_id",
        "activations",
        as_money("revenue").alias("revenue"),
        F.col("size").alias("mature_activations"),
        safe_divide("back_on_day2", "size").alias("day2_retention"),
        safe_divide("back_on_day7", "size").alias("day7_retention"),
        safe_divide("first_week_revenue", "size").alias("ltv7"),
        "revenue_rank",
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plan's activated, registered and paying devices, and compute the median time to first payment."""
    tables = Tables(spark, data_dir)
    plan_keys = ["appid", "plan_id"]
    activations = stage_for_reuse(logged_activations(tables, *plan_keys), "activations")
    conversions = tables.device_log("reg", "pay").filter(
        "log_kind = 'reg' OR amount > 0"
    )
    device_funnel = (
        filter_since_activation(
            conversions.select("log_id", "device_key", "log_kind", "ts"), activations
        )
        .groupBy("device_key", "active_ts", *plan_keys)
        .agg(
            F.expr("min(ts) FILTER (WHERE log_kind = 'reg') AS first_reg_ts"),
            F.expr("min(ts) FILTER (WHERE log_kind = 'pay') AS first_pay_ts"),
            F.expr("max(ts) FILTER (WHERE log_kind = 'pay') AS last_pay_ts"),
        )
    )
    device_funnel = stage(
        device_funnel.withColumn("wait", seconds_between("active_ts", "first_pay_ts")),
        "funnel",
    )
    conversion_counts = device_funnel.groupBy(*plan_keys).agg(
        F.count("first_reg_ts").alias("registered"),
        F.count("first_pay_ts").alias("paid"),
        F.count_if(F.expr("last_pay_ts >= first_reg_ts")).alias("paid_after_reg"),
    )
    return (
        activations.groupBy(*plan_keys)
        .agg(F.count("*").alias("activated"))
        .join(conversion_counts, plan_keys, "left")
        .fillna(0)
        .join(
            exact_percentiles(
                device_funnel, plan_keys, "wait", median_seconds_to_pay=50
            ),
            plan_keys,
            "left",
        )
    )


def _with_revenue_rank(plans: DataFrame) -> DataFrame:
    """Add ``revenue_rank`` within the app without sorting all of a large app's plans in one task."""
    revenue_counts = plans.groupBy("app_id", "revenue").count()
    ranks = scan(
        revenue_counts, ["app_id"], ["revenue"], better=sum_following(F.col("count"))
    ).selectExpr("app_id", "revenue", "CAST(better + 1 AS int) AS revenue_rank")
    return salted_join(plans, ranks, ["app_id", "revenue"])
