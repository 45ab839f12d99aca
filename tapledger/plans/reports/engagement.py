"""Device engagement reports built from the logs.

Windows partitioned by device run over distinct days or weeks, so partition size is bounded by the date
range regardless of how often a device launches.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.measures import as_money, safe_divide
from tapledger.functions.times import seconds_between, utc_date, week_start
from tapledger.operators.devices import logged_activations
from tapledger.operators.grouping import global_aggregate
from tapledger.operators.scan import previous_non_null, scan, sum_following, sum_before
from tapledger.sources.tables import Tables

# Trailing window lengths in days, including the report date. A device is active if it launched within the window.
_ACTIVITY_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's exact daily, weekly and monthly active device counts for every date with a launch.

    Each launch day starts an activity interval that ends when the window expires or on the device's next launch
    day. Counts are running sums of interval starts and ends, which avoids exploding each launch into 30 windows.
    """
    launches = Tables(spark, data_dir).device_log("launch")
    launch_days = launches.select("appid", "device_key", utc_date("ts").alias("day"))
    next_day = F.lead("day").over(
        Window.partitionBy("appid", "device_key").orderBy("day")
    )
    intervals = (
        launch_days.distinct()
        .withColumn("next_day", next_day)
        .groupBy("appid", "day", "next_day")
        .count()
    )
    deltas = intervals.withColumn(
        "span", F.explode(F.lit(list(_ACTIVITY_WINDOW_DAYS.values())))
    ).selectExpr(
        "appid",
        "span",
        "stack(2, day, count, least(date_add(day, span), next_day), -count) AS (activity_date, step)",
    )
    daily_deltas = deltas.groupBy("appid", "activity_date").agg(
        *(
            F.expr(f"sum(IF(span = {span}, step, 0)) AS {name}")
            for name, span in _ACTIVITY_WINDOW_DAYS.items()
        )
    )
    cumulative_window = Window.partitionBy("appid").orderBy("activity_date")
    counts = daily_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in _ACTIVITY_WINDOW_DAYS}
    )
    return counts.filter("dau > 0").withColumn("stickiness", safe_divide("dau", "mau"))


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each app's weekly active devices into first seen, continuing and returning, and count churned devices."""
    launches = (
        Tables(spark, data_dir)
        .device_log("launch")
        .withColumn("week", week_start(utc_date("ts")))
    )
    device_window = Window.partitionBy("appid", "device_key").orderBy("week")
    active_weeks = (
        launches.select("appid", "device_key", "week")
        .distinct()
        .withColumns(
            {
                "prev_week": F.lag("week").over(device_window),
                "next_week": F.lead("week").over(device_window),
            }
        )
    )
    status_expr = "IF(prev_week IS NULL, 'first_seen', IF(prev_week = week - 7, 'continuing', 'returning'))"
    churn_expr = "IF(next_week = week + 7, NULL, 'lost')"
    transitions = active_weeks.selectExpr(
        "appid",
        f"stack(2, week, {status_expr}, week + 7, {churn_expr}) AS (week_start, move)",
    )
    return (
        transitions.filter("move IS NOT NULL")
        .groupBy("appid", "week_start")
        .agg(
            F.count_if(F.col("move") != "lost").alias("active_count"),
            *(
                F.count_if(F.col("move") == status).alias(f"{status}_count")
                for status in ("first_seen", "continuing", "returning", "lost")
            ),
        )
        .filter(F.col("week_start") <= global_aggregate(launches, F.max("week")))
    )


def launch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged launch with its per-device sequence number and the time since the previous launch."""
    launches = scan(
        Tables(spark, data_dir)
        .device_log("launch")
        .select("log_id", "device_key", "ts"),
        ["device_key"],
        ["ts", "log_id"],
        earlier=sum_before(F.lit(1)),
        later=sum_following(F.lit(1)),
        prev_launch_time=previous_non_null(F.col("ts")),
    )
    return launches.select(
        "log_id",
        "device_key",
        F.col("ts").alias("launch_time"),
        (F.col("earlier") + 1).alias("launch_number"),
        "prev_launch_time",
        seconds_between("prev_launch_time", "ts").alias("gap_seconds"),
        (~utc_date("ts").eqNullSafe(utc_date("prev_launch_time"))).alias(
            "first_of_day"
        ),
        (F.col("later") == 0).alias("is_latest"),
    )


def device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one lifetime profile per activated device, covering attribution, launches, registration and spending."""
    tables = Tables(spark, data_dir)
    launches = (
        tables.device_log("launch")
        .groupBy("device_key")
        .agg(
            F.count("*").alias("launch_count"),
            F.count_distinct(utc_date("ts")).alias("launch_days"),
            F.max("ts").alias("last_launch_time"),
        )
    )
    conversions = (
        tables.device_log("reg", "pay")
        .groupBy("device_key")
        .agg(
            F.expr("min(ts) FILTER (WHERE log_kind = 'reg') AS first_reg_time"),
            F.expr("min(ts) FILTER (WHERE log_kind = 'pay') AS first_pay_time"),
            F.expr("count_if(log_kind = 'pay') AS pay_count"),
            F.expr("sum(amount) AS revenue"),
        )
    )
    return (
        logged_activations(tables, "appid", "plan_id", "channel_id")
        .selectExpr("device_key", "appid", "plan_id", "channel_id", "ts AS active_time")
        .join(launches, "device_key", "left")
        .join(conversions, "device_key", "left")
        .fillna(0, ["launch_count", "launch_days", "pay_count"])
        .withColumn("revenue", as_money("revenue"))
    )
