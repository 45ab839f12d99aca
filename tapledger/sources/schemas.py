"""DDL schemas for the stored tables, followed by those for the library's output."""

from pyspark.sql import DataFrame

from tapledger.domain import ANDROID, IOS

MESSAGES_SCHEMA = "msg_id bigint, topic string, sender_ip string, payload binary, arrived_at timestamp"

_LOG_FIELDS = (
    "log_id bigint, os int, appid string, imei_md5 string, oaid_md5 string, androidid_md5 string, "
    "mac_md5 string, uuid_md5 string, idfa_md5 string, model string, ip string, external_ip string, "
    "plan_id string, channel_id string"
)

# Device columns populated in each platform's log rows. The other platform's columns are null.
PHONE_COLUMNS = {
    ANDROID: ("imei_md5", "oaid_md5", "androidid_md5", "mac_md5"),
    IOS: ("uuid_md5", "idfa_md5", "model"),
}

_STATISTIC_FIELDS = "stat_id bigint, app_id string, plan_id string, channel_id string"

TABLE_SCHEMAS = {
    "device_messages": MESSAGES_SCHEMA,
    "android_click_log": (
        "click_id bigint, click_ts timestamp, appid string, imei_md5 string, oaid_md5 string, "
        "androidid_md5 string, mac_md5 string, external_ip string, plan_id string, channel_id string"
    ),
    "ios_click_log": (
        "click_id bigint, click_ts timestamp, appid string, external_ip string, idfa_md5 string, "
        "plan_id string, channel_id string"
    ),
    "active_log": f"{_LOG_FIELDS}, active_time timestamp",
    "launch_log": f"{_LOG_FIELDS}, launch_time timestamp",
    "reg_log": f"{_LOG_FIELDS}, reg_time timestamp",
    "pay_log": f"{_LOG_FIELDS}, pay_time timestamp, pay_amount decimal(18,2)",
    "device_cache": "cache_key string, cache_value string",
    "base_stats": f"{_STATISTIC_FIELDS}, stat_date date, launch_count bigint, active_count bigint, reg_count bigint",
    "retention_stats": f"{_STATISTIC_FIELDS}, active_day date, retention_days int, retention_count bigint",
    "pay_stats": (
        f"{_STATISTIC_FIELDS}, active_date date, pay_days int, pay_date date, "
        "pay_amount decimal(18,2), pay_count bigint"
    ),
}

# Extra column in the statistics tables written by the library; see :meth:`Tables.counters`.
OVERSIZED_AMOUNT_FIELD = "oversized_amount decimal(38,2)"

# Clicks from both platforms, keyed by ``os`` and ``click_id``.
CLICKS_SCHEMA = (
    "os int, click_id bigint, click_ts timestamp, appid string, imei string, oaid string, androidid string, "
    "mac string, idfa string, external_ip string, plan_id string, channel_id string"
)

EVENTS_SCHEMA = (
    "event_id bigint, msg_id bigint, arrived_at timestamp, kind string, ts timestamp, os int, "
    "appid string, device_key string, imei string, oaid string, androidid string, mac string, "
    "uuid string, idfa string, model string, ip string, external_ip string, amount decimal(18,2)"
)

# ``reason`` is null for accepted events; otherwise it explains why there is no activation to inherit attribution from.
ENRICHED_EVENTS_SCHEMA = (
    f"{EVENTS_SCHEMA}, active_ts timestamp, prev_launch_ts timestamp, plan_id string, channel_id string, "
    "is_new int, day_number int, reason string"
)

UNATTRIBUTED_EVENTS_SCHEMA = f"{EVENTS_SCHEMA}, active_ts timestamp, reason string"

DEAD_LETTERS_SCHEMA = f"{MESSAGES_SCHEMA}, reason string"

DEVICE_STATES_SCHEMA = "device_key string, active_ts timestamp, last_launch_ts timestamp, plan_id string, channel_id string"

# Rows of all four logs and both platforms; ``log_kind`` and ``os`` identify the log a row belongs to.
LOG_ROWS_SCHEMA = (
    "log_kind string, os int, event_id bigint, appid string, imei_md5 string, oaid_md5 string, "
    "androidid_md5 string, mac_md5 string, uuid_md5 string, idfa_md5 string, model string, ip string, "
    "external_ip string, plan_id string, channel_id string, log_time timestamp, pay_amount decimal(18,2)"
)


def parse_column_types(schema: str) -> dict[str, str]:
    """Map column names to types for a flat DDL schema formatted like those above."""
    return dict(column.split(" ") for column in schema.split(", "))


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema formatted like those above."""
    return list(parse_column_types(schema))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select exactly the columns in ``schema`` and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in parse_column_types(schema).items()
        )
    )


def select_platform_logs(log_rows: DataFrame, os: int) -> DataFrame:
    """Filter log rows to one platform, dropping ``os`` and the other platform's device columns."""
    other_platform_cols = [
        name
        for platform, names in PHONE_COLUMNS.items()
        if platform != os
        for name in names
    ]
    return log_rows.filter(f"os = {os}").drop("os", *other_platform_cols)
