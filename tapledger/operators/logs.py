"""Map events to the schemas of the activation, launch, registration and payment logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.sources import schemas


def to_log_rows(events: DataFrame, log_kind: str | None = None) -> DataFrame:
    """Convert attributed events to ``LOG_ROWS_SCHEMA``. An activation goes to both the launch and activation logs.

    ``log_kind`` excludes events that have no row in that log, using a filter that is pushed down to the scan.
    """
    if log_kind:
        events = events.filter(
            "is_new = 1" if log_kind == "active" else F.col("kind") == log_kind
        )
    return events.selectExpr(
        "explode(IF(is_new = 1, array(kind, 'active'), array(kind))) AS log_kind",
        "os",
        "event_id",
        "appid",
        *(
            f"IF(os = {os}, {name.removesuffix('_md5')}, NULL) AS {name}"
            for os, names in schemas.PHONE_COLUMNS.items()
            for name in names
        ),
        "ip",
        "external_ip",
        "plan_id",
        "channel_id",
        "ts AS log_time",
        "amount AS pay_amount",
    )


def to_stored_log_schema(
    log_rows: DataFrame, kind: str, log_id: Column | None = None
) -> DataFrame:
    """Select the log rows of one ``kind`` and conform them to its table schema; ``log_id`` defaults to the event id."""
    stored_columns = {
        "log_id": F.col("event_id") if log_id is None else log_id,
        f"{kind}_time": F.col("log_time"),
    }
    return schemas.conform_to_schema(
        log_rows.filter(f"log_kind = '{kind}'").withColumns(stored_columns),
        schemas.TABLE_SCHEMAS[f"{kind}_log"],
    )
