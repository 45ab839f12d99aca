"""Access to stored tables, with views that normalize column names across platforms and logs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import ANDROID, IDENTIFIERS, IOS
from tapledger.functions.identifiers import device_id, device_key
from tapledger.functions.measures import MONEY_TYPE
from tapledger.sources import files, schemas
from tapledger.sources.parquet import read_table, write_table
from tapledger.sources.sizing import repartition_if_small

# Written by a rollover to record the events already counted in the other tables.
HANDLED_IDS_TABLE = "handled_event_ids"

_IDENTIFIER_RENAMES = {f"{name}_md5": name for name in IDENTIFIERS}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``. It may be a single Parquet file or a directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table ``name`` in ``folder`` with ``df`` and read it back."""
    path = table_path(folder, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unify_clicks(android_clicks: DataFrame, ios_clicks: DataFrame) -> DataFrame:
    """Union both click tables, keyed by (``os``, ``click_id``), and strip ``_md5`` from identifier column names."""
    return (
        android_clicks.withColumn("os", F.lit(ANDROID))
        .unionByName(ios_clicks.withColumn("os", F.lit(IOS)), allowMissingColumns=True)
        .withColumnsRenamed(_IDENTIFIER_RENAMES)
    )


class Tables:
    """Reader for a directory that stores each table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def read(self, name: str) -> DataFrame:
        """Read a table as stored, using its declared schema."""
        return read_table(
            self.spark, table_path(self.location, name), schemas.TABLE_SCHEMAS[name]
        )

    def counters(self, name: str) -> DataFrame:
        """Read a statistics table with ``oversized_amount``, the exact sum when it overflows the money type."""
        return read_table(
            self.spark,
            table_path(self.location, name),
            f"{schemas.TABLE_SCHEMAS[name]}, {schemas.OVERSIZED_AMOUNT_FIELD}",
        )

    def handled_ids(self) -> DataFrame | None:
        """Return every ``event_id`` from earlier periods, or None if this directory was not created by a rollover."""
        path = table_path(self.location, HANDLED_IDS_TABLE)
        return (
            read_table(self.spark, path, "event_id bigint")
            if files.exists(self.spark, path)
            else None
        )

    def messages(self) -> DataFrame:
        """Read the archived broker records, with enough partitions to decode them on all cores."""
        return repartition_if_small(self.read("device_messages"))

    def clicks(self) -> DataFrame:
        """Read the ad clicks from both platforms; see :func:`unify_clicks`."""
        return unify_clicks(self.read("android_click_log"), self.read("ios_click_log"))

    def log(self, *kinds: str) -> DataFrame:
        """Union the given logs, with columns renamed to match decoded events.

        ``ts`` is the event time, ``amount`` is the payment amount, and ``log_kind`` identifies the source
        log. ``device_id`` and ``device_key`` are null for rows without a device identifier.
        """
        logs = reduce(DataFrame.unionByName, map(self._renamed_log, kinds))
        device_id_col = device_id(F.col("os"), F.col("oaid"), F.col("uuid"))
        return logs.withColumns(
            {
                "device_id": device_id_col,
                "device_key": device_key("appid", device_id_col),
            }
        )

    def device_log(self, *kinds: str) -> DataFrame:
        """Return the rows of :meth:`log` with a non-null ``device_id``."""
        return self.log(*kinds).filter("device_id IS NOT NULL")

    def _renamed_log(self, kind: str) -> DataFrame:
        return self.read(f"{kind}_log").selectExpr(
            f"'{kind}' AS log_kind",
            "log_id",
            "os",
            "appid",
            *(
                f"{source_name} AS {alias}"
                for source_name, alias in _IDENTIFIER_RENAMES.items()
            ),
            "model",
            "ip",
            "external_ip",
            "plan_id",
            "channel_id",
            f"{kind}_time AS ts",
            (
                "pay_amount AS amount"
                if kind == "pay"
                else f"CAST(NULL AS {MONEY_TYPE}) AS amount"
            ),
        )
