"""JDBC access to tables stored in a relational database.

To avoid row-by-row statements, tasks bulk load each batch into a staging table in parallel. A single
database transaction then applies it to the target table atomically.
"""

import copy
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import ANDROID, IOS, LOG_KINDS, PLATFORM_NAMES
from tapledger.sources import schemas
from tapledger.sources.parquet import empty_dataframe
from tapledger.sources.scratch import stage
from tapledger.sources.tables import Tables, table_path

# Records the names of applied batches so that replayed batches can be skipped.
_APPLIED_BATCHES_TABLE = "tapledger_batches"

_MAX_LOAD_ATTEMPTS = 3

_DEVICE_ID_COLUMNS = {ANDROID: "oaid_md5", IOS: "uuid_md5"}

_DATABASE_TABLES = [
    name
    for name in schemas.TABLE_SCHEMAS
    if name not in ("device_messages", "device_cache")
]

# Table names for logs that are stored as one table per platform.
_PLATFORM_LOG_TABLES = {
    f"{kind}_log": {
        os: f"{platform}_{kind}_log" for os, platform in PLATFORM_NAMES.items()
    }
    for kind in LOG_KINDS
}


class Database(Tables):
    """Reads and updates the tables defined in :mod:`tapledger.sources.schemas` at a JDBC ``url``.

    ``table_names`` and the per-table ``column_names`` map logical names to physical names where they differ.
    If a log is stored as one table per platform, without ``os`` or the other platform's columns, map both
    tables: for example ``android_pay_log`` and ``ios_pay_log``. The database generates ``log_id`` and
    ``stat_id``. Each read or write opens at most ``connections`` connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        table_names: Mapping[str, str] | None = None,
        column_names: Mapping[str, Mapping[str, str]] | None = None,
        connections: int = 16,
    ):
        super().__init__(spark, url)
        self.properties = dict(properties or {})
        self.table_names = dict(table_names or {})
        self.column_names = dict(column_names or {})
        self.connections = connections
        self._wanted_devices: str | None = None
        self._split_logs = {
            name: tables
            for name, tables in _PLATFORM_LOG_TABLES.items()
            if self.table_names.keys() >= set(tables.values())
        }
        platform_tables = {
            table for tables in self._split_logs.values() for table in tables.values()
        }
        known_tables = (
            set(_DATABASE_TABLES) - self._split_logs.keys()
        ) | platform_tables
        if unknown_tables := sorted(
            {*self.table_names, *self.column_names} - known_tables
        ):
            raise ValueError(
                f"no such tables, or logs named for only one platform: {unknown_tables}"
            )

    def read(self, name: str, first_id: int | None = None) -> DataFrame:
        """Read the current rows, optionally from ``first_id`` on. ``device_cache`` is not stored here and is empty."""
        schema = schemas.TABLE_SCHEMAS[name]
        df = empty_dataframe(self.spark, schema)
        id_column = schemas.column_names(schema)[0]
        if name == "device_cache":
            return df
        if name not in self._split_logs:
            return schemas.conform_to_schema(
                self._read(name, schema, list(PLATFORM_NAMES), first_id), schema
            )
        for index, (os, platform_table) in enumerate(self._split_logs[name].items()):
            # Each platform table has its own ID sequence, so interleave the IDs to keep them unique.
            derived_columns = {
                "os": F.lit(os),
                id_column: F.col(id_column).cast("bigint") * len(PLATFORM_NAMES)
                + index,
            }
            df = df.unionByName(
                self._read(platform_table, schema, [os]).withColumns(derived_columns),
                allowMissingColumns=True,
            )
        return schemas.conform_to_schema(
            df if first_id is None else df.filter(F.col(id_column) >= first_id), schema
        )

    def counters(self, name: str) -> DataFrame:
        return self.read(name).unionByName(
            empty_dataframe(self.spark, schemas.OVERSIZED_AMOUNT_FIELD),
            allowMissingColumns=True,
        )

    def handled_ids(self) -> None:
        return None

    def logs_of(self, devices: DataFrame) -> "Database":
        """Return a view whose logs are filtered to ``devices``. The view is valid until the next call.

        The filter is pushed down to the database as a join on ``appid`` and ``device_id``.
        """
        view = copy.copy(self)
        device_keys = stage(
            devices.select("appid", "device_id").distinct(), "wanted-devices"
        )
        view._wanted_devices = self._load(
            "wanted_devices", device_keys, comparable=device_keys.columns
        )
        return view

    def export(self, folder: str) -> None:
        """Export the tables to a new data directory, so that reports and audits put no load on the database."""
        for name in (*_DATABASE_TABLES, "device_cache"):
            self.read(name).write.parquet(table_path(folder, name))

    def append_once(self, name: str, df: DataFrame, batch_name: str) -> None:
        """Append ``df`` to a table, unless ``batch_name`` has already been applied to it."""
        if name in self._split_logs:
            for os, platform_table in self._split_logs[name].items():
                self.append_once(
                    platform_table, schemas.select_platform_logs(df, os), batch_name
                )
            return
        columns = self._columns(name, df.columns)
        self._apply_once(
            name,
            df,
            batch_name,
            lambda sql, staging: sql.copy(staging, self._table(name), columns),
        )

    def add_once(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        counters: Sequence[str],
        batch_name: str,
    ) -> None:
        """Upsert ``df`` (one row per key) by incrementing ``counters``, unless ``batch_name`` was already applied.

        For an existing key, the row with the lowest ID is updated in place, preserving its ID, its other
        columns and any changes made by other writers. Rows with a new key are inserted.
        """
        table = self._table(name)
        columns = self._columns(name, df.columns)
        (id_column,) = self._columns(
            name, schemas.column_names(schemas.TABLE_SCHEMAS[name])[:1]
        )

        def upsert_counters(sql: _Statements, staging: str) -> None:
            def build_join_condition(target: str) -> str:
                return " AND ".join(
                    f"{staging}.{c} = {target}.{c}"
                    for c in map(sql.quote, self._columns(name, key))
                )

            set_clause = ", ".join(
                f"{c} = COALESCE({c}, 0) + (SELECT {staging}.{c} FROM {staging} WHERE {build_join_condition(table)})"
                for c in map(sql.quote, self._columns(name, counters))
            )
            group_by_clause = ", ".join(
                f"old_row.{sql.quote(column)}" for column in self._columns(name, key)
            )
            # MySQL only allows an UPDATE to read its target table through a derived table.
            first_ids_query = (
                f"SELECT first_id FROM (SELECT MIN(old_row.{sql.quote(id_column)}) AS first_id "
                f"FROM {table} old_row JOIN {staging} ON {build_join_condition('old_row')} GROUP BY {group_by_clause}) firsts"
            )
            sql.execute(
                f"UPDATE {table} SET {set_clause} WHERE {sql.quote(id_column)} IN ({first_ids_query})"
            )
            sql.copy(
                staging,
                table,
                columns,
                f"NOT EXISTS (SELECT 1 FROM {table} old_row WHERE {build_join_condition('old_row')})",
            )

        self._apply_once(name, df, batch_name, upsert_counters, comparable=key)

    def _apply_once(
        self,
        name: str,
        df: DataFrame,
        batch_name: str,
        apply_batch: Callable[["_Statements", str], None],
        comparable: Sequence[str] = (),
    ) -> None:
        """Stage ``df`` if non-empty. If the batch is new, run ``apply_batch`` and record it in one transaction."""
        batch_key = f"{name}/{batch_name}"
        df = stage(df.toDF(*self._columns(name, df.columns)), "database-rows")
        if df.isEmpty():
            return
        self._write(
            empty_dataframe(self.spark, "batch string"),
            _APPLIED_BATCHES_TABLE,
            "ignore",
            comparable=["batch"],
        )
        staging = self._load(name, df, self._columns(name, comparable))
        with self._transaction() as sql:
            if sql.numbers(
                f"SELECT COUNT(*) FROM {_APPLIED_BATCHES_TABLE} WHERE {sql.quote('batch')} = ?",
                batch_key,
            ) == [0]:
                apply_batch(sql, staging)
                sql.execute(
                    f"INSERT INTO {_APPLIED_BATCHES_TABLE} VALUES (?)", batch_key
                )

    def _table(self, name: str) -> str:
        return self.table_names.get(name, name)

    def _columns(self, name: str, columns: Sequence[str]) -> list[str]:
        return [
            self.column_names.get(name, {}).get(column, column) for column in columns
        ]

    def _read(
        self,
        name: str,
        schema: str,
        platforms: Sequence[int],
        first_id: int | None = None,
    ) -> DataFrame:
        """Read a table in parallel by ID range. The maximum ID is pinned, so recomputation excludes later inserts."""
        columns = schemas.column_names(schema)
        physical_to_logical = dict(zip(self._columns(name, columns), columns))
        table = self._table(name)
        id_column = next(iter(physical_to_logical))
        with self._transaction() as sql:
            min_id, max_id = sql.numbers(
                f"SELECT MIN({sql.quote(id_column)}), MAX({sql.quote(id_column)}) FROM {table}"
            )
            if self._wanted_devices:
                table = self._rows_of_wanted_devices(sql, name, platforms)
        start_id = min_id if first_id is None else first_id
        partition_args = min(max(min_id, start_id), max_id), max_id, self.connections
        df = self.spark.read.jdbc(
            self.location, table, id_column, *partition_args, None, self.properties
        )
        return df.filter(F.col(id_column).between(start_id, max_id)).withColumnsRenamed(
            physical_to_logical
        )

    def _rows_of_wanted_devices(
        self, sql: "_Statements", name: str, platforms: Sequence[int]
    ) -> str:
        def build_platform_query(os: int) -> str:
            appid_column, device_column = map(
                sql.quote, self._columns(name, ["appid", _DEVICE_ID_COLUMNS[os]])
            )
            return (
                f"SELECT logged.* FROM {self._table(name)} logged JOIN {self._wanted_devices} wanted "
                f"ON logged.{appid_column} = wanted.{sql.quote('appid')} AND logged.{device_column} = wanted.{sql.quote('device_id')}"
            )

        return (
            f"({' UNION ALL '.join(map(build_platform_query, platforms))}) wanted_rows"
        )

    def _load(self, name: str, df: DataFrame, comparable: Sequence[str] = ()) -> str:
        """Overwrite a staging table with the materialized ``df``, verify the row count and return the table name."""
        staging = f"tapledger_{name}"
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._write(df, staging, "overwrite", comparable)
            # If an executor is lost just after a task commits, the retried task inserts duplicate rows.
            with self._transaction() as sql:
                if sql.numbers(f"SELECT COUNT(*) FROM {staging}") == [df.count()]:
                    return staging
        raise RuntimeError(
            f"{staging} did not receive each row exactly once in {_MAX_LOAD_ATTEMPTS} attempts"
        )

    def _write(
        self, df: DataFrame, table: str, mode: str, comparable: Sequence[str]
    ) -> None:
        writer = df.write.option("numPartitions", self.connections)
        # Spark maps strings to a large-object (LOB) type by default, which some databases cannot compare.
        varchar_columns = [
            f"{name} VARCHAR(1024)"
            for name, type_ in df.dtypes
            if name in comparable and type_ == "string"
        ]
        if varchar_columns:
            writer = writer.option("createTableColumnTypes", ", ".join(varchar_columns))
        writer.jdbc(self.location, table, mode, self.properties)

    @contextmanager
    def _transaction(self) -> Iterator["_Statements"]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(self.properties)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.location, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield _Statements(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


class _Statements:
    """Helpers for executing SQL statements on an open JDBC connection."""

    def __init__(self, connection):
        self._connection = connection
        self._quote_mark = connection.getMetaData().getIdentifierQuoteString().strip()

    def quote(self, column: str) -> str:
        return f"{self._quote_mark}{column}{self._quote_mark}"

    def execute(self, query: str, *params: str) -> None:
        with self._prepared(query, params) as statement:
            statement.executeUpdate()

    def numbers(self, query: str, *params: str) -> list[int]:
        """Run a single-row query and return its values as integers, with 0 for NULL."""
        with self._prepared(query, params) as statement:
            result_set = statement.executeQuery()
            result_set.next()
            return [
                result_set.getLong(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    def copy(
        self, source: str, target: str, columns: Sequence[str], condition: str = "1 = 1"
    ) -> None:
        column_list = ", ".join(map(self.quote, columns))
        self.execute(
            f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source} WHERE {condition}"
        )

    def _prepared(self, query: str, params: Sequence[str]) -> closing:
        statement = self._connection.prepareStatement(query)
        for position, value in enumerate(params, start=1):
            statement.setString(position, value)
        return closing(statement)
