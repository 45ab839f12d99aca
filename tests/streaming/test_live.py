"""Test the live service without external servers, using an embedded in-memory database and a file-backed cache."""

import json
from contextlib import closing
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException

from tapledger.operators.attribution import MatchRule
from tapledger.settings import BrokerSettings, DatabaseSettings, ServiceSettings
from tapledger.sources.cache import KeyValueCache
from tapledger.sources.database import Database
from tapledger.sources.schemas import TABLE_SCHEMAS, parse_column_types
from tapledger.sources.tables import Tables
from tapledger.streaming import click_mirror, live
from tapledger.streaming.live import LiveService, live_service_job
from tests.support import file_cache
from tests.support.compare import to_tuples
from tests.support.data import START, time_at

EXAMPLE_CONFIG_PATH = Path(__file__).parents[2] / "examples" / "service.toml"


def create_table(spark, url: str, table_name: str, schema: str) -> None:
    """Create a table whose first column is an auto-generated identity column."""
    (id_column, _), *columns = parse_column_types(schema).items()
    columns_ddl = ", ".join(
        f'"{column}" {type_.replace("string", "VARCHAR(100)")}'
        for column, type_ in columns
    )
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        identity_ddl = f'"{id_column}" BIGINT GENERATED ALWAYS AS IDENTITY'
        connection.createStatement().execute(
            f"CREATE TABLE {table_name} ({identity_ddl}, {columns_ddl})"
        )


@pytest.fixture
def database(spark, tmp_path) -> Database:
    """Create an in-memory Derby database with empty tables in the test's JVM."""
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    for table_name in TABLE_SCHEMAS.keys() - {"device_messages", "device_cache"}:
        create_table(spark, url, table_name, TABLE_SCHEMAS[table_name])
    return Database(spark, url, connections=2)


@pytest.fixture
def cache(tmp_path) -> KeyValueCache:
    cloudpickle.register_pickle_by_value(file_cache)
    return KeyValueCache(partial(file_cache.FileCache, tmp_path / "cache"))


def test_service_updates_database_and_cache_after_failure_recovery(
    spark, data, database, cache, output_dir, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("connection lost")

    start_time = datetime.now(UTC).replace(microsecond=0)
    data.click(start_time, "clicked", oaid="new")
    for device_id in ("logged", "cached"):
        data.log("active", device_id, START, plan_id="from the log")
    for table in ("android_click_log", "active_log"):
        df = Tables(spark, data.write()).read(table)
        database.append_once(table, df.drop(df.columns[0]), "set-up")
    cache.connect().mset(
        {
            "app-cached": data.cached(
                "app-cached", START, time_at(days=1), "from the cache"
            )["cache_value"]
        }
    )
    for device_id in ("new", "logged", "cached"):
        data.event("launch", device_id, time_at(days=-9000))
    data.event("pay", "new", amount="2.50")
    db_settings = DatabaseSettings(database.location, connections=2)
    settings = ServiceSettings(output_dir, BrokerSettings(data.deliver()), db_settings)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="connection lost"
    ):
        patch.setattr(Database, "add_once", raise_connection_error)
        LiveService(spark, settings, cache).serve(catch_up_only=True).awaitTermination()
    data.event("pay", "new", amount="4.00")
    data.deliver()
    LiveService(spark, settings, cache).serve(catch_up_only=True).awaitTermination()

    launches = to_tuples(
        database.read("launch_log"), "oaid_md5", "plan_id", "launch_time"
    )
    device_plans = [row[:2] for row in launches]
    assert device_plans == [
        ("cached", "from the cache"),
        ("logged", "from the log"),
        ("new", "clicked"),
    ]
    assert all(
        start_time <= launch_time <= datetime.now(UTC) for *_, launch_time in launches
    )
    assert to_tuples(
        database.read("base_stats"), "plan_id", "launch_count", "active_count"
    ) == [
        ("clicked", 1, 1),
        ("from the cache", 1, 0),
        ("from the log", 1, 0),
    ]
    assert to_tuples(
        database.read("pay_stats").groupBy("plan_id").sum("pay_amount", "pay_count")
    ) == [("clicked", 6.5, 2)]
    cache_entries = [
        json.loads(value) for value in cache.connect().mget(["app-new", "app-logged"])
    ]
    assert [entry["planid"] for entry in cache_entries] == ["clicked", "from the log"]


def test_later_batches_read_new_clicks_and_activations_from_other_writers(
    spark, data, database, output_dir, monkeypatch
):
    def flush_to_database(table: str, batch_name: str) -> None:
        df = Tables(spark, data.write()).read(table)
        database.append_once(table, df.drop(df.columns[0]), batch_name)
        data.rows[table].clear()

    monkeypatch.setattr(click_mirror, "_OVERLAP_IDS", 0)
    now = datetime.now(UTC).replace(microsecond=0)
    data.click(now - timedelta(days=8), "too old", oaid="second")
    for device_id in ("first", "second"):
        data.click(now, f"click of {device_id}", oaid=device_id)
        data.log("active", f"{device_id} of another writer", plan_id="logged", os=2)
        flush_to_database("android_click_log", device_id)
        flush_to_database("active_log", device_id)
        data.event("launch", device_id)
        data.event("launch", f"{device_id} of another writer", os=2)
        db_settings = DatabaseSettings(database.location, connections=2)
        service = LiveService(
            spark,
            ServiceSettings(output_dir, BrokerSettings(data.deliver()), db_settings),
        )
        service.serve(catch_up_only=True).awaitTermination()
    counts = to_tuples(
        database.read("base_stats"), "plan_id", "launch_count", "active_count"
    )
    assert counts == [
        ("click of first", 1, 1),
        ("click of second", 1, 1),
        ("logged", 2, 0),
    ]
    assert to_tuples(service.mirror.clicks.versions(None), "click_id") == [(2,), (3,)]


def test_counter_upsert_is_idempotent_and_rolls_back_on_failure(spark, database):
    def make_counters_df(*rows: tuple):
        df = spark.createDataFrame(
            list(rows), "plan_id string, channel_id string, launch_count bigint"
        )
        return df.coalesce(1).selectExpr(
            "*", "'app' AS app_id", "DATE '2024-03-08' AS stat_date"
        )

    add = partial(
        database.add_once,
        "base_stats",
        key=["app_id", "plan_id", "stat_date"],
        counters=["launch_count"],
    )
    database.append_once(
        "base_stats",
        make_counters_df(("1", "a", 1), ("1", "a", 2), ("2", "a", None)),
        "set-up",
    )
    for _ in range(2):
        add(
            make_counters_df(("1", "b", 4), ("2", "b", 5), ("3", "b", 1)),
            batch_name="good",
        )
    with pytest.raises(Exception, match="truncation"):
        add(
            make_counters_df(("1", "a", 9), ("4", "too long for the column" * 10, 9)),
            batch_name="bad",
        )
    stored_rows = to_tuples(
        database.read("base_stats"), "stat_id", "plan_id", "channel_id", "launch_count"
    )
    assert stored_rows == [
        (1, "1", "a", 5),
        (2, "1", "a", 2),
        (3, "2", "a", 5),
        (4, "3", "b", 1),
    ]


def test_log_supports_per_platform_tables_with_custom_names(
    spark, data, database, output_dir
):
    common_schema = (
        "id bigint, appid string, ip string, external_ip string, plan_id string, channel_id string, "
        "paid_at timestamp, pay_amount decimal(18,2)"
    )
    platform_columns = {
        "droid": "imei_md5, oaid_md5, androidid_md5, mac_md5",
        "apple": "uuid_md5, idfa_md5, model",
    }
    for name, columns in platform_columns.items():
        create_table(
            spark,
            database.location,
            name,
            f"{common_schema}, {columns.replace(',', ' string,')} string",
        )
    tables = {"android_pay_log": "droid", "ios_pay_log": "apple"}
    columns = dict.fromkeys(tables, {"log_id": "id", "pay_time": "paid_at"})
    per_platform_db = Database(
        spark,
        database.location,
        table_names=tables,
        column_names=columns,
        connections=2,
    )
    data.log("pay", "a", amount="1")
    data.log("pay", "i", amount="2", os=2)
    before_append_df = per_platform_db.read("pay_log")
    for _ in range(2):
        per_platform_db.append_once(
            "pay_log",
            Tables(spark, data.write()).read("pay_log").drop("log_id"),
            "batch",
        )
    per_platform_db.export(output_dir)
    exported_rows = to_tuples(
        Tables(spark, output_dir).log("pay"),
        "log_id",
        "os",
        "device_key",
        "ts",
        "amount",
    )
    assert exported_rows == [(2, 1, "app-a", START, 1), (3, 2, "app-i", START, 2)]
    assert before_append_df.isEmpty()
    with pytest.raises(ValueError, match="ios_pay_log"):
        Database(spark, database.location, table_names={"ios_pay_log": "apple"})


def test_directory_source_counts_all_messages_under_current_date(spark, data):
    data.event("launch", "p", time_at(days=-1))
    data.event("launch", "p", START)
    start_date = datetime.now(UTC).date()
    ((stat_date, *counts),) = to_tuples(
        live_service_job(spark, data.write()),
        "stat_date",
        "launch_count",
        "active_count",
    )
    assert start_date <= stat_date <= datetime.now(UTC).date() and counts == [2, 1]


@pytest.mark.parametrize("remember", ["# remember_days", "remember_days"])
def test_example_settings_attribute_recent_click_from_directory_source(
    spark, data, tmp_path, output_dir, remember
):
    path = tmp_path / "service.toml"
    now = datetime.now(UTC)
    path.write_text(
        EXAMPLE_CONFIG_PATH.read_text()
        .replace("# remember_days", remember)
        .replace("= 256", "= 2")
    )
    data.click(now - timedelta(days=1), "recent", oaid="p")
    data.click(now - timedelta(days=8), "too old", imei="i")
    for _ in range(2):
        data.event("launch", "p", imei="i", event_id=1)
    result_df = live_service_job(
        spark, data.write(), output_dir, settings_file=str(path)
    )
    assert to_tuples(result_df, "plan_id", "launch_count", "active_count") == [
        ("recent", 1, 1)
    ]


def test_first_kafka_run_requires_starting_offsets(spark, data, output_dir):
    example = ServiceSettings.load(EXAMPLE_CONFIG_PATH)
    assert "startingOffsets" in example.broker.options and example.remember_days is None
    settings = ServiceSettings(
        output_dir, replace(example.broker, options={}), DatabaseSettings(data.write())
    )
    with pytest.raises(ValueError, match="startingOffsets"):
        LiveService(spark, settings).serve()


def test_statistics_and_cache_use_configured_time_zone(
    spark, data, cache, output_dir, monkeypatch
):
    monkeypatch.setattr(live, "time", SimpleNamespace(time=time_at(hours=5).timestamp))
    # It is 01:00 in Shanghai, and the device was activated two hours ago, on the previous local date.
    cache.connect().mset(
        {
            "app-p": data.cached("other", time_at(hours=11), time_at(hours=11))[
                "cache_value"
            ]
        }
    )
    data.event("launch", "p")
    settings_args = (
        output_dir,
        BrokerSettings(data.deliver()),
        DatabaseSettings(data.write()),
    )
    service = LiveService(
        spark, ServiceSettings(*settings_args, time_zone="Asia/Shanghai"), cache
    )
    service.serve(catch_up_only=True).awaitTermination()
    assert to_tuples(
        service.result(), "stat_date", "launch_count", "retention_count"
    ) == [(time_at(days=1).date(), 1, 1)]
    (entry,) = map(json.loads, cache.connect().mget(["app-p"]))
    assert (entry["activetime"], entry["launchtime"]) == (
        "2024-03-08 23:00:00",
        "2024-03-09 01:00:00",
    )


def test_example_settings_load_with_password_from_environment(monkeypatch):
    # Dummy password for testing.
    monkeypatch.setenv("ATTRIBUTION_DB_PASSWORD", "not-a-secret")
    settings = ServiceSettings.load(EXAMPLE_CONFIG_PATH)
    assert settings.database.connection_properties() == {
        "user": "attribution",
        "password": "not-a-secret",
    }
    assert settings.attribution.rule() == MatchRule()


def test_unknown_setting_raises_error(tmp_path):
    path = tmp_path / "service.toml"
    path.write_text(
        EXAMPLE_CONFIG_PATH.read_text().replace("lookback_days", "lookback")
    )
    with pytest.raises(ValueError, match="lookback"):
        ServiceSettings.load(path)
