"""Helpers for building small test datasets. All devices, addresses and amounts are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapledger.domain import ANDROID, IDENTIFIERS
from tapledger.sources.schemas import TABLE_SCHEMAS, column_names, parse_column_types

# A Friday, two days before the DST transition in the test session's time zone.
START = datetime(2024, 3, 8, 12, tzinfo=UTC)

# Sentinel that omits a field from a payload.
ABSENT = object()

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def format_timestamp(time: datetime) -> str:
    """Format a timestamp as it appears in device payloads and cache entries."""
    return time.strftime("%Y-%m-%d %H:%M:%S")


class DataBuilder:
    """Accumulates test rows for all source tables. IDs auto-increment from 1 unless specified."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.rows: dict[str, list[dict]] = {name: [] for name in TABLE_SCHEMAS}
        self._delivered = dict.fromkeys(TABLE_SCHEMAS, 0)

    def add(self, table: str, **columns: object) -> dict:
        """Add a row and return it."""
        names = column_names(TABLE_SCHEMAS[table])
        assert set(columns) <= set(names), columns
        row = {names[0]: len(self.rows[table]) + 1, **columns}
        self.rows[table].append(row)
        return row

    def message(
        self,
        payload: bytes | None,
        topic: str = "launch",
        arrived: datetime = START,
        **columns,
    ) -> dict:
        return self.add(
            "device_messages",
            topic=topic,
            payload=payload,
            arrived_at=arrived,
            **columns,
        )

    def event(
        self,
        topic: str,
        device_id: object,
        time: datetime = START,
        arrived: datetime | None = None,
        **overrides,
    ) -> dict:
        """Add a message that is valid unless ``overrides`` invalidate it. Arrival time defaults to event time."""
        body = {
            "os": ANDROID,
            "appid": "app",
            "event_id": len(self.rows["device_messages"]) + 1,
            "ts": format_timestamp(time),
            "uuid" if str(overrides.get("os")) == "2" else "oaid": device_id,
            "amount": "1.00" if topic == "pay" else ABSENT,
            **overrides,
        }
        payload = json.dumps(
            {name: value for name, value in body.items() if value is not ABSENT},
            ensure_ascii=False,
        )
        return self.message(payload.encode(), topic, arrived or time)

    def click(
        self,
        time: datetime,
        plan: str | None,
        channel: str | None = "ch",
        os: int = ANDROID,
        **columns,
    ) -> dict:
        table = "android_click_log" if os == ANDROID else "ios_click_log"
        return self.add(
            table,
            click_ts=time,
            plan_id=plan,
            channel_id=channel,
            **_to_stored_columns({"appid": "app", **columns}),
        )

    def log(
        self,
        kind: str,
        device_id: str | None,
        time: datetime = START,
        amount: str | None = None,
        **columns,
    ) -> dict:
        defaults = {
            "os": ANDROID,
            "appid": "app",
            "plan_id": "0",
            "channel_id": "0",
            f"{kind}_time": time,
        }
        defaults["uuid" if columns.get("os") == 2 else "oaid"] = device_id
        if amount is not None:
            defaults["pay_amount"] = Decimal(amount)
        return self.add(f"{kind}_log", **_to_stored_columns({**defaults, **columns}))

    def cached(
        self,
        key: str,
        active_time: datetime,
        launch_time: datetime,
        plan: str = "0",
        channel: str = "0",
    ) -> dict:
        state = {
            "activetime": format_timestamp(active_time),
            "launchtime": format_timestamp(launch_time),
            "planid": plan,
            "channelid": channel,
        }
        return self.add("device_cache", cache_key=key, cache_value=json.dumps(state))

    def write(self) -> str:
        """Write a Parquet snapshot of every table and return the data directory."""
        for table, rows in self.rows.items():
            _write_file(self.folder / f"{table}.parquet", table, rows)
        return str(self.folder)

    def deliver(self, table: str = "device_messages") -> str:
        """Write rows added since the last call to the table's streaming source directory and return its path."""
        source_dir = self.folder / f"inbox-{table}"
        offset = self._delivered[table]
        _write_file(
            source_dir / f"{offset}-{len(self.rows[table])}.parquet",
            table,
            self.rows[table][offset:],
        )
        self._delivered[table] = len(self.rows[table])
        return str(source_dir)


def _to_stored_columns(columns: dict) -> dict:
    return {
        f"{name}_md5" if name in IDENTIFIERS else name: value
        for name, value in columns.items()
    }


def _write_file(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_])
            for name, type_ in parse_column_types(TABLE_SCHEMAS[table]).items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename atomically so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.replace(path)
