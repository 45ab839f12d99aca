"""Generate a synthetic dataset with a high rate of edge cases.

Values have low cardinality and timestamps fall on a coarse grid, so ties, exact window boundaries, placeholders
and nulls are frequent. The data is skewed: one device and one IP address each account for a third of the rows,
and some rows are heavily duplicated. Malformed payloads and cache entries are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tapledger.domain import ANDROID, IOS, LOG_KINDS
from tests.support.data import ABSENT, START, DataBuilder, time_at

_APPS = ("app", "App", "app2", "äpp", "\U0001f3b2", "ｚ")
_TOPICS = ("launch",) * 6 + ("reg", "pay") * 3 + ("Launch",)
_VOID_IDENTIFIERS = (None, "", "  ", "00:00:00:00:00:00", "0.0.0.0", "0000-0000")
_TIME_OFFSETS = tuple(
    timedelta(seconds=s) for s in (0, 0, 0, 0, 0, 1, -1, 0.5, -0.000001, 10, 60, 3600)
)
_AMOUNTS = ("6.00", "6.00", "0.99", "0", "-6.00", "128.50")
_MALFORMED_PAYLOADS = (
    None,
    b"",
    b"{}",
    b"[]",
    b"7",
    b'{"os":1',
    b"\xff\xfe",
    b'{"a":"","a":"x","b":1,"b":null} tail',
)
_INVALID_OVERRIDES = (
    *(
        {"os": 3},
        {"os": ABSENT},
        {"appid": ""},
        {"event_id": "x"},
        {"event_id": 10**18},
    ),
    *(
        {"ts": "2024-02-30 00:00:00"},
        {"amount": "6,00"},
        {"amount": 1e17},
        {"amount": 1.005},
        {"extra": {"os": 9}},
    ),
)


def make_edge_case_data(folder: Path, seed: int = 1) -> DataBuilder:
    generator = _EdgeCaseGenerator(DataBuilder(folder), random.Random(seed))
    generator.messages(700)
    generator.clicks(400)
    generator.logs({"active": 260, "launch": 600, "reg": 120, "pay": 220})
    generator.cache()
    generator.statistics(300)
    return generator.data


class _EdgeCaseGenerator:
    def __init__(self, data: DataBuilder, rng: random.Random):
        self.data = data
        self.random = rng
        self.pick = rng.choice

    def messages(self, count: int) -> None:
        for _ in range(count):
            os = self.pick((ANDROID, ANDROID, "1", IOS, "2"))
            event_time = self.time()
            fields = {**self.identifiers(int(os)), "externalip": self.address()}
            fields["event_id"] = self.random.randrange(1500)
            device_id, appid = self.device()
            fields |= {
                "os": os,
                "appid": appid,
                **(self.pick(_INVALID_OVERRIDES) if self.chance(0.1) else {}),
            }
            arrived_at = (
                event_time
                + timedelta(hours=self.pick((0, 0, 0, -8, 12, 24, 72)))
                + self.pick(_TIME_OFFSETS)
            )
            self.data.event(
                self.pick(_TOPICS), device_id, event_time, arrived_at, **fields
            )
        for payload in _MALFORMED_PAYLOADS:
            self.data.message(payload, arrived=self.time())
        messages = self.data.rows["device_messages"]
        for message in messages:
            message["sender_ip"] = self.address()
        self.copy("device_messages")
        messages.extend(self.random.choices(messages, k=40))
        self.random.shuffle(messages)

    def clicks(self, count: int) -> None:
        for _ in range(count):
            os = self.pick((ANDROID, IOS))
            columns = {
                **self.identifiers(os),
                "external_ip": self.address(),
                "appid": self.pick((*_APPS[:3], None)),
            }
            if os == ANDROID:
                columns["oaid"] = self.device()[0]
            plan = self.pick(("1", "2", "3", "0", None))
            channel = self.pick(("a", "b", "c", "0", None))
            self.data.click(
                self.time() - timedelta(days=self.pick((0, 0, 14))),
                plan,
                channel,
                os,
                **columns,
            )
        self.copy("android_click_log")

    def logs(self, counts: dict[str, int]) -> None:
        for kind in LOG_KINDS:
            for _ in range(counts[kind]):
                os, (device_id, appid) = (
                    self.pick((ANDROID,) * 8 + (IOS,) * 4 + (3,)),
                    self.device(),
                )
                amount = self.pick((*_AMOUNTS, None)) if kind == "pay" else None
                source = {
                    "plan_id": self.pick("1110"),
                    "channel_id": self.pick("aaab"),
                    "external_ip": self.address(),
                }
                self.data.log(
                    kind,
                    device_id,
                    self.time(),
                    amount,
                    os=os,
                    appid=appid,
                    **source,
                    **self.identifiers(os),
                )
            self.copy(f"{kind}_log")
        for device_id in range(20):
            activation_time = time_at(
                minutes=20 * self.random.randrange(12)
            ) + self.pick(_TIME_OFFSETS)
            self.data.log(
                "active",
                f"farm{device_id}",
                activation_time,
                plan_id="1",
                external_ip="proxy",
            )
            for ip_address in self.random.sample(
                ["gateway", *(f"proxy{n}" for n in range(7))], k=2 + device_id % 4
            ):
                self.data.log(
                    "launch", f"farm{device_id}", self.time(), external_ip=ip_address
                )

    def cache(self) -> None:
        activations = {
            f"{row['appid']}-{row.get('oaid_md5')}": row
            for row in self.data.rows["active_log"][::3]
        }
        for key, row in activations.items():
            if self.chance(0.2):
                self.data.add(
                    "device_cache",
                    cache_key=key,
                    cache_value=self.pick(("", "{", '{"planid":"1"}', "a,b")),
                )
            else:
                self.data.cached(
                    key, row["active_time"], self.time(), row["plan_id"], "a"
                )

    def statistics(self, count: int) -> None:
        for _ in range(count):
            dims = {
                "app_id": self.pick(_APPS[:2]),
                "plan_id": self.pick("000123"),
                "channel_id": self.pick("ab"),
            }
            day = self.day()
            day_num = self.pick((0, 1, 2, 2, 3, 4, 7, 8, 15, 30, 31))
            counters = {
                name: self.pick((None, 0, 1, 5))
                for name in ("launch_count", "active_count", "reg_count")
            }
            self.data.add(
                "base_stats",
                **{**dims, "plan_id": self.pick("0001256")},
                stat_date=self.day(),
                **counters,
            )
            retained = self.pick((0, 1, 2))
            self.data.add(
                "retention_stats",
                **dims,
                active_day=day,
                retention_days=day_num,
                retention_count=retained,
            )
            pay_metrics = {
                "pay_amount": self.pick((*map(Decimal, _AMOUNTS), None)),
                "pay_count": 1,
            }
            pay_date = day + timedelta(day_num % 9)
            self.data.add(
                "pay_stats",
                **dims,
                active_date=day,
                pay_days=day_num,
                pay_date=pay_date,
                **pay_metrics,
            )

    def copy(self, table: str) -> None:
        """Append many duplicates of one row and a few duplicates of random rows, all with new IDs."""
        rows = self.data.rows[table]
        for row in [rows[1]] * (len(rows) // 4) + self.random.choices(rows, k=10):
            self.data.add(table, **dict(list(row.items())[1:]))

    def device(self) -> tuple[str | None, str]:
        if self.chance(1 / 3):
            return "test-phone", _APPS[0]
        return self.value("phone", 60), self.pick(_APPS[:2] * 3 + _APPS)

    def identifiers(self, os: int) -> dict:
        return {
            name: self.value(name, 150)
            for name in (("imei", "androidid", "mac") if os == ANDROID else ("idfa",))
        }

    def address(self) -> str | None:
        return "gateway" if self.chance(1 / 3) else self.value("address", 30)

    def value(self, prefix: str, cardinality: int) -> str | None:
        return (
            self.pick(_VOID_IDENTIFIERS)
            if self.chance(0.12)
            else f"{prefix}{self.random.randrange(cardinality)}"
        )

    def time(self) -> datetime:
        return time_at(hours=12 * self.random.randrange(-20, 24)) + self.pick(
            _TIME_OFFSETS
        )

    def day(self) -> date:
        return START.date() - timedelta(days=self.random.randrange(40))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
