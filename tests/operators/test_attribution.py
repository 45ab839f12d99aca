"""Tests for attribution match rules. Each device has unique identifiers, so all cases can share one table."""

from datetime import timedelta

import pytest

from tapledger.domain import ANDROID, IOS
from tapledger.operators.attribution import MatchRule, attribute, attribute_to_first
from tapledger.sources.tables import Tables
from tests.support.compare import to_records
from tests.support.data import START, DataBuilder, time_at

ORGANIC = ("organic", "0")


@pytest.fixture(scope="module")
def credit(spark, tmp_path_factory):
    data = DataBuilder(tmp_path_factory.mktemp("attribution"))

    def add_device(
        name: str, *clicks: tuple, os: int = ANDROID, **identifiers: str | None
    ) -> None:
        data.log("active", name, START, os=os, **identifiers)
        for click_ts, plan_id, columns in clicks:
            data.click(click_ts, plan_id, **{"os": os, **columns})

    add_device(
        "third key",
        (time_at(hours=-1), "1", {"androidid": "a"}),
        imei="unclicked",
        androidid="a",
    )
    old_imei_click = (time_at(days=-6), "old", {"imei": "b"})
    add_device(
        "priority",
        old_imei_click,
        (START, "new", {"external_ip": "b"}),
        imei="b",
        external_ip="b",
    )
    add_device(
        "several",
        *(
            (time_at(hours=h), f"p{n}", {"mac": "c"})
            for n, h in enumerate([-200, -5, -5, -1, -1, 1])
        ),
        mac="c",
    )
    add_device("on the border", (time_at(days=-7), "1", {"mac": "d"}), mac="d")
    add_device(
        "too old", (time_at(days=-7, microseconds=-1), "1", {"mac": "e"}), mac="e"
    )
    add_device("too late", (time_at(microseconds=1), "1", {"mac": "f"}), mac="f")
    add_device(
        "void",
        (START, "1", {"imei": "", "mac": "00:00", "external_ip": None}),
        imei="",
        mac="00:00",
    )
    add_device("other column", (START, "1", {"imei": "g"}), mac="g")
    add_device("other case", (START, "1", {"mac": "H"}), mac="h")
    add_device(
        "other platform", (START, "1", {"external_ip": "i", "os": IOS}), external_ip="i"
    )
    add_device("no plan", (START, None, {"mac": "j"}), mac="j")
    add_device(
        "other app",
        (START, "1", {"imei": "k", "appid": "other"}),
        (START, "2", {"mac": "k"}),
        imei="k",
        mac="k",
    )
    ip_click = (time_at(days=-2), "ip", {"external_ip": "l"})
    add_device(
        "ios", (START, "id", {"idfa": "l"}), ip_click, os=IOS, idfa="l", external_ip="l"
    )
    tables = Tables(spark, data.write())

    def run_attribution(rule: MatchRule, operator=attribute) -> dict[str, tuple]:
        rows = to_records(
            operator(tables.device_log("active"), tables.clicks(), "device_key", rule)
        )
        return {row["device_id"]: (row["match_key"], row["plan_id"]) for row in rows}

    return run_attribution


def test_attributes_to_latest_click_on_highest_priority_key(credit):
    assert credit(MatchRule()) == {
        "third key": ("androidid", "1"),
        "priority": ("imei", "old"),
        "several": ("mac", "p4"),
        "on the border": ("mac", "1"),
        "no plan": ("mac", "0"),
        "other app": ("imei", "1"),
        "ios": ("external_ip", "ip"),
        **dict.fromkeys(
            [
                "too old",
                "too late",
                "void",
                "other column",
                "other case",
                "other platform",
            ],
            ORGANIC,
        ),
    }


def test_shorter_lookback_falls_back_to_lower_priority_key(credit):
    assert credit(MatchRule(lookback=timedelta(days=1)))["priority"] == (
        "external_ip",
        "new",
    )


def test_unbounded_lookback_excludes_only_clicks_after_activation(credit):
    attributions = credit(MatchRule(lookback=None))
    assert (attributions["too old"], attributions["too late"]) == (
        ("mac", "1"),
        ORGANIC,
    )


def test_same_app_filter_applies_before_match_key_selection(credit):
    assert credit(MatchRule(same_app=True))["other app"] == ("mac", "2")


def test_match_key_priority_is_configurable(credit):
    attributions = credit(MatchRule(keys={IOS: ("idfa", "external_ip")}))
    assert (attributions["ios"], attributions["priority"]) == (("idfa", "id"), ORGANIC)


def test_first_click_attribution_uses_earliest_click_in_lookback_window(credit):
    assert credit(MatchRule(), attribute_to_first)["several"] == ("mac", "p1")
    assert credit(MatchRule(lookback=None), attribute_to_first)["several"] == (
        "mac",
        "p0",
    )


def test_match_rule_rejects_keys_missing_from_click_schema():
    with pytest.raises(ValueError, match="uuid"):
        MatchRule(keys={IOS: ("uuid",)})
