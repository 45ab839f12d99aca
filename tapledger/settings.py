"""The settings file of the live service. ``examples/service.toml`` explains every entry."""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tapledger.domain import ANDROID, IOS, MATCH_KEYS, TOPICS
from tapledger.operators.attribution import DEFAULT_RULE, MatchRule
from tapledger.sources.database import Database
from tapledger.sources.tables import Tables
from tapledger.streaming.job import DEFAULT_TRIGGER_INTERVAL


@dataclass(frozen=True)
class BrokerSettings:
    """Settings for the message source: ``kafka://host:port`` or a Parquet path."""

    source: str
    topics: Sequence[str] = TOPICS
    interval: str = DEFAULT_TRIGGER_INTERVAL
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    accept_unstamped: bool = False


@dataclass(frozen=True)
class DatabaseSettings:
    """Settings for the click, log and statistics tables, located at a JDBC URL or in a read-only data directory."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    password_variable: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def connection_properties(self) -> dict[str, str]:
        """Return the JDBC properties, reading the password from the environment if ``password_variable`` is set."""
        credentials = (
            {"password": os.environ[self.password_variable]}
            if self.password_variable
            else {}
        )
        return {**self.properties, **credentials}

    def open(self, spark: SparkSession) -> Tables:
        """Return a ``Database`` for a JDBC URL, or file-backed ``Tables`` otherwise."""
        if not self.url.startswith("jdbc:"):
            return Tables(spark, self.url)
        return Database(
            spark,
            self.url,
            self.connection_properties(),
            self.tables,
            self.columns,
            self.connections,
        )


@dataclass(frozen=True)
class AttributionSettings:
    """Settings for the attribution match rule. Set ``lookback_days`` to ``inf`` for an unbounded lookback window."""

    lookback_days: float = DEFAULT_RULE.lookback.days
    same_app: bool = DEFAULT_RULE.same_app
    clean_values: bool = DEFAULT_RULE.clean_values
    android_keys: Sequence[str] = MATCH_KEYS[ANDROID]
    ios_keys: Sequence[str] = MATCH_KEYS[IOS]

    def rule(self) -> MatchRule:
        """Build a ``MatchRule`` from these settings."""
        lookback = (
            None
            if self.lookback_days == float("inf")
            else timedelta(days=self.lookback_days)
        )
        match_keys = {ANDROID: tuple(self.android_keys), IOS: tuple(self.ios_keys)}
        return MatchRule(match_keys, lookback, self.same_app, self.clean_values)


@dataclass(frozen=True)
class ServiceSettings:
    """Top-level settings for the streaming service."""

    output: str
    broker: BrokerSettings
    database: DatabaseSettings
    attribution: AttributionSettings = AttributionSettings()
    cache: str | None = field(default=None, repr=False)
    state_partitions: int | None = None
    remember_days: float | None = None
    time_zone: str = "UTC"

    @classmethod
    def load(cls, path: str | Path) -> "ServiceSettings":
        """Load settings from a TOML file. Unknown or missing required keys raise ``ValueError`` to catch typos."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        section_classes = {
            "broker": BrokerSettings,
            "database": DatabaseSettings,
            "attribution": AttributionSettings,
        }
        try:
            sections = {
                name: section_cls(**config[name])
                for name, section_cls in section_classes.items()
                if name in config
            }
            return cls(**config | sections)
        except TypeError as error:
            raise ValueError(f"bad settings in {path}: {error}") from error
