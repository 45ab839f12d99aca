"""The device cache in a key-value store, read and written by the tasks in bulk."""

from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame

from tapledger.sources import schemas

_CACHE_SCHEMA = schemas.TABLE_SCHEMAS["device_cache"]


class KeyValueCache:
    """A store with the ``mget``, ``mset`` and ``close`` of a Redis client that returns text.

    Each task calls ``connect`` once and sends one request per Arrow batch of keys.
    """

    def __init__(self, connect: Callable[[], object]):
        self.connect = connect

    @classmethod
    def redis(cls, url: str) -> "KeyValueCache":
        """The cache at ``redis://host:port/db``. The ``redis`` package must be on every node."""
        try:
            import redis
        except ImportError as error:
            raise ImportError(
                "a Redis cache needs the 'redis' package: install tapledger[redis]"
            ) from error
        return cls(partial(redis.Redis.from_url, url, decode_responses=True))

    def get(self, keys: DataFrame) -> DataFrame:
        """The entries that exist for a single column of distinct keys."""
        connect = self.connect

        def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with closing(connect()) as client:
                for batch in batches:
                    yield batch.assign(
                        cache_value=client.mget(batch["cache_key"].tolist())
                    ).dropna()

        return keys.toDF("cache_key").mapInPandas(fetch, _CACHE_SCHEMA)

    def put(self, entries: DataFrame) -> None:
        """Store entries with distinct keys. A repeated task only writes the same values again."""
        connect = self.connect

        def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with closing(connect()) as client:
                for batch in batches:
                    client.mset(dict(zip(batch["cache_key"], batch["cache_value"])))
            yield from ()

        entries.mapInPandas(store, _CACHE_SCHEMA).write.format("noop").mode(
            "append"
        ).save()
