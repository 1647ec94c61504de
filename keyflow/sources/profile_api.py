"""The profile API as a Spark data source, in batch and as a stream.

``spark.dataSource.register(profile_api(transport))`` makes the format
``profile_api`` known. Its rows are the last answers to the requests numbered from
0 to ``until``, fetched in parallel on the executors with the retries of
``keyflow.sources.http``. As a stream it fetches at most ``per_batch`` requests in
each micro-batch. Its offset is the next request number, so a query that is
restarted goes on where its checkpoint stands.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, InputPartition,
)

from keyflow.session import path_exists
from keyflow.sources.http import FETCH_SCHEMA, Transport, call, urllib_transport

NAME = "profile_api"


class _Requests:
    """Plans and fetches runs of request numbers."""

    def __init__(self, options: dict, transport: Transport | None):
        self.url, self.source = options["url"], options.get("source", "api")
        self.until = int(options["until"])
        self.tasks = int(options.get("tasks", 8))
        self.per_batch = int(options.get("per_batch", self.until or 1))
        self.retries, self.backoff = int(options.get("retries", 2)), float(options.get("backoff", 0.5))
        self.reached = int(options.get("reached", 0))
        self.transport = transport or urllib_transport(float(options.get("timeout", 10)))

    def split(self, first: int, end: int) -> list[InputPartition]:
        step = max(1, -(-(end - first) // self.tasks))
        return [InputPartition((at, min(at + step, end))) for at in range(first, end, step)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for seq in range(*partition.value):
            request = {"method": "GET", "url": self.url, "headers": {}, "row": {"source": self.source, "seq": seq}}
            *_, (attempt, status, text, error, ms) = call(self.transport, request, self.retries, self.backoff)
            yield self.source, seq, attempt, datetime.now(timezone.utc), status, ms, text, error


class _BatchReader(_Requests, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.split(0, self.until)


class _StreamReader(_Requests, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"next": 0}

    def latestOffset(self) -> dict:
        return {"next": min(self.until, self.reached + self.per_batch)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self.reached = max(self.reached, end["next"])
        return self.split(start["next"], end["next"])


def profile_api(transport: Transport | None = None) -> type[DataSource]:
    """The data source, with plain HTTP or another transport.

    Options: ``url``; ``until`` (the number of requests); ``source`` (the API's name);
    ``tasks`` (parallel calls); ``per_batch``; ``retries``, ``backoff`` and ``timeout``
    in seconds; ``reached`` (see ``reached``) for a stream that may be a restarted one.
    """
    class ProfileApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return NAME

        def schema(self) -> str:
            return FETCH_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return _BatchReader(self.options, transport)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _StreamReader(self.options, transport)

    return ProfileApi


def reached(spark: SparkSession, checkpoint: str) -> int:
    """The next request number by the checkpoint of a query over this source, 0 for a new one."""
    offsets = f"{checkpoint.rstrip('/')}/offsets"
    if not path_exists(spark, offsets):
        return 0
    lines = spark.read.text(offsets).filter("value LIKE '{\"next\"%'").collect()  # one for each batch kept
    return max((json.loads(r[0])["next"] for r in lines), default=0)
