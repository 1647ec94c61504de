"""HTTP on executors: fetching profile responses and forwarding notifications.

Both run inside ``mapInPandas`` tasks, one request at a time per task and
many tasks in parallel. The network call is a replaceable *transport*:
``transport(request: dict) -> (status, text)``, where ``request`` holds the
method, url, headers, body, the number of the attempt and the input row. A transport raises on a
transport failure (timeout, refused connection). ``urllib_transport`` does
real HTTP; ``replay_transport`` answers from saved columns of the input row
(for backfills and tests); ``dry_run_transport`` sends nothing.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[dict], tuple]

RETRY_STATUSES = {408, 425, 429, 500, 502, 503, 504}


class urllib_transport:
    """Plain HTTP with a timeout; an error status is returned, not raised."""

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout

    def __call__(self, request: dict) -> tuple:
        data = request.get("body")
        req = urllib.request.Request(
            request["url"], data=data.encode("utf-8") if isinstance(data, str) else data,
            headers=request.get("headers") or {}, method=request.get("method", "GET"))
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


class replay_transport:
    """Answers each request from the row's saved ``status`` and ``body``;
    a NULL status is a timeout."""

    def __call__(self, request: dict) -> tuple:
        row = request["row"]
        status = row.get("saved_status")
        if status is None or pd.isna(status):
            raise TimeoutError("no response")
        return int(status), row.get("saved_body")


class saved_answers_transport:
    """Answers successive attempts with the row's saved ``statuses`` and
    ``bodies`` (see ``saved_answers``), the last one again when none is left."""

    def __call__(self, request: dict) -> tuple:
        row = request["row"]
        at = min(request["attempt"], len(row["statuses"])) - 1
        if row["statuses"][at] is None:
            raise TimeoutError("no response")
        return int(row["statuses"][at]), row["bodies"][at]


class indexed_answers_transport:
    """Answers request number n with the n-th of the saved ``(status, body)`` pairs."""

    def __init__(self, answers: list[tuple[int | None, str | None]]):
        self.answers = answers

    def __call__(self, request: dict) -> tuple:
        status, body = self.answers[request["row"]["seq"]]
        return status or 0, body


class dry_run_transport:
    """Sends nothing and reports success; for checking what would be sent."""

    def __call__(self, request: dict) -> tuple:
        return 200, ""


def is_transient(status: int) -> bool:
    """Whether a request with this status may succeed when repeated."""
    return status in RETRY_STATUSES or status >= 500


def call(transport: Transport, request: dict, retries: int, backoff: float,
          retry: Callable[[int], bool] = is_transient):
    """Up to ``retries`` + 1 attempts; yields (attempt, status, text, error, ms)."""
    for attempt in range(1, retries + 2):
        start = time.monotonic()
        try:
            status, text = transport({**request, "attempt": attempt})
            error = None if status < 400 else f"HTTP {status}"
        except Exception as err:  # a transport failure becomes an error row
            status, text, error = None, None, f"{type(err).__name__}: {err}"
        elapsed = int((time.monotonic() - start) * 1000)
        yield attempt, status, text, error, elapsed
        if status is not None and not retry(status):
            return
        if attempt <= retries and backoff:
            time.sleep(backoff * 2 ** (attempt - 1))


FETCH_SCHEMA = ("source string, seq bigint, attempt int, fetched_at timestamp, "
                "status int, elapsed_ms int, body string, error string")


CALLS_PER_TASK = 20_000


def spread_calls(requests: DataFrame) -> DataFrame:
    """Deal requests out to at least one task per core, and to more when a task
    would get over ``CALLS_PER_TASK`` of them."""
    cores = requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(max(cores, -(-requests.count() // CALLS_PER_TASK)))


def fetch_profiles(
    requests: DataFrame,
    url: str,
    transport: Transport | None = None,
    retries: int = 2,
    backoff: float = 0.5,
    retry: Callable[[int], bool] = is_transient,
) -> DataFrame:
    """Fetch one response per (source, seq) row of ``requests``.

    Returns the last attempt of each, numbered from 1: ``status`` NULL when no
    response came, ``error`` set for transport failures and error statuses.
    At most ``retries`` more attempts follow the first, while ``retry`` holds
    for the status or no response comes. A column ``request_id`` is passed on.
    Spread ``requests`` over as many partitions as parallel calls wanted (``spread_calls``).
    """
    transport = transport or urllib_transport()
    passed_on = [c for c in requests.columns if c == "request_id"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                request = {"method": "GET", "url": url, "headers": {}, "row": row}
                *_, last = call(transport, request, retries, backoff, retry)
                attempt, status, text, error, ms = last
                out.append((row["source"], row["seq"], attempt,
                            datetime.now(timezone.utc).replace(tzinfo=None),
                            status, ms, text, error, *[row[c] for c in passed_on]))
            yield pd.DataFrame(out, columns=["source", "seq", "attempt", "fetched_at", "status",
                                             "elapsed_ms", "body", "error", *passed_on]).astype(
                {"status": "Int32", "elapsed_ms": "Int32", "attempt": "int32"})

    return requests.mapInPandas(run, FETCH_SCHEMA + "".join(f", {c} bigint" for c in passed_on))


DELIVERY_SCHEMA = ("idempotency_key string, first_event_id bigint, body string, "
                   "status int, attempts int")


def post_deliveries(
    deliveries: DataFrame,
    url: str,
    headers: dict | None = None,
    transport: Transport | None = None,
    retries: int = 3,
    backoff: float = 0.5,
) -> DataFrame:
    """POST each ``body`` unchanged with its ``Idempotency-Key`` header.

    An error status is retried with backoff; after the last retry the task
    raises, which fails the job rather than skipping the delivery. Task
    retries resend the same idempotency key, so the receiver can ignore
    repeats. Returns the delivery log with the final status.
    """
    transport = transport or urllib_transport()
    headers = dict(headers or {})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                request = {"method": "POST", "url": url, "body": row["body"], "row": row,
                           "headers": {**headers, "Content-Type": "application/json",
                                       "Idempotency-Key": row["idempotency_key"]}}
                last = None
                for attempt, status, _text, error, _ms in call(transport, request, retries, backoff):
                    last = (attempt, status, error)
                attempt, status, error = last
                if error is not None:
                    raise RuntimeError(
                        f"delivery {row['idempotency_key']} failed after {attempt} attempts: {error}")
                out.append((row["idempotency_key"], row["first_event_id"], row["body"],
                            status, attempt))
            yield pd.DataFrame(out, columns=["idempotency_key", "first_event_id", "body",
                                             "status", "attempts"]).astype(
                {"status": "int32", "attempts": "int32"})

    return deliveries.select("idempotency_key", "first_event_id", "body").mapInPandas(
        run, DELIVERY_SCHEMA)


def saved_requests(final_responses: DataFrame) -> DataFrame:
    """Request rows for ``replay_transport`` from saved responses."""
    return final_responses.select(
        "source", "seq", F.col("status").alias("saved_status"), F.col("body").alias("saved_body"))


def saved_answers(responses: DataFrame) -> DataFrame:
    """Request rows for ``saved_answers_transport``: one per (source, seq), with
    all its saved answers in the order in which they came. Exact copies count
    once; ``request_id`` is the least of the saved ones."""
    answer = F.struct("attempt", "fetched_at", "request_id", "status", "body")
    return responses.groupBy("source", "seq").agg(
        F.min("request_id").alias("request_id"), F.sort_array(F.collect_set(answer)).alias("a")).select(
        "source", "seq", "request_id", F.col("a.status").cast("array<string>").alias("statuses"),
        F.col("a.body").alias("bodies"))
