"""Streaming forwarder of object notifications to an HTTP endpoint.

Each micro-batch keeps the in-scope payloads, drops those already in the
delivery log, POSTs the rest and records them in the log under the batch's
commit label. A batch replayed after a failure finds its own earlier log
entries replaced, resends the same idempotency keys and leaves one log
row per payload, so deliveries are exactly once in effect. A payload that is
seen again is only noted, so that the log knows its least event id whatever
the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators import objects as O
from keyflow.session import path_exists
from keyflow.sources.http import Transport, post_deliveries
from keyflow.sources.tables import COMMIT
from keyflow.streaming.ingest import StreamSettings, start_batches


def forward_batch(
    events: DataFrame,
    label: str,
    log_path: str,
    url: str,
    headers: dict | None = None,
    transport: Transport | None = None,
    bucket: str = "landing-zone-a",
    folder: str = "incoming",
    retries: int = 3,
) -> None:
    """Send the payloads that no other batch has sent, and log all of this batch."""
    spark = events.sparkSession
    todo, out = O.in_scope_payloads(events, bucket, folder), f"{log_path}/{COMMIT}={label}"
    if path_exists(spark, log_path):
        sent = spark.read.parquet(log_path).filter(F.col(COMMIT) != label).select("idempotency_key").distinct()
        todo, again = todo.join(sent, "idempotency_key", "left_anti"), todo.join(sent, "idempotency_key", "left_semi")
        again = again.select("idempotency_key", "first_event_id", "body",
                             F.lit(None).cast("int").alias("status"), F.lit(0).alias("attempts")).checkpoint()
        rows = post_deliveries(todo, url, headers, transport, retries).unionByName(again)
    else:
        rows = post_deliveries(todo, url, headers, transport, retries)
    rows.write.mode("overwrite").parquet(out)


def start_forwarder(
    events: DataFrame,
    log_path: str,
    url: str,
    settings: StreamSettings,
    headers: dict | None = None,
    transport: Transport | None = None,
    bucket: str = "landing-zone-a",
    folder: str = "incoming",
) -> StreamingQuery:
    """Start forwarding a stream of object notifications."""
    def handler(df: DataFrame, _: int, label: str) -> None:
        forward_batch(df, label, log_path, url, headers, transport, bucket, folder)

    return start_batches(events, handler, settings)


def read_deliveries(spark: SparkSession, log_path: str) -> DataFrame:
    """One row per payload sent, with its least event id."""
    return spark.read.parquet(log_path).groupBy("idempotency_key").agg(
        F.min("first_event_id").alias("first_event_id"), F.first("body").alias("body"),
        F.max("status").alias("status"), F.max("attempts").alias("attempts"))
