"""Named jobs built on the streaming stages, sources and keyed tables.

Each job takes a SparkSession and the folder holding the input tables, and
works in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``): its topic folder, tables, rejects and
checkpoints live there, so runs never share state by accident.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import messages as M
from keyflow.operators.reports import dedupe
from keyflow.schemas import OBJECT_EVENT, USER_TABLE
from keyflow.session import configure, input_path, job_dir, make_folder
from keyflow.sources import tables as T
from keyflow.sources.http import (
    dry_run_transport,
    fetch_profiles,
    replay_transport,
    saved_requests,
    spread_calls,
)
from keyflow.sources.responses import read_responses, stream_responses
from keyflow.sources.topic import ENVELOPE_COLUMNS, message_id, read_topic, stream_topic
from keyflow.streaming import forwarding, monitors
from keyflow.streaming.ingest import (
    StreamSettings,
    consume_batch,
    run_until_done,
    start_consumer,
    start_producer,
)
from keyflow.streaming.state import state_report

NAMESPACE = "spark_streams"
RESPONSES_FILE = "api_responses.parquet"
TOPIC_FILE = "topic_messages.parquet"
EVENTS_FILE = "object_events.parquet"


@dataclass
class IngestPaths:
    """Where one ingestion target keeps its topic, tables and checkpoints."""

    root: str
    table: str
    producer_rejects: str
    consumer_rejects: str

    @property
    def topic(self) -> str:
        return f"{self.root}/topic"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/checkpoints/{stage}"


def new_target(spark: SparkSession, name: str = "created_users",
               namespace: str = NAMESPACE) -> IngestPaths:
    """A fresh folder and uniquely named tables for one ingestion target."""
    root = job_dir(spark, name)
    suffix = uuid.uuid4().hex[:12]
    return IngestPaths(
        root=root,
        table=f"{namespace}.{name}_{suffix}",
        producer_rejects=f"{namespace}.{name}_{suffix}_produce_rejects",
        consumer_rejects=f"{namespace}.{name}_{suffix}_consume_rejects",
    )


def ensure_target(spark: SparkSession, paths: IngestPaths) -> None:
    """Create the namespace, topic folder, keyed table and rejects tables if absent."""
    make_folder(spark, paths.topic)
    T.ensure_user_table(spark, paths.table, f"{paths.root}/table")
    T.ensure_rejects_table(spark, paths.producer_rejects, f"{paths.root}/rejects/produce")
    T.ensure_rejects_table(spark, paths.consumer_rejects, f"{paths.root}/rejects/consume")


def run_ingest(
    spark: SparkSession,
    responses_dir: str,
    paths: IngestPaths,
    glob: str | None = RESPONSES_FILE,
    partitions: int = 1,
    max_files_per_trigger: int | None = None,
) -> None:
    """One scheduled run: ensure the target, then produce and consume all
    input not processed by earlier runs (both stages under available-now)."""
    configure(spark)
    ensure_target(spark, paths)
    responses = stream_responses(spark, responses_dir, glob, max_files_per_trigger)
    run_until_done(start_producer(
        responses, paths.topic, paths.producer_rejects,
        StreamSettings(paths.checkpoint("produce")), partitions))
    envelopes = stream_topic(spark, paths.topic)
    run_until_done(start_consumer(
        envelopes, paths.table, paths.consumer_rejects,
        StreamSettings(paths.checkpoint("consume"))))


def ingest_users_full_run(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: saved responses -> topic folder -> fresh keyed user table."""
    paths = new_target(spark)
    run_ingest(spark, base, paths)
    return T.scan(spark, paths.table)


def incremental_run(spark: SparkSession, responses_dir: str, paths: IngestPaths,
                    glob: str | None = None) -> DataFrame:
    """The daily job: same target, same checkpoints, only new input."""
    run_ingest(spark, responses_dir, paths, glob)
    return T.scan(spark, paths.table)


def time_boxed_ingest(spark: SparkSession, base: str, seconds: float = 60.0,
                      max_files_per_trigger: int | None = 1) -> DataFrame:
    """Producer run bounded by wall-clock time.

    The producer reads available input batch by batch. When ``seconds`` have
    passed it finishes the current batch and stops; the next run on the same
    checkpoint goes on from there. Returns the messages published.
    """
    configure(spark)
    paths = new_target(spark, "time_boxed")
    ensure_target(spark, paths)
    responses = stream_responses(spark, base, RESPONSES_FILE, max_files_per_trigger)
    query = start_producer(responses, paths.topic, paths.producer_rejects,
                           StreamSettings(paths.checkpoint("produce")))
    run_until_done(query, seconds)
    return read_topic(spark, paths.topic).select(message_id(F.col("value")).alias("id"),
                                                 *ENVELOPE_COLUMNS)


# ---- producer and topic --------------------------------------------------

def _produced_topic(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    paths = new_target(spark, "users_topic")
    ensure_target(spark, paths)
    responses = stream_responses(spark, base, RESPONSES_FILE)
    run_until_done(start_producer(responses, paths.topic, paths.producer_rejects,
                                  StreamSettings(paths.checkpoint("produce"))))
    return read_topic(spark, paths.topic)


def produce_user_messages(spark: SparkSession, base: str) -> DataFrame:
    topic = _produced_topic(spark, base)
    return topic.select(message_id(F.col("value")).alias("id"), "value", "topic",
                        "timestamp", "timestampType")


def topic_write(spark: SparkSession, base: str) -> DataFrame:
    topic = _produced_topic(spark, base)
    return topic.select(message_id(F.col("value")).alias("id"), *ENVELOPE_COLUMNS)


def topic_read(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed topic from its earliest offset into a Parquet sink
    (exactly once through the sink's log); landed copies are collapsed by
    position when the sink is read."""
    configure(spark)
    root = job_dir(spark, "topic_read")
    query = (stream_topic(spark, base, TOPIC_FILE).writeStream.format("parquet")
             .option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    run_until_done(query)
    return spark.read.parquet(f"{root}/out").dropDuplicates(M.POSITION).select(*ENVELOPE_COLUMNS)


# ---- consumer and keyed table --------------------------------------------

def load_existing(spark: SparkSession, base: str, paths: IngestPaths) -> None:
    """Declare the target and load the current user table as its snapshot."""
    ensure_target(spark, paths)
    created = spark.read.schema(USER_TABLE).parquet(
        f"{base.rstrip('/')}/created_users.parquet")
    T.write_versions(created, paths.table, "snapshot")


def consume_topic(spark: SparkSession, topic_dir: str, paths: IngestPaths,
                  glob: str | None = None, max_files_per_trigger: int | None = None,
                  reads_path: str | None = None, after_write=None,
                  compact_every: int | None = None) -> None:
    """Run the consumer over a topic folder until all available input is read."""
    configure(spark)
    ensure_target(spark, paths)
    envelopes = stream_topic(spark, topic_dir, glob, max_files_per_trigger)
    run_until_done(start_consumer(envelopes, paths.table, paths.consumer_rejects,
                                  StreamSettings(paths.checkpoint("consume")),
                                  reads_path, after_write, compact_every))


def consume_users_stream(spark: SparkSession, base: str) -> DataFrame:
    paths = new_target(spark)
    configure(spark)
    load_existing(spark, base, paths)
    consume_topic(spark, base, paths, TOPIC_FILE)
    return T.scan(spark, paths.table)


def stream_upsert_into_new(spark: SparkSession, topic_dir: str, glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic into an empty keyed table and scan it."""
    paths = new_target(spark)
    consume_topic(spark, topic_dir, paths, glob, max_files_per_trigger)
    return T.scan(spark, paths.table)


def ensure_table(spark: SparkSession, base: str) -> DataFrame:
    """Create the table, load the current users, create again, scan."""
    configure(spark)
    paths = new_target(spark)
    load_existing(spark, base, paths)
    ensure_target(spark, paths)
    return T.scan(spark, paths.table)


def batch_upsert_table(spark: SparkSession, base: str) -> DataFrame:
    """The landed topic written as one batch into a new keyed table."""
    configure(spark)
    paths = new_target(spark)
    ensure_target(spark, paths)
    consume_batch(read_topic(spark, base, TOPIC_FILE), paths.table, paths.consumer_rejects)
    return T.scan(spark, paths.table)


def compact_users_table(spark: SparkSession, base: str) -> DataFrame:
    """Build the versioned store (snapshot plus every accepted message) and
    compact it into a new location."""
    configure(spark)
    paths = new_target(spark)
    load_existing(spark, base, paths)
    consume_batch(read_topic(spark, base, TOPIC_FILE), paths.table,
                  paths.consumer_rejects, keep_history=True)
    return T.compact(spark, paths.table, f"{paths.root}/compacted")


# ---- streaming reports ---------------------------------------------------

def streaming_minute_counts(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    root = job_dir(spark, "minute_counts")
    query = monitors.start_minute_counts(
        stream_topic(spark, base, TOPIC_FILE), f"{root}/out",
        StreamSettings(f"{root}/checkpoint"))
    run_until_done(query)
    return monitors.read_updates(spark, f"{root}/out", ["window_start"])


def streaming_reject_rate(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    root = job_dir(spark, "reject_rate")
    query = monitors.start_hourly_rejects(
        stream_topic(spark, base, TOPIC_FILE), f"{root}/out",
        StreamSettings(f"{root}/checkpoint"))
    run_until_done(query)
    return monitors.reject_rates(monitors.read_updates(spark, f"{root}/out", ["hour"]))


def streaming_state_report(spark: SparkSession, base: str) -> DataFrame:
    """What the running minute counts of the topic have to remember: positions seen, and windows."""
    configure(spark)
    root = job_dir(spark, "minute_counts")
    run_until_done(monitors.start_minute_counts(
        stream_topic(spark, base, TOPIC_FILE), f"{root}/out", StreamSettings(f"{root}/checkpoint")))
    return state_report(spark, f"{root}/checkpoint")


def stream_events(spark: SparkSession, base: str, glob: str | None = EVENTS_FILE,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(OBJECT_EVENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(input_path(base, glob)).select(*[f.name for f in OBJECT_EVENT.fields])


def stream_file_arrivals(spark: SparkSession, base: str, bucket: str = "landing-zone-a",
                         folder: str = "incoming") -> DataFrame:
    configure(spark)
    root = job_dir(spark, "file_arrivals")
    query = monitors.start_arrivals(stream_events(spark, base), f"{root}/out",
                                    StreamSettings(f"{root}/checkpoint"), bucket, folder)
    run_until_done(query)
    return monitors.read_updates(spark, f"{root}/out", ["bucket", "path", "sequencer"])


def forward_object_events(spark: SparkSession, base: str, url: str = "http://localhost/events",
                          headers: dict | None = None, transport=None,
                          bucket: str = "landing-zone-a", folder: str = "incoming") -> DataFrame:
    """Forward in-scope notifications; without a transport nothing is sent
    (dry run) and the delivery log shows what would have been."""
    configure(spark)
    root = job_dir(spark, "forwarder")
    query = forwarding.start_forwarder(
        stream_events(spark, base), f"{root}/log", url, StreamSettings(f"{root}/checkpoint"),
        headers, transport or dry_run_transport(), bucket, folder)
    run_until_done(query)
    return forwarding.read_deliveries(spark, f"{root}/log").select(
        "idempotency_key", "first_event_id", "body")


def forward_events(spark: SparkSession, base: str, url: str = "http://localhost/events",
                   headers: dict | None = None, transport=None,
                   bucket: str = "landing-zone-a", folder: str = "incoming") -> DataFrame:
    """Batch forwarder: the deliveries of every distinct in-scope payload.

    All are sent before this returns; the result is the written delivery log.
    """
    configure(spark)
    events = spark.read.schema(OBJECT_EVENT).parquet(f"{base.rstrip('/')}/{EVENTS_FILE}")
    log = f"{job_dir(spark, 'forwarder')}/log"
    forwarding.forward_batch(events, T.once_label(), log, url, headers,
                             transport or dry_run_transport(), bucket, folder)
    return forwarding.read_deliveries(spark, log).select("idempotency_key", "first_event_id", "body")


def api_source(spark: SparkSession, base: str, url: str = "http://localhost/api/",
               transport=None) -> DataFrame:
    """Fetch one response per request number of the saved traffic.

    Without a transport the saved final response of each (source, seq) is
    replayed through the fetcher, exercising its retry and error handling.
    """
    configure(spark)
    final = dedupe(read_responses(spark, base, RESPONSES_FILE))
    requests = spread_calls(saved_requests(final))
    return fetch_profiles(requests, url, transport or replay_transport(), backoff=0.0)


# ---- audits ----------------------------------------------------------------

def read_batch_reads(spark: SparkSession, reads_path: str) -> DataFrame:
    """Per batch label, how many input rows each position had (as recorded
    by a consumer started with ``reads_path``)."""
    return spark.read.parquet(reads_path).select(
        F.col("commit").alias(T.COMMIT), "topic", "partition", "offset", "rows")


def exactly_once_audit(topic: DataFrame, reads: DataFrame, committed: DataFrame,
                       table: DataFrame, expected: DataFrame) -> DataFrame:
    """Per topic position: input rows landed there, input rows read by
    committed batches, and whether the final table equals ``expected``.

    A batch replayed after a failure overwrites its reads under its own
    label, so only the last attempt of each committed batch counts.
    """
    position = ["topic", "partition", "offset"]
    landed = topic.groupBy(*position).agg(F.count(F.lit(1)).cast("int").alias("landed_copies"))
    done = (reads.join(committed, T.COMMIT, "left_semi").groupBy(*position)
            .agg(F.sum("rows").cast("int").alias("batches_committed")))
    matches = table.exceptAll(expected).unionByName(expected.exceptAll(table)).isEmpty()
    return landed.join(done, position, "left").select(
        *position, "landed_copies",
        F.coalesce("batches_committed", F.lit(0)).alias("batches_committed"),
        F.lit(matches).alias("table_matches"))
