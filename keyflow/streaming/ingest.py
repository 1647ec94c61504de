"""The two checkpointed stages of profile ingestion.

Producer: saved API responses -> validated, flattened, encoded messages on
the user topic, with rejects set aside. Consumer: the topic -> decoded,
key-checked rows upserted into the keyed user table, with rejects set
aside. Both write through ``foreachBatch``: each micro-batch is persisted,
rejects are written, then the good rows, all under the batch's own commit
label, so a batch replayed after a failure replaces its earlier attempt and
the outcome does not depend on batch sizes or restarts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.ids import stable_id
from keyflow.operators import messages as M
from keyflow.operators import responses as P
from keyflow.operators.users import VERSION_ORDER
from keyflow.operators.ordered import latest_per_key
from keyflow.schemas import STORED_FIELDS, VALUE_FIELDS
from keyflow.session import read_small_file
from keyflow.sources import tables as T
from keyflow.sources.topic import assign_positions, read_topic_commits, write_topic_batch

BatchHook = Callable[[int], None]
# Takes rows and the label or number of their batch, and returns once all are
# acknowledged. The same batch may come again after a failure.
WriteRows = Callable[[DataFrame, str | int], None]


@dataclass
class StreamSettings:
    """How a stage runs: its checkpoint, trigger and rate limit.

    ``available_now`` reads everything present at start and stops (the
    scheduled-run mode); otherwise the query runs every ``interval``.
    """

    checkpoint: str
    available_now: bool = True
    interval: str = "10 seconds"
    query_name: str | None = None


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id under which a checkpoint's query runs, the same after every restart."""
    return json.loads(read_small_file(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Plan adaptively what is done with a micro-batch, as Spark does by default outside streams.

    Streaming queries switch this off in their session for the sake of their state,
    which what a handler does with a batch doesn't touch.
    """
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int, str], None],
                  settings: StreamSettings, mode: str = "append") -> StreamingQuery:
    """Run ``handler(batch, batch_id, label)`` on every micro-batch of a stream.

    The commit label is the same when a batch is repeated after a failure and
    differs from those of all other batches and streams.
    """
    writer_id: list[str] = []

    def labelled(df: DataFrame, batch_id: int) -> None:
        if not writer_id:
            writer_id.append(query_id(df.sparkSession, settings.checkpoint))
        with adaptive(df.sparkSession):
            handler(df, batch_id, T.batch_label(writer_id[0], batch_id))

    writer = (stream.writeStream.foreachBatch(labelled).outputMode(mode)
              .option("checkpointLocation", settings.checkpoint))
    if settings.query_name:
        writer = writer.queryName(settings.query_name)
    if settings.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.interval)
    return writer.start()


# ---- producer --------------------------------------------------------------

class RunHeld(RuntimeError):
    """Too many of a run's responses are unusable, so nothing of it was published."""


def not_yet_published(messages: DataFrame, low: int, high: int, topic_path: str, label: str) -> DataFrame:
    """The messages of batch ``label`` whose request no other batch has published.

    Offsets in a topic folder are request ids. Only those between ``low`` and ``high``,
    the least and the greatest of this batch, are looked at, and the scan skips files
    without any. So the check costs as much as the batch, and no state is kept for it.
    """
    published = read_topic_commits(messages.sparkSession, topic_path).filter(
        F.col("offset").between(low, high) & (F.col(T.COMMIT) != label)).select(F.col("offset").alias("_published"))
    return messages.join(published, F.col("request_id") == F.col("_published"), "left_anti")


def produce_batch(
    responses: DataFrame,
    label: str,
    topic_path: str,
    rejects_table: str,
    partitions: int = 1,
    publish: WriteRows | None = None,
    most_rejected: float = 1.0,
) -> dict[str, int]:
    """Validate one batch of responses and publish the accepted ones.

    Messages go to the topic folder, or through ``publish`` to any other broker.
    Landed copies (equal request_id) are published once, however late they come; a
    broker gets those of different batches again, and consumers keep one by its key.
    Returns the number of ``responses`` and of those ``rejected``, counted while the
    batch is parsed. Raises ``RunHeld`` before publishing anything if the share of
    rejected ones is greater than ``most_rejected``; the rejects are written all the same.
    """
    counts = Observation()
    # Dealt out before they are parsed: a file is read by as many tasks as it has row groups,
    # often one. Unlike a repartition, a rebalance also splits partitions that are too large, so
    # what a task reads is bounded however few shuffle partitions are set.
    classified = P.classify(responses.hint("rebalance", "request_id"))
    # Kept are the messages and the bodies of rejects: parsed bodies take several times the room.
    message = P.wire_message(F.col("profile"), F.col("source"), F.col("seq"))
    classified = classified.select(
        "request_id", "source", "seq", "fetched_at", "accepted", "reject_reason",
        F.when(~F.col("accepted"), F.col("body")).alias("body"),
        F.when(F.col("accepted"), message).alias("value")).observe(
        counts, F.count(F.lit(1)).alias("responses"), F.count_if(~F.col("accepted")).alias("rejected")).persist()
    try:
        accepted = classified.filter("accepted")
        low, high = accepted.agg(F.min("request_id"), F.max("request_id")).first()
        seen = counts.get
        if seen["rejected"]:
            T.write_rejects(P.rejects(classified, "produce"), rejects_table, label, some=True)
        if seen["rejected"] > most_rejected * seen["responses"]:
            raise RunHeld(f"{seen['rejected']} of {seen['responses']} responses are unusable")
        if not publish and low is not None:
            accepted = not_yet_published(accepted, low, high, topic_path, label)
        msgs = accepted.select(
            "request_id",
            stable_id(F.col("source"), F.col("seq")).alias("id"),
            "value",
            F.col("fetched_at").alias("timestamp"),
        )
        envelopes = assign_positions(P.distinct_requests(msgs), partitions)
        if publish:
            publish(envelopes, label)
        else:
            write_topic_batch(envelopes, topic_path, label)
        return seen
    finally:
        classified.unpersist()


def start_producer(
    responses: DataFrame,
    topic_path: str,
    rejects_table: str,
    settings: StreamSettings,
    partitions: int = 1,
) -> StreamingQuery:
    """Start the producer over a stream of saved responses.

    It keeps no streaming state: what was published before is looked up in the topic.
    """
    def handler(df: DataFrame, _: int, label: str) -> None:
        produce_batch(df, label, topic_path, rejects_table, partitions)

    return start_batches(responses, handler, settings)


# ---- consumer --------------------------------------------------------------

def spread_messages(envelopes: DataFrame) -> DataFrame:
    """Deal messages out to all tasks by their position, before they are decoded.

    Decoding takes most of a batch's time, and a file is read by as many tasks as it
    has row groups, which is one for most files.
    """
    return envelopes.repartition("partition", "offset")


def consume_batch(
    envelopes: DataFrame,
    table: str,
    rejects_table: str,
    label: str | None = None,
    reads_path: str | None = None,
    keep_history: bool = False,
) -> None:
    """Decode one batch of messages and upsert the accepted ones by id.

    Only each id's greatest (timestamp, partition, offset) message of the
    batch is written, unless ``keep_history`` keeps every accepted message;
    readers resolve across batches the same way, so the table does not
    depend on how messages are split into batches. Fields added to the table since it
    was created are stored from the first batch on that finds them. Without a ``label`` the
    batch is a one-off upsert, which replaces no earlier write.
    """
    label = label or T.once_label()
    added = T.added_fields(envelopes.sparkSession, table)
    # Kept are the parsed messages and the bytes of rejects; fields are read from what is written.
    stored = F.col("reject_reason").isNull()
    parsed = M.parse(spread_messages(envelopes)).select(
        *M.POSITION, "timestamp", "id_norm", "reject_reason",
        F.when(~stored, F.col("value")).alias("value"), F.when(stored, F.col("_doc")).alias("_doc")).persist()
    try:
        T.write_rejects(M.quarantine(parsed), rejects_table, label)
        accepted = M.accepted(parsed)
        winners = accepted if keep_history else latest_per_key(
            accepted, ["id"], [F.col(c).desc() for c in VERSION_ORDER])
        T.write_versions(
            M.read_fields(winners, VALUE_FIELDS + added).select(
                *STORED_FIELDS, *added,
                F.col("timestamp").alias("version_timestamp"),
                F.col("partition").alias("version_partition"),
                F.col("offset").alias("version_offset"),
            ),
            table, label)
        if reads_path:
            (parsed.groupBy("topic", "partition", "offset")
             .agg(F.count(F.lit(1)).cast("int").alias("rows"))
             .write.mode("overwrite").parquet(f"{reads_path}/commit={label}"))
    finally:
        parsed.unpersist()


def start_consumer(
    envelopes: DataFrame,
    table: str,
    rejects_table: str,
    settings: StreamSettings,
    reads_path: str | None = None,
    after_write: BatchHook | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start the consumer over a stream of topic envelopes.

    ``reads_path`` optionally records, per committed batch, how many input
    rows each position had, to audit exactly-once processing.
    ``after_write`` is called after a batch's writes and before its commit.
    With ``compact_every`` the table is compacted after so many batches, before
    the next one is written.
    """
    def handler(df: DataFrame, batch_id: int, label: str) -> None:
        if compact_every and batch_id and batch_id % compact_every == 0:
            T.compact_in_place(df.sparkSession, table, T.label_writer(label))
        consume_batch(df, table, rejects_table, label, reads_path)
        if after_write:
            after_write(batch_id)

    return start_batches(envelopes, handler, settings)


def start_sync(envelopes: DataFrame, write: WriteRows, settings: StreamSettings) -> StreamingQuery:
    """Keep a store outside Spark up to date that holds whatever was written last.

    The latest version of each id is streaming state, kept in the checkpoint. Each
    batch writes the latest version of the ids that it names, so a late message
    writes the newer row again instead of replacing it.
    """
    latest = M.accepted(M.decode(spread_messages(envelopes))).groupBy("id").agg(
        F.max(F.struct(*VERSION_ORDER, *VALUE_FIELDS)).alias("latest"))

    def handler(df: DataFrame, batch_id: int, _: str) -> None:
        write(df.select("id", "latest.*").select(*STORED_FIELDS), batch_id)

    return start_batches(latest, handler, settings, "update")


def start_rejects(envelopes: DataFrame, rejects_table: str, settings: StreamSettings) -> StreamingQuery:
    """Set aside the messages of a topic that can't be stored, and nothing else."""
    def handler(df: DataFrame, _: int, label: str) -> None:
        T.write_rejects(M.quarantine(M.decode(spread_messages(df))), rejects_table, label)

    return start_batches(envelopes, handler, settings)


def run_until_done(query: StreamingQuery, seconds: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish. After ``seconds`` it is
    stopped once its current batch is committed, so every run makes progress.
    Raises the query's error, if any."""
    if seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(seconds):
        finished = (query.lastProgress or {}).get("batchId")
        while (query.lastProgress or {}).get("batchId") == finished:
            if query.awaitTermination(0.2):
                break
        query.stop()
    if query.exception():
        raise query.exception()
    return query


def committed_labels(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Commit labels of the batches a query's checkpoint records as committed."""
    files = spark.read.text(f"{checkpoint.rstrip('/')}/commits").select(
        F.regexp_extract(F.input_file_name(), r"/([0-9]+)$", 1).alias("_b"))
    label = F.format_string(f"b%012d-{query_id(spark, checkpoint)}", F.col("_b").cast("bigint"))
    return files.filter(F.col("_b") != "").select(label.alias(T.COMMIT)).distinct()
