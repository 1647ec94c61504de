"""Jobs that bring data in or pass it on under a condition: a bounded fetch, gated
loads, new files of a watched folder, and a topic keyed by user.

Like all jobs, each works in a fresh folder under the session's shared folder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.ids import stable_id
from keyflow.operators import messages as M
from keyflow.operators import responses as P
from keyflow.operators.ordered import hour_bucket, running_total
from keyflow.plans import batch, jobs
from keyflow.schemas import API_RESPONSE, WIRE_FIELDS
from keyflow.session import configure, job_dir, make_folder
from keyflow.sources import tables as T
from keyflow.sources.http import Transport, indexed_answers_transport
from keyflow.sources.profile_api import NAME, profile_api, reached
from keyflow.sources.topic import read_topic, write_topic_batch
from keyflow.streaming.ingest import StreamSettings, WriteRows, consume_batch, produce_batch, start_batches

FLAT_SCHEMA = "request_id bigint, " + ", ".join(f"{f} string" for f in WIRE_FIELDS)


# ---- bounded fetch ---------------------------------------------------------

def ingest_requests(spark: SparkSession, requests: DataFrame, root: str, url: str,
                    transport: Transport | None = None, per_batch: int = 250) -> DataFrame:
    """Fetch numbered ``requests`` (number, request_id, source, seq) as a stream, and stop after the last.

    Numbers go from 0 without gaps. Accepted answers are kept as flat profiles below
    ``root`` and returned. Another run with the same ``root`` fetches only what earlier
    ones have not fetched, so ``requests`` may have grown.
    """
    checkpoint, out = f"{root}/checkpoint", f"{root}/profiles"
    make_folder(spark, out)
    spark.dataSource.register(profile_api(transport))
    answers = (spark.readStream.format(NAME).option("url", url).option("until", requests.count())
               .option("per_batch", per_batch).option("reached", reached(spark, checkpoint))
               .option("retries", 2 if transport is None else 0).load())

    def keep(df: DataFrame, _: int, label: str) -> None:
        named = df.select(F.col("seq").alias("number"), "body").join(requests, "number")
        P.flatten(P.classify(named)).write.mode("overwrite").parquet(f"{out}/{T.COMMIT}={label}")

    query = start_batches(answers, keep, StreamSettings(checkpoint, available_now=False, interval="0 seconds"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(FLAT_SCHEMA).parquet(out).select("request_id", *WIRE_FIELDS)


def bounded_ingest(spark: SparkSession, base: str, max_records: int = 1000) -> DataFrame:
    """Profiles of the ``max_records`` saved requests with the least ids, fetched as a stream.

    The saved answers to these requests stand in for the API.
    """
    configure(spark)
    saved = batch.table(spark, base, "api_responses")
    first = saved.select("request_id").distinct().orderBy("request_id").limit(max_records)
    kept = P.distinct_requests(saved.join(F.broadcast(first), "request_id")).withColumn(
        "number", F.row_number().over(Window.orderBy("request_id")) - 1).checkpoint()
    answers = [(r.status, r.body) for r in kept.orderBy("number").select("status", "body").collect()]
    return ingest_requests(spark, kept.select("number", "request_id", "source", "seq"), job_dir(spark, "bounded"),
                           "http://localhost/api/", indexed_answers_transport(answers))


# ---- gated loads -----------------------------------------------------------

def load_good_runs(spark: SparkSession, responses: DataFrame, paths: jobs.IngestPaths,
                   most_rejected: float = 0.2) -> DataFrame:
    """Load the producer runs of ``responses`` whose share of unusable ones is at most ``most_rejected``.

    A run is what one source was asked in one hour. Runs above the limit are held:
    all their responses are kept in the folder ``held`` for inspection and none is
    stored, so loading again after a repair is up to the caller. Returns one row per
    run: source, hour, requests, rejected, loaded, and ``users_after``, the number of
    users in the table after it, when runs are taken by hour and source.
    """
    jobs.ensure_target(spark, paths)
    run = ["source", "hour"]
    hourly = responses.withColumn("hour", F.date_trunc("hour", "fetched_at"))
    verdicts = P.distinct_requests(P.classify(hourly).select("request_id", "seq", *run, "accepted")).checkpoint()
    runs = verdicts.groupBy(*run).agg(
        F.count("*").alias("requests"), F.count_if(~F.col("accepted")).alias("rejected")).withColumn(
        "loaded", F.col("rejected") <= F.lit(Decimal(str(most_rejected))) * F.col("requests")).checkpoint()

    held = hourly.join(runs.filter("NOT loaded"), run, "left_semi")
    held.write.mode("overwrite").partitionBy("hour").parquet(f"{paths.root}/held")
    good = hourly.join(runs.filter("loaded"), run, "left_semi").select(*responses.columns)
    produce_batch(good, "good-runs", paths.topic, paths.producer_rejects)
    consume_batch(read_topic(spark, paths.topic), paths.table, paths.consumer_rejects)

    # A user counts from the first run that stores them.
    first = (verdicts.filter("accepted").join(runs.filter("loaded"), run, "left_semi")
             .groupBy(stable_id(F.col("source"), F.col("seq")).alias("id")).agg(F.min(F.struct("hour", "source")).alias("run"))
             .groupBy("run.hour", "run.source").agg(F.count("*").alias("new_users")))
    # One row per run: few enough to be ordered in one task.
    so_far = Window.orderBy("hour", "source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.join(first, run, "left").select(
        *run, "requests", "rejected", "loaded",
        F.coalesce(F.sum("new_users").over(so_far), F.lit(0)).cast("bigint").alias("users_after"))


def gated_ingest(spark: SparkSession, base: str, most_rejected: float = 0.2) -> DataFrame:
    """Load the second producer's runs into a fresh user table, except those with too many unusable responses."""
    configure(spark)
    polled = spark.read.schema(API_RESPONSE).parquet(f"{base.rstrip('/')}/polled_responses.parquet")
    return load_good_runs(spark, polled, jobs.new_target(spark, "gated_users"), most_rejected)


# ---- keyed topic -----------------------------------------------------------

def rekeyed(messages: DataFrame, partitions: int = 8) -> DataFrame:
    """Storable messages of a topic with their user id as key and new positions.

    All messages of a key share a partition and keep their order (time, then old
    place). Offsets have no gaps. They are counted hour by hour, so no task has to
    sort a whole partition. ``source_topic``, ``source_partition`` and
    ``source_offset`` tell where a message was.
    """
    old = {c: f"source_{c}" for c in M.POSITION}
    keyed = M.distinct_messages(M.accepted(M.decode(messages)).select(*M.POSITION, "id", "value", "timestamp")).select(
        *[F.col(c).alias(new) for c, new in old.items()], F.encode("id", "UTF-8").alias("key"), "value", "timestamp",
        F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int").alias("partition"))
    order = ["timestamp", "source_partition", "source_offset", "source_topic"]
    placed = running_total(keyed, ["partition"], order, F.lit(1), hour_bucket(F.col("timestamp")), "n")
    return placed.withColumn("offset", (F.col("n") - 1).cast("bigint")).drop("n")


def rekey_user_topic(spark: SparkSession, base: str, partitions: int = 8, topic: str = "users_by_id",
                     publish: WriteRows | None = None) -> DataFrame:
    """Publish the landed topic anew, keyed by user id: to a topic folder, or through ``publish`` to a broker."""
    configure(spark)
    # Kept before it is published, so that a repeated task can't number messages anew.
    placed = rekeyed(batch.table(spark, base, "topic_messages"), partitions).checkpoint()
    envelopes = placed.withColumns({"topic": F.lit(topic), "timestampType": F.lit(0)})
    if publish:
        publish(envelopes, topic)
    else:
        write_topic_batch(envelopes, f"{job_dir(spark, 'keyed_topic')}/topic", "rekeyed")
    return placed.select("source_topic", "source_partition", "source_offset", "key", "value", "timestamp", "partition", "offset")
