"""Writers that share tables, replays, restarts and deliveries. Profiles and notifications are made up."""

import json
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame
from test_messages_and_tables import UID, envelope, topic, wire
from test_responses import body, with_change

from keyflow.functions.text import decode_storage_key
from keyflow.operators.users import _signatures
from keyflow.plans import batch, jobs
from keyflow.schemas import API_RESPONSE, OBJECT_EVENT, USER_TABLE
from keyflow.session import job_dir
from keyflow.sources import tables as T
from keyflow.sources.http import fetch_profiles
from keyflow.sources.responses import stream_responses
from keyflow.sources.topic import read_topic, stream_topic
from keyflow.streaming import ingest, monitors
from keyflow.streaming.forwarding import read_deliveries, start_forwarder
from keyflow.streaming.ingest import StreamSettings, consume_batch, run_until_done
from keyflow.streaming.state import state_report

NOON = datetime(2024, 3, 1, 12)


def ids(n):
    return [str(uuid.UUID(int=i, version=4)) for i in range(n)]


def test_streams_and_batches_that_share_a_table_keep_each_others_rows(spark):
    paths, people = jobs.new_target(spark), ids(3)
    for i, who in enumerate(people[:2]):  # each stream starts with a checkpoint of its own
        folder = f"{paths.root}/landed{i}"
        topic(spark, [envelope(i, wire(who)), envelope(10 + i, b"broken")]).write.parquet(folder)
        other = jobs.IngestPaths(f"{paths.root}/{i}", paths.table, paths.producer_rejects, paths.consumer_rejects)
        jobs.consume_topic(spark, folder, other)
    consume_batch(topic(spark, [envelope(2, wire(people[2]))]), paths.table, paths.consumer_rejects)
    assert {r.id for r in T.scan(spark, paths.table).collect()} == set(people)
    assert T.scan_rejects(spark, paths.consumer_rejects).count() == 2


def tasks_with_rows(df):
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.fixture
def small_partitions(spark):
    """Keep the few rows of a test in as many partitions as large inputs would have."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_synced_topic_of_one_file_is_decoded_by_several_tasks(spark, monkeypatch):
    root, seen, decode = job_dir(spark, "synced"), [], ingest.M.decode
    topic(spark, [envelope(i, wire(who)) for i, who in enumerate(ids(50))]).coalesce(1).write.parquet(f"{root}/landed")
    monkeypatch.setattr(ingest.M, "decode", lambda df, *fields: decode(df.withColumn("key", F.encode(
        F.spark_partition_id().cast("string"), "UTF-8")), *fields).withColumn("picture", F.decode("key", "UTF-8")))
    run_until_done(ingest.start_sync(stream_topic(spark, f"{root}/landed"), lambda rows, _: seen.extend(
        r.picture for r in rows.collect()), StreamSettings(f"{root}/checkpoint")))
    assert len(seen) == 50 and len(set(seen)) > 1


def response(request_id, first):
    return (request_id, "api", 7, request_id, NOON, 200, 5, body([with_change("name.first", first)]), None)


def test_responses_of_one_file_are_parsed_by_several_tasks(spark, monkeypatch, small_partitions):
    paths, seen, classify = jobs.new_target(spark), [], ingest.P.classify
    jobs.ensure_target(spark, paths)
    folder = f"{paths.root}/landed"
    spark.createDataFrame([response(i, "name") for i in range(50)], API_RESPONSE).coalesce(1).write.parquet(folder)
    monkeypatch.setattr(ingest.P, "classify", lambda df: seen.append(df) or classify(df))
    ingest.produce_batch(spark.read.parquet(folder), "batch-1", paths.topic, paths.producer_rejects)
    assert tasks_with_rows(seen[0]) > 1


def test_few_shuffle_partitions_do_not_make_tasks_of_the_producer_larger(spark, monkeypatch):
    paths, seen, classify = jobs.new_target(spark), [], ingest.P.classify
    jobs.ensure_target(spark, paths)
    folder = f"{paths.root}/landed"
    rows = [response(i, uuid.uuid4().hex) for i in range(400)]
    spark.createDataFrame(rows + rows[:40], API_RESPONSE).repartition(8).write.parquet(folder)
    monkeypatch.setattr(ingest.P, "classify", lambda df: seen.append(df) or classify(df))
    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "16k"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ingest.produce_batch(spark.read.parquet(folder), "batch-1", paths.topic, paths.producer_rejects)
        rows = seen[0].select("*", F.spark_partition_id().alias("task")).collect()
        assert len({r.task for r in rows}) > 2
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r.offset for r in read_topic(spark, paths.topic).collect()) == list(range(400))


def test_a_batch_is_labelled_and_its_rejects_are_written_without_looking_for_them(spark, monkeypatch):
    paths, looked = jobs.new_target(spark), []
    jobs.ensure_target(spark, paths)
    folder = f"{paths.root}/landed"
    rows = [response(1, "name"), (2, "api", 8, 1, NOON, 200, 5, "broken", None)]
    spark.createDataFrame(rows, API_RESPONSE).write.parquet(folder)
    is_empty = DataFrame.isEmpty
    monkeypatch.setattr(DataFrame, "isEmpty", lambda df: looked.append(df) or is_empty(df))
    monkeypatch.setattr(type(spark.read), "text", lambda *_: looked.append("text"))
    run_until_done(ingest.start_producer(stream_responses(spark, folder), paths.topic, paths.producer_rejects,
                                         StreamSettings(f"{paths.root}/checkpoint")))
    assert not looked
    assert [r.reject_reason for r in T.scan_rejects(spark, paths.producer_rejects).collect()] == ["not_json"]


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_of_answers_fetched_together_the_greater_request_wins(spark, order):
    paths = jobs.new_target(spark)
    folder = f"{paths.root}/landing"
    jobs.make_folder(spark, folder)
    assert jobs.incremental_run(spark, folder, paths).count() == 0  # before any input has landed
    for request_id in order:
        spark.createDataFrame([response(request_id, f"name{request_id}")], API_RESPONSE).write.mode("append").parquet(folder)
        users = jobs.incremental_run(spark, folder, paths)
    assert [r.first_name for r in users.collect()] == ["name2"]


def test_a_time_limit_shorter_than_a_batch_still_makes_progress(spark, sf_small):
    assert jobs.time_boxed_ingest(spark, sf_small, seconds=0.01).count() > 0


def notification(event_id, key):
    record = {"event": "object_created", "time": "2024-03-01T00:00:00Z", "bucket": "landing-zone-a",
              "key": f"incoming/{key}", "size": 1, "etag": "e", "sequencer": "01"}
    return (event_id, NOON, json.dumps({"records": [record], "source": "s", "version": "1"}))


def recorder(folder):
    """A transport that writes one file for each request that it gets."""
    folder = str(folder)

    def send(request):
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as f:
            f.write(request["body"])
        return 200, ""

    return send


def test_a_notification_is_sent_once_and_keeps_its_least_event_id(spark, tmp_path):
    root = job_dir(spark, "forward")
    for rows in ([notification(9, "a"), notification(5, "b")], [notification(2, "a")], [notification(3, "a"), notification(4, "c")]):
        spark.createDataFrame(rows, OBJECT_EVENT).write.mode("append").parquet(f"{root}/in")
        run_until_done(start_forwarder(jobs.stream_events(spark, f"{root}/in", None), f"{root}/log", "http://localhost/",
                                       StreamSettings(f"{root}/checkpoint"), transport=recorder(tmp_path)))
    assert sorted(r.first_event_id for r in read_deliveries(spark, f"{root}/log").collect()) == [2, 4, 5]
    assert len(list(tmp_path.iterdir())) == 3


def test_batch_deliveries_are_not_repeated_by_further_actions(spark, tmp_path):
    folder = job_dir(spark, "events")
    spark.createDataFrame([notification(1, "a"), notification(2, "a"), notification(3, "b")], OBJECT_EVENT).write.parquet(
        f"{folder}/{jobs.EVENTS_FILE}")
    sent = jobs.forward_events(spark, folder, transport=recorder(tmp_path))
    assert sent.count() == 2 and len(sent.collect()) == 2
    assert len(list(tmp_path.iterdir())) == 2


def test_a_request_that_keeps_failing_gives_one_row(spark):
    requests = spark.createDataFrame([("api", 1), ("api", 2)], "source string, seq bigint")
    answer = lambda request: (503, "busy") if request["row"]["seq"] == 1 else (200, "{}")
    got = {r.seq: r for r in fetch_profiles(requests, "http://localhost/", answer, retries=2, backoff=0).collect()}
    assert (got[1].attempt, got[1].status) == (3, 503) and (got[2].attempt, got[2].status) == (1, 200)


def test_stray_percent_signs_stay(spark):
    keys = spark.createDataFrame([("50%",), ("a+b%20c%2",), ("%zz%41",)], "k string")
    assert [r[0] for r in keys.select(decode_storage_key(F.col("k"))).collect()] == ["50%", "a b c%2", "%zzA"]


def test_blank_registration_dates_link_nobody(spark):
    row = lambda who, first, last: tuple({"id": who, "first_name": first, "last_name": last, "registered_date": " "}.get(
        f.name) for f in USER_TABLE.fields)
    users = spark.createDataFrame([row("1", "Robert", "Smith"), row("2", "Rupert", "Smyth")], USER_TABLE)
    assert _signatures(users).count() == 0


def shuffled_columns(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Aggregate [" in line and ("request_id" in line or "offset" in line)]


@pytest.mark.parametrize("query", ["reject_counts_by_reason", "message_size_stats", "top_message_senders"])
def test_landed_copies_are_removed_without_their_payload(spark, sf_small, query):
    removals = shuffled_columns(getattr(batch, query)(spark, sf_small))
    assert removals and not any("first(body" in x or "first(value" in x or "first(doc" in x for x in removals)


def test_the_state_of_a_stream_is_counted_also_after_a_restart(spark):
    root = job_dir(spark, "state")
    for first, seconds in ((0, 0), (3, 300)):  # the second run brings a copy, two new positions and a new minute
        rows = [envelope(first + i, b"x", seconds) for i in range(3 if not first else 2)] + [envelope(0, b"x", 0)]
        topic(spark, rows).write.mode("append").parquet(f"{root}/topic")
        run_until_done(monitors.start_minute_counts(
            stream_topic(spark, f"{root}/topic"), f"{root}/out", StreamSettings(f"{root}/checkpoint")))
        found = {r.operator: r for r in state_report(spark, f"{root}/checkpoint").collect()}
        assert found["dedupe"]["keys"] == (5 if first else 3)
        assert found["stateStoreSave"]["keys"] == (2 if first else 1)
        assert all(r.bytes > 0 and r.largest_partition_keys <= r["keys"] for r in found.values())
    counts = {r.messages for r in monitors.read_updates(spark, f"{root}/out", ["window_start"]).collect()}
    assert counts == {3, 2}


def test_hourly_rejects_by_reason(spark):
    rows = [envelope(0, wire(UID)), envelope(1, None), envelope(2, b"broken"), envelope(2, b"broken"), envelope(3, b"broken", 3600)]
    base = job_dir(spark, "rejects")
    topic(spark, rows).write.parquet(f"{base}/{jobs.TOPIC_FILE}")
    found = {(r.hour.hour, r.reject_reason): (r.rejects, r.messages, round(r.rate, 3)) for r in jobs.streaming_reject_rate(spark, base).collect()}
    assert found == {(0, "null_value"): (1, 3, 0.333), (0, "corrupt_json"): (1, 3, 0.333), (1, "corrupt_json"): (1, 1, 1.0)}
    assert sorted(r.offset for r in jobs.topic_read(spark, base).collect()) == [0, 1, 2, 3]


def test_file_arrivals_are_streamed_once(spark):
    base = job_dir(spark, "arrivals")
    rows = [notification(1, "a"), notification(2, "a"), notification(3, "b%20c"), (4, NOON, "{"), (5, NOON, None)]
    spark.createDataFrame(rows, OBJECT_EVENT).write.parquet(f"{base}/{jobs.EVENTS_FILE}")
    found = {r.relative_path: r.first_event_id for r in jobs.stream_file_arrivals(spark, base).collect()}
    assert found == {"a": 1, "b c": 3}
