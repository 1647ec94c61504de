"""Bounded fetches, gated loads, late copies, watched folders, keyed topics and new fields. All data are made up."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from test_messages_and_tables import envelope, topic, wire
from test_responses import PROFILE, body, with_change
from test_streaming import NOON, ids, recorder, response
from test_upkeep import landed

from keyflow.plans import feeds, jobs
from keyflow.schemas import API_RESPONSE
from keyflow.session import configure, job_dir, make_folder
from keyflow.sources import tables as T
from keyflow.sources.profile_api import NAME, profile_api
from keyflow.streaming.ingest import RunHeld, produce_batch
from keyflow.streaming.new_files import notify_new_files, read_notified

A, B, C, D = ids(4)


def counting_api(folder, fail=()):
    """A transport that notes each request number in a file name and answers with a profile."""
    folder, profile = str(folder), body([PROFILE])

    def answer(request):
        seq = request["row"]["seq"]
        with open(f"{folder}/{seq}", "a") as f:
            f.write("x")
        return (200, profile) if seq not in fail else (404, "")

    return answer


def local(path):
    """A path of the shared folder, which Spark names with its file system."""
    return Path(path.removeprefix("file:"))


def asked(folder):
    return {int(p.name): len(p.read_text()) for p in Path(folder).iterdir()}


def requests(spark, n):
    return spark.range(n).selectExpr("id AS number", "100 + id AS request_id", "'api' AS source", "id * 2 AS seq")


def test_a_bounded_fetch_stops_and_a_restart_fetches_nothing_twice(spark, tmp_path):
    configure(spark)
    root = job_dir(spark, "bounded")
    for n in (7, 7, 10):
        got = feeds.ingest_requests(spark, requests(spark, n), root, "http://localhost/", counting_api(tmp_path, {3}), per_batch=3)
        assert {r.request_id for r in got.collect()} == {100 + i for i in range(n) if i != 3}
        assert asked(tmp_path) == {i: 1 for i in range(n)}
    # Seven requests in batches of three, then three more at once.
    assert spark.read.text(f"{root}/checkpoint/offsets").filter("value LIKE '{\"next%'").count() == 4
    assert feeds.ingest_requests(spark, requests(spark, 0), job_dir(spark, "none"), "http://localhost/").count() == 0


def test_the_api_is_read_in_batch_as_well(spark, tmp_path):
    spark.dataSource.register(profile_api(counting_api(tmp_path, {2})))
    rows = spark.read.format(NAME).options(url="http://localhost/", until="5", tasks="2", retries="0").load().collect()
    assert {(r.seq, r.status, r.error) for r in rows} == {(i, 404 if i == 2 else 200, "HTTP 404" if i == 2 else None) for i in range(5)}


def test_an_old_copy_adds_nothing_to_the_topic(spark):
    paths = jobs.new_target(spark)
    folder = f"{paths.root}/landing"
    for batch in ([1, 2], [3], [1, 3, 4, 4], [2]):
        rows = [response(i, f"name{i}") for i in batch]
        spark.createDataFrame(rows, API_RESPONSE).write.mode("append").parquet(folder)
        jobs.incremental_run(spark, folder, paths)
    assert sorted(r.offset for r in spark.read.parquet(paths.topic).collect()) == [1, 2, 3, 4]
    # No state is kept for this.
    assert local(paths.checkpoint("produce")).exists()
    assert not local(f"{paths.checkpoint('produce')}/state").exists()


def test_a_run_with_too_many_bad_responses_is_held(spark):
    paths = jobs.new_target(spark)
    jobs.ensure_target(spark, paths)
    bad = (*response(9, "x")[:7], "{", None)
    rows = spark.createDataFrame([response(i, "x") for i in range(3)] + [bad], API_RESPONSE)
    with pytest.raises(RunHeld):
        produce_batch(rows, "held", paths.topic, paths.producer_rejects, most_rejected=0.2)
    assert not local(f"{paths.topic}/commit=held").exists()
    assert produce_batch(rows, "good", paths.topic, paths.producer_rejects, most_rejected=0.25) == {"responses": 4, "rejected": 1}
    assert spark.read.parquet(paths.topic).count() == 3
    assert T.scan_rejects(spark, paths.producer_rejects).count() == 1


def test_gated_runs(spark):
    """Runs of one source and hour: five with one bad, five with two, and a later one that repairs a request."""
    def rows(first, source, hours, bad):
        at = NOON + timedelta(hours=hours)
        return [(first + i, source, first + i, 1, at + timedelta(minutes=i), 200, 5, None if i < bad else body([PROFILE]), None) for i in range(5)]

    polled = rows(10, "b", 0, 1) + rows(20, "a", 0, 2) + rows(30, "a", 1, 0)
    polled += [polled[0], (40, "a", 24, 2, NOON + timedelta(hours=1, minutes=30), 200, 5, body([PROFILE]), None)]
    base = job_dir(spark, "polled")
    spark.createDataFrame(polled, API_RESPONSE).write.parquet(f"{base}/polled_responses.parquet")
    got = [tuple(r) for r in feeds.gated_ingest(spark, base).orderBy("hour", "source").collect()]
    one = NOON + timedelta(hours=1)
    assert got == [("a", NOON, 5, 2, False, 0), ("b", NOON, 5, 1, True, 4), ("a", one, 6, 0, True, 10)]

    paths = jobs.new_target(spark)
    responses = spark.read.schema(API_RESPONSE).parquet(f"{base}/polled_responses.parquet")
    for _ in range(2):
        feeds.load_good_runs(spark, responses, paths)
        assert T.scan(spark, paths.table).count() == 10
        assert {r.request_id for r in spark.read.parquet(f"{paths.root}/held").collect()} == set(range(20, 25))


def test_a_rekeyed_topic_keeps_each_users_order(spark):
    people = ids(40)
    rows = [envelope(i, wire(people[i * i % 40].upper(), note=i), seconds=i * 997 % 90_000, partition=i % 3) for i in range(400)]
    rows += [rows[5], envelope(900, b"broken"), envelope(901, None)]
    base = landed(spark, rows)
    kept = []
    got = feeds.rekey_user_topic(spark, base, 4, publish=lambda df, topic: kept.extend(df.collect())).collect()
    assert len(got) == len(kept) == 400 and {bytes(r.key).decode() for r in got} <= set(people)
    by_partition = {p: sorted(r.offset for r in got if r.partition == p) for p in range(4)}
    assert all(offsets == list(range(len(offsets))) and offsets for offsets in by_partition.values())
    for key in {bytes(r.key) for r in got}:
        mine = sorted((r for r in got if bytes(r.key) == key), key=lambda r: r.offset)
        assert len({r.partition for r in mine}) == 1
        order = [(r.timestamp, r.source_partition, r.source_offset) for r in mine]
        assert order == sorted(order)
    assert all(json.loads(r.value)["id"].lower().encode() == bytes(r.key) for r in got)


def test_each_new_file_is_reported_once(spark, tmp_path):
    configure(spark)
    root, sent = job_dir(spark, "watched"), tmp_path / "sent"
    sent.mkdir()
    folder = local(f"{root}/folder")

    def put(name, text):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)

    def look(run, transport):
        notify_new_files(spark, str(folder), f"{root}/log", run, "http://localhost/", f"{root}/checkpoint", transport, 1, 0.0)
        return {(r.relative_path, r.length, r.run) for r in read_notified(spark, f"{root}/log").collect()}

    put("a.json", "1")
    put("x/y/b c%20é.json", "22")
    put("_hidden.json", "3")
    put("empty.json", "")
    first = {("a.json", 1, 1), ("x/y/b c%20é.json", 2, 1)}
    assert look(1, recorder(sent)) == first
    put("x/new.json", "333")
    with pytest.raises(Exception, match="failed after 2 attempts"):
        look(2, lambda request: (503, ""))
    assert look(2, recorder(sent)) == look(3, recorder(sent)) == first | {("x/new.json", 3, 2)}
    assert len(list(sent.iterdir())) == 3


def test_a_stream_killed_while_compacting_finds_its_table_free(spark, monkeypatch):
    folder, paths = job_dir(spark, "landed"), jobs.new_target(spark)
    compact = T.compact_in_place

    def killed(spark, name, writer):
        with monkeypatch.context() as patch:  # the claim stays, as when the process dies
            patch.setattr(T, "claim_file", lambda *a: T_CLAIM(*a) and (lambda: None))
            patch.setattr(T, "resolve", lambda store: 1 / 0)
            compact(spark, name, writer)

    T_CLAIM = T.claim_file
    for offset in range(3):
        topic(spark, [envelope(offset, wire(A, f"v{offset}"), offset)]).coalesce(1).write.mode("append").parquet(folder)
    monkeypatch.setattr(T, "compact_in_place", killed)
    with pytest.raises(Exception, match="division"):
        jobs.consume_topic(spark, folder, paths, None, 1, compact_every=1)
    assert local(f"{paths.root}/table/_writer").exists()
    monkeypatch.setattr(T, "compact_in_place", compact)
    jobs.consume_topic(spark, folder, paths, None, 1, compact_every=1)
    assert [r.first_name for r in T.scan(spark, paths.table).collect()] == ["v2"]


def test_a_producer_keeps_messages_instead_of_parsed_bodies(spark):
    paths = jobs.new_target(spark, "kept")
    jobs.ensure_target(spark, paths)
    rows = spark.createDataFrame([response(0, "x")], API_RESPONSE)
    kept = []
    produce_batch(rows, "kept", paths.topic, paths.producer_rejects, publish=lambda df, _: kept.append(
        df._jdf.queryExecution().withCachedData().toString()))
    columns = kept[0].partition("InMemoryRelation [")[2].partition("]")[0]
    assert "value#" in columns and "doc#" not in columns and "profile#" not in columns
