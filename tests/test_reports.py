"""Reports and lookups against rows written by hand. All data are made up."""

import json
from datetime import timedelta

from test_messages_and_tables import T0, envelope, topic, wire
from test_streaming import ids, response
from test_upkeep import landed, user

from keyflow.operators import items as I
from keyflow.plans import batch, jobs
from keyflow.schemas import API_RESPONSE, ITEM, KEY_REQUEST, OBJECT_EVENT
from keyflow.session import job_dir
from keyflow.sources.item_store import write_items

A, B, C = ids(3)
at = lambda seconds: T0 + timedelta(seconds=seconds)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_late_messages_and_offsets(spark):
    base = landed(spark, [envelope(0, b"a", 10), envelope(1, None, 30), envelope(1, None, 30), envelope(3, b"c", 29.5),
                          envelope(4, b"d", 30), envelope(7, b"e", 5, partition=1)])
    assert rows(batch.late_message_report(spark, base), "partition", "offset", "high_water", "lateness_seconds") == [(0, 3, at(30), 0.5)]
    assert rows(batch.partition_offsets(spark, base).drop("topic"), "*") == [
        (0, 4, 5, 0, 4, 1, at(10), at(30), 1), (1, 1, 1, 7, 7, 0, at(5), at(5), 0)]


def test_users_at_an_instant_and_after_all_messages(spark):
    base = landed(spark, [envelope(0, wire(A, "new"), 10), envelope(1, wire(A, "newer"), 20), envelope(2, wire(B, "b"), 30)],
                  [user(A, first_name="old"), user(C, first_name="c")])
    names = lambda seconds: rows(batch.users_as_of(spark, base, str(at(seconds))), "id", "first_name", "from_topic")
    assert names(9) == [(A, "old", False), (C, "c", False)]
    assert names(10) == [(A, "new", True), (C, "c", False)]
    assert names(99) == [(A, "newer", True), (B, "b", True), (C, "c", False)]
    changes = {r.id: (r.change_type, r.changed_fields) for r in batch.snapshot_diff(spark, base).collect()}
    assert changes[A][0] == "updated" and "first_name" in changes[A][1] and changes[B][0] == "added" and C not in changes


def test_lookups(spark):
    base = job_dir(spark, "items")
    items = [(1, "one", at(10)), (1, "uno", at(20)), (1, "uno", at(20)), (2, None, at(10))]
    asked = [(1, at(9), 1), (2, at(10), 1), (3, at(20), 1), (4, at(99), 2), (5, at(99), -7), (6, at(99), None)]
    spark.createDataFrame(items, ITEM).write.parquet(f"{base}/todo_items.parquet")
    spark.createDataFrame(asked, KEY_REQUEST).write.parquet(f"{base}/key_requests.parquet")
    assert rows(batch.key_lookup_as_of(spark, base), "request_id", "found", "name") == [
        (1, False, None), (2, True, "one"), (3, True, "uno"), (4, True, None), (5, False, None)]
    assert rows(batch.key_lookup(spark, base), "request_id", "found", "name") == [
        (1, True, "uno"), (2, True, "uno"), (3, True, "uno"), (4, True, None), (5, False, None)]


def rows_scanned(df):
    """Rows that the scan of a finished query handed on."""
    node = df._jdf.queryExecution().executedPlan()
    for _ in range(30):
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            node = node.executedPlan()
        elif node.getClass().getSimpleName().endswith("QueryStageExec"):
            node = node.plan()
        elif node.metrics().contains("numFiles"):
            return node.metrics().apply("numOutputRows").value()
        else:
            node = node.children().head()
    raise AssertionError("no scan found")


def test_a_lookup_in_stored_items_skips_most_rows(spark):
    path = f"{job_dir(spark, 'stored')}/items"
    even = spark.range(400_000).selectExpr("id * 2 AS pk", "'item ' || id AS name", "timestamp'2024-03-01' AS updated_at")
    write_items(even, path, 64 << 10)
    stored = spark.read.parquet(path)
    for key, name in ((77_778, "item 38889"), (77_779, None), (-1, None)):
        found = I.lookup_one(stored, key)
        assert [r.name for r in found.collect()] == ([name] if name else [])
        assert rows_scanned(found) < (40_000 if name else 1)


def test_latest_objects_and_arrivals(spark):
    def record(event, key, sequencer, size=None):
        return {"event": event, "time": "2024-03-01T00:00:00Z", "bucket": "landing-zone-a", "key": key, "sequencer": sequencer,
                **({"size": size, "etag": "e"} if size else {})}

    payloads = [[record("object_created", "incoming/a+b", "9", 5), record("object_created", "incoming/gone", "1", 1)],
                [record("object_created", "incoming/a%20b", "0a", 7)], [record("object_removed", "incoming/gone", "2")],
                [record("object_created", "incoming/a+b", "9", 5)], [record("object_created", "Incoming/x", "1", 3)]]
    events = [(i, T0, json.dumps({"records": p})) for i, p in enumerate(payloads)] + [(9, T0, "{"), (10, T0, None)]
    base = job_dir(spark, "objects")
    spark.createDataFrame(events, OBJECT_EVENT).write.parquet(f"{base}/{jobs.EVENTS_FILE}")
    assert rows(batch.object_latest_state(spark, base), "key", "size", "writes") == [("Incoming/x", 3, 1), ("incoming/a b", 7, 2)]
    assert rows(batch.file_arrivals(spark, base), "relative_path", "sequencer", "length", "first_event_id") == [
        ("a b", "0a", 7, 1), ("a b", "9", 5, 0), ("gone", "1", 1, 0)]


def test_retries(spark):
    failed = (*response(1, "x")[:5], None, None, None, "timeout")
    base = job_dir(spark, "retries")
    spark.createDataFrame([failed, failed, response(2, "x"), (5, "api", 8, 1, T0, 200, 1, "{}", None)], API_RESPONSE).write.parquet(
        f"{base}/{jobs.RESPONSES_FILE}")
    assert rows(batch.retry_outcomes(spark, base), "source", "seq", "attempts", "max_attempt", "final_status", "succeeded") == [
        ("api", 7, 2, 2, 200, True)]
