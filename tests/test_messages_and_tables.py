"""Topic message decoding, quarantine and the keyed user table."""

import json
import random
import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from keyflow.operators import messages as M
from keyflow.operators.ordered import latest_per_key
from keyflow.schemas import ENVELOPE, STORED_FIELDS
from keyflow.session import job_dir
from keyflow.sources import tables as T
from keyflow.streaming.ingest import consume_batch

T0 = datetime(2024, 3, 1, 0, 0, 0)
UID = "0f8fad5b-d9cb-469f-a165-70867728950e"


def wire(uid, first="Ada", **extra):
    record = {f: f"{f}-v" for f in STORED_FIELDS}
    record.update(id=uid, first_name=first, dob="1990-01-01", **extra)
    return json.dumps(record).encode("utf-8")


def envelope(offset, value, seconds=0, partition=0):
    return (None, value, "users_created", partition, offset, T0 + timedelta(seconds=seconds), 0)


def topic(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)


def test_decode_reasons(spark):
    rows = [
        envelope(0, wire(UID.upper())),
        envelope(1, None),
        envelope(2, b"\xff\xfe{"),
        envelope(3, b'{"id": "x"'),
        envelope(4, b"[1, 2]"),
        envelope(5, wire("not-a-uuid")),
        envelope(6, wire(UID + "\n")),
        envelope(7, json.dumps({"id": UID}).encode()),
    ]
    got = {r.offset: r for r in M.decode(topic(spark, rows)).collect()}
    assert got[0].reject_reason is None and got[0].id_norm == UID
    assert got[1].reject_reason == "null_value"
    assert got[2].reject_reason == "invalid_utf8"
    assert got[3].reject_reason == "corrupt_json"
    assert got[4].reject_reason == "corrupt_json"
    assert got[5].reject_reason == "bad_id"
    assert got[6].reject_reason == "bad_id"
    assert got[7].reject_reason is None and got[7].first_name is None
    quarantined = M.quarantine(M.decode(topic(spark, rows))).collect()
    assert sorted(r.offset for r in quarantined) == [1, 2, 3, 4, 5, 6]
    assert {r.offset: r.raw for r in quarantined}[2] == bytearray(b"\xff\xfe{")


def test_fields_are_read_only_from_the_messages_that_are_written(spark, monkeypatch):
    name, rejects = f"keyflow_test.t_{uuid.uuid4().hex}", f"keyflow_test.r_{uuid.uuid4().hex}"
    T.ensure_user_table(spark, name, job_dir(spark, "table"))
    T.ensure_rejects_table(spark, rejects, job_dir(spark, "rejects"))
    read, rows = M.read_fields, []
    monkeypatch.setattr(M, "read_fields", lambda parsed, fields: rows.append(parsed.count()) or read(parsed, fields))
    values = [wire(UID, "Old"), wire(UID, "Mid"), wire(UID.upper(), "New"), b"ping"]
    consume_batch(topic(spark, [envelope(i, v, i) for i, v in enumerate(values)]), name, rejects)
    assert rows == [1]
    assert [(r.id, r.first_name) for r in T.scan(spark, name).collect()] == [(UID, "New")]
    assert [bytes(r.raw) for r in T.scan_rejects(spark, rejects).collect()] == [b"ping"]


def test_conform_counts_missing_columns(spark):
    rows = [envelope(0, json.dumps({"id": UID, "email": "e", "extra": 1}).encode())]
    row = M.conform(M.decode(topic(spark, rows))).collect()[0]
    assert row.email == "e" and row.phone is None
    assert row.missing_columns == len(STORED_FIELDS) - 2


def test_latest_per_key_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(20), rng.randrange(5), rng.randrange(1000), i) for i in range(500)]
    # One hot key with a third of the rows.
    rows += [(99, rng.randrange(5), rng.randrange(1000), 500 + i) for i in range(250)]
    df = spark.createDataFrame(rows, "k int, a int, b int, i int")
    got = {r.k: r.i for r in latest_per_key(
        df, ["k"], [F.col("a").desc(), F.col("b").desc(), F.col("i").desc()]).collect()}
    want = {}
    for k, a, b, i in rows:
        if k not in want or (a, b, i) > want[k][0]:
            want[k] = ((a, b, i), i)
    assert got == {k: v[1] for k, v in want.items()}


def new_table(spark):
    root = job_dir(spark, "test_table")
    name = f"test_ns.users_{uuid.uuid4().hex[:10]}"
    rejects = f"{name}_rejects"
    T.ensure_user_table(spark, name, f"{root}/table")
    T.ensure_rejects_table(spark, rejects, f"{root}/rejects")
    return name, rejects


def test_upsert_is_independent_of_batches_and_replays(spark):
    name, rejects = new_table(spark)
    late = topic(spark, [envelope(5, wire(UID, "Newest"), seconds=50),
                         envelope(6, b"not json")])
    early = topic(spark, [envelope(1, wire(UID, "Old"), seconds=10),
                          envelope(2, wire(UID.upper(), "Same-time-higher-offset"), seconds=50,
                                   partition=0)])
    consume_batch(late, name, rejects)
    consume_batch(early, name, rejects, "b1")
    consume_batch(early, name, rejects, "b1")
    rows = T.scan(spark, name).collect()
    assert len(rows) == 1
    assert rows[0].id == UID and rows[0].first_name == "Newest"
    rej = T.scan_rejects(spark, rejects).collect()
    assert [(r.source_position, r.reject_reason) for r in rej] == [
        ("users_created:0:6", "corrupt_json")]


def test_ensure_table_keeps_existing_rows(spark):
    name, rejects = new_table(spark)
    consume_batch(topic(spark, [envelope(1, wire(UID))]), name, rejects)
    root = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'")
    location = root.collect()[0].data_type
    T.ensure_user_table(spark, name, location)
    assert T.scan(spark, name).count() == 1
