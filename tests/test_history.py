"""Version history and field changes against a brute-force walk per id."""

import random
from datetime import datetime, timedelta

from keyflow.operators import users as U
from keyflow.plans import batch
from keyflow.schemas import VALUE_FIELDS

COLS = ["id", "timestamp", "partition", "offset", *VALUE_FIELDS]


def walk(rows):
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], []).append(r)
    history, changes = set(), set()
    for i, msgs in by_id.items():
        msgs.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        versions = []
        for k, m in enumerate(msgs):
            vals = tuple(m[f] for f in VALUE_FIELDS)
            if not versions or versions[-1][1] != vals:
                versions.append((m["timestamp"], vals))
            if k:
                prev = msgs[k - 1]
                for f in VALUE_FIELDS:
                    if prev[f] != m[f]:
                        changes.add((i, f, m["partition"], m["offset"], m["timestamp"],
                                     prev[f], m[f]))
        for n, (start, vals) in enumerate(versions):
            end = versions[n + 1][0] if n + 1 < len(versions) else None
            history.add((i, n + 1, start, end, end is None, *vals))
    return history, changes


def check(spark, accepted):
    rows = [r.asDict() for r in accepted.select(*COLS).collect()]
    history, changes = walk(rows)
    got_h = {tuple(r) for r in U.change_history(accepted).collect()}
    got_c = {tuple(r) for r in U.field_changes(accepted).collect()}
    assert got_h == history
    assert got_c == changes


def test_hot_id_over_many_hours(spark):
    rng = random.Random(3)
    t0 = datetime(2024, 3, 1)
    rows = []
    for n in range(600):
        uid = "hot" if n % 3 else f"u{n % 7}"
        vals = [rng.choice(["a", "b", None]) if f in ("email", "phone") else "x"
                for f in VALUE_FIELDS]
        rows.append((uid, t0 + timedelta(minutes=rng.randrange(60 * 48)), rng.randrange(2), n,
                     *vals))
    schema = ("id string, timestamp timestamp, partition int, offset bigint, "
              + ", ".join(f"{f} string" for f in VALUE_FIELDS))
    check(spark, spark.createDataFrame(rows, schema))


def test_topic_messages(spark, sf_small):
    check(spark, batch.accepted_topic(spark, sf_small))


def test_changes_of_large_topics_are_not_broadcast(spark, sf_small):
    changes = batch.field_change_log(spark, sf_small)
    assert "Broadcast" not in changes._jdf.queryExecution().executedPlan().toString()


def test_history_of_large_topics_is_not_broadcast(spark, sf_small):
    history = batch.user_change_history(spark, sf_small)
    assert "Broadcast" not in history._jdf.queryExecution().executedPlan().toString()
