"""Approximate reports within their stated bounds, and random ids in form.

Exact answers come from plain SQL (DuckDB) or Python over the same tables.
"""

import bisect
import math
import os
import re
from collections import defaultdict

import duckdb
import pytest

from keyflow.plans import batch
from keyflow.plans.expected_sql import DAILY_USERS_SQL, REQUEST_VERDICTS_SQL

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(base):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{base}/{name}'")
    return con.execute(sql).fetchall()


def rank_ok(sorted_values, estimate, q):
    """True when ``estimate`` is an observed value holding a rank (1..n)
    within 0.01 * n of q * n, or of ceil(q * n) (the rank of the exact
    quantile, which small days cannot get closer to); tied values hold a
    range of ranks."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, estimate) + 1
    hi = bisect.bisect_right(sorted_values, estimate)
    if lo > hi:
        return False
    slack = 0.01 * n
    for target in (q * n, math.ceil(q * n - 1e-9), math.ceil(q * n)):
        nearest = min(max(target, lo), hi)
        if abs(nearest - target) <= slack + 1e-9:
            return True
    return False


def test_distinct_users_estimate_within_five_percent(spark, base):
    exact = {day: (users, messages) for day, users, messages in duck(base, DAILY_USERS_SQL)}
    got = batch.approx_distinct_users_per_day(spark, base).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        users, messages = exact[r.day]
        assert r.messages == messages
        assert abs(r.users_estimate - users) <= 0.05 * users


def test_message_size_percentiles_are_observed_and_near_rank(spark, base):
    rows = duck(base, """
        SELECT DISTINCT ON (topic, "partition", "offset")
               CAST(timezone('UTC', "timestamp") AS DATE), octet_length(value)
        FROM topic_messages WHERE value IS NOT NULL""")
    sizes = defaultdict(list)
    for day, n in rows:
        sizes[day].append(n)
    got = batch.approx_message_size_percentiles(spark, base).collect()
    assert {r.day for r in got} == set(sizes)
    for r in got:
        values = sorted(sizes[r.day])
        assert r.messages == len(values) and r.max_bytes == values[-1]
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert rank_ok(values, est, q), (r.day, q, est)


def test_latency_percentiles_are_observed_and_near_rank(spark, base):
    rows = duck(base, """
        SELECT DISTINCT ON (request_id) source, CAST(timezone('UTC', fetched_at) AS DATE),
               status, elapsed_ms
        FROM api_responses""")
    answered, timeouts = defaultdict(list), defaultdict(int)
    for source, day, status, elapsed in rows:
        if status is None:
            timeouts[(source, day)] += 1
        elif elapsed is not None:
            answered[(source, day)].append(elapsed)
    got = batch.approx_api_latency_percentiles(spark, base).collect()
    assert {(r.source, r.day) for r in got} == set(answered) | set(timeouts)
    for r in got:
        values = sorted(answered[(r.source, r.day)])
        assert r.answered == len(values) and r.timeouts == timeouts[(r.source, r.day)]
        for q, est in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            if values:
                assert rank_ok(values, est, q), (r.source, r.day, q, est)
            else:
                assert est is None


def test_random_ids_are_distinct_v4_uuids_for_accepted_requests(spark, base):
    accepted = {rid for rid, _, _, ok, _ in duck(base, REQUEST_VERDICTS_SQL) if ok}
    got = batch.random_surrogate_id(spark, base).collect()
    assert sorted(r.request_id for r in got) == sorted(accepted)
    assert all(UUID4.match(r.id) for r in got)
    assert len({r.id for r in got}) == len(got)


def test_rank_rule():
    values = [1, 2, 2, 2, 5, 9, 9, 10, 11, 12]
    assert rank_ok(values, 5, 0.5)
    assert rank_ok(values, 2, 0.3)
    assert not rank_ok(values, 3, 0.5)
    assert not rank_ok(values, 9, 0.5)
    assert not rank_ok(values, 12, 0.5)
    assert rank_ok([93], 93, 0.5)
