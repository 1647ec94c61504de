"""Erasure, repair, export, publishing and service of the user table. People and messages are made up."""

from datetime import datetime

import pytest
from test_messages_and_tables import  topic
from test_responses import body
from test_streaming import ids

from keyflow.operators.users import typed_users
from keyflow.plans import jobs
from keyflow.schemas import STORED_FIELDS, USER_TABLE
from keyflow.session import job_dir
from keyflow.sources import http
from keyflow.sources import tables as T

A, B, C, D = ids(4)


def user(who, **fields):
    return tuple({"id": who, **fields}.get(f) for f in STORED_FIELDS)


def landed(spark, messages, users=()):
    """A folder with a topic and a user table."""
    base = job_dir(spark, "input")
    topic(spark, messages).write.parquet(f"{base}/{jobs.TOPIC_FILE}")
    spark.createDataFrame(list(users), USER_TABLE).write.parquet(f"{base}/created_users.parquet")
    return base


@pytest.mark.parametrize("address, parts", [
    ("12 High St, Ulm, None, Germany", ("12", "High St", "Ulm", None, "Germany")),
    ("None Flat 2, Low Rd, York, Kent, UK", (None, "Flat 2, Low Rd", "York", "Kent", "UK")),
    ("Square, a, b, ", (None, "Square", "a", "b", "")),
    ("a, b, c", (None,) * 5), (None, (None,) * 5)])
def test_addresses_are_split_from_the_right(spark, address, parts):
    row = typed_users(spark.createDataFrame([user(A, address=address)], USER_TABLE)).first()
    assert (row.street_number, row.street_name, row.city, row.state, row.country) == parts


def test_many_calls_are_spread_over_more_tasks_than_cores(spark, monkeypatch):
    monkeypatch.setattr(http, "CALLS_PER_TASK", 10)
    assert http.spread_calls(spark.range(995)).rdd.getNumPartitions() == 100
    assert http.spread_calls(spark.range(5)).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_compaction_drops_old_versions_and_takes_turns(spark):
    paths = jobs.new_target(spark)
    jobs.ensure_target(spark, paths)
    for name in ("old", "new"):
        T.write_versions(spark.createDataFrame([(A, name, datetime(2024, 1, 1 + (name == "new")), 0, 0)],
                         "id string, first_name string, version_timestamp timestamp, version_partition int, version_offset long"),
                         paths.table, T.once_label())
    with T.sole_writer(spark, paths.table, "someone"):
        with T.sole_writer(spark, paths.table, "someone"):
            pass
    with T.sole_writer(spark, paths.table, "someone"), pytest.raises(T.TableBusy):
        with T.sole_writer(spark, paths.table, "another", wait=0):
            pass
    T.compact_in_place(spark, paths.table)
    assert [r.first_name for r in T.read_store(spark, paths.table).collect()] == ["new"]
