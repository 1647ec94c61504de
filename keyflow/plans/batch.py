"""Named batch queries over the input tables.

Each query takes a SparkSession and the folder holding the input tables and
returns a DataFrame; nothing is collected. Inputs are read with their
declared schemas, so only the columns a query uses are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.ids import random_id, stable_id
from keyflow.operators import items as I
from keyflow.operators import messages as M
from keyflow.operators import objects as O
from keyflow.operators import reports as R
from keyflow.operators import responses as P
from keyflow.operators import users as U
from keyflow.schemas import (
    API_RESPONSE, ENVELOPE, ITEM, KEY_REQUEST, OBJECT_EVENT, STORED_FIELDS, USER_TABLE,
)
from keyflow.session import configure

_SCHEMAS = {
    "api_responses": API_RESPONSE,
    "topic_messages": ENVELOPE,
    "created_users": USER_TABLE,
    "object_events": OBJECT_EVENT,
    "todo_items": ITEM,
    "key_requests": KEY_REQUEST,
}


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema."""
    configure(spark)
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


# ---- saved API responses -------------------------------------------------

# Landed copies are removed after the columns that a query needs are computed,
# so that no body or message value is shuffled only to be compared.

def landed_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every saved response with its verdict, landed copies included."""
    return P.classify(table(spark, base, "api_responses"))


def classified_requests(spark: SparkSession, base: str) -> DataFrame:
    return P.distinct_requests(landed_requests(spark, base))


def parse_response_json(spark, base):
    return P.distinct_requests(R.parse_report(landed_requests(spark, base)))


def first_result(spark, base):
    return P.distinct_requests(R.first_result_report(landed_requests(spark, base)))


def reject_bad_responses(spark, base):
    return classified_requests(spark, base).select(
        "request_id", "source", "seq", "accepted", "reject_reason")


def surrogate_id(spark, base):
    keys = table(spark, base, "api_responses").select("source", "seq").distinct()
    return keys.select("source", "seq", stable_id(F.col("source"), F.col("seq")).alias("id"))


def random_surrogate_id(spark, base):
    return classified_requests(spark, base).filter("accepted").select(
        "request_id", random_id().alias("id"))


def format_address(spark, base):
    return P.distinct_requests(landed_requests(spark, base).filter("accepted").select(
        "request_id", P.address_line(F.col("profile")).alias("address")))


def flatten_profile(spark, base):
    return P.distinct_requests(P.flatten(landed_requests(spark, base)))


def encode_wire_json(spark, base):
    return P.distinct_requests(P.encode_messages(landed_requests(spark, base)))


def dedupe_api_responses(spark, base):
    return R.dedupe(table(spark, base, "api_responses")).select(
        "source", "seq", "request_id", "attempt", "fetched_at", "status", "elapsed_ms",
        "body", "error", "attempts")


def reject_counts_by_reason(spark, base):
    return R.reject_counts(classified_requests(spark, base))


def ingest_quality_report(spark, base):
    return R.quality_report(classified_requests(spark, base))


def retry_outcomes(spark, base):
    responses = table(spark, base, "api_responses")
    return R.retry_outcomes(P.distinct_requests(P.classify(responses)), R.dedupe(responses))


def missing_field_report(spark, base):
    return R.missing_fields(landed_requests(spark, base))


def schema_drift_report(spark, base):
    return R.schema_drift(landed_requests(spark, base))


def postcode_type_profile(spark, base):
    return R.postcode_profile(landed_requests(spark, base))


def producer_throughput_per_window(spark, base):
    return R.throughput_per_minute(classified_requests(spark, base))


def approx_api_latency_percentiles(spark, base):
    return R.latency_percentiles(P.distinct_requests(table(spark, base, "api_responses")))


# ---- topic messages ------------------------------------------------------

def distinct_topic(spark, base) -> DataFrame:
    return M.distinct_messages(table(spark, base, "topic_messages"))


def landed_topic(spark, base) -> DataFrame:
    """Every decoded message, landed copies included."""
    return M.decode(table(spark, base, "topic_messages"))


def decoded_topic(spark, base) -> DataFrame:
    return M.distinct_messages(landed_topic(spark, base))


def accepted_topic(spark, base, copies: bool = False) -> DataFrame:
    """Messages that the consumer stores. Queries that only keep the latest of
    each id take landed ``copies`` as well, as these change nothing there."""
    decoded = landed_topic(spark, base) if copies else decoded_topic(spark, base)
    return M.accepted(decoded).select("topic", "partition", "offset", "timestamp", *STORED_FIELDS)


def sized_topic(spark, base) -> DataFrame:
    sizes = table(spark, base, "topic_messages").select(
        *M.POSITION, "timestamp", R.n_bytes(F.col("value")).alias("n_bytes"))
    return M.distinct_messages(sizes)


def bytes_to_text(spark, base):
    return M.distinct_messages(R.bytes_report(table(spark, base, "topic_messages")))


def invalid_utf8_messages(spark, base):
    return M.distinct_messages(R.invalid_utf8(table(spark, base, "topic_messages")))


def decode_wire_json(spark, base):
    return decoded_topic(spark, base).select(
        "topic", "partition", "offset", "corrupt", *STORED_FIELDS)


def expand_struct(spark, base):
    return decoded_topic(spark, base).filter(~F.col("corrupt")).select(
        "partition", "offset", "timestamp", *STORED_FIELDS)


def conform_columns(spark, base):
    return M.conform(decoded_topic(spark, base))


def check_uuid_key(spark, base):
    return decoded_topic(spark, base).select(
        "topic", "partition", "offset", F.col("id").alias("raw_id"), "id_norm",
        F.col("valid_id").alias("valid"))


def quarantine_bad_messages(spark, base):
    return M.distinct_messages(M.quarantine(landed_topic(spark, base)))


def merged_users(spark, base) -> DataFrame:
    return U.merge(table(spark, base, "created_users"), accepted_topic(spark, base, copies=True))


def final_users(spark, base) -> DataFrame:
    return merged_users(spark, base).select(*STORED_FIELDS)


def merge_messages_into_users(spark, base):
    return merged_users(spark, base)


def reject_spike_detection(spark, base):
    """Hourly reject and timeout rates of the API sources, and quarantine
    rates of the topic, each flagged when abnormal for its source."""
    hourly = R.hourly_api_outcomes(classified_requests(spark, base)).unionByName(
        R.hourly_quarantine(decoded_topic(spark, base)))
    return R.rate_spikes(hourly)


def near_duplicate_people(spark, base):
    return U.near_duplicates(final_users(spark, base))


def identity_clusters(spark, base):
    return U.identity_clusters(final_users(spark, base))


def batch_upsert(spark, base):
    empty = spark.createDataFrame([], USER_TABLE)
    return U.merge(empty, accepted_topic(spark, base, copies=True)).select(*STORED_FIELDS)


def snapshot_diff(spark, base):
    return U.snapshot_diff(table(spark, base, "created_users"), merged_users(spark, base))


def users_as_of(spark, base, instant: str = "2024-04-15 00:00:00"):
    return U.as_of(table(spark, base, "created_users"), accepted_topic(spark, base, copies=True), instant)


def user_change_history(spark, base):
    return U.change_history(accepted_topic(spark, base))


def field_change_log(spark, base):
    return U.field_changes(accepted_topic(spark, base))


def first_last_seen_per_user(spark, base):
    return U.first_last_seen(accepted_topic(spark, base))


def late_update_conflicts(spark, base):
    return U.late_update_conflicts(accepted_topic(spark, base))


def top_message_senders(spark, base, k: int = 10):
    return U.top_senders(accepted_topic(spark, base), k)


def profiles_by_country(spark, base):
    return U.profiles_by_country(final_users(spark, base))


def registration_cohorts(spark, base):
    return U.registration_cohorts(table(spark, base, "created_users"), merged_users(spark, base))


def email_domain_counts(spark, base):
    return U.email_domains(final_users(spark, base))


def duplicate_person_detection(spark, base):
    return U.duplicate_people(final_users(spark, base))


def username_collisions(spark, base):
    return U.username_collisions(final_users(spark, base))


def distinct_users_per_day(spark, base):
    return U.distinct_users_per_day(accepted_topic(spark, base))


def approx_distinct_users_per_day(spark, base):
    return U.approx_distinct_users_per_day(accepted_topic(spark, base))


def message_size_stats(spark, base):
    return R.size_stats(sized_topic(spark, base))


def approx_message_size_percentiles(spark, base):
    return R.size_percentiles(sized_topic(spark, base))


def replay_detection(spark, base):
    return R.replays(distinct_topic(spark, base))


def partition_offsets(spark, base):
    return R.partition_offsets(table(spark, base, "topic_messages"))


def late_message_report(spark, base):
    return R.late_messages(distinct_topic(spark, base))


# ---- items and key lookups -----------------------------------------------

def scan_items(spark, base):
    return I.latest_items(table(spark, base, "todo_items"))


def key_lookup(spark, base):
    return I.key_lookup(table(spark, base, "key_requests"), table(spark, base, "todo_items"))


def key_lookup_as_of(spark, base):
    return I.key_lookup_as_of(table(spark, base, "key_requests"), table(spark, base, "todo_items"))


def lookup_one_key(spark, base, pk: int | None = None, strict: bool = False):
    """The latest version of one key; with ``strict`` an unknown key raises.

    Without a key, the most requested key of key_requests is looked up.
    """
    if pk is None:
        hot = I.hot_keys(table(spark, base, "key_requests"), table(spark, base, "todo_items"), 1)
        pk = hot.first()["pk"]
    result = I.lookup_one(table(spark, base, "todo_items"), pk)
    if strict and result.isEmpty():
        raise KeyError(f"unknown item key {pk}")
    return result


def hot_key_requests(spark, base, k: int = 10):
    return I.hot_keys(table(spark, base, "key_requests"), table(spark, base, "todo_items"), k)


def lookup_hit_rate(spark, base):
    return I.lookup_hit_rate(table(spark, base, "key_requests"), table(spark, base, "todo_items"))


# ---- object notifications ------------------------------------------------

def file_arrivals(spark, base, bucket: str = "landing-zone-a", folder: str = "incoming"):
    return O.arrivals(O.records(table(spark, base, "object_events")), bucket, folder)


def object_latest_state(spark, base):
    return O.latest_state(O.records(table(spark, base, "object_events")))


def folder_storage_totals(spark, base):
    return O.folder_totals(O.latest_state(O.records(table(spark, base, "object_events"))))


def duplicate_event_deliveries(spark, base):
    return O.duplicate_deliveries(table(spark, base, "object_events"))


