"""Object-store notifications: records, arrivals, listings and forwarding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions import json as J
from keyflow.functions.text import decode_storage_key
from keyflow.operators.ordered import latest_per_key


def records(events: DataFrame) -> DataFrame:
    """One row per record of every payload that is a JSON object with a
    ``records`` array; other payloads are ignored."""
    parsed = events.select(
        "event_id", "received_at", "payload",
        F.inline(F.array(F.struct(J.parse_exact(F.col("payload")).alias("_doc")))))
    recs = F.try_variant_get(F.col("_doc"), "$.records", "array<variant>")
    exploded = parsed.filter(J.is_object(F.col("_doc")) & recs.isNotNull()).select(
        "event_id", "received_at", F.explode(recs).alias("r"))
    r = F.col("r")
    raw_key = J.as_text(J.get(r, "key"))
    return exploded.select(
        "event_id", "received_at",
        J.as_text(J.get(r, "event")).alias("event"),
        F.try_to_timestamp(J.as_text(J.get(r, "time"))).alias("time"),
        J.as_text(J.get(r, "bucket")).alias("bucket"),
        decode_storage_key(raw_key).alias("key"),
        F.try_variant_get(r, "$.size", "bigint").alias("size"),
        J.as_text(J.get(r, "etag")).alias("etag"),
        J.as_text(J.get(r, "sequencer")).alias("sequencer"),
    )


def in_folder(key: Column, folder: str) -> Column:
    return F.startswith(key, F.lit(folder + "/"))


def created_in_folder(recs: DataFrame, bucket: str, folder: str) -> DataFrame:
    """Records of objects created under ``folder/`` of one bucket."""
    return recs.filter(
        (F.col("event") == "object_created") & (F.col("bucket") == bucket)
        & in_folder(F.col("key"), folder))


def arrival_rows(created: DataFrame, folder: str) -> DataFrame:
    """One row per (bucket, key, sequencer): the earliest delivery's size and time."""
    g = created.groupBy("bucket", F.col("key").alias("path"), "sequencer").agg(
        F.min_by(F.struct("size", "time"), "event_id").alias("_r"),
        F.min("event_id").alias("first_event_id"))
    return g.select(
        "bucket", "path", "sequencer",
        F.substring(F.col("path"), len(folder) + 2, 1 << 30).alias("relative_path"),
        F.col("_r.size").alias("length"), F.col("_r.time").alias("event_time"),
        "first_event_id")


def arrivals(recs: DataFrame, bucket: str = "landing-zone-a", folder: str = "incoming") -> DataFrame:
    """Objects created in one bucket folder, one row per (bucket, key, sequencer)."""
    return arrival_rows(created_in_folder(recs, bucket, folder), folder)


def sequencer_order(seq: Column) -> list[Column]:
    """Descending order of hex sequencers as numbers: longer (after leading
    zeros) is greater, then text order of lower-case digits."""
    digits = F.lower(F.regexp_replace(seq, r"^0+", ""))
    return [F.length(digits).desc(), digits.desc()]


def latest_state(recs: DataFrame) -> DataFrame:
    """Current listing: the latest record per (bucket, key), removals left out."""
    latest = latest_per_key(recs, ["bucket", "key"], sequencer_order(F.col("sequencer")))
    writes = recs.filter(F.col("event") == "object_created").groupBy("bucket", "key").agg(
        F.count_distinct("sequencer").alias("writes"))
    live = latest.filter(F.col("event") == "object_created")
    return live.join(writes, ["bucket", "key"], "left").select(
        "bucket", "key", "size", "etag", F.col("time").alias("last_modified"), "sequencer", "writes")


def folder_totals(listing: DataFrame) -> DataFrame:
    top = F.substring_index(F.col("key"), "/", 1)
    return listing.groupBy("bucket", top.alias("top_folder")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("bigint").alias("total_bytes"),
        F.count(F.when(F.col("size") == 0, 1)).alias("empty_objects"))


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Payload texts carried by two or more event ids; a NULL payload carries
    no notification and is never a redelivery."""
    g = events.filter(F.col("payload").isNotNull()).groupBy("payload").agg(
        F.count_distinct("event_id").alias("deliveries"),
        F.min("event_id").alias("first_event_id"), F.max("event_id").alias("last_event_id"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    delay = (F.unix_micros("last_received_at") - F.unix_micros("first_received_at")) / F.lit(1e6)
    return g.filter("deliveries >= 2").withColumn("delay_seconds", delay.cast("double"))


def in_scope_payloads(events: DataFrame, bucket: str = "landing-zone-a",
                      folder: str = "incoming") -> DataFrame:
    """Distinct payloads holding a record of the watched folder, with the
    idempotency key sent alongside each delivery."""
    recs = records(events)
    scoped = recs.filter((F.col("bucket") == bucket) & in_folder(F.col("key"), folder)).select(
        "event_id").distinct()
    hit = events.join(scoped, "event_id", "left_semi")
    g = hit.groupBy("payload").agg(F.min("event_id").alias("first_event_id"))
    return g.select(
        F.sha2(F.encode(F.col("payload"), "UTF-8"), 256).alias("idempotency_key"),
        "first_event_id", F.col("payload").alias("body"))
