"""The item collection as a keyed table: scans, key lookups and request reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import hour_bucket, last_non_null
from keyflow.operators.users import counts_and_total, ranked_top


def latest_items(items: DataFrame) -> DataFrame:
    """One row per pk at its greatest updated_at, with its version count.

    Rows equal in (pk, updated_at) are copies, so the first aggregation
    collapses them and the second picks the newest; both combine map-side.
    """
    versions = items.groupBy("pk", "updated_at").agg(F.first("name").alias("name"))
    return versions.groupBy("pk").agg(
        F.max_by("name", "updated_at").alias("name"),
        F.max("updated_at").alias("updated_at"),
        F.count(F.lit(1)).alias("versions"),
    )


def lookup_one(items: DataFrame, pk: int) -> DataFrame:
    """The latest version of one key; the key filter reaches the scan."""
    one = items.filter(F.col("pk") == F.lit(pk).cast("bigint"))
    return latest_items(one).select("pk", "name", "updated_at")


def key_lookup(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Each keyed request with its item's latest version, or found false."""
    latest = latest_items(items).select(
        F.col("pk").alias("_pk"), "name", "updated_at")
    req = requests.filter(F.col("pk").isNotNull())
    j = req.join(latest, req.pk == latest._pk, "left")
    return j.select("request_id", "pk", F.col("_pk").isNotNull().alias("found"), "name", "updated_at")


def key_lookup_as_of(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Each keyed request with the item version current at its request time:
    the version with the greatest ``updated_at`` not after ``requested_at``.

    Requests and versions are merged into one time line per key and each
    request takes the last version before it. The line is windowed per
    (key, hour), with the last version of earlier hours carried over, so a
    hot key is spread over many tasks and no request meets more than one
    version.
    """
    versions = items.groupBy("pk", "updated_at").agg(F.first("name").alias("name"))
    req = requests.filter(F.col("pk").isNotNull())
    line = versions.select(
        "pk", F.col("updated_at").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("timestamp").alias("requested_at"),
        F.struct("name", "updated_at").alias("_version"),
    ).unionByName(req.select(
        "pk", F.col("requested_at").alias("_t"), F.lit(1).alias("_kind"),
        "request_id", "requested_at",
        F.lit(None).cast("struct<name:string,updated_at:timestamp>").alias("_version"),
    ))
    found = last_non_null(line, ["pk"], ["_t", "_kind"], "_version",
                          hour_bucket(F.col("_t")), "_current")
    return found.filter(F.col("_kind") == 1).select(
        "request_id", "pk", "requested_at", F.col("_current").isNotNull().alias("found"),
        F.col("_current.name").alias("name"), F.col("_current.updated_at").alias("updated_at"))


def hot_keys(requests: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested keys with their share and whether they exist."""
    keyed = requests.filter(F.col("pk").isNotNull())
    top = ranked_top(counts_and_total(keyed, "pk", "requests"), "requests", "pk", k)
    known = items.select(F.col("pk").alias("_pk")).distinct()
    j = top.join(known, top.pk == known._pk, "left")
    return j.select("rank", "pk", "requests", "share",
                    F.col("_pk").isNotNull().alias("found")).orderBy("rank")


def lookup_hit_rate(requests: DataFrame, items: DataFrame) -> DataFrame:
    known = items.select(F.col("pk").alias("_pk")).distinct()
    j = requests.join(known, requests.pk == known._pk, "left")
    pk = F.col("pk")
    g = j.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(pk.isNull(), 1)).alias("listings"),
        F.count(F.when(F.col("_pk").isNotNull(), 1)).alias("hits"),
        F.count_distinct(pk).alias("distinct_keys"),
    )
    lookups = F.col("requests") - F.col("listings")
    return g.select(
        "day", "requests", "listings", lookups.alias("lookups"), "hits",
        (lookups - F.col("hits")).alias("misses"),
        F.when(lookups > 0, F.col("hits") / lookups).alias("hit_rate"),
        "distinct_keys")
