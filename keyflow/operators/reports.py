"""Operational reports over saved API traffic and the landed topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions import json as J
from keyflow.functions.text import first_bad_byte, n_bytes, valid_utf8
from keyflow.operators.ordered import offset_bucket, running_max_before
from keyflow.schemas import REQUIRED_LEAVES

def fetch_day() -> Column:
    """UTC date of the fetch time."""
    return F.to_date("fetched_at")


def parse_report(classified: DataFrame) -> DataFrame:
    doc = F.col("doc")
    results = J.get(doc, "results")
    has = F.coalesce(J.is_object(doc) & J.is_array(results), F.lit(False))
    return classified.select(
        "request_id", doc.isNotNull().alias("parsed"), J.kind(doc).alias("kind"),
        has.alias("has_results"), F.when(has, J.array_size(results)).cast("int").alias("n_results"))


def first_result_report(classified: DataFrame) -> DataFrame:
    doc = F.col("doc")
    results = J.get(doc, "results")
    n = J.array_size(results)
    first = J.get(doc, "results[0]")
    return classified.filter(J.is_object(doc) & (n > 0)).select(
        "request_id", n.cast("int").alias("n_results"),
        F.coalesce(J.is_object(first), F.lit(False)).alias("first_is_object"),
        F.when(J.is_object(first), J.as_text(J.get(first, "login.username"))).alias("first_username"))


def dedupe(responses: DataFrame) -> DataFrame:
    """One final row per (source, seq): greatest attempt, then fetched_at, then request_id.

    The winning requests are found by their numbers alone, so only their bodies are moved.
    """
    last = F.max(F.struct("attempt", "fetched_at", "request_id"))
    winners = responses.groupBy("source", "seq").agg(
        last.alias("last"), F.count_distinct("request_id").alias("attempts")).select(
        F.col("last.request_id").alias("request_id"), "attempts")
    return responses.join(winners, "request_id").dropDuplicates(["request_id"])


def reject_counts(classified: DataFrame) -> DataFrame:
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return classified.groupBy("source", fetch_day().alias("day"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("seq").alias("distinct_seqs"))


def quality_report(classified: DataFrame) -> DataFrame:
    status = F.col("status")
    g = classified.groupBy("source", fetch_day().alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status.isNull(), 1)).alias("no_response"),
        F.count(F.when(status.isNotNull() & (status != 200), 1)).alias("http_errors"),
        F.count(F.when(F.col("attempt") > 1, 1)).alias("retries"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY "
               "CASE WHEN status = 200 THEN elapsed_ms END)").alias("_median"),
    )
    return g.select(
        "source", "day", "requests", "no_response", "http_errors", "retries", "accepted",
        (F.col("requests") - F.col("accepted")).alias("rejected"),
        (F.col("accepted") / F.col("requests")).alias("accept_rate"),
        F.col("_median").cast("int").alias("median_elapsed_ms"))


def retry_outcomes(classified: DataFrame, deduped: DataFrame) -> DataFrame:
    g = classified.groupBy("source", "seq").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("attempt").alias("max_attempt"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.col("accepted").cast("int")).alias("_ok"))
    final = deduped.select("source", "seq", F.col("status").alias("final_status"))
    return g.filter("attempts > 1").join(final, ["source", "seq"]).select(
        "source", "seq", "attempts", "max_attempt", "first_fetched_at", "last_fetched_at",
        "final_status", (F.col("_ok") == 1).alias("succeeded"))


def missing_fields(classified: DataFrame) -> DataFrame:
    """Per required leaf: present, present-but-null and absent counts.

    Copies of a request count once; they are removed after the profile is reduced to
    the state of each leaf.
    """
    leaf = lambda p: J.get(F.col("profile"), p)
    states = F.array(*[F.when(leaf(p).isNull(), "absent").when(F.is_variant_null(leaf(p)), "null").otherwise("present")
                       for p in REQUIRED_LEAVES])
    requests = classified.filter(F.col("profile").isNotNull()).select(
        "request_id", states.alias("states")).dropDuplicates(["request_id"])
    cells = requests.select(F.inline(F.arrays_zip(
        F.array(*map(F.lit, REQUIRED_LEAVES)).alias("path"), F.col("states").alias("state"))).alias("path", "state"))
    g = cells.groupBy("path").agg(
        F.count(F.when(F.col("state") == "present", 1)).alias("present"),
        F.count(F.when(F.col("state") == "null", 1)).alias("null_count"),
        F.count(F.when(F.col("state") == "absent", 1)).alias("absent"))
    spark = classified.sparkSession
    paths = spark.createDataFrame([(p,) for p in REQUIRED_LEAVES], "path string")
    return paths.join(g, "path", "left").select(
        "path", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                  for c in ["present", "null_count", "absent"]])


def as_map(v):
    """An object's keys and values; NULL for anything but an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def leaf_paths(profiles: DataFrame) -> DataFrame:
    """(request_id, path) for every leaf of each ``profile`` object.

    Descends into objects only: a string, number, boolean, null, array or
    empty object is a leaf. Each level is one explode of the objects found at
    the level above; the loop ends at the first level without objects.
    """
    level = profiles.select(
        "request_id", F.explode(as_map(F.col("profile"))).alias("path", "v"))
    leaves = None
    while True:
        nested = F.coalesce(F.size(as_map(F.col("v"))) > 0, F.lit(False))
        found = level.filter(~nested).select("request_id", "path")
        leaves = found if leaves is None else leaves.unionByName(found)
        deeper = level.filter(nested)
        if deeper.isEmpty():
            return leaves
        level = deeper.select(
            "request_id", F.col("path").alias("_parent"),
            F.explode(as_map(F.col("v"))).alias("_k", "v"),
        ).select("request_id", F.concat_ws(".", "_parent", "_k").alias("path"), "v")


def schema_drift(classified: DataFrame) -> DataFrame:
    leaves = leaf_paths(classified.filter(F.col("profile").isNotNull()))
    g = leaves.groupBy("path").agg(F.count_distinct("request_id").alias("requests"))
    return g.withColumn("read", F.col("path").isin(*REQUIRED_LEAVES))


def postcode_profile(classified: DataFrame) -> DataFrame:
    """Per country, how the postcodes of accepted requests are written. Copies count once."""
    postcode = J.get(F.col("profile"), "location.postcode")
    requests = classified.filter("accepted").select(
        "request_id", J.as_text(J.get(F.col("profile"), "location.country")).alias("country"),
        J.kind(postcode).alias("kind"), J.as_text(postcode).alias("text")).dropDuplicates(["request_id"])
    kind, text = F.col("kind"), F.col("text")
    digits = (kind == "string") & text.rlike(r"^[0-9]+\z")
    return requests.groupBy("country").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(kind == "number", 1)).alias("numbers"),
        F.count(F.when(digits, 1)).alias("digit_strings"),
        F.count(F.when(digits & F.startswith(text, F.lit("0")) & (F.length(text) > 1), 1)
                ).alias("leading_zero"),
        F.count(F.when(~kind.isin("number", "null") & ~digits, 1)).alias("other_strings"),
        F.count(F.when(kind == "null", 1)).alias("nulls"))


def throughput_per_minute(classified: DataFrame) -> DataFrame:
    w = F.window("fetched_at", "1 minute")
    g = classified.groupBy("source", w.alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(F.col("attempt") > 1, 1)).alias("retries"))
    return g.select("source", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "requests", "accepted", "retries")


def latency_percentiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per source and day: answered count, timeouts and approximate
    percentiles of elapsed_ms (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    answered = F.col("status").isNotNull() & F.col("elapsed_ms").isNotNull()
    ms = F.when(answered, F.col("elapsed_ms"))
    g = responses.groupBy("source", fetch_day().alias("day")).agg(
        F.count(F.when(answered, 1)).alias("answered"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("timeouts"),
        F.percentile_approx(ms, [0.5, 0.95, 0.99], accuracy).alias("_p"))
    return g.select("source", "day", "answered", "timeouts",
                    *[F.col("_p")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


# ---- topic reports -------------------------------------------------------

def bytes_report(messages: DataFrame) -> DataFrame:
    from keyflow.functions.text import utf8_text
    v = F.col("value")
    return messages.select("topic", "partition", "offset", utf8_text(v).alias("text"),
                           valid_utf8(v).alias("valid_utf8"), n_bytes(v).alias("n_bytes"))


def invalid_utf8(messages: DataFrame) -> DataFrame:
    bad = messages.filter(F.col("value").isNotNull() & ~valid_utf8(F.col("value")))
    return bad.select("topic", "partition", "offset", n_bytes(F.col("value")).alias("n_bytes"),
                      first_bad_byte(F.col("value")).alias("first_bad_byte"))


def size_stats(messages: DataFrame) -> DataFrame:
    size = F.col("n_bytes")
    return messages.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(size.isNull(), 1)).alias("null_values"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min(size).alias("min_bytes"), F.max(size).alias("max_bytes"),
        F.avg(size).alias("avg_bytes"),
        F.count(F.when(size > 1024, 1)).alias("over_1kb"))


def size_percentiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    size = F.col("n_bytes")
    g = messages.filter(size.isNotNull()).groupBy(
        F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.max(size).alias("max_bytes"),
        F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return g.select("day", "messages", "max_bytes",
                    *[F.col("_p")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def replays(messages: DataFrame) -> DataFrame:
    pos = F.struct("timestamp", "partition", "offset")
    g = messages.filter(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"), F.min(pos).alias("_first"))
    return g.filter("copies >= 2").select(
        "value", "copies", "first_timestamp", "last_timestamp",
        F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"))


def partition_offsets(topic: DataFrame) -> DataFrame:
    """Offset range and completeness per partition, from all landed rows."""
    per_offset = topic.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("timestamp").alias("_ts"),
        F.max(F.col("value").isNull().cast("int")).alias("_null"))
    g = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_rows").alias("rows"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("_ts").alias("first_timestamp"), F.max("_ts").alias("last_timestamp"),
        F.sum("_null").cast("bigint").alias("null_values"))
    return g.select(
        "topic", "partition", "messages", F.col("rows").cast("bigint").alias("rows"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_timestamp", "last_timestamp", "null_values")


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages produced before a message appended ahead of them."""
    hw = running_max_before(messages, ["topic", "partition"], ["offset"], "timestamp",
                            offset_bucket(F.col("offset")), "high_water")
    late = hw.filter(F.col("high_water") > F.col("timestamp"))
    secs = (F.unix_micros("high_water") - F.unix_micros("timestamp")) / F.lit(1e6)
    return late.select("topic", "partition", "offset", "timestamp", "high_water",
                       secs.cast("double").alias("lateness_seconds"))


def hourly_api_outcomes(classified: DataFrame) -> DataFrame:
    """Per source and hour of fetch: requests, rejected responses, timeouts."""
    timeout = F.col("status").isNull() & F.lower(F.col("error")).rlike("timed? ?out")
    return classified.groupBy(
        "source", F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejects"),
        F.count(F.when(timeout, 1)).alias("timeouts"))


def hourly_quarantine(decoded: DataFrame) -> DataFrame:
    """Per topic and hour of producer time: messages and quarantined ones."""
    return decoded.groupBy(
        F.concat(F.lit("topic:"), F.col("topic")).alias("source"),
        F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejects"),
        F.lit(0).cast("bigint").alias("timeouts"))


def rate_spikes(hourly: DataFrame, z_limit: float = 3.0, min_events: int = 3) -> DataFrame:
    """Flag hours whose reject or timeout rate is abnormal for their source.

    The normal rate of an hour is its source's pooled rate over all other
    hours (the hour under test is left out, so a spike does not raise its
    own baseline). An hour is flagged when it has at least ``min_events``
    bad outcomes and lies ``z_limit`` binomial standard deviations above
    what the normal rate predicts for its request count.
    """
    metrics = hourly.select(
        "source", "hour", "requests",
        F.explode(F.array(
            F.struct(F.lit("reject_rate").alias("metric"), F.col("rejects").alias("bad")),
            F.struct(F.lit("timeout_rate").alias("metric"), F.col("timeouts").alias("bad")),
        )).alias("m")).select("source", "hour", "requests", "m.metric", "m.bad")
    metrics = metrics.filter(~((F.col("metric") == "timeout_rate")
                               & F.col("source").startswith("topic:")))
    totals = metrics.groupBy("source", "metric").agg(
        F.sum("requests").alias("_n_all"), F.sum("bad").alias("_bad_all"))
    j = metrics.join(totals, ["source", "metric"])
    rest_n = F.col("_n_all") - F.col("requests")
    base = F.when(rest_n > 0, (F.col("_bad_all") - F.col("bad")) / rest_n)
    expected = F.col("requests") * F.col("baseline_rate")
    sd = F.sqrt(F.col("requests") * F.col("baseline_rate") * (1 - F.col("baseline_rate")))
    out = j.select(
        "source", "metric", "hour", "requests", "bad",
        (F.col("bad") / F.col("requests")).alias("rate"),
        base.alias("baseline_rate"))
    z = (F.when(sd > 0, (F.col("bad") - expected) / sd)
         .when((F.col("baseline_rate") == 0) & (F.col("bad") > 0), F.lit(float("inf"))))
    out = out.withColumn("z_score", z.cast("double"))
    return out.withColumn(
        "flagged",
        F.coalesce((F.col("bad") >= min_events) & (F.col("z_score") >= z_limit), F.lit(False)))
