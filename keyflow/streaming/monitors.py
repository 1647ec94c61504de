"""Checkpointed streaming reports over the topic and object notifications.

Running aggregates are emitted in update mode. Each micro-batch writes its
updated rows under its own commit label, and readers keep the row of the
latest commit per key. A restart resumes from the checkpoint's state, so
nothing is counted twice, and no watermark drops late rows: every late
message is counted in its own window, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators import messages as M
from keyflow.operators import objects as O
from keyflow.operators.ordered import latest_per_key
from keyflow.sources.tables import COMMIT
from keyflow.streaming.ingest import StreamSettings, start_batches


def _start_updates(agg: DataFrame, out_path: str, settings: StreamSettings) -> StreamingQuery:
    def handler(df: DataFrame, _: int, label: str) -> None:
        df.write.mode("overwrite").parquet(f"{out_path}/{COMMIT}={label}")

    return start_batches(agg, handler, settings, "update")


def read_updates(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """The current value of an update-mode report: the latest commit per key."""
    rows = spark.read.parquet(out_path)
    return latest_per_key(rows, keys, [F.col(COMMIT).desc()]).drop(COMMIT)


def distinct_positions(envelopes: DataFrame) -> DataFrame:
    """Landed copies of a topic position collapse to one row, across batches."""
    return envelopes.dropDuplicates(M.POSITION)


# ---- topic ----------------------------------------------------------------

def minute_counts(envelopes: DataFrame) -> DataFrame:
    """Running count of messages per one-minute window of producer time."""
    decoded = M.decode(distinct_positions(envelopes))
    accepted = F.col("reject_reason").isNull()
    g = decoded.groupBy(F.window("timestamp", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(accepted, 1)).alias("accepted"))
    return g.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "messages", "accepted", (F.col("messages") - F.col("accepted")).alias("rejected"))


def start_minute_counts(envelopes: DataFrame, out_path: str, settings: StreamSettings):
    return _start_updates(minute_counts(envelopes), out_path, settings)


def hourly_rejects(envelopes: DataFrame) -> DataFrame:
    """Running count of positions per UTC hour, and of rejects per reason."""
    decoded = M.decode(distinct_positions(envelopes))
    reason = F.col("reject_reason")
    return decoded.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count(F.when(reason == r, 1)).alias(r) for r in M.MESSAGE_REJECT_REASONS])


def reject_rates(hourly: DataFrame) -> DataFrame:
    """One row per (hour, reason) with at least one reject, with its rate."""
    cells = F.array(*[F.struct(F.lit(r).alias("reject_reason"), F.col(r).alias("rejects"))
                      for r in M.MESSAGE_REJECT_REASONS])
    rows = hourly.select("hour", "messages", F.inline(cells))
    return rows.filter(F.col("rejects") > 0).select(
        "hour", "reject_reason", "rejects", "messages",
        (F.col("rejects") / F.col("messages")).cast("double").alias("rate"))


def start_hourly_rejects(envelopes: DataFrame, out_path: str, settings: StreamSettings):
    return _start_updates(hourly_rejects(envelopes), out_path, settings)


# ---- object notifications -------------------------------------------------

def arrival_updates(events: DataFrame, bucket: str, folder: str) -> DataFrame:
    """Running listing of objects created in a bucket folder, one row per
    (bucket, path, sequencer), keeping the earliest delivery's details."""
    created = O.created_in_folder(O.records(events), bucket, folder)
    return O.arrival_rows(created, folder)


def start_arrivals(events: DataFrame, out_path: str, settings: StreamSettings,
                   bucket: str = "landing-zone-a", folder: str = "incoming"):
    return _start_updates(arrival_updates(events, bucket, folder), out_path, settings)
