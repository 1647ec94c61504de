"""Events for the files of a folder that sends no notifications itself.

The folder is listed by a stream whose checkpoint remembers the files it has seen;
their contents are never read. Empty files, files overwritten later and names that
start with ``_`` or ``.`` give no event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.http import Transport, post_deliveries
from keyflow.sources.tables import COMMIT
from keyflow.streaming.ingest import StreamSettings, run_until_done, start_batches


def stream_new_files(spark: SparkSession, folder: str, max_files_per_trigger: int = 100_000) -> DataFrame:
    """Files at any depth below ``folder`` as a stream: relative_path, length, modified."""
    files = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .schema("path string, modificationTime timestamp, length long, content binary").load(folder))
    # Spark names files with their file system, which the folder may leave out.
    root = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    start = F.instr("path", root) + F.length(F.lit(root))
    return files.select(F.substring(F.col("path"), start, F.length("path")).alias("relative_path"),
                        "length", F.col("modificationTime").alias("modified"))


def notify_new_files(spark: SparkSession, folder: str, log: str, run: int, url: str, checkpoint: str,
                     transport: Transport | None = None, retries: int = 3, backoff: float = 0.5) -> None:
    """One run: send an event for each file that no earlier run has reported, and log it with the ``run``.

    Raises once an event still fails after ``retries`` repeats. The next run with the
    same ``checkpoint`` then sends the events of that batch again, under the same keys.
    """
    def send(files: DataFrame, _: int, label: str) -> None:
        body = F.to_json(F.struct("relative_path", "length"))
        events = files.select(F.sha2(F.concat_ws("|", "relative_path", F.col("modified").cast("string")), 256).alias(
            "idempotency_key"), F.lit(None).cast("bigint").alias("first_event_id"), body.alias("body"))
        sent = post_deliveries(events, url, None, transport, retries, backoff)
        sent.select(F.from_json("body", "relative_path string, length bigint").alias("file")).select(
            "file.*", F.lit(run).alias("run")).write.mode("overwrite").parquet(f"{log}/{COMMIT}={label}")

    run_until_done(start_batches(stream_new_files(spark, folder), send, StreamSettings(checkpoint)))


def read_notified(spark: SparkSession, log: str) -> DataFrame:
    """Every file reported so far, with the run that reported it."""
    rows = spark.read.schema("relative_path string, length bigint, run int").parquet(log)
    return rows.select("relative_path", "length", "run")
