"""The user topic, read from Kafka or from a folder that holds its envelope.

A topic folder is plain Parquet with the seven envelope columns, one
subfolder ``commit=<label>`` per producer micro-batch. Rewriting a batch
after a failure replaces its subfolder, so a replay adds no copies. Each
message's offset is the id of the request that it came from: distinct, the
same after a replay and growing with the requests, but with gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyflow.schemas import ENVELOPE, TOPIC
from keyflow.session import input_path

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def read_topic(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Batch read of a topic folder (or one landed file through ``glob``)."""
    return spark.read.schema(ENVELOPE).parquet(input_path(path, glob)).select(*ENVELOPE_COLUMNS)


def read_topic_commits(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic folder with the ``commit`` that each message was written in."""
    return spark.read.schema(StructType(ENVELOPE.fields + [StructField("commit", StringType())])).parquet(path)


def stream_topic(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a topic folder from its earliest file.

    New files are picked up in arrival order; the query's checkpoint records
    which files were read, so a restart resumes after the last commit.
    """
    reader = spark.readStream.schema(ENVELOPE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(input_path(path, glob)).select(*ENVELOPE_COLUMNS)


def stream_kafka(spark: SparkSession, servers: str, topic: str = TOPIC,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Kafka topic from its earliest offsets.

    Needs the Spark Kafka connector on the classpath; returns the same seven
    envelope columns as a topic folder.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*ENVELOPE_COLUMNS)


def assign_positions(
    messages: DataFrame,
    partitions: int,
    key: str = "id",
    offset: str = "request_id",
    topic: str = TOPIC,
) -> DataFrame:
    """Give each message its envelope: partition, offset and constants.

    ``messages`` holds ``value``, ``timestamp`` and the ``key`` and ``offset``
    columns, the latter distinct. All messages of one key go to one partition
    (a hash of the key), so a key's versions keep their order.
    """
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int").alias("partition"),
        F.col(offset).cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_topic_batch(envelopes: DataFrame, path: str, label: str) -> None:
    """Write one batch of envelopes as ``commit=<label>``, replacing any
    earlier attempt of the same batch. Returns when every file is committed."""
    envelopes.select(*ENVELOPE_COLUMNS).write.mode("overwrite").parquet(
        f"{path.rstrip('/')}/commit={label}")


def write_kafka(envelopes: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Append messages to the partitions of a Kafka topic that their envelopes name (Spark Kafka connector)."""
    (envelopes.select("key", "value", "partition").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def message_id(value: Column) -> Column:
    """The ``id`` field inside a message value, as text."""
    return F.get_json_object(value.cast("string"), "$.id")
