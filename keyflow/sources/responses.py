"""Saved API responses: batch and streaming readers with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.schemas import API_RESPONSE
from keyflow.session import input_path

RESPONSE_COLUMNS = [f.name for f in API_RESPONSE.fields]


def read_responses(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    return spark.read.schema(API_RESPONSE).parquet(input_path(path, glob)).select(*RESPONSE_COLUMNS)


def stream_responses(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Saved responses as a stream of files; each file is read once per checkpoint."""
    reader = spark.readStream.schema(API_RESPONSE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(input_path(path, glob)).select(*RESPONSE_COLUMNS)
