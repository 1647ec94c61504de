"""Keyed stores outside Spark, which hold whatever row was written last for an id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.ordered import latest_per_key
from keyflow.schemas import STORED_FIELDS


def through_connector(format: str, **options: str) -> Callable[[DataFrame, int], None]:
    """A write function for a store whose Spark connector is installed.

    A key-value store takes appended rows as upserts.
    """
    def write(rows: DataFrame, batch: int) -> None:
        rows.write.format(format).options(**options).mode("append").save()

    return write


class LastWriteFolder:
    """A folder that acts like such a store, for trial runs: one subfolder for each write."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/write={batch}")

    def read(self, spark: SparkSession) -> DataFrame:
        return latest_per_key(spark.read.parquet(self.path), ["id"], [F.col("write").desc()]).select(*STORED_FIELDS)
