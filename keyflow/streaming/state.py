"""What a streaming query remembers, read from its checkpoint while it is stopped or runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = "operator string, store string, partitions int, last_batch long, keys long, bytes long, largest_partition_keys long"


def state_report(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row for each state store of a query: how many keys it holds after its last batch, and their size.

    ``bytes`` is the size of keys and values as JSON, which tells how state grows
    rather than what it takes on disk. A store whose ``largest_partition_keys`` are
    most of its keys is skewed. A query without state gives no rows.
    """
    # One row for each stateful operator of the plan.
    stores = spark.read.format("state-metadata").load(checkpoint).collect()

    def held(store) -> DataFrame:
        rows = (spark.read.format("statestore").option("operatorId", store.operatorId)
                .option("storeName", store.stateStoreName).load(checkpoint))
        per_partition = rows.groupBy("partition_id").agg(
            F.count("*").alias("n"), F.sum(F.octet_length(F.to_json(F.struct("key", "value")))).alias("size"))
        return per_partition.agg(
            F.lit(store.operatorName).alias("operator"), F.lit(store.stateStoreName).alias("store"),
            F.lit(store.numPartitions).cast("int").alias("partitions"), F.lit(store.maxBatchId).cast("long").alias("last_batch"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("keys"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"),
            F.coalesce(F.max("n"), F.lit(0)).alias("largest_partition_keys"))

    return reduce(DataFrame.union, map(held, stores), spark.createDataFrame([], COLUMNS))
