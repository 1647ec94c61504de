"""Items laid out so that a lookup reads next to nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_items(items: DataFrame, path: str, row_group_bytes: int = 8 << 20) -> None:
    """Write every version of the items in the order of their keys, with a Bloom filter of the keys.

    A filter on ``pk`` (see ``keyflow.operators.items.lookup_one``) then skips all files
    and row groups but those whose range of keys and whose Bloom filter fit.
    """
    (items.repartitionByRange("pk").sortWithinPartitions("pk", "updated_at").write
     .option("parquet.bloom.filter.enabled#pk", "true").option("parquet.block.size", row_group_bytes)
     .parquet(path))
