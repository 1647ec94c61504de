"""Order-dependent window steps that stay balanced under hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key
to one task, so a key that holds a third of the rows holds a third of the
work. These helpers window over ``(key, bucket)`` instead, where the bucket
is a coarse value that never decreases along the order (an hour of the
timestamp, a block of offsets). What crosses a bucket boundary is carried
through a table with one row per key and bucket. It grows with the input, so the
joins with it are merge joins: a size estimate that is too low must not lead
Spark to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def hour_bucket(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))


def offset_bucket(offset: Column, width: int = 65536) -> Column:
    return F.floor(offset / F.lit(width))


def _order(order: list[str], reverse: bool) -> list[Column]:
    return [F.col(c).desc() if reverse else F.col(c).asc() for c in order]


def previous_row(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    cols: list[str],
    bucket: Column,
    prefix: str = "prev_",
    reverse: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` (the previous row's value of ``c`` within ``keys``
    in ``order``; the next row with ``reverse``) and ``has_prev``."""
    d = df.withColumn(BUCKET, bucket)
    part = keys + [BUCKET]
    w = Window.partitionBy(*part).orderBy(*_order(order, reverse))
    d = d.select(
        "*",
        *[F.lag(c).over(w).alias(prefix + c) for c in cols],
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy(*part)).alias("_n"),
    )
    last = d.filter("_pos = _n").select(*part, *cols)
    wb = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc() if reverse else F.col(BUCKET).asc())
    carry = last.select(
        *part,
        *[F.lag(c).over(wb).alias("_carry_" + c) for c in cols],
        F.lag(F.lit(True)).over(wb).alias("_carry_has"),
    )
    out = d.join(carry.hint("merge"), part, "left")
    first = F.col("_pos") == 1
    return out.select(
        *df.columns,
        *[F.when(first, F.col("_carry_" + c)).otherwise(F.col(prefix + c)).alias(prefix + c)
          for c in cols],
        ((~first) | F.coalesce(F.col("_carry_has"), F.lit(False))).alias("has_prev"),
    )


def running_total(
    df: DataFrame, keys: list[str], order: list[str], value: Column, bucket: Column, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows up to and including this one."""
    d = df.withColumn(BUCKET, bucket).withColumn("_v", value)
    part = keys + [BUCKET]
    w = Window.partitionBy(*part).orderBy(*_order(order, False)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_within", F.sum("_v").over(w))
    totals = d.groupBy(*part).agg(F.sum("_v").alias("_bt"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, F.coalesce(F.sum("_bt").over(wb), F.lit(0)).alias("_before"))
    return d.join(carry.hint("merge"), part, "left").select(
        *df.columns, (F.col("_within") + F.col("_before")).alias(out))


def running_max_before(
    df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column, out: str
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows (NULL for the first)."""
    d = df.withColumn(BUCKET, bucket)
    part = keys + [BUCKET]
    w = Window.partitionBy(*part).orderBy(*_order(order, False)).rowsBetween(
        Window.unboundedPreceding, -1)
    d = d.withColumn("_within", F.max(value).over(w))
    tops = d.groupBy(*part).agg(F.max(value).alias("_bm"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(*part, F.max("_bm").over(wb).alias("_before"))
    return d.join(carry.hint("merge"), part, "left").select(
        *df.columns, F.greatest(F.col("_within"), F.col("_before")).alias(out))


def last_non_null(
    df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column, out: str
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` among rows up to and
    including this one (an as-of lookup when ``value`` is set only on the
    rows that carry a version)."""
    d = df.withColumn(BUCKET, bucket)
    part = keys + [BUCKET]
    w = Window.partitionBy(*part).orderBy(*_order(order, False)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_within", F.last(value, ignorenulls=True).over(w))
    # Every (key, bucket) gets a row, so buckets without a value still
    # receive the carry; max_by skips rows whose ordering struct is NULL.
    ends = d.groupBy(*part).agg(F.max_by(
        value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_bl"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*part, F.last("_bl", ignorenulls=True).over(wb).alias("_before"))
    return d.join(carry.hint("merge"), part, "left").select(
        *df.columns, F.coalesce(F.col("_within"), F.col("_before")).alias(out))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key in ``order``.

    ``row_number() = 1`` is planned with a group limit before the shuffle,
    so each task sends at most one row per key however hot the key is.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
