"""Keyed tables on plain Parquet: a versioned store read as one row per key.

Parquet tables have no primary key and no MERGE, so a keyed table is kept as
a versioned store. Every writer appends rows together with their version
columns in a partition ``commit=<label>``; rewriting the same label replaces
that partition (dynamic partition overwrite), so a replayed micro-batch adds
nothing. Readers resolve the latest version per key. ``compact_in_place`` puts
the resolved rows in place of all earlier ones, so reads stop slowing as history
grows; ``compact`` writes them to another location.

A label names its writer as well as the micro-batch, so writers never replace
each other's rows: a stream by its query id, which its checkpoint keeps over
restarts, and a one-off write by a fresh id.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.ordered import latest_per_key
from keyflow.schemas import STORED_FIELDS, VERSION_FIELDS
from keyflow.session import claim_file, path_exists

COMMIT = "commit"
VERSION_COLUMNS = [f.name for f in VERSION_FIELDS]

USER_COLUMNS_DDL = ", ".join(f"`{c}` STRING" for c in STORED_FIELDS)
VERSION_COLUMNS_DDL = ", ".join(
    f"`{f.name}` {f.dataType.simpleString().upper()}" for f in VERSION_FIELDS)
REJECT_COLUMNS_DDL = (
    "`stage` STRING, `source_position` STRING, `reject_reason` STRING, `raw` BINARY")


def batch_label(writer: str, batch_id: int) -> str:
    """Commit label of a writer's micro-batch; later batches sort after earlier ones."""
    return f"b{batch_id:012d}-{writer}"


def label_writer(label: str) -> str:
    """The writer that a commit label names."""
    return label.partition("-")[2] or label


def once_label(prefix: str = "batch") -> str:
    """Commit label of a one-off batch write."""
    return f"{prefix}-{uuid.uuid4().hex}"


def _create(spark: SparkSession, name: str, columns_ddl: str, location: str) -> None:
    if spark.catalog.tableExists(name):
        return
    namespace = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}, `{COMMIT}` STRING) "
        f"USING parquet PARTITIONED BY (`{COMMIT}`) LOCATION '{location}'"
    )
    # A table declared over an existing folder learns its partitions here.
    if path_exists(spark, location):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def ensure_user_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the namespace and the keyed user store when absent.

    An existing table and its rows are left as they are; calling this any
    number of times is safe.
    """
    _create(spark, name, f"{USER_COLUMNS_DDL}, {VERSION_COLUMNS_DDL}", location)


def ensure_rejects_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the rejects table ``(stage, source_position, reject_reason, raw)``."""
    _create(spark, name, REJECT_COLUMNS_DDL, location)


def table_columns(spark: SparkSession, name: str) -> list[str]:
    """The columns of a table as it is now, but for the commit label."""
    spark.catalog.refreshTable(name)
    return [c for c in spark.table(name).columns if c != COMMIT]


def added_fields(spark: SparkSession, name: str) -> list[str]:
    """Message fields that were added to a user table after it was created."""
    return [c for c in table_columns(spark, name) if c not in STORED_FIELDS + VERSION_COLUMNS]


def add_fields(spark: SparkSession, name: str, fields: list[str]) -> None:
    """Add text columns to a user table, empty in all its rows. Those that it has stay as they are."""
    if new := [f for f in fields if f not in table_columns(spark, name)]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{f}` STRING' for f in new)})")


def _insert(df: DataFrame, name: str, columns: list[str], label: str) -> None:
    # Replace only this label's partition; a micro-batch runs in a clone of
    # the session, so the setting is made on the batch's own session.
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.select(*columns, F.lit(label).alias(COMMIT)).write.insertInto(name, overwrite=True)


class TableBusy(RuntimeError):
    """Another writer holds the table."""


@contextmanager
def sole_writer(spark: SparkSession, name: str, writer: str, wait: float = 60.0) -> Iterator[None]:
    """Hold a table for one writer; others wait up to ``wait`` seconds, then raise ``TableBusy``.

    The claim is a file ``_writer`` in the table's folder, naming the writer. A
    stream that was stopped while it wrote finds its own claim again when it is
    restarted. The claim of a one-off write that was killed has to be deleted by hand.
    """
    about = spark.sql(f"DESCRIBE FORMATTED {name}").filter("col_name = 'Location'").first()
    claim, until = f"{about['data_type'].rstrip('/')}/_writer", time.monotonic() + wait
    while not (release := claim_file(spark, claim, writer)):
        if time.monotonic() > until:
            raise TableBusy(f"{name} is held by another writer, see {claim}")
        time.sleep(0.2)
    try:
        yield
    finally:
        release()


def write_versions(rows: DataFrame, name: str, label: str) -> None:
    """Write user rows with their version columns under ``label``, as the only writer.

    Rows without version columns are written with NULL versions, which rank
    below every versioned row (an initial snapshot).
    """
    types = {f.name: f.dataType for f in VERSION_FIELDS}
    columns = table_columns(rows.sparkSession, name)
    cols = [(F.col(c) if c in rows.columns else F.lit(None)).cast(types.get(c, "string")).alias(c) for c in columns]
    with sole_writer(rows.sparkSession, name, label_writer(label)):
        _insert(rows.select(*cols), name, columns, label)


def write_rejects(rejects: DataFrame, name: str, label: str, some: bool = False) -> None:
    """Write rejects under ``label``, if there are any. A repeated batch has the same ones.

    A caller who knows that there are ``some`` saves the job that looks for one.
    """
    if some or not rejects.isEmpty():
        _insert(rejects, name, ["stage", "source_position", "reject_reason", "raw"], label)


def version_order() -> list[Column]:
    """Greatest version first; unversioned rows last; a row hash breaks ties."""
    return [
        *[F.col(c).desc_nulls_last() for c in VERSION_COLUMNS],
        F.xxhash64(*STORED_FIELDS).desc(),
    ]


def resolve(store: DataFrame) -> DataFrame:
    """One row per id: the greatest version, with the version columns and any added fields."""
    return latest_per_key(store, ["id"], version_order()).drop(COMMIT)


def read_store(spark: SparkSession, name: str) -> DataFrame:
    """Every stored version (fresh file listing)."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def scan(spark: SparkSession, name: str, added: list[str] | None = None) -> DataFrame:
    """The keyed table: one row per id with its 11 stored columns, and fields ``added`` later."""
    return resolve(read_store(spark, name)).select(*STORED_FIELDS, *(added or []))


def scan_rejects(spark: SparkSession, name: str) -> DataFrame:
    """Rejects with replays collapsed on (stage, source_position)."""
    spark.catalog.refreshTable(name)
    return spark.table(name).dropDuplicates(["stage", "source_position"]).drop(COMMIT)


def compact(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Write each id's winning row with its version and version count to a
    new Parquet location, and return it read back from there.

    ``versions`` counts distinct versions: the unversioned snapshot row plus
    distinct message positions.
    """
    store = read_store(spark, name)
    winners = resolve(store)
    version = F.struct(*VERSION_COLUMNS)
    counts = store.groupBy(F.col("id").alias("_id")).agg(
        F.count_distinct(F.coalesce(F.to_json(version), F.lit("snapshot"))).alias("versions"))
    out = winners.join(counts, winners.id == counts._id).drop("_id")
    out.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def compact_in_place(spark: SparkSession, name: str, writer: str | None = None,
                     change: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Keep only each id's winning row, under the same table name.

    The winners are written next to the old rows, which then leave the table.
    Every state in between reads the same, so a failure at any point does no
    harm, and later versions still compete with the winners. The files of the
    old rows stay in the table's folder for queries that are still reading them.
    A stream that compacts its own table passes its ``writer`` id, so that it finds
    the table free again if it is killed here and restarted. ``change`` may fill in
    columns of the winning rows.
    """
    label = once_label("compacted")
    with sole_writer(spark, name, writer or label):
        old = [r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
        if old:
            winners = resolve(read_store(spark, name))
            _insert(change(winners) if change else winners, name, table_columns(spark, name), label)
            dropped = ", ".join(f"PARTITION (`{COMMIT}` = '{commit}')" for commit in old)
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {dropped}")
            spark.catalog.refreshTable(name)
