"""Session settings and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings keyflow relies on: the last of two equal JSON keys wins, every
# date and hour is computed in UTC, an overwrite of a table partition
# replaces only the partitions written (how keyed tables take a batch), and
# streaming state (the request ids a producer has seen) lives in RocksDB on
# local disk, backed up to the checkpoint, instead of executor memory. Cached
# results get as many partitions as their size asks for, like uncached ones.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings that keyflow's semantics depend on."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    It is the folder named by ``spark.checkpoint.dir`` (or set through
    ``SparkContext.setCheckpointDir``). keyflow never picks a machine-local
    folder by itself.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; keyflow needs a shared folder "
            "for checkpoints and job output"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def input_path(folder: str, name: str | None = None) -> str:
    """The folder itself, or the one table in it called ``name``.

    The braces make this a pattern, which a stream needs to read a single file;
    a table that is a folder of files matches as well.
    """
    return f"{folder.rstrip('/')}/{{{name}}}" if name else folder


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _file_system(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    files, jpath = _file_system(spark, path)
    return files.exists(jpath)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents where absent."""
    files, jpath = _file_system(spark, path)
    files.mkdirs(jpath)


def read_small_file(spark: SparkSession, path: str) -> str:
    """The text of a small file, read without a Spark job."""
    files, jpath = _file_system(spark, path)
    stream = files.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def claim_file(spark: SparkSession, path: str, owner: str) -> Callable[[], None] | None:
    """Create a file that holds ``owner``, and return a function that deletes it.

    Returns None if the file is there already with another owner.
    """
    files, jpath = _file_system(spark, path)
    try:
        mine = files.exists(jpath) and bytes(files.open(jpath).readAllBytes()).decode() == owner
        out = files.create(jpath, mine)
    except Exception:
        if files.exists(jpath):
            return None
        raise
    out.write(bytearray(owner.encode()))
    out.close()
    return lambda: files.delete(jpath, False)
