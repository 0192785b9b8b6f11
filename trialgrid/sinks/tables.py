"""Versioned output tables.

Every write goes to a fresh staging folder and becomes visible with a single rename into the table's
``versions`` folder, so readers see either the previous complete version or the new complete one, never a
half-written table.  The newest version is the table.  Earlier versions are left in place for the
operator of the cluster to expire; this library never deletes data it did not create in the same run.

Tables live under the folder the cluster names in ``spark.checkpoint.dir`` (shared storage that survives
the loss of executors).  Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running trialgrid jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trialgrid-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``checkpoint()`` at the shared folder unless the session already names one."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def table_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or shared_root(spark))}/tables/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files under ``path``."""
    fs, jpath = _fs(spark, path)
    return fs.getContentSummary(jpath).getLength()


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Path of the newest published version of the table at ``path``, or None."""
    fs, jpath = _fs(spark, f"{path}/versions")
    if not fs.exists(jpath):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())
    return f"{path}/versions/{names[-1]}" if names else None


def publish(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return the table read back."""
    return publish_as(df, path, partition_by, fmt, schema)


def publish_as(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    version: str | None = None,
) -> DataFrame:
    """``publish`` with an explicit version name (names sort by time; the newest is the table).

    A partitioned write is rebalanced on its partition columns first: adaptive execution then splits a
    heavy partition value across tasks and merges small ones, so no task writes a skewed share and no
    partition folder fills with tiny files.
    """
    spark = df.sparkSession
    version = version or _new_version()
    staging = f"{path}/staging/{version}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    fs, target = _fs(spark, f"{path}/versions/{version}")
    fs.mkdirs(target.getParent())
    if not fs.rename(_fs(spark, staging)[1], target):
        raise OSError(f"could not publish {staging} as {target}")
    return spark.read.format(fmt).schema(schema or _output_schema(df, partition_by)).load(f"{path}/versions/{version}")


def _output_schema(df: DataFrame, partition_by: list[str] | None) -> T.StructType:
    """Schema of the table as read back: partition columns come last."""
    if not partition_by:
        return df.schema
    fields = [f for f in df.schema.fields if f.name not in partition_by]
    fields += [df.schema[p] for p in partition_by]
    return T.StructType(fields)


def read_published(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet"):
    """The newest version of a published table, or None if nothing was published yet."""
    latest = latest_version(spark, path)
    if latest is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(latest)


def source_tag(base_dir: str) -> str:
    """Short stable tag of an input location, so tables merged from different inputs never mix."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as table ``name`` under the shared folder and return it read back."""
    return publish(df, table_dir(df.sparkSession, name), partition_by)
