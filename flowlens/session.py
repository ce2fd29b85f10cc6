"""Spark session settings and the shared work folder of a job run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every flowlens job relies on: UTC rendering of times, adaptive
# execution (partition coalescing and skew handling at runtime) and Arrow.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "flowlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings flowlens expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is configured, as in a local test session, a fresh local
    folder is created and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="flowlens-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/flowlens/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that plain file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def table_path(data_dir: str, table: str) -> str:
    """Location of one Parquet table in a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents; an existing one stays as it is."""
    fs, jpath = _hadoop_fs(spark, path)
    fs.mkdirs(jpath)


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``run_folder`` has named and the same run has written."""
    fs, jpath = _hadoop_fs(spark, path)
    fs.delete(jpath, True)


def path_signature(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file or folder, to detect changed inputs."""
    fs, jpath = _hadoop_fs(spark, path)
    return f"{fs.getContentSummary(jpath).getLength()}:{fs.getFileStatus(jpath).getModificationTime()}"


def publish(spark: SparkSession, folder: str, name: str) -> None:
    """Add an empty file ``name`` to ``folder``, which makes it the newest entry there."""
    fs, jpath = _hadoop_fs(spark, f"{folder}/{name}")
    fs.create(jpath, False).close()


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, jpath = _hadoop_fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def newest(spark: SparkSession, folder: str) -> str | None:
    """The last name published in ``folder``, in order of names."""
    return max(entries(spark, folder), default=None)


def write_single_parquet(spark: SparkSession, df, target_file: str) -> str:
    """Write a small DataFrame as one Parquet file at exactly ``target_file``.

    Spark writes into a hidden (underscore) folder beside the target, which
    file sources ignore; the part file is then renamed into place, so the
    file appears complete in one step.  The hidden folder, made by this call,
    is removed afterwards."""
    parent = target_file.rsplit("/", 1)[0]
    tmp = f"{parent}/_tmp-{uuid.uuid4().hex}"
    df.coalesce(1).write.parquet(tmp)
    fs, jtmp = _hadoop_fs(spark, tmp)
    jvm = spark.sparkContext._jvm
    parts = [s.getPath() for s in fs.listStatus(jtmp) if s.getPath().getName().endswith(".parquet")]
    fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(target_file))
    fs.delete(jtmp, True)
    return target_file
