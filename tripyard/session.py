"""Session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Trip timestamps are wall-clock ``timestamp_ntz`` values.  Functions that convert them
    to instants (such as casts to ``timestamp``) would otherwise depend on the zone of
    whoever runs the job.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or, when that setting
    is absent, the checkpoint folder set on the SparkContext).

    Every job that writes intermediate or published tables puts them below this folder,
    which a cluster sets to shared storage reachable from all executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/tripyard/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path objects for ``path`` (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when ``path`` does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically move ``src`` to ``dst`` (atomic on HDFS and local file systems).

    Raises an error if the file system refuses, so that callers do not go on to discard
    staged data that never arrived.
    """
    fs, jsrc = hadoop_fs(spark, src)
    _, jdst = hadoop_fs(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (a staging folder)."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
