"""Session-level helpers: the shared work folder and path qualification."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def qualified_uri(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path``, as Spark reports file paths (``file:/...``)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Reliable checkpoints and job scratch tables live here so that they survive the
    loss of an executor. On a local-mode session where the setting is unset, a fresh
    folder is made and set; on a cluster an unset setting is an error, because a
    machine-local folder would not be visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="evlake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/evlake-{label}-{uuid.uuid4().hex[:12]}"


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create ``path`` (on any file system Spark can reach) if it is absent."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder lies at ``path``, on any file system Spark can reach."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def mark_finished(spark: SparkSession, path: str) -> None:
    """Put an empty file ``_SUCCESS`` into the folder ``path``, as Spark's writers do at their end."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def arrow_uri(uri: str) -> str:
    """A qualified URI as Arrow's file systems spell it: the ``s3a`` scheme is ``s3`` there."""
    if uri.startswith("/"):
        return f"file://{uri}"
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return "file:///" + rest.lstrip("/")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}"
