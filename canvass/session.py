"""Spark session settings and the shared work folder.

Jobs that must cut lineage (dense ids, stream merges) or write scratch
output use the folder the cluster names in ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage; in local mode, and only
there, a private temporary folder is chosen when it is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "canvass",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with adaptive execution and skew handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect clients)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    sc = _context(spark)
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting a private one only in local mode."""
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None:
            sc.setCheckpointDir(configured)
            return sc.getCheckpointDir() or configured
        return configured
    if not _is_local(spark) or sc is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "that materialised intermediate results survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="canvass-checkpoints-"))
    return sc.getCheckpointDir()


WORK_FOLDER = "canvass-work"


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for scratch output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{WORK_FOLDER}/{name}-{uuid.uuid4().hex}"


def remove_work_path(spark: SparkSession, path: str) -> bool:
    """Delete a scratch path made by ``work_path`` once nothing reads it.

    Refuses any path outside this session's work folder. Uses the Hadoop
    file system of the path, so it works on shared storage too; returns
    False where the session gives no access to it (Spark Connect clients).
    """
    root = checkpoint_root(spark).rstrip("/") + f"/{WORK_FOLDER}/"
    if not path.startswith(root) or "/../" in path:
        raise ValueError(f"{path!r} is not a scratch path of this session")
    sc = _context(spark)
    if sc is None:
        return False
    jvm = sc._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return bool(fs.delete(hadoop_path, True))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return it without lineage.

    The result keeps the partitioning and per-partition order of ``df`` and
    reads back the same rows after an executor loss, which a cached or
    recomputed plan does not promise. Use it where partition order matters.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back.

    Cuts lineage like ``materialize`` but stores compressed columns, so later
    reads prune columns and push filters; partitioning is not kept. The
    result's ``inputFiles()`` lie under one folder that ``remove_work_path``
    may delete once nothing reads the result any more.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
