"""Spark session settings and the shared work folder.

Job outputs and lineage checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``, which on a cluster must be shared storage (HDFS,
object store). Only a local-mode session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every reconciliation session wants: zone-free timestamps read as
# written, ANSI casts that fail instead of silently producing NULL, adaptive
# execution (partition coalescing, skew-join splitting, runtime broadcast of
# sides that turn out small) and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Session key remembering the private folder of a local-mode session.
LOCAL_WORK_KEY = "ledgermatch.local.workdir"


def build_session(
    master: str | None = None,
    app_name: str = "ledgermatch",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with :data:`SESSION_DEFAULTS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Read from ``spark.checkpoint.dir``, or else the checkpoint folder set on the
    running context. A local-mode session without it gets a
    fresh temporary folder, registered as its checkpoint folder; any other
    session without it is an error, because executors would not see a
    machine-local path.
    """
    root = (
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.conf.get(LOCAL_WORK_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="ledgermatch-")
    spark.conf.set(LOCAL_WORK_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under :func:`work_root`."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
