"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the analyses are written for: adaptive execution (runtime
# coalescing of shuffle partitions, skew-join splitting, broadcast choice from
# runtime sizes) and UTC for microsecond timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "phasewise", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` (dots as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables, streaming checkpoints and report folders made by the
    analyses go below it. The setting itself is used, not the folder that Spark
    makes below it for each application, so a later application finds what an
    earlier one left. When it is missing on a local master (tests, a laptop) a
    fresh local folder is made and set; on a cluster a missing setting is an
    error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="phasewise-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, not yet existing path below :func:`checkpoint_root`."""
    return os.path.join(checkpoint_root(spark), kind, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
