"""Spark session construction and shared-folder helpers."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library benefits from: adaptive execution
# re-plans joins and partition counts at runtime, splits skewed join
# partitions, and timestamps are interpreted in UTC like the source systems.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "txnscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's default settings.

    ``shuffle_partitions`` should be sized so that one shuffle partition of
    the fact table fits in an executor's memory, roughly total shuffle bytes
    divided by 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` in which column names differ by case; ``spark`` is unchanged."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


log = logging.getLogger("txnscope.session")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep work between runs write here, never
    to a machine-local temporary folder.  A folder set with
    ``SparkContext.setCheckpointDir`` counts as well.  Only a local-mode
    session (one machine, so nothing to share) with neither gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="txnscope-")
        sc.setCheckpointDir(folder)
        log.warning("spark.checkpoint.dir is not set; using %s for this local session", folder)
        return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


_made_here: set[str] = set()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, for one run's outputs."""
    folder = f"{shared_dir(spark)}/txnscope/{purpose}-{uuid.uuid4().hex[:12]}"
    _made_here.add(folder)
    return folder


def discard_dir(spark: SparkSession, folder: str) -> None:
    """Delete intermediate results; only folders that :func:`fresh_dir` named in this process can go."""
    if folder not in _made_here:
        raise ValueError(f"{folder} was not made by this run")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _made_here.remove(folder)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")
