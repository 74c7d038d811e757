"""Session helpers: a local session for scripts and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "gridcast") -> SparkSession:
    """A local session with adaptive execution on, the UI off and UTC as session zone.

    The library itself never relies on the session zone; UTC only makes printed
    timestamps read as instants.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode, a fresh folder is made and registered; on a
    cluster an unset value is an error, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    made = tempfile.mkdtemp(prefix="gridcast-work-")
    sc.setCheckpointDir(made)
    return sc.getCheckpointDir() or made


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work folder for one run of a job."""
    base = work_dir(spark)
    stamp = f"{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"
    return f"{base}/{stamp}"


def _count():
    i = 0
    while True:
        i += 1
        yield i


_counter = _count()
