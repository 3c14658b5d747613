"""Session settings and the shared folder that jobs write their tables into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all stamps, days and hours are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; it is read from the session,
    never invented. Only a local-mode session without the setting gets a fresh folder of
    its own, which is then registered as its checkpoint folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: only the session setting is visible
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        return folder
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="clientpulse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of `job` inside the shared folder."""
    base = shared_folder(spark).rstrip("/")
    return f"{base}/clientpulse/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Filesystem path of a `file:` URI (for listing files in tests and maintenance)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def build_session(master: str | None = "local[*]", app: str = "clientpulse", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect (UTC, adaptive execution, no web UI).

    `master=None` leaves the master to `spark-submit`.
    """
    b = SparkSession.builder
    if master:
        b = b.master(master)
    b = (
        b.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for k, v in conf.items():
        b = b.config(k.replace("__", "."), v)
    spark = b.getOrCreate()
    if os.environ.get("CLIENTPULSE_QUIET", "1") == "1":
        spark.sparkContext.setLogLevel("ERROR")
    return spark
