"""Session helpers: the shared work folder and a session builder for local runs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if configured."""
    sc = spark.sparkContext
    return sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Make reliable ``checkpoint()`` usable, preferring the session's own setting.

    ``fallback`` is used only when the session names no checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or fallback
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def local_session(app: str = "swaplake", cores: int = 8, checkpoint: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    return builder.getOrCreate()


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the session's shared checkpoint folder."""
    import uuid

    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/swaplake/{name}-{uuid.uuid4().hex[:12]}"
