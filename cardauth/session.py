"""Session helpers: the shared work folder and a local session for tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints and job output.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). When neither is set and Spark runs in local mode, a fresh
    temporary folder is created and registered, so local runs work unchanged.
    On a cluster an unset folder is an error: machine-local folders are not
    visible to other executors and do not survive their loss.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder shared by the cluster before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="cardauth-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def local_session(
    app: str = "cardauth",
    cores: int = 8,
    partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session tuned for small inputs, with the UI off and UTC time.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, the folder jobs write
    their checkpoints and outputs under. It is a static setting, so it can only
    be given here, before the session starts.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("CARDAUTH_DRIVER_MEMORY", "8g"))
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
