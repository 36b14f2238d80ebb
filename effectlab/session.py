"""Session helpers: a configured local session and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.speculation": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "effectlab") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset in a local session a fresh
    folder is made and registered as the checkpoint folder; on a cluster an unset folder is an error,
    because a machine-local folder is not visible to the executors.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    # spark.checkpoint.dir cannot change in a running session; the context takes the folder instead
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="effectlab-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used at stage boundaries of long jobs: it cuts the plan (so later steps plan quickly) and lets a
    lost executor's work be re-read instead of recomputed from the raw tables.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
