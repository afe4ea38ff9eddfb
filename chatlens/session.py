"""Session set-up and the shared working folder for job state.

All event times are UTC.  Jobs that keep state (stream checkpoints, serving
tables, archives written by a query run) place it under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a
real cluster.  A private temporary folder is only created when that setting
is absent and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "chatlens",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with UTC time, AQE and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: wire times carry no zone and windows are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local session gets a fresh temporary folder; a
    cluster session raises, because a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a shared folder before running stateful jobs"
        )
    root = tempfile.mkdtemp(prefix="chatlens-")
    context.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: its checkpoints, tables and archives."""
    return f"{checkpoint_root(spark)}/chatlens/{name}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where later steps read it."""
    root, context = checkpoint_root(df.sparkSession), df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table to the shared checkpoint folder and read again.

    For loops: unlike a checkpoint, the table brings no constraints of the plan that made it, which
    can pile up from turn to turn, and Spark knows its size when it chooses a join."""
    path = job_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
