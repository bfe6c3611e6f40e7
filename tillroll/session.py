"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tillroll job relies on: UTC calendar semantics, ANSI casts
# (the parsers never fail), adaptive execution for skewed keys and small
# shuffles, and RocksDB for streaming state that can outgrow memory.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Rows take many times the room of a Parquet file of repetitive lines. Without this
    # factor Spark takes millions of lines for a small table and sends them through the driver.
    "spark.sql.sources.fileCompressionFactor": "16",
    # For the same reason one task takes only so much of the files and of what was shuffled.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
# Those that a job also sets in a session that it is given.
SIZE_SETTINGS = (
    "spark.sql.sources.fileCompressionFactor",
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def build_session(
    master: str = "local[*]",
    app_name: str = "tillroll",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the job settings; the web UI stays off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(JOB_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> None:
    """Fit a given session to the jobs, keeping what it states itself about sizes.

    The session zone becomes UTC, as invoice times, dates and months are UTC by definition.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key in SIZE_SETTINGS:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, JOB_SETTINGS[key])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    Only a local session without one gets a private folder; a cluster session
    must name a shared folder, because a machine-local one does not survive the
    loss of the machine.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of one job, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
