"""Session helpers."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoint files go once no DataFrame refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Sizing for large inputs: splits and shuffle partitions of about 256 MB (adaptive execution
# coalesces small ones and splits skewed ones), broadcasts only below a size measured at run time,
# and an on-disk state store for the streaming jobs.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "rosterflow", conf: dict[str, str] | None = None,
                  cluster: bool = False) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {})}
    for k, v in {**base, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that all machines of the session share: ``spark.checkpoint.dir``.

    Where Spark runs on this machine alone, the setting may be missing; the warehouse folder serves then.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.split("[")[0] == "local":
        base = spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return base.rstrip("/")


def output_root(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Stable output folder of a job under the shared folder; runs publish new versions inside it.

    ``source`` (the input root) scopes the folder, so streams over different
    inputs never share a checkpoint and tables from different inputs never
    mix versions.
    """
    scope = "" if source is None else "/" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/rosterflow/{job}{scope}"


def materialize(df):
    """Cut a plan's lineage so several consumers read one computed result.

    Uses a reliable checkpoint in the session's checkpoint folder (shared by
    the cluster), so a lost executor does not force recomputation from the
    sources.  Where no checkpoint folder is set, one in the shared output
    folder is used.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
