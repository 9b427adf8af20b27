"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job of the library relies on.  Timestamps in the tables are
#: wall-clock UTC, ANSI mode stays on, and AQE re-plans joins and partition
#: counts at run time (broadcast only when the measured side is small, split
#: skewed partitions of hot keys).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


#: Sizing for large clusters (hundreds of executors, tables of many terabytes).
#: Shuffles start with many partitions and AQE coalesces them to about 256 MB
#: each, so a shuffle of tens of terabytes neither spills from oversized
#: partitions nor drowns in tiny ones; scans read 512 MB splits; a shuffle
#: partition five times the median and over 512 MB (one hot key) is split by
#: the skew-join rule; joins broadcast a side only when its measured size is
#: under 64 MB.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "hirelake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Return a session with the library defaults applied (and the large-cluster
    sizing of :data:`CLUSTER_CONF` when ``cluster``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, written snapshots and lineage cuts all live under
    it, so that any executor (and a restarted driver) can reach them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the cluster (for example an object-store prefix)")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/hirelake/{job}/{uuid.uuid4().hex}"
