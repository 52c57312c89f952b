"""Session helpers: recommended settings and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Event times are instants; reports that cut
# days and hours do so in UTC, so the session zone is pinned to UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (windows, de-duplication keys, trigger anchors) kept in
    # RocksDB off the JVM heap, so large state does not pressure the GC.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "alarmlens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is only applied when the cluster has not named one in
    ``spark.checkpoint.dir``: on a cluster that folder must be shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    return spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir``, which on a cluster must name storage
    that every executor and the driver can reach. Only a local session with
    none set gets a fresh folder of its own, since there the driver's disk
    is every executor's disk; a cluster session without one is an error.
    """
    base = _configured_checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(for example with build_session(checkpoint_dir=...))"
            )
        base = tempfile.mkdtemp(prefix="alarmlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the session's checkpoint root.

    Streaming checkpoints, state snapshots and intermediate tables live
    there. The folder is new for each call so that runs never clean up
    after one another.
    """
    base = checkpoint_root(spark)
    return os.path.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint root and cut its lineage.

    For an intermediate result read by several later branches: each branch
    then reads the stored rows instead of recomputing them, and losing an
    executor does not send the work back to the start.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
