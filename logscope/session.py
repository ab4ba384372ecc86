"""Session settings the jobs rely on, and where they keep intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job assumes: wall-clock timestamps handled in UTC so that no
# conversion shifts them, adaptive execution for skew and partition sizing.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` and adopt the cluster's checkpoint folder."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; the SparkContext's checkpoint folder
    is pointed at it when not yet set, so ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    conf_path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if path is None:
        if not conf_path:
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for checkpoints")
        sc.setCheckpointDir(conf_path)
        return conf_path
    return conf_path or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output, under the shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/logscope/{name}/{uuid.uuid4().hex}"
