"""Session settings the queries rely on, and where jobs keep their state."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every query needs: report labels and day boundaries are UTC.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # a JSON object that repeats a key is still one object (the last value wins)
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that help at scale and are safe to apply to a running session.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and enable adaptive execution."""
    for key, value in {**REQUIRED_CONF, **RUNTIME_CONF}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``, else from the SparkContext's checkpoint
    directory. Jobs write their checkpoints, sink tables and lineage cuts below
    it, so it must be on storage every executor can reach. Only a local session,
    whose executors share the driver's disk, gets a temporary folder if none is
    set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")):
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(e.g. --conf spark.checkpoint.dir=hdfs:///checkpoints)"
        )
    return root.rstrip("/")


# Session setting for the shuffle partitions of streams that keep state.
STATE_PARTITIONS = "spark.meetflow.statePartitions"


def state_partitions(spark: SparkSession) -> int:
    """Shuffle partitions for the stateful operators of a new streaming query.

    Taken from ``spark.meetflow.statePartitions``, else one for each core of the
    cluster. Every partition costs a state-store task in each micro-batch, and
    the count is fixed in the query's checkpoint on its first start.
    """
    return int(spark.conf.get(STATE_PARTITIONS, None) or spark.sparkContext.defaultParallelism)


@contextmanager
def stream_start_conf(spark: SparkSession):
    """Start streams with ``state_partitions``; the session's own setting is restored.

    A streaming query copies the session's settings when it starts, so the
    change applies to that query only.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions(spark)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/meetflow/{job}/{uuid.uuid4().hex}"


def build(master: str = "local[*]", app: str = "meetflow", **conf: str) -> SparkSession:
    """Build a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**REQUIRED_CONF, **RUNTIME_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
