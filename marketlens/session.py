"""Session helpers: where jobs may write intermediate and streaming state.

Jobs that cut lineage, keep streaming state or stage tables write below the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
must be shared storage; only a local-mode session without that setting gets a
private scratch folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh scratch folder, registered as
    its checkpoint folder; a cluster session without one is an error, because
    a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before "
            "running jobs that checkpoint or stream"
        )
    folder = tempfile.mkdtemp(prefix="marketlens-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


# Settings worth setting on a large cluster, for example with spark-submit
# --conf. Adaptive execution re-plans joins from measured sizes, splits
# skewed join partitions and merges small shuffle partitions; the RocksDB
# state store keeps large streaming de-duplication state off the heap.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def with_large_cluster_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`LARGE_CLUSTER_SETTINGS` to a session builder."""
    for key, value in LARGE_CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder

