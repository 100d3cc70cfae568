"""Session helpers: shared work folders and session defaults."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh temporary folder; a cluster session must name
    a shared folder, since executors on other hosts write into it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its state"
        )
    # The setting cannot change in a running session; the context's folder can.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plumage-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder it uses."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def complete_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders right under ``root`` whose write has finished, in order of name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# Shuffled data is usually larger than the compressed input it comes from.
SHUFFLE_EXPANSION = 3


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from a listing (file contents are not read)."""
    from pyspark.sql import functions as F

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return int(files.agg(F.sum("length")).first()[0] or 0)


def tune_for_input(spark: SparkSession, total_bytes: int,
                   target_partition_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Size shuffles and scan splits for an input of ``total_bytes``; returns the partition count.

    Scans split files at the target size; shuffles start with enough partitions
    for the expanded data to land near the target each, and adaptive execution
    coalesces small ones and splits skewed ones at run time.
    """
    parallelism = spark.sparkContext.defaultParallelism
    partitions = max(parallelism, -(-total_bytes * SHUFFLE_EXPANSION // target_partition_bytes))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return partitions
