"""Session helpers: where jobs put the files they write, and shuffle and split sizing for the
input at hand.

Jobs never pick a machine-local folder on their own. Output that has no path given by the
caller goes below the shared folder the cluster names in ``spark.checkpoint.dir``; only a
local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, setting one only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; a cluster needs a shared folder for checkpoints and job output"
            )
        configured = tempfile.mkdtemp(prefix="lumenfold-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/lumenfold/{label}-{uuid.uuid4().hex[:12]}"


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Runtime SQL settings sized for ``input_bytes`` of input on ``cores`` executor cores.

    Shuffles start with one partition per ~256 MB of input (at least two per core) and adaptive
    execution coalesces the small ones, splits skewed join and rebalance partitions, and picks
    broadcast joins from runtime sizes. Scans split files into ~256 MB pieces.
    """
    wanted = -(-int(input_bytes) // TARGET_PARTITION_BYTES)
    partitions = max(2 * int(cores), wanted)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, cores: int | None = None) -> dict[str, str]:
    """Set :func:`scale_settings` on the session (cores default to its default parallelism)."""
    settings = scale_settings(input_bytes, cores or spark.sparkContext.defaultParallelism)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
