"""Session settings and the shared folder the jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Wall-clock timestamps stay TIMESTAMP_NTZ, so
# the zone only matters where a watermark needs a zoned timestamp; UTC keeps
# that conversion the identity.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session with the recommended settings; cluster launches pass their own master.

    Without `shuffle_partitions`, the cluster's own setting or that of `cluster_settings` holds.
    """
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from `pulseframe.warehouse`, else from `spark.checkpoint.dir`; one of
    them must be set, since a machine-local folder is useless on a cluster.
    """
    base = spark.conf.get("pulseframe.warehouse", None)
    if not base:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not ckpt:
            raise RuntimeError(
                "set spark.checkpoint.dir (or pulseframe.warehouse) to a folder all executors share"
            )
        base = os.path.join(ckpt, "pulseframe")
    return base


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Output folder of one job under the shared folder; `fresh` adds a new run folder."""
    path = os.path.join(shared_dir(spark), job)
    if fresh:
        path = os.path.join(path, f"run-{uuid.uuid4().hex[:12]}")
    return path


def cluster_settings(input_bytes: int, total_cores: int, target_partition_mb: int = 128) -> dict[str, str]:
    """Settings sized for a run over `input_bytes` of Parquet on `total_cores` cores.

    Scans read files in `target_partition_mb` splits. The initial shuffle
    width assumes the pruned, partially aggregated shuffle is about a quarter
    of the input, kept between 3 and 50 partitions per core; adaptive
    execution then coalesces small partitions and splits skewed ones.
    """
    per_partition = target_partition_mb * 1024 * 1024
    partitions = min(max(3 * total_cores, input_bytes // (4 * per_partition)), 50 * total_cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(per_partition),
        "spark.sql.files.maxPartitionBytes": str(per_partition),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * per_partition),
    }
