"""Session construction and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be shared storage
(HDFS, object store) so a lost executor does not lose written state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "tally") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, read from the session.

    ``spark.checkpoint.dir`` when set. Only a local session may do without: it
    uses a folder under the SQL warehouse, which then also becomes the
    checkpoint folder so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tally-work"
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work folder for one run of one job."""
    return f"{shared_dir(spark)}/tally-runs/{label}/{uuid.uuid4().hex}"


def tune_for_input(spark: SparkSession, input_bytes: int, target_partition_bytes: int = 256 << 20) -> int:
    """Size shuffles and scans for an input of ``input_bytes`` and return the shuffle partition count.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input so a partition fits executor memory even before the adaptive planner
    coalesces small ones; scans split files at the same size; skewed join
    partitions are split at runtime. Jobs never need more than this: the ones
    with a hot key split it themselves (see ``tally.operators.prefix`` and
    ``tally.operators.scan``).
    """
    partitions = max(spark.sparkContext.defaultParallelism, -(-input_bytes // target_partition_bytes))
    conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    return partitions
