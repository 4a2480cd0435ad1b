"""Session helpers: where jobs may write, and a session builder for local use."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

OUTPUT_DIR_CONF = "spark.agrolake.outputDir"


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster for lineage cuts and job outputs.

    Taken from ``spark.agrolake.outputDir`` when set, else from the cluster's
    ``spark.checkpoint.dir``.  A local session without either gets a fresh
    folder of its own; a cluster session without either is an error, because a
    machine-local folder is not visible to other executors.
    """
    conf = spark.conf
    base = conf.get(OUTPUT_DIR_CONF, None) or conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.agrolake.outputDir) to a folder "
                "that every executor can reach")
        base = tempfile.mkdtemp(prefix="agrolake-")
        spark.sparkContext.setCheckpointDir(base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/rdd-checkpoints")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/agrolake/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def report_counts(spark: SparkSession, output: str, **counts: int) -> None:
    """Log what a job wrote to ``output``, and keep the counts in the small table ``<output>.counts``."""
    logger.info("%s: %s", output, ", ".join(f"{n} = {v}" for n, v in counts.items()))
    row = spark.range(1).select(*(F.lit(v).cast("bigint").alias(n) for n, v in counts.items()))
    row.write.mode("overwrite").parquet(output.rstrip("/") + ".counts")


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "agrolake") -> SparkSession:
    """Session for a single machine, with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
