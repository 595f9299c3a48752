"""Session helpers: recommended settings and the shared output folder.

Jobs that write (reports, ledger, run log, stream state) put their output
under a shared folder every executor can reach: ``spark.orderlens.output.dir``
when set, else under ``spark.checkpoint.dir``.  Only a local session may leave
both unset: it gets a temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.orderlens.output.dir"

# Settings for large runs: adaptive execution re-plans joins and partition
# counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def builder(app_name: str = "orderlens", master: str | None = None) -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.config("spark.ui.enabled", "false")


_local_dirs: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a temporary folder of its own; on
    a cluster that folder would differ from machine to machine, so an error
    asks for the setting instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    master = context.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if context.applicationId not in _local_dirs:
        _local_dirs[context.applicationId] = tempfile.mkdtemp(prefix="orderlens-checkpoints-")
        context.setCheckpointDir(_local_dirs[context.applicationId])
    return _local_dirs[context.applicationId]


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder of the shared folder and read it back.

    Cuts the lineage: later steps read the files, which outlive any executor.
    Each call writes its own folder, so calls never see each other's rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/orderlens-output"


def new_job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A new folder for one result of ``job``; names sort by time, so the last one is current.

    A rerun never mixes with rows of an earlier result, and readers of that one are not disturbed.
    """
    moment = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{job_dir(spark, job, source)}/{moment}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of ``job`` for one input folder (reruns overwrite it)."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{digest}"
