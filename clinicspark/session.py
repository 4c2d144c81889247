"""Spark session settings the jobs rely on, and lineage checkpoints."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "clinicspark",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and a fixed time zone.

    Timestamps in the clinic tables carry no zone; pinning the session zone
    keeps date arithmetic identical on every executor.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that holds checkpoints and the tables jobs write between their steps.

    A folder already set on the SparkContext is used as it is, then the one named
    by ``spark.checkpoint.dir``. A local session without either gets a scratch
    folder; a cluster needs shared storage, so there the job stops instead.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            path = tempfile.mkdtemp(prefix="clinicspark-checkpoints-")
        context.setCheckpointDir(path)
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame, partitions: bool = False) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and go on from there.

    Used between the steps of long chains of updates so that plans stay small
    and a lost executor does not force recomputing earlier steps. Rows are kept
    in compressed columns, of which later steps read only those they use. With
    ``partitions`` they are kept as Spark rows instead, each in its partition.
    """
    base = ensure_checkpoint_dir(df.sparkSession)
    if partitions:
        return df.checkpoint(eager=True)
    path = f"{base.rstrip('/')}/step-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """Keep a DataFrame that several branches of one plan read, so it is computed once.

    Blocks spill to disk when memory is short, and a lost block is rebuilt
    from lineage, so this is safe when executors come and go.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output under the checkpoint folder (shared storage on a cluster)."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
