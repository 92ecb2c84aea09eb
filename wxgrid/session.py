"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def build_session(app: str = "wxgrid", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: adaptive execution and the UTC session zone.

    Jobs never depend on the session zone for results (all time arithmetic is wall-clock); UTC is
    set so that printed timestamps match the stored ones.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate tables, quarantines and streaming progress under it, so every
    executor sees them and they survive the loss of any one machine.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/wxgrid/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage", by: Sequence[str] = ()):
    """Cut the lineage of a table that several later branches read by writing it once.

    The rows go to a Parquet table in a fresh folder under the shared checkpoint folder and are
    read back, so each branch scans them instead of recomputing the whole plan, and a lost
    executor costs a re-read rather than a recomputation. Parquet is columnar and compressed,
    which makes this cheaper than an RDD checkpoint of the same rows.

    With columns ``by``, the table is bucketed by them, so that grouping or joining on them doesn't
    shuffle its rows again. Bucketing needs a name in the catalog, which is dropped once the table is
    read; the files stay.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    if by:
        table = path.rpartition("/")[2].replace("-", "_")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.format("parquet").option("path", path).bucketBy(buckets, *by).saveAsTable(table)
        read = spark.table(table)
        spark.sql(f"DROP TABLE {table}")
        return read
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
