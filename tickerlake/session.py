"""Where jobs keep the tables they write.

Jobs write their tables under one shared root: the folder the cluster names in
``spark.checkpoint.dir``. That setting is read from the session; only when it
is unset does :func:`work_root` use the session's warehouse folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints, from the session's settings."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder under the shared
    root and return it read back: the write cuts the lineage, and the copy
    survives the loss of any executor."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/tickerlake/_materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of one job over one input folder under the shared root; reruns reuse it."""
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/tickerlake/{job}/{source}"


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")
