"""Intermediate tables kept as Parquet in the cluster's shared folder.

Writing an intermediate result and reading it back cuts its lineage, survives
the loss of executors, and resets Spark's size estimate to the size on disk.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.session import checkpoint_dir


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under ``spark.checkpoint.dir``.

    A single-process session without that setting gets a temporary folder of
    its own; on a cluster the setting is required, because executors and
    driver share no local disk.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="swaplake-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and return the table read back from there."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """(row, doc): each row of ``df`` as a struct with a number of its own; stored, since numbers depend on the run."""
    return stored(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
