"""Read landed swap JSON.

Each landed file holds one JSON object or one array of objects (not JSON
Lines), so it is read with ``multiLine``.  Such files cannot be split; scan
parallelism comes from the number of files, which Spark packs into read
tasks by size.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swaplake.operators.lineage import with_lineage
from swaplake.schemas import RAW


def landing_glob(root: str, day: str = "*") -> str:
    """Files of one folder day across all networks: ``<root>/*/txn_date=<day>/*/*.json``."""
    return f"{root.rstrip('/')}/*/txn_date={day}/*/*.json"


def read_landed_json(reader, root: str, day: str = "*") -> DataFrame:
    """The files of `landing_glob` through ``reader``, a batch or a stream reader.

    Only day folders are named, and Spark lists what they hold.  It would look up
    files named one by one in a task each, and send all it found to the driver.
    """
    reader = reader.option("pathGlobFilter", "*.json").option("recursiveFileLookup", True)
    return reader.json(f"{root.rstrip('/')}/*/txn_date={day}")


def anchor_of(root: str) -> str:
    """The landing root's last path segment, which precedes the network in every path."""
    return os.path.basename(root.rstrip("/"))


def read_landing(
    spark: SparkSession,
    root: str,
    day: str | dt.date,
    schema: StructType | None = RAW,
    *,
    lineage: bool = False,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Read one folder day of landed JSON, all networks.

    With the declared ``schema`` (the default) no inference pass runs, absent
    fields read as NULL and an empty object stays a present struct.  Pass
    ``schema=None`` to let the reader infer the nested schema.  Malformed JSON
    fails the read (``FAILFAST``) instead of turning a whole file into one
    corrupt row.  A day with no files raises Spark's ``PATH_NOT_FOUND``.

    With ``lineage=True`` the bronze lineage columns are added (see
    `with_lineage`), taking the file path and modification time from the
    file source's ``_metadata`` column.
    """
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    df = read_landed_json(reader, root, str(day))
    if not lineage:
        return df
    return with_lineage(
        df,
        F.col("_metadata.file_path"),
        anchor=anchor_of(root),
        at=at,
        landed_at=F.col("_metadata.file_modification_time"),
    )
