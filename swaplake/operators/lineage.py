"""File lineage for landed records.

Every bronze row carries the file it came from (``input_file_name``), the
network and folder day parsed from that path, the time of the load that wrote
it and the time its file landed.  Network and day come from the folder, never
from the event time: late records stay in the folder they landed in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaplake.functions.lineage import LANDING_ANCHOR, explicit_file_name, path_day, path_network


def load_stamp(at: dt.datetime | None = None) -> Column:
    """The run's start time: one value for every row of one query.

    ``current_timestamp()`` is evaluated once per query, so all rows of a
    load share it.  Pass ``at`` for a repeatable run.
    """
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def with_lineage(
    df: DataFrame,
    path: Column | str,
    *,
    anchor: str = LANDING_ANCHOR,
    at: dt.datetime | None = None,
    landed_at: Column | str | None = None,
) -> DataFrame:
    """Add ``input_file_name``, ``network``, ``txn_date``, ``load_timestamp`` and ``landed_at``.

    ``path`` is the column holding each row's file location (for a file read,
    ``_metadata.file_path``).  ``landed_at`` defaults to NULL when the caller
    has no landing time.
    """
    p = F.col(path) if isinstance(path, str) else path
    landed = (
        F.lit(None).cast("timestamp")
        if landed_at is None
        else (F.col(landed_at) if isinstance(landed_at, str) else landed_at)
    )
    return df.select(
        "*",
        p.alias("input_file_name"),
        path_network(p, anchor).alias("network"),
        path_day(p).alias("txn_date"),
        load_stamp(at).alias("load_timestamp"),
        landed.alias("landed_at"),
    )


def with_explicit_lineage(
    df: DataFrame,
    date_part: dt.date | str,
    path: str = "file_path",
    segment: int = 4,
    file_name: str | None = None,
) -> DataFrame:
    """Caller-given lineage: a literal date, and ``file_name`` or else a fixed segment of ``path``."""
    day = F.lit(date_part).cast("date") if isinstance(date_part, str) else F.lit(date_part)
    return df.select(
        "*",
        (explicit_file_name(path, segment) if file_name is None else F.lit(file_name)).alias("input_file_name"),
        day.alias("date_part"),
    )


def with_ingestion_date(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add ``ingestion_date``, the run's start time (a timestamp despite the name)."""
    return df.withColumn("ingestion_date", load_stamp(at))


def landing_records(df: DataFrame, anchor: str = LANDING_ANCHOR) -> DataFrame:
    """Landing rows (``file_path``, ``landed_at`` and raw columns) with network and folder day."""
    return df.select(
        "*",
        path_network("file_path", anchor).alias("network"),
        path_day("file_path").alias("txn_date"),
    )
