"""Landing zone to bronze: one folder day at a time, replacing that day only.

Bronze holds every landed record as read (the nested payload keeps its
declared type) plus file lineage, partitioned by folder day.  A day is
re-runnable: ingesting it again replaces its partition and leaves every
other day alone.  Exact repeats and re-delivered files are kept; the silver
step decides which version of a transaction wins.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from swaplake.operators.partitions import replace_partition, session_conf
from swaplake.schemas import BRONZE, RAW
from swaplake.sources.fs import has_marker, list_dirs
from swaplake.sources.landing import read_landing
from swaplake.sources.tables import is_path, read_table

#: How a day's landed files are dealt out to tasks.  Spark's own values suit large files of a fast format:
#: each small file would count as 4 MB, and a day's files go to many tasks that write a small file each.
#: Parsing 16 KB of JSON takes as long as opening a file.
LANDED_FILES = {"spark.sql.files.openCostInBytes": 16 << 10, "spark.sql.files.maxPartitionBytes": 32 << 20}

_ISO_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


class InvalidRunDay(ValueError):
    """The run-day parameter is not an ISO calendar date."""


def run_day(text: str | None) -> str | None:
    """The run day a parameter names: the text before the first 'T', if a real ISO date.

    No trimming and no time-zone conversion: '2025-03-20T10:00:00+14:00'
    names 2025-03-20.  Anything else (NULL, empty, spaces, other formats,
    wildcards, lists, impossible dates) gives None.
    """
    if text is None:
        return None
    day = text.split("T", 1)[0]
    if not _ISO_DAY.fullmatch(day):
        return None
    try:
        dt.date.fromisoformat(day)
    except ValueError:
        return None
    return day


def run_day_column(text: F.Column) -> F.Column:
    """`run_day` as a Column expression."""
    day = F.substring_index(text, "T", 1)
    valid = day.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(day, "yyyy-MM-dd").isNotNull() & (day >= "0001")
    return F.when(valid, day)


def bronze_columns(df: DataFrame) -> DataFrame:
    """Bronze rows in declared column order."""
    return df.select(*BRONZE.fieldNames())


def ingest_day(
    spark: SparkSession,
    landing_root: str,
    day: str,
    bronze: str,
    *,
    at: dt.datetime | None = None,
) -> int:
    """Load one folder day of landed JSON, all networks, into ``bronze``; return its row count.

    The day must be an ISO date (checked before any file is touched).  The
    read uses the declared raw schema; a day with no files raises Spark's
    ``PATH_NOT_FOUND`` with nothing written.  Only partition ``txn_date =
    day`` is replaced.  The glob fixes every row's folder day, so the input
    is read once, straight into the partition; the returned row count comes
    from the written Parquet files.
    """
    if run_day(day) != day:
        raise InvalidRunDay(f"run day must be yyyy-MM-dd, got {day!r}")
    rows = bronze_columns(read_landing(spark, landing_root, day, RAW, lineage=True, at=at))
    with contextlib.ExitStack() as settings:
        for key, value in LANDED_FILES.items():
            settings.enter_context(session_conf(spark, key, str(value)))
        replace_partition(rows, bronze, "txn_date", day, verify=False)
    return read_bronze(spark, bronze, [day]).count()


def finished_days(spark: SparkSession, bronze: str) -> set[str]:
    """Days whose bronze partition was completely written.

    Read from the table itself: a path-addressed partition directory is
    complete when it holds the ``_SUCCESS`` marker that Spark writes after
    the last file of the job is committed.
    """
    if not is_path(bronze):
        raise ValueError("completion markers are kept per partition directory; address bronze by path")
    done = set()
    for name in list_dirs(spark, bronze):
        if name.startswith("txn_date=") and has_marker(spark, f"{bronze.rstrip('/')}/{name}"):
            done.add(name.split("=", 1)[1])
    return done


def backfill(
    spark: SparkSession,
    landing_root: str,
    days: Iterable[str],
    bronze: str,
    *,
    resume: bool = False,
) -> dict[str, int | None]:
    """Ingest each day in turn, one partition replacement per day.

    With ``resume=True`` days already complete in bronze are skipped and any
    partially written day is redone whole, so a restarted backfill reaches
    the same bronze as an uninterrupted one.  Returns rows loaded per day
    (None for skipped days).
    """
    done = finished_days(spark, bronze) if resume else set()
    loaded: dict[str, int | None] = {}
    for day in days:
        if day in done:
            loaded[day] = None
            continue
        loaded[day] = ingest_day(spark, landing_root, day, bronze)
    return loaded


REQUEST_STATUS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("status", StringType()),
        StructField("rows_loaded", LongType()),
    ]
)


def dispatch_requests(
    spark: SparkSession, requests: DataFrame, landing_root: str, bronze: str
) -> DataFrame:
    """Turn logged run requests into ingest runs and report a status per request.

    Logged repeats of a request collapse to one.  Invalid run days are
    rejected before any file is touched ('invalid_date'); a valid day with
    no landed files is 'no_files'; otherwise the day is ingested ('loaded')
    and ``rows_loaded`` is the day's bronze row count after the run.
    Requests are run in the order they were made.  The request log is a
    small control table, so its rows are iterated on the driver; each run
    is a distributed ingest job.
    """
    distinct = requests.dropDuplicates(["request_id"]).select(
        "request_id", "requested_at", "p_txn_date", run_day_column(F.col("p_txn_date")).alias("run_day")
    )
    runs = distinct.where(F.col("run_day").isNotNull()).orderBy("requested_at", "request_id")
    outcomes = []
    for r in runs.select("request_id", "run_day").collect():
        try:
            rows = ingest_day(spark, landing_root, r["run_day"], bronze)
            outcomes.append((r["request_id"], "loaded", rows))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
            outcomes.append((r["request_id"], "no_files", None))
    status = spark.createDataFrame(outcomes, REQUEST_STATUS)
    return distinct.join(status, "request_id", "left").select(
        "request_id",
        "p_txn_date",
        "run_day",
        F.coalesce(F.col("status"), F.lit("invalid_date")).alias("status"),
        "rows_loaded",
    )


def read_bronze(spark: SparkSession, bronze: str, days: Iterable[str] | None = None) -> DataFrame:
    """Bronze rows (declared order, ``txn_date`` as text), optionally only some days."""
    return read_table(spark, bronze, days, schema=BRONZE)
