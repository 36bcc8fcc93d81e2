"""Alerts for landed files that arrive after their folder day has ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaplake.functions.lineage import path_day


def late_files(rows: DataFrame) -> DataFrame:
    """Files (with all their rows in ``rows``) landed at or after the midnight ending their folder day.

    A file's landing time is that of its last row to land.

    ``hours_late`` counts whole hours from that midnight; ``redelivery`` marks
    a second delivery ('-r1.json').  Day arithmetic is in UTC.
    """
    files = rows.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("records")
    )
    day = path_day(F.col("file_path"))
    day_end_utc = F.unix_date(F.date_add(F.try_to_date(day, "yyyy-MM-dd"), 1)).cast("long") * 86_400
    late_seconds = F.unix_seconds("landed_at") - day_end_utc
    return files.where(late_seconds >= 0).select(
        "file_path",
        day.alias("txn_date"),
        "landed_at",
        F.floor(late_seconds / 3_600).cast("bigint").alias("hours_late"),
        "records",
        F.col("file_path").endswith("-r1.json").alias("redelivery"),
    )


class LateFileSink:
    """``foreachBatch`` handler writing each batch's late files under its batch id.

    A landed file's rows arrive together in one micro-batch, so each file is
    reported once; rewriting a replayed batch id replaces its own output.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        late_files(batch).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
