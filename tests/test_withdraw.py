"""Files taken back leave the tables as if they had never arrived."""

import os

import pytest
from pyspark.sql import functions as F

from swaplake.operators.partitions import create_if_missing
from swaplake.plans import withdraw
from swaplake.plans.ingest import backfill, read_bronze
from swaplake.plans.silver import read_gold, read_silver, refresh_gold, refresh_silver
from swaplake.sources.tables import read_table
from swaplake.schemas import SILVER
from tests.compare import rows_of_spark
from tests.landing_files import write_file
from tests.silver_rows import silver_frame, silver_row

DAYS = ["2025-03-01", "2025-03-02", "2025-03-03"]


def record(key, customer):
    return {"id": key, "customer_id": customer, "date": 1740787200, "market_execution_json": None}


def files():
    """Made-up landed files (day, name, records); those named ``wrong`` are taken back."""
    yield "2025-03-01", "good", [record(1, 10), record(2, 10), record(None, 10), record(7, 10)]
    yield "2025-03-02", "wrong", [record(1, 66), record(3, 66), record(4, 66), record(None, 66), record(7, 66), record(6, 66)]
    yield "2025-03-02", "good", [record(5, 10), record(None, 11)]
    yield "2025-03-03", "good", [record(7, 12)]


def build(spark, base, with_wrong):
    root, names = f"{base}/unstructured_data", ("good", "wrong") if with_wrong else ("good",)
    for at, (day, name, records) in enumerate(files()):
        if name in names:
            write_file(root, "net_a", day, "b00", f"{name}.json", records, mtime=1_741_000_000 + at)
    # Transactions 3 and 6 were in silver before, 3 twice and on another day; 8 is in no file.
    first = [silver_row(3, 20, "2025-03-01"), silver_row(3, 21, "2025-03-03"), silver_row(6, 20, "2025-03-02"),
             silver_row(8, 20, "2025-03-01"), silver_row(None, 20, "2025-03-01"), silver_row(None, 20, "2025-03-01")]
    create_if_missing(silver_frame(spark, first), f"{base}/silver", "txn_date")
    backfill(spark, root, DAYS, f"{base}/bronze")
    refresh_silver(spark, f"{base}/bronze", f"{base}/silver", **places(base))
    refresh_gold(spark, f"{base}/silver", f"{base}/gold")


def places(base):
    return {"staging_dir": f"{base}/staging", "quarantine": f"{base}/quarantine", "changes": f"{base}/changes"}


def state(spark, base):
    silver = read_silver(spark, f"{base}/silver")
    loaded = F.when(F.col("load_timestamp") < "2025-05-01", F.col("load_timestamp"))
    return (
        rows_of_spark(silver.withColumn("load_timestamp", loaded)),
        rows_of_spark(read_gold(spark, f"{base}/gold")),
        rows_of_spark(read_table(spark, f"{base}/quarantine", schema=SILVER).drop("load_timestamp")),
        rows_of_spark(read_bronze(spark, f"{base}/bronze").select("id", "customer_id", "txn_date", "landed_at")),
    )


def test_as_if_the_files_had_never_arrived(spark, scratch, monkeypatch):
    build(spark, f"{scratch}/never", with_wrong=False)
    base = f"{scratch}/withdrawn"
    build(spark, base, with_wrong=True)
    expected = state(spark, f"{scratch}/never")
    assert state(spark, base) != expected
    take_back = lambda: withdraw.withdraw_files(
        spark, F.col("input_file_name").endswith("/wrong.json"), f"{base}/bronze", f"{base}/silver", gold=f"{base}/gold", **places(base)
    )

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    for step in ("refresh_gold", "replace_quarantine", "rewrite_where"):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(withdraw, step, stop)
            take_back()
    assert take_back()
    assert state(spark, base) == expected
    kept = {day: sorted(os.listdir(f"{base}/silver/txn_date={day}")) for day in DAYS}
    assert take_back() == []
    assert {day: sorted(os.listdir(f"{base}/silver/txn_date={day}")) for day in DAYS} == kept
