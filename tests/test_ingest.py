"""Landing to bronze: run days, replacing one day, failing cleanly, resuming."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from swaplake.plans.ingest import (
    InvalidRunDay,
    backfill,
    dispatch_requests,
    finished_days,
    ingest_day,
    read_bronze,
    run_day,
)
from swaplake.sources.landing import read_landing
from tests.landing_files import GOLDEN_A, GOLDEN_B, write_file


@pytest.mark.parametrize(
    "text,day",
    [("2025-03-20T10:00:00+14:00", "2025-03-20"), ("2023-10-28T23:30:00-05:00", "2023-10-28"),
     ("2025-03-17T06:00:00.000000", "2025-03-17"), ("2025-03-05", "2025-03-05"),
     ("2025-03-12 ", None), (" 2025-03-09", None), ("2025-02-30", None), ("2025-3-7", None),
     ("03/14/2025", None), ("latest", None), ("", None), (None, None), ("2025-03-01*", None),
     ("2025-03-21;2025-03-22", None)],
)
def test_run_day(spark, text, day):
    assert run_day(text) == day
    from swaplake.plans.ingest import run_day_column

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(run_day_column(F.col("t")).alias("d")).first().d == day


def landing(scratch):
    root = f"{scratch}/unstructured_data"
    write_file(root, "net_a", "2023-10-28", "0", "a.json", GOLDEN_A)
    write_file(root, "net_b", "2023-10-28", "0", "b.json", GOLDEN_B)
    write_file(root, "net_a", "2023-10-29", "1", "c.json", GOLDEN_B)
    return root


def test_files_of_a_day_are_not_looked_up_one_by_one(spark, scratch):
    root = f"{scratch}/unstructured_data"
    for i in range(40):
        write_file(root, "net_a", "2023-10-28", "0", f"{i}.json", GOLDEN_B)
    spark.sparkContext.setJobGroup(scratch, "read a day")
    rows = read_landing(spark, root, "2023-10-28")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)
    assert rows.count() == 40


def test_ingest_replaces_only_its_day(spark, scratch):
    root, bronze = landing(scratch), f"{scratch}/bronze"
    assert ingest_day(spark, root, "2023-10-29", bronze) == 1
    assert ingest_day(spark, root, "2023-10-28", bronze) == 8
    first = read_bronze(spark, bronze, ["2023-10-29"]).collect()
    assert ingest_day(spark, root, "2023-10-28", bronze) == 8
    assert read_bronze(spark, bronze, ["2023-10-29"]).collect() == first
    assert read_bronze(spark, bronze).count() == 9
    payload = read_bronze(spark, bronze, ["2023-10-28"]).where("network = 'net_a' AND id = 6")
    assert payload.select("market_execution_json.pool").first()[0] is not None


def test_many_small_files_of_a_day_are_read_in_few_tasks(spark, scratch):
    root, group = f"{scratch}/unstructured_data", f"{scratch}/small-files"
    for i in range(600):
        write_file(root, "net_a", "2023-10-28", "0", f"{i}.json", GOLDEN_B)
    spark.sparkContext.setJobGroup(group, "ingest a day")
    assert ingest_day(spark, root, "2023-10-28", f"{scratch}/bronze") == 600
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) <= 9
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "134217728b"


def test_ingest_of_a_day_without_files_writes_nothing(spark, scratch):
    root, bronze = landing(scratch), f"{scratch}/bronze"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_day(spark, root, "2023-11-01", bronze)
    import os

    assert not os.path.exists(bronze)
    with pytest.raises(InvalidRunDay):
        ingest_day(spark, root, "2023-10-28*", bronze)


def test_resume_redoes_a_half_written_day(spark, scratch):
    root, bronze = landing(scratch), f"{scratch}/bronze"
    backfill(spark, root, ["2023-10-28"], bronze)
    kept = read_bronze(spark, bronze, ["2023-10-28"]).collect()
    stub = read_bronze(spark, bronze, ["2023-10-28"]).limit(1).drop("txn_date")
    stub.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{bronze}/txn_date=2023-10-29"
    )
    assert finished_days(spark, bronze) == {"2023-10-28"}
    loaded = backfill(spark, root, ["2023-10-28", "2023-10-29"], bronze, resume=True)
    assert loaded == {"2023-10-28": None, "2023-10-29": 1}
    assert read_bronze(spark, bronze, ["2023-10-28"]).collect() == kept
    assert read_bronze(spark, bronze, ["2023-10-29"]).select("id").collect() == [(1,)]


def test_dispatch_statuses(spark, scratch):
    root, bronze = landing(scratch), f"{scratch}/bronze"
    at = dt.datetime(2024, 1, 1)
    # Made-up run requests for the test, including a logged repeat and bad dates.
    requests = spark.createDataFrame(
        [(1, at, "2023-10-28T23:30:00-05:00", "u"), (1, at, "2023-10-28T23:30:00-05:00", "u"),
         (2, at, "2023-10-30", "u"), (3, at, "2023-02-30", "u"), (4, at, None, "u")],
        "request_id bigint, requested_at timestamp, p_txn_date string, requested_by string",
    )
    got = sorted(tuple(r) for r in dispatch_requests(spark, requests, root, bronze).collect())
    assert got == [
        (1, "2023-10-28T23:30:00-05:00", "2023-10-28", "loaded", 8),
        (2, "2023-10-30", "2023-10-30", "no_files", None),
        (3, "2023-02-30", None, "invalid_date", None),
        (4, None, None, "invalid_date", None),
    ]


def test_malformed_file_leaves_the_old_day(spark, scratch):
    root, bronze = landing(scratch), f"{scratch}/bronze-old"
    loaded = ingest_day(spark, root, "2023-10-28", bronze)
    # Deliberately broken JSON, made up for the test.
    with open(f"{root}/net_a/txn_date=2023-10-28/0/broken.json", "w") as f:
        f.write('{"id": ')
    with pytest.raises(Exception):
        ingest_day(spark, root, "2023-10-28", bronze)
    assert read_bronze(spark, bronze).count() == loaded


def test_repeated_refresh_leaves_quarantine_unchanged(spark, scratch):
    from swaplake.plans.silver import refresh_silver

    root, bronze = f"{scratch}/unstructured_data", f"{scratch}/bronze-nulls"
    write_file(root, "net_a", "2023-10-28", "0", "a.json", [*GOLDEN_A, {**GOLDEN_A[0], "id": None}])
    ingest_day(spark, root, "2023-10-28", bronze)
    for _ in range(2):
        result = refresh_silver(
            spark, bronze, f"{scratch}/silver", staging_dir=f"{scratch}/staging", quarantine=f"{scratch}/rejected"
        )
        assert result.quarantined == 1
        assert spark.read.parquet(f"{scratch}/rejected").count() == 1


def test_year_zero_is_no_run_day(spark):
    from swaplake.plans.ingest import run_day_column

    days = spark.createDataFrame([("0000-01-01",), ("0001-01-01",)], "t string")
    assert [r[0] for r in days.select(run_day_column(F.col("t"))).collect()] == [None, "0001-01-01"]
    assert run_day("0000-01-01") is None


def test_first_ingest_can_be_restarted_after_a_stop(spark, scratch, monkeypatch):
    from swaplake.operators import partitions

    root, bronze = landing(scratch), f"{scratch}/bronze"

    def stop(rows, target, column, value):
        rows.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/{column}={value}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(partitions, "write_partition", stop)
        with pytest.raises(RuntimeError):
            ingest_day(spark, root, "2023-10-28", bronze)
    assert ingest_day(spark, root, "2023-10-29", bronze) == 1
    assert read_bronze(spark, bronze, ["2023-10-28"]).count() == 8
    assert backfill(spark, root, ["2023-10-28", "2023-10-29"], bronze, resume=True)["2023-10-29"] is None
    assert read_bronze(spark, bronze).count() == 9
