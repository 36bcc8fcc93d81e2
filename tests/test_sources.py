"""Readers: malformed landing files fail; stored days stay text and are pruned."""

import os

import pytest

from swaplake.schemas import SILVER
from swaplake.sources.landing import read_landing
from swaplake.sources.tables import read_dataset, read_table


def test_malformed_landing_file_fails_the_read(spark, scratch):
    root = f"{scratch}/unstructured_data"
    path = os.path.join(root, "n1", "txn_date=2024-01-01", "b0")
    os.makedirs(path)
    # Made-up landed file, deliberately cut short for the test.
    with open(os.path.join(path, "bad.json"), "w") as fh:
        fh.write('[{"id": 1, "customer_id": 2, "date": 3}, {"id": ')
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST|parse"):
        read_landing(spark, root, "2024-01-01").collect()


def test_days_read_by_path_stay_text_and_match_by_name(spark, sf001, scratch):
    ledger = read_dataset(spark, sf001, "swap_ledger")
    ledger.write.partitionBy("txn_date").parquet(f"{scratch}/silver")
    days = ["2025-03-03", "2025-03-04"]
    by_path = read_table(spark, f"{scratch}/silver", days, schema=SILVER)
    assert by_path.schema == SILVER
    spark.sql(f"CREATE DATABASE IF NOT EXISTS src_{os.getpid()} LOCATION '{scratch}/db'")
    name = f"src_{os.getpid()}.silver"
    ledger.write.partitionBy("txn_date").saveAsTable(name)
    by_name = read_table(spark, name, days, schema=SILVER)
    expected = ledger.where(ledger.txn_date.isin(days))
    for got in (by_path, by_name):
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    plan = by_path._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2025-03-03" in plan
