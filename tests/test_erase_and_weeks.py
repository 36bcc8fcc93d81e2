"""Customers erased from stored tables; weekly activity from gold alone."""

import datetime as dt
import os

import pyarrow.parquet as pq

from swaplake.operators.partitions import create_if_missing
from swaplake.operators.upsert import merge
from swaplake.plans.silver import read_gold, refresh_gold, weekly_gold
from tests.silver_rows import silver_frame, silver_row


def files_that_hold(folder, customer):
    """Paths of all Parquet files under ``folder``, hidden ones too, with ``customer`` in any column."""
    found = []
    for path, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet") and str(customer) in str(pq.ParquetFile(f"{path}/{name}").read().to_pydict()):
                found.append(f"{path}/{name}")
    return found


def test_weeks_count_a_network_once(spark, scratch):
    rows = [
        silver_row(1, 8, "2025-03-03", network="a", swaps=2), silver_row(2, 8, "2025-03-09", network="a", swaps=None),
        silver_row(3, 8, "2025-03-09", network="b"), silver_row(4, 8, "2025-03-10", network="b"),
        silver_row(5, None, "2025-03-10", network="c"), silver_row(6, 8, "2025-02-30", network="c"), silver_row(7, 8, "soon", network="d"),
    ]
    create_if_missing(silver_frame(spark, rows), f"{scratch}/silver", "txn_date")
    refresh_gold(spark, f"{scratch}/silver", f"{scratch}/gold")
    assert "networks" not in read_gold(spark, f"{scratch}/gold").columns
    got = {tuple(r) for r in weekly_gold(spark, f"{scratch}/gold").collect()}
    assert got == {
        (dt.date(2025, 3, 3), 8, 3, 3, 0, 3, 2.0),
        (dt.date(2025, 3, 10), 8, 1, 1, 0, 1, 1.0),
        (dt.date(2025, 3, 10), None, 1, 1, 0, 1, 1.0),
        (None, 8, 2, 2, 0, 2, 2.0),
    }
