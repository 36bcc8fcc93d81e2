"""The silver row of each branch case, read from real landed JSON files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from swaplake.functions.execution import whole_amount
from swaplake.operators.flatten import select_rename, to_silver
from swaplake.schemas import SILVER_COLUMNS
from swaplake.sources.landing import read_landing
from tests.landing_files import golden_tree

AT = dt.datetime(2024, 1, 1, 12, 0, 0)

# (network, id) -> (time, plan, pool_id, order_book_id, token, amount, swap_count)
EXPECTED = {
    ("net_a", 1): (dt.datetime(2023, 10, 28, 0), "pool", [11, 21], None, "AAA", 30, 2),
    ("net_a", 2): (dt.datetime(2023, 10, 28, 1), "order_book", None, [501, None], "BBB", 7, 2),
    ("net_a", 3): (dt.datetime(2023, 10, 28, 2), "pool", [31], [601, 602], "AAA", 5, 2),
    ("net_a", 4): (dt.datetime(2023, 10, 28, 3), "order_book", None, None, "BBB", 2, None),
    ("net_a", 5): (dt.datetime(2023, 10, 28, 4), "pool", [], None, None, None, 0),
    ("net_a", 6): (dt.datetime(2023, 10, 28, 5), "pool", None, None, None, None, None),
    ("net_a", 7): (None, "order_book", None, None, None, None, None),
    ("net_b", 1): (dt.datetime(2023, 10, 29, 0), "pool", [None, 41], None, "CCC", 8, 2),
}


@pytest.fixture()
def golden_bronze(spark, scratch):
    root = golden_tree(scratch)
    return read_landing(spark, root, "2023-10-28", lineage=True, at=AT)


def test_lineage_from_paths(golden_bronze):
    rows = golden_bronze.select("network", "txn_date", "load_timestamp", "input_file_name").collect()
    assert {r.network for r in rows} == {"net_a", "net_b"}
    assert {r.txn_date for r in rows} == {"2023-10-28"}
    assert {r.load_timestamp for r in rows} == {AT}
    assert all(r.input_file_name.endswith(f"unstructured_data/{r.network}/txn_date=2023-10-28/0/"
                                          f"{'a' if r.network == 'net_a' else 'b'}.json") for r in rows)


def test_silver_branch_cases(golden_bronze):
    silver = to_silver(golden_bronze)
    assert silver.columns == SILVER_COLUMNS
    got = {
        (r.network, r.transaction_id): (
            r.transaction_time, r.execution_plan, r.pool_id, r.order_book_id,
            r.protocol_fee_token, r.protocol_fee_amount, r.swap_count,
        )
        for r in silver.collect()
    }
    assert got == EXPECTED


def test_select_rename_keeps_payload(golden_bronze):
    sel = select_rename(golden_bronze)
    assert sel.columns[:4] == ["transaction_id", "customer_id", "date", "market_execution_json"]
    amounts = {r.transaction_id: (r.source_amount, r.destination_amount)
               for r in sel.where(F.col("network") == "net_a").collect()}
    assert amounts[1] == ("1000", "990")
    assert amounts[7] == (None, None)


def test_silver_plan_has_no_shuffle_and_no_python(golden_bronze):
    plan = to_silver(golden_bronze)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "text,value",
    [("12", 12), (" 42 ", 42), ("+5", 5), ("-3", -3), ("1.5", None), ("1e5", None), ("NaN", None),
     ("n/a", None), ("", None), ("9223372036854775807", 9223372036854775807),
     ("9223372036854775808", None), ("123456789012345678901234", None), (None, None)],
)
def test_whole_amount(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(whole_amount(F.col("t")).alias("v")).first().v == value


def test_bad_records_are_set_aside_and_the_others_reach_silver(spark, odd_tables, scratch):
    from swaplake.plans import inputs
    from swaplake.plans.landing_checks import bad_record_reasons, load_clean_records
    from swaplake.plans.silver import read_silver

    records = inputs.landing(spark, odd_tables)
    load_clean_records(records, f"{scratch}/silver", f"{scratch}/quarantine", f"{scratch}/staging")
    tagged = records.select("network", "id", bad_record_reasons().alias("reasons")).toPandas()
    bad = tagged["reasons"].map(len) > 0
    assert 0 < bad.sum() == spark.read.parquet(f"{scratch}/quarantine").count()
    silver = [(r.network, r.transaction_id) for r in read_silver(spark, f"{scratch}/silver").collect()]
    assert sorted(silver) == sorted(set(zip(tagged["network"][~bad], tagged["id"][~bad].astype(int))))
