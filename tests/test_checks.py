"""File-count tiers, schema gates, key discovery and distinct values."""

import pytest

from swaplake.operators.checks import (
    SchemaMismatch,
    check_schema,
    checked_sized_write,
    discover_key,
    distinct_values,
    file_count_for,
    is_unique,
    schema_differences,
)
from swaplake.schemas import SILVER


@pytest.mark.parametrize(
    "rows,files",
    [(0, 1), (100_000, 1), (100_001, 3), (1_000_000, 3), (1_000_001, 5), (10_000_000, 5), (10_000_001, 6),
     (20_000_000, 10)],
)
def test_file_count_tiers(rows, files):
    assert file_count_for(rows) == files


def test_file_count_column_agrees(spark):
    from swaplake.operators.checks import file_count_column

    values = [0, 100_000, 100_001, 1_000_000, 1_000_001, 10_000_000, 10_000_001, 55_555_555]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = [r.f for r in df.select(file_count_column("n").alias("f")).collect()]
    assert got == [file_count_for(v) for v in values]


def silver_frame(spark, cols=None):
    return spark.createDataFrame([], SILVER).select(*(cols or SILVER.fieldNames()))


@pytest.mark.parametrize(
    "change",
    ["reorder", "rename", "recase", "retype", "missing", "extra"],
)
def test_schema_gate_rejects(spark, scratch, change):
    from pyspark.sql import functions as F

    df = silver_frame(spark)
    if change == "reorder":
        df = df.select(*reversed(df.columns))
    elif change == "rename":
        df = df.withColumnRenamed("swap_count", "swaps")
    elif change == "recase":
        df = df.withColumnRenamed("network", "Network")
    elif change == "retype":
        df = df.withColumn("swap_count", F.col("swap_count").cast("bigint"))
    elif change == "missing":
        df = df.drop("load_timestamp")
    else:
        df = df.withColumn("extra", F.lit(1))
    with pytest.raises(SchemaMismatch):
        checked_sized_write(df, f"{scratch}/out", SILVER, partition_column="txn_date")
    import os

    assert not os.path.exists(f"{scratch}/out")


def test_schema_gate_ignores_nullability(spark):
    from pyspark.sql.types import StructField, StructType

    strict = StructType([StructField(f.name, f.dataType, False) for f in SILVER.fields])
    check_schema(silver_frame(spark), strict)
    assert all(r[5] for r in schema_differences(SILVER, strict))


def test_discover_key_prefers_narrow_and_early(spark):
    df = spark.createDataFrame(
        [(1, 1, "a", 1), (1, 2, "b", 1), (2, 1, "c", 1), (2, 2, "d", 2)], "a int, b int, c string, d int"
    )
    assert discover_key(df) == ["c"]
    assert discover_key(df.drop("c")) == ["a", "b"]


def test_discover_key_none_with_identical_rows_or_nulls(spark):
    dup = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "a int, b string")
    assert discover_key(dup) is None
    nulls = spark.createDataFrame([(None, 1), (2, 1)], "a int, b int")
    assert discover_key(nulls) is None


def test_discover_key_skips_nested_and_excluded(spark):
    df = spark.createDataFrame([(1, [1], 5), (1, [2], 6)], "a int, arr array<int>, load_timestamp int")
    assert discover_key(df) is None


def test_discover_key_width_three(spark):
    import itertools

    data = [(a, b, c, 0) for a, b, c in itertools.product(range(2), range(2), range(2))]
    df = spark.createDataFrame(data, "a int, b int, c int, z int")
    assert discover_key(df) == ["a", "b", "c"]


def test_distinct_values_keep_case_and_null(spark):
    df = spark.createDataFrame([("x",), ("X",), (None,), ("x",), (None,)], "e string")
    assert sorted(distinct_values(df, "e").collect(), key=str) == sorted(
        [("x",), ("X",), (None,)], key=str
    )


def test_one_repeated_combination_is_found_in_any_part_of_the_values(spark):
    rows = spark.range(200).selectExpr("id AS a", "id % 7 AS b")
    assert is_unique(rows, ["a", "b"])
    for repeated in (0, 50, 150):
        assert not is_unique(rows.union(rows.where(f"a = {repeated}")), ["a", "b"])
