"""Table checks: distinct values, output sizing, schema gates and key discovery."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Output file count by total row count: up to 100,000 rows -> 1 file,
# up to 1,000,000 -> 3, up to 10,000,000 -> 5; beyond that one file per
# 2,000,000 rows, which continues the last tier.
FILE_COUNT_TIERS = ((100_000, 1), (1_000_000, 3), (10_000_000, 5))
ROWS_PER_FILE_BEYOND_TIERS = 2_000_000

#: A search for repeated keys first looks at one of this many parts of the value combinations.
PARTS = 64


class SchemaMismatch(ValueError):
    """A DataFrame's ordered columns differ from the declared sink schema."""


class KeyViolation(ValueError):
    """A merge source holds NULL or repeated keys."""


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, compared exactly, NULL included; no order."""
    return df.select(F.col(column).alias("value")).distinct()


def file_count_for(rows: int) -> int:
    """Number of output files for a table of ``rows`` rows."""
    for limit, files in FILE_COUNT_TIERS:
        if rows <= limit:
            return files
    return math.ceil(rows / ROWS_PER_FILE_BEYOND_TIERS)


def file_count_column(rows):
    """`file_count_for` as a Column expression over a row-count column."""
    c = F.col(rows) if isinstance(rows, str) else rows
    expr = F.ceil(c / F.lit(ROWS_PER_FILE_BEYOND_TIERS)).cast("int")
    for limit, files in reversed(FILE_COUNT_TIERS):
        expr = F.when(c <= limit, F.lit(files)).otherwise(expr)
    return expr


SCHEMA_REPORT = StructType(
    [
        StructField("position", IntegerType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
        StructField("expected_name", StringType()),
        StructField("expected_type", StringType()),
        StructField("matches", BooleanType()),
    ]
)


def schema_differences(actual: StructType, expected: StructType) -> list[tuple]:
    """Position-by-position comparison of names (case-sensitive) and types.

    Nullability is ignored, at every nesting level.
    """
    a = [(f.name, _type_text(f.dataType)) for f in actual.fields]
    e = [(f.name, _type_text(f.dataType)) for f in expected.fields]
    rows = []
    for i in range(max(len(a), len(e))):
        an, at = a[i] if i < len(a) else (None, None)
        en, et = e[i] if i < len(e) else (None, None)
        rows.append((i + 1, an, at, en, et, an is not None and an == en and at == et))
    return rows


def _type_text(t) -> str:
    return t.simpleString()


def schema_report(spark: SparkSession, df: DataFrame, expected: StructType) -> DataFrame:
    """One row per column position with the input's and the declared name and type."""
    return spark.createDataFrame(schema_differences(df.schema, expected), SCHEMA_REPORT)


def check_schema(df: DataFrame, expected: StructType) -> None:
    """Raise `SchemaMismatch` unless names, types and order match exactly."""
    bad = [r for r in schema_differences(df.schema, expected) if not r[5]]
    if bad:
        lines = ", ".join(f"#{p}: {n} {t} (expected {en} {et})" for p, n, t, en, et, _ in bad)
        raise SchemaMismatch(f"columns differ from the sink schema: {lines}")


def sized_write(
    df: DataFrame,
    path: str,
    *,
    partition_column: str | None = None,
    mode: str = "overwrite",
) -> int:
    """Write ``df`` as Parquet with a file count chosen from its row count.

    The rows are spread round-robin over ``file_count`` tasks, so every
    partition directory receives at most ``file_count`` files and no task
    holds more than its share, whatever the skew of the partition column.
    Returns the file count used.
    """
    files = file_count_for(df.count())
    writer = df.repartition(files).write.mode(mode)
    if partition_column is not None:
        writer = writer.partitionBy(partition_column)
    writer.parquet(path)
    return files


def checked_sized_write(
    df: DataFrame,
    path: str,
    expected: StructType,
    *,
    partition_column: str | None = None,
) -> int:
    """`check_schema` before any file is written, then `sized_write`."""
    check_schema(df, expected)
    return sized_write(df, path, partition_column=partition_column)


def _atomic(t) -> bool:
    return not isinstance(t, (ArrayType, StructType, MapType))


def candidate_columns(schema: StructType, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in schema.fields if _atomic(f.dataType) and f.name not in skip]


def is_unique(df: DataFrame, columns: Sequence[str]) -> bool:
    """True when no two rows agree on ``columns``: aggregates that are combined map-side.

    A small part of the value combinations is counted first.  Most column sets
    repeat there already, which settles them without a shuffle of all rows.
    """
    first = F.pmod(F.xxhash64(*columns), F.lit(PARTS)) == 0
    return not any(
        df.where(part).groupBy(*columns).count().where(F.col("count") > 1).limit(1).count() for part in (first, ~first)
    )


def discover_key(
    df: DataFrame,
    *,
    exclude: Sequence[str] = ("load_timestamp",),
    max_width: int = 3,
    rsd: float = 0.05,
    margin: float = 1.5,
) -> list[str] | None:
    """Narrowest set of columns that is NULL-free and unique over all rows.

    Candidates are columns of atomic type not in ``exclude``.  Among sets of
    equal width the one whose column positions come first lexicographically
    wins.  Returns None when no set of up to ``max_width`` columns qualifies,
    which is certain when two rows agree on every candidate column.

    One pass counts rows and NULLs and estimates each column's distinct
    values (HyperLogLog, no row expansion).  The estimates only prune: a set
    is tested when its columns' estimates, each inflated by ``margin`` (ten
    standard errors at the default precision), can reach the row count.
    Each tested set is settled exactly by one grouping job, in the order
    that decides ties, so the answer never rests on an estimate.
    """
    cols = candidate_columns(df.schema, exclude)
    if not cols:
        return None
    first = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(cols)],
        *[F.approx_count_distinct(F.col(c), rsd).alias(f"nd_{i}") for i, c in enumerate(cols)],
    ).first()
    n = first["n"]
    if n == 0:
        return None
    usable = [i for i, _ in enumerate(cols) if first[f"null_{i}"] == 0]
    upper = {i: first[f"nd_{i}"] * margin for i in usable}
    for i in usable:
        if upper[i] >= n and is_unique(df, [cols[i]]):
            return [cols[i]]
    if max_width < 2 or len(usable) < 2:
        return None
    # Two rows equal on every usable column defeat every set: one shuffle settles it.
    if not is_unique(df, [cols[i] for i in usable]):
        return None
    for width in range(2, max_width + 1):
        for s in itertools.combinations(usable, width):
            if math.prod(upper[i] for i in s) >= n and is_unique(df, [cols[i] for i in s]):
                return [cols[i] for i in s]
    return None


KEY_REPORT = StructType(
    [StructField("table_name", StringType()), StructField("key_columns", ArrayType(StringType()))]
)

ROW_COUNT_REPORT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
        StructField("file_count", IntegerType()),
    ]
)
