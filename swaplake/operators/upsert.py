"""Keyed merge (upsert) into a partitioned Parquet table.

Semantics: a target row whose key matches a source row is replaced by that
row, all columns included, so it may move to another partition; unmatched
source rows are inserted; all other target rows stay.  Nothing is deleted.
NULL keys never match.

The merge runs as Spark jobs over the touched partitions only:

1. stage the source (cuts its lineage; later steps read it several times);
2. reject NULL or repeated source keys before anything is written;
3. find the touched partitions: those of the source, plus those holding
   target rows whose key is in the source (a matched key can move);
4. write ``target rows of touched partitions without a source key`` union
   ``source rows`` to a staging folder;
5. overwrite the touched partitions from staging, and empty any touched
   partition that ended up with no rows; a note in the table lets the next
   merge or replacement finish this step should it be stopped.

Without a transaction log this is not isolated: it assumes one writer, and a
reader may see a partition between steps 5's swaps.  Re-running a merge with
the same source gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaplake.operators.checks import KeyViolation
from swaplake.operators.partitions import (
    create_if_missing,
    finish_swaps,
    noted_swap,
    partition_last,
    read_partitioned,
    swap_partitions,
    table_columns,
    table_exists,
)
from swaplake.sources.fs import delete_own
from swaplake.sources.tables import is_path


@dataclass(frozen=True)
class MergeResult:
    """What a merge did: whether it created the table and which partitions it rewrote."""

    created: bool
    touched: tuple
    emptied: tuple
    source_rows: int


def check_keys(source: DataFrame, keys: Sequence[str]) -> int:
    """Fail with `KeyViolation` on NULL or repeated keys; return the row count.

    One aggregate job: counts per key are combined map-side, then summarized.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count_if(any_null).alias("null_keys"),
        F.count_if(F.col("n") > 1).alias("repeated"),
    ).first()
    if stats["null_keys"] or stats["repeated"]:
        raise KeyViolation(
            f"merge source has {stats['null_keys']} NULL key group(s) and "
            f"{stats['repeated']} repeated key(s); nothing was written"
        )
    return int(stats["rows"])


def has_keys(keys: Sequence[str], scope: str | None = None):
    """True for rows that can match: every key column is non-NULL, and ``scope``, an SQL condition, holds."""
    cond = F.lit(True) if scope is None else F.coalesce(F.expr(scope), F.lit(False))
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def join_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of ``rows`` to join a table with, sorted on both sides.

    Stored keys take a fraction of the memory that they need in a broadcast, so
    Spark would send many millions of them through the driver to every executor.
    """
    return rows.select(*keys).hint("merge")


def touched_partitions(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    partition_column: str,
    scope: str | None = None,
    gone: DataFrame | None = None,
) -> list:
    """Partition values the merge rewrites: the source's, plus those of matched target rows.

    The second set costs one scan of the target's key and partition columns
    and is skipped when the partition column is part of the key.  Only the
    distinct partition values (a handful of days) reach the driver.
    """
    values = source.select(partition_column)
    if partition_column not in keys or gone is not None:
        matched = target.where(has_keys(keys, scope)).select(*{*keys, partition_column}).join(
            join_keys(source if gone is None else gone, keys), list(keys), "left_semi"
        )
        values = values.unionByName(matched.select(partition_column))
    return [r[0] for r in values.distinct().collect()]


def rows_after_merge(
    current: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    partition_column: str,
    touched: Sequence,
    scope: str | None = None,
    gone: DataFrame | None = None,
) -> DataFrame:
    """New content of the touched partitions: target rows without a source key, plus the source.

    Only the touched partitions of the target are scanned (a partition
    filter on the bare column).  NULL-key target rows never match; they skip
    the join so that they do not all land in the one task owning the NULL
    key.
    """
    keys = list(keys)
    in_touched = current.where(
        F.col(partition_column).isin([v for v in touched if v is not None])
        | (F.col(partition_column).isNull() if None in touched else F.lit(False))
    )
    kept = (
        in_touched.where(has_keys(keys, scope))
        .join(join_keys(source if gone is None else gone, keys), keys, "left_anti")
        .unionByName(in_touched.where(~has_keys(keys, scope)))
    )
    return kept.unionByName(source.select(*current.columns))


def merge(
    source: DataFrame,
    target: str,
    keys: Sequence[str],
    partition_column: str,
    staging_dir: str,
    *,
    keys_checked: bool = False,
    scope: str | None = None,
    before: Callable[[DataFrame | None, DataFrame], None] | None = None,
    gone: DataFrame | None = None,
) -> MergeResult:
    """Upsert ``source`` into the partitioned table ``target`` (a name or a path).

    ``keys_checked=True`` skips the NULL and repeated key check (a shuffle of
    the source keys) for a source that is one row per non-NULL key by
    construction, such as the output of a latest-version reduction.
    ``scope`` is an SQL condition on target rows: those outside it match no
    source row and stay.  On the partition column it also prunes the search.

    ``gone`` holds the keys whose target rows give way, when these are not just
    the keys of the source: one that the source lacks is deleted.  It is read
    several times, so pass a stored table.

    ``before`` is called with the target (None if there is none yet) and the
    staged source right before the first partition changes.

    ``staging_dir`` is a folder on shared storage; the merge makes a fresh
    sub-folder there and removes only that sub-folder once it succeeded.
    A merge that was stopped can simply be run again.  Once it has begun to
    replace partitions, staging is the only full copy of them; it is kept, and
    the next merge or replacement first finishes the swap from there.
    """
    spark = source.sparkSession
    keys = list(keys)
    run_dir = f"{staging_dir.rstrip('/')}/merge-{uuid.uuid4().hex}"
    result = _merge_staged(spark, source, target, keys, partition_column, run_dir, keys_checked, scope, before, gone)
    # Staging is kept if any step failed: it holds the rows being swapped in.
    delete_own(spark, run_dir)
    return result


def _merge_staged(
    spark,
    source: DataFrame,
    target: str,
    keys: list[str],
    partition_column: str,
    run_dir: str,
    keys_checked: bool,
    scope: str | None,
    before: Callable[[DataFrame | None, DataFrame], None] | None,
    gone: DataFrame | None,
) -> MergeResult:
    finish_swaps(spark, target)
    src_path = f"{run_dir}/source"
    partition_last(source, partition_column).write.parquet(src_path)
    staged = spark.read.parquet(src_path)
    rows = staged.count() if keys_checked else check_keys(staged, keys)
    if not table_exists(spark, target):
        if before:
            before(None, staged)
        create_if_missing(staged, target, partition_column)
        parts = tuple(r[0] for r in staged.select(partition_column).distinct().collect())
        return MergeResult(True, parts, (), rows)
    if rows == 0 and gone is None:
        return MergeResult(False, (), (), 0)
    order = table_columns(spark, target)
    current = read_partitioned(spark, target, partition_column)
    touched = touched_partitions(current, staged, keys, partition_column, scope, gone)
    if not touched:
        return MergeResult(False, (), (), rows)
    merged_path = f"{run_dir}/merged"
    (
        rows_after_merge(current, staged, keys, partition_column, touched, scope, gone)
        .select(*order)
        .write.partitionBy(partition_column)
        .parquet(merged_path)
    )
    if before:
        before(current, staged)
    schema = current.select(*order).schema
    merged = spark.read.schema(schema).parquet(merged_path).select(*order)
    with noted_swap(spark, merged_path, schema, target, partition_column, touched):
        emptied = swap_partitions(merged, target, partition_column, touched)
    if not is_path(target):
        spark.catalog.refreshTable(target)
    return MergeResult(False, tuple(touched), emptied, rows)


def match_classes(target: DataFrame, source: DataFrame, keys: Sequence[str], partition_column: str) -> DataFrame:
    """Classify each non-NULL key of a merge: 'updated', 'inserted' or 'kept'.

    One full outer join of the distinct keys of both sides, carrying each
    side's partition value.
    """
    keys = list(keys)

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where(has_keys(keys)).groupBy(*keys).agg(F.max(partition_column).alias(name))

    t = side(target, "old_" + partition_column)
    s = side(source, "new_" + partition_column)
    both = t.withColumn("_t", F.lit(True)).join(s.withColumn("_s", F.lit(True)), keys, "full_outer")
    cls = (
        F.when(F.col("_t").isNotNull() & F.col("_s").isNotNull(), "updated")
        .when(F.col("_s").isNotNull(), "inserted")
        .otherwise("kept")
    )
    return both.select(*keys, cls.alias("class"), "old_" + partition_column, "new_" + partition_column)


def change_feed(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    partition_column: str,
) -> DataFrame:
    """What merging ``source`` would change, one row per source key.

    ``change`` is 'insert' (key not in the target), 'update' (some column of
    ``compare`` differs from a target row, NULLs equal) or 'same'; ``moved``
    is true when the key changes partition.  ``replaced`` holds the target rows
    that give way, with all their columns.
    """
    keys = list(keys)
    t = target.where(has_keys(keys)).select(
        *keys, *[F.col(c).alias(f"t_{c}") for c in compare], F.struct(*target.columns).alias("_t")
    )
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in compare])
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}"))
    joined = s.join(t.hint("merge"), keys, "left")
    per_key = joined.groupBy(*keys).agg(
        F.max(F.col("_t").isNotNull()).alias("found"),
        F.max(F.col("_t").isNotNull() & differs).alias("differs"),
        F.max(f"t_{partition_column}").alias("old"),
        F.max(f"s_{partition_column}").alias("new"),
        F.collect_list("_t").alias("replaced"),
    )
    change = F.when(~F.col("found"), "insert").when(F.col("differs"), "update").otherwise("same")
    return per_key.select(
        *keys,
        change.alias("change"),
        F.col("old").alias(f"old_{partition_column}"),
        F.col("new").alias(f"new_{partition_column}"),
        (F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new"))).alias("moved"),
        "replaced",
    )
