"""Namespaces and the typed silver table in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from swaplake.schemas import SILVER

# Layer namespaces and their descriptions.
LAYER_COMMENTS = (
    ("bronze", "Schema for transactional raw data in bronze layer"),
    ("silver", "Schema for transactional data in silver layer"),
    ("gold", "Schema for transactional data in gold layer"),
)


def layer_name(prefix: str, layer: str) -> str:
    return f"{prefix}_{layer}"


def create_layers(spark: SparkSession, prefix: str, location: str | None = None) -> None:
    """Create ``<prefix>_bronze``, ``_silver`` and ``_gold`` with their comments, if absent."""
    for layer, comment in LAYER_COMMENTS:
        where = f" LOCATION '{location.rstrip('/')}/{layer_name(prefix, layer)}.db'" if location else ""
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {layer_name(prefix, layer)} COMMENT '{comment}'{where}"
        )


def layer_report(spark: SparkSession, prefix: str) -> DataFrame:
    """One row per layer namespace with its stored comment."""
    rows = []
    for layer, _ in LAYER_COMMENTS:
        name = layer_name(prefix, layer)
        info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE SCHEMA {name}").collect()}
        rows.append((name, info.get("Comment")))
    return spark.createDataFrame(rows, "namespace string, comment string")


def create_silver_table(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the empty, typed silver table partitioned by folder day, if absent."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SILVER.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY (txn_date){where}"
    )


COLUMN_REPORT = StructType(
    [
        StructField("position", IntegerType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
        StructField("is_partition", BooleanType()),
    ]
)


def column_report(spark: SparkSession, name: str, declared: StructType = SILVER) -> DataFrame:
    """The table's columns from the catalog, listed in the declared order.

    A Parquet table stores its partition column last; the report restores the
    declared position.  Raises when the stored columns differ from the
    declared ones.
    """
    stored = {c.name: c for c in spark.catalog.listColumns(name)}
    if set(stored) != set(declared.fieldNames()):
        raise ValueError(f"{name} columns {sorted(stored)} differ from the declared schema")
    rows = [
        (i + 1, f.name, spark.table(name).schema[f.name].dataType.simpleString(), bool(stored[f.name].isPartition))
        for i, f in enumerate(declared.fields)
    ]
    return spark.createDataFrame(rows, COLUMN_REPORT)
