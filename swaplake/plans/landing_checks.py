"""Data-quality reports on the landing zone and the silver ledger."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from swaplake.functions import execution as X
from swaplake.functions.time import day_text_to_date, utc_day_of_epoch
from swaplake.operators.upsert import merge
from swaplake.plans import inputs
from swaplake.plans.silver import silver_source
from swaplake.schemas import RAW, SILVER_COLUMNS, SILVER_KEYS
from swaplake.sources.scratch import scratch_folder


def _m():
    return F.col("market_execution_json")
RECORD = ["network", "id", "customer_id", "date", X.PAYLOAD]


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landed in a folder day other than their UTC event day, per folder day and network."""
    rows = inputs.landing(spark, tables_dir).select(
        "txn_date",
        "network",
        F.date_diff(day_text_to_date(F.col("txn_date")), utc_day_of_epoch(F.col("date"))).alias("lag"),
        F.col("date").isNull().alias("undated"),
    )
    return rows.groupBy("txn_date", "network").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("lag") > 0).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("early_rows"),
        F.count_if("undated").alias("undated_rows"),
        F.coalesce(F.max(F.when(F.col("lag") > 0, F.col("lag"))), F.lit(0)).cast("int").alias("max_days_late"),
    )


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landed more than once, in one file or across files (NULLs compare equal)."""
    rows = inputs.landing(spark, tables_dir)
    grouped = rows.groupBy(*RECORD).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_path").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "network", "id", "customer_id", "date", "copies", "files", "first_landed", "last_landed"
    )


def corrected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions delivered again with a changed payload, and the folder days holding them.

    The first aggregate collapses exact versions (map-side, so repeats never
    cross the network twice); the second counts versions per key.
    """
    rows = inputs.landing(spark, tables_dir).where(F.col("id").isNotNull())
    versions = rows.groupBy(*RECORD).agg(
        F.min("txn_date").alias("first_day"),
        F.max("txn_date").alias("last_day"),
        F.max("landed_at").alias("landed"),
    )
    per_key = versions.groupBy("network", "id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("first_day").alias("first_txn_date"),
        F.max("last_day").alias("last_txn_date"),
        F.max("landed").alias("last_landed"),
    )
    return per_key.where(F.col("versions") >= 2)


def bad_record_reasons() -> F.Column:
    """Reasons a landed record cannot load cleanly, in a fixed order."""
    fee_text = X.first_fee(_m())["amount"]
    checks = [
        (F.col("id").isNull(), "null_id"),
        (F.col("customer_id").isNull(), "null_customer"),
        (F.col("date").isNull(), "null_date"),
        (_m().isNull(), "null_payload"),
        (X.is_bad_amount(fee_text), "bad_fee_amount"),
        ((F.col("network") == "") | (F.col("txn_date") == ""), "bad_path"),
    ]
    tagged = F.array(*[F.when(cond, F.lit(tag)) for cond, tag in checks])
    return F.filter(tagged, lambda r: r.isNotNull())


def quarantined_records(records: DataFrame) -> DataFrame:
    """Landing rows with at least one reason, repeats kept."""
    tagged = records.select("*", bad_record_reasons().alias("reasons"))
    return tagged.where(F.array_size("reasons") > 0)


def load_clean_records(records: DataFrame, silver: str, quarantine: str, staging_dir: str) -> None:
    """Write bad landing rows with their reasons to the new table ``quarantine`` and upsert the others into ``silver``."""
    quarantined_records(records).write.parquet(quarantine)
    latest, _ = silver_source(records.where(F.array_size(bad_record_reasons()) == 0))
    merge(latest, silver, list(SILVER_KEYS), "txn_date", staging_dir, keys_checked=True)


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records set aside from the silver step, with their reasons."""
    silver, quarantine, staging = (scratch_folder(spark, name) for name in ("silver", "quarantine", "staging"))
    load_clean_records(inputs.landing(spark, tables_dir), silver, quarantine, staging)
    return spark.read.parquet(quarantine).select("file_path", "id", "customer_id", "date", "reasons")


def silver_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose (network, transaction_id) appears nowhere in the landing zone.

    A NULL id matches nothing, so such rows are always listed.
    """
    landed = inputs.landing(spark, tables_dir).select(
        "network", F.col("id").alias("transaction_id")
    ).where(F.col("transaction_id").isNotNull())
    ledger = inputs.ledger(spark, tables_dir)
    keyed = ledger.where(F.col("network").isNotNull() & F.col("transaction_id").isNotNull())
    unkeyed = ledger.where(F.col("network").isNull() | F.col("transaction_id").isNull())
    orphans = keyed.join(landed.distinct(), ["network", "transaction_id"], "left_anti")
    return orphans.unionByName(unkeyed).select(*SILVER_COLUMNS)


DRIFT_COLUMNS = (
    "customer_id",
    "transaction_time",
    "execution_plan",
    "pool_id",
    "order_book_id",
    "protocol_fee_token",
    "protocol_fee_amount",
    "swap_count",
    "txn_date",
)


def ledger_landing_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver column, how many ledger rows disagree with the latest landed version.

    One join on the key and one aggregate produce a single wide row, which is
    unpivoted to one row per column.
    """
    ledger = inputs.ledger(spark, tables_dir).where(F.col("transaction_id").isNotNull())
    latest = inputs.latest(spark, tables_dir)
    left = ledger.select("network", "transaction_id", *[F.col(c).alias(f"l_{c}") for c in DRIFT_COLUMNS])
    right = latest.select("network", "transaction_id", *[F.col(c).alias(f"r_{c}") for c in DRIFT_COLUMNS])
    pairs = left.join(right, ["network", "transaction_id"])
    wide = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        *[
            F.count_if(~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))).alias(c)
            for c in DRIFT_COLUMNS
        ],
    )
    return wide.unpivot("pairs", list(DRIFT_COLUMNS), "column_name", "differing").select(
        "column_name", "pairs", "differing"
    )


def event_transaction_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type, how many market events find the transaction they refer to.

    Two left joins against distinct landing keys: one on (network, id) for the
    match, one on (network, id, customer_id) for the customer check.
    """
    events = inputs.market_events(spark, tables_dir)
    landed = inputs.landing(spark, tables_dir).where(F.col("id").isNotNull())
    keys = landed.select("network", F.col("id").alias("transaction_id")).distinct().withColumn("found", F.lit(True))
    custs = (
        landed.where(F.col("customer_id").isNotNull())
        .select("network", F.col("id").alias("transaction_id"), "customer_id")
        .distinct()
        .withColumn("same_customer", F.lit(True))
    )
    # Events without a transaction id never match; joining them would send every
    # such row to the one task that owns the NULL key, so they bypass the joins.
    referring = events.where(F.col("transaction_id").isNotNull())
    joined = (
        referring.join(keys, ["network", "transaction_id"], "left")
        .join(custs, ["network", "transaction_id", "customer_id"], "left")
        .unionByName(
            events.where(F.col("transaction_id").isNull())
            .withColumn("found", F.lit(None).cast("boolean"))
            .withColumn("same_customer", F.lit(None).cast("boolean"))
        )
    )
    refers = F.col("transaction_id").isNotNull()
    matched = refers & F.col("found").isNotNull()
    return joined.groupBy(F.col("eventType").alias("event_type")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(refers).alias("referring"),
        F.count_if(matched).alias("matched"),
        F.count_if(matched & F.col("customer_id").isNotNull() & F.col("same_customer").isNull()).alias(
            "customer_mismatch"
        ),
    )


def market_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market events per UTC day and event type, with distinct customers and amount total."""
    from swaplake.functions.time import utc_day

    events = inputs.market_events(spark, tables_dir)
    return events.groupBy(
        utc_day(F.col("event_time")).alias("day"), F.col("eventType").alias("event_type")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").alias("amount_total"),
    )


def fee_charge_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder day and network, transactions with a protocol fee that were never charged, and the reverse.

    Charges are summed per transaction before the join, so each transaction
    meets one row, however often it was charged.
    """
    latest = inputs.latest(spark, tables_dir).select(
        "network", "transaction_id", "txn_date", F.col("protocol_fee_token").isNotNull().alias("has_fee")
    )
    events = inputs.market_events(spark, tables_dir)
    charges = (
        events.where((F.lower("eventType") == "feecharged") & F.col("transaction_id").isNotNull())
        .groupBy("network", "transaction_id")
        .agg(F.sum("amount").alias("amount"), F.lit(True).alias("charged"))
    )
    charged = F.col("charged").isNotNull()
    return (
        latest.join(charges, ["network", "transaction_id"], "left")
        .groupBy("txn_date", "network")
        .agg(
            F.count_if("has_fee").alias("fee_transactions"),
            F.count_if(F.col("has_fee") & ~charged).alias("uncharged"),
            F.count_if(~F.col("has_fee") & charged).alias("charged_without_fee"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("charged_amount"),
        )
    )


def _element(kind: DataType) -> DataType:
    """The type inside any lists around it."""
    return _element(kind.elementType) if isinstance(kind, ArrayType) else kind


def _any_struct(kind: DataType, value: Column, test: Callable[[Column], Column]) -> Column:
    """Whether ``test`` holds for the struct ``value``, or for any struct in the lists it is made of."""
    if isinstance(kind, ArrayType):
        return F.exists(value, lambda item: _any_struct(kind.elementType, item, test))
    return test(value)


def filled_fields(schema: StructType) -> Iterator[tuple[str, Column]]:
    """Each field at any depth of ``schema``, as a dotted name, and whether a row fills it anywhere.

    Lists leave no mark in the name.  An empty struct, list or text is a value.
    """

    def walk(fields: StructType, above: str, in_any: Callable[[Callable[[Column], Column]], Column]):
        for field in fields:
            name, kind = field.name, field.dataType
            yield above + name, in_any(lambda row, name=name: row[name].isNotNull())
            if isinstance(_element(kind), StructType):
                yield from walk(
                    _element(kind),
                    f"{above}{name}.",
                    lambda test, name=name, kind=kind: in_any(lambda row: _any_struct(kind, row[name], test)),
                )

    yield from walk(schema, "", lambda test: test(F.struct(*schema.fieldNames())))


def field_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many landed records of each folder day fill each field, at any depth of the record.

    All fields are counted in one pass; only one row of counts per day and task is shuffled.
    """
    names, tests = zip(*filled_fields(RAW))
    counts = inputs.landing(spark, tables_dir).groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.array(*[F.count_if(test) for test in tests]).alias("filled"),
    )
    fields = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("field"), F.col("filled"))
    return counts.select("txn_date", "records", F.inline(fields).alias("field", "filled")).select(
        "txn_date", "field", "records", "filled"
    )


# Reference SQL (DuckDB) for the data-quality reports.
FEE_CHARGE_RECONCILIATION_SQL = inputs.LANDING_VIEWS_SQL + """
, c AS (SELECT l.txn_date, l.network, l.transaction_id, l.protocol_fee_token IS NOT NULL AS fee, e.event_id, e.amount
        FROM latest l LEFT JOIN market_events e ON e.network = l.network AND e.transaction_id = l.transaction_id
         AND lower(e.eventType) = 'feecharged')
SELECT txn_date, network, count(DISTINCT transaction_id) FILTER (WHERE fee) AS fee_transactions,
       count(DISTINCT transaction_id) FILTER (WHERE fee AND event_id IS NULL) AS uncharged,
       count(DISTINCT transaction_id) FILTER (WHERE NOT fee AND event_id IS NOT NULL) AS charged_without_fee,
       coalesce(sum(amount), 0) AS charged_amount
FROM c GROUP BY ALL
"""

FIELD_COVERAGE_BY_DAY_SQL = inputs.LANDING_VIEWS_SQL + """
, r AS (SELECT txn_date, id, customer_id, date, m, coalesce(m.protocol_fees, []) AS fees,
          coalesce(m.pool.protocol_fees, []) AS pool_fees, coalesce(m.pool.split_swaps, []) AS splits,
          flatten(list_transform(coalesce(m.pool.split_swaps, []), lambda s: coalesce(s.swap_route, []))) AS hops,
          coalesce(m.hybrid.SplitSwapResults, []) AS results FROM rec),
f AS (SELECT txn_date, {
  'id': id IS NOT NULL, 'customer_id': customer_id IS NOT NULL, 'date': date IS NOT NULL,
  'market_execution_json': m IS NOT NULL,
  'market_execution_json.source_amount': m.source_amount IS NOT NULL,
  'market_execution_json.destination_amount': m.destination_amount IS NOT NULL,
  'market_execution_json.protocol_fees': m.protocol_fees IS NOT NULL,
  'market_execution_json.protocol_fees.token': len(list_filter(fees, lambda x: x.token IS NOT NULL)) > 0,
  'market_execution_json.protocol_fees.amount': len(list_filter(fees, lambda x: x.amount IS NOT NULL)) > 0,
  'market_execution_json.pool': m.pool IS NOT NULL,
  'market_execution_json.pool.split_swaps': m.pool.split_swaps IS NOT NULL,
  'market_execution_json.pool.split_swaps.swap_route': len(list_filter(splits, lambda x: x.swap_route IS NOT NULL)) > 0,
  'market_execution_json.pool.split_swaps.swap_route.pool_id': len(list_filter(hops, lambda x: x.pool_id IS NOT NULL)) > 0,
  'market_execution_json.pool.protocol_fees': m.pool.protocol_fees IS NOT NULL,
  'market_execution_json.pool.protocol_fees.token': len(list_filter(pool_fees, lambda x: x.token IS NOT NULL)) > 0,
  'market_execution_json.pool.protocol_fees.amount': len(list_filter(pool_fees, lambda x: x.amount IS NOT NULL)) > 0,
  'market_execution_json.hybrid': m.hybrid IS NOT NULL,
  'market_execution_json.hybrid.SplitSwapResults': m.hybrid.SplitSwapResults IS NOT NULL,
  'market_execution_json.hybrid.SplitSwapResults.order_book_filled_order_ids':
    len(list_filter(results, lambda x: x.order_book_filled_order_ids IS NOT NULL)) > 0} AS tests FROM r),
e AS (SELECT txn_date, unnest(map_entries(CAST(to_json(tests) AS MAP(VARCHAR, BOOLEAN)))) AS t FROM f)
SELECT txn_date, t.key AS field, count(*) AS records, count(*) FILTER (WHERE t.value) AS filled FROM e GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = inputs.LANDING_VIEWS_SQL + """
, r AS (SELECT txn_date, network, date,
          TRY_CAST(txn_date AS DATE) - (DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER)) AS lag
        FROM rec)
SELECT txn_date, network, count(*) AS total_rows,
  count(*) FILTER (WHERE lag > 0) AS late_rows,
  count(*) FILTER (WHERE lag < 0) AS early_rows,
  count(*) FILTER (WHERE date IS NULL) AS undated_rows,
  CAST(coalesce(max(lag) FILTER (WHERE lag > 0), 0) AS INTEGER) AS max_days_late
FROM r GROUP BY ALL
"""

REDELIVERED_RECORDS_SQL = inputs.LANDING_VIEWS_SQL + """
SELECT network, id, customer_id, date, count(*) AS copies, count(DISTINCT file_path) AS files,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM rec GROUP BY network, id, customer_id, date, m HAVING count(*) > 1
"""

CORRECTED_RECORDS_SQL = inputs.LANDING_VIEWS_SQL + """
, v AS (SELECT network, id, customer_id, date, m, min(txn_date) AS d0, max(txn_date) AS d1,
               max(landed_at) AS l FROM rec WHERE id IS NOT NULL GROUP BY ALL)
SELECT network, id, count(*) AS versions, min(d0) AS first_txn_date, max(d1) AS last_txn_date,
       max(l) AS last_landed
FROM v GROUP BY network, id HAVING count(*) >= 2
"""

QUARANTINE_BAD_RECORDS_SQL = inputs.LANDING_VIEWS_SQL + """
, r AS (SELECT file_path, transaction_id AS id, customer_id, date, list_filter([
          CASE WHEN transaction_id IS NULL THEN 'null_id' END,
          CASE WHEN customer_id IS NULL THEN 'null_customer' END,
          CASE WHEN date IS NULL THEN 'null_date' END,
          CASE WHEN m IS NULL THEN 'null_payload' END,
          CASE WHEN fee_text IS NOT NULL AND protocol_fee_amount IS NULL THEN 'bad_fee_amount' END,
          CASE WHEN network = '' OR txn_date = '' THEN 'bad_path' END], lambda x: x IS NOT NULL) AS reasons
        FROM flat)
SELECT * FROM r WHERE len(reasons) > 0
"""

SILVER_ORPHANS_SQL = inputs.LANDING_VIEWS_SQL + """
SELECT * FROM swap_ledger l
WHERE NOT EXISTS (SELECT 1 FROM rec r WHERE r.network = l.network AND r.id = l.transaction_id)
"""

LEDGER_LANDING_DRIFT_SQL = inputs.LANDING_VIEWS_SQL + """
, p AS (SELECT l.customer_id AS l1, r.customer_id AS r1, l.transaction_time AS l2, r.transaction_time AS r2,
               l.execution_plan AS l3, r.execution_plan AS r3, l.pool_id AS l4, r.pool_id AS r4,
               l.order_book_id AS l5, r.order_book_id AS r5, l.protocol_fee_token AS l6,
               r.protocol_fee_token AS r6, l.protocol_fee_amount AS l7, r.protocol_fee_amount AS r7,
               l.swap_count AS l8, r.swap_count AS r8, l.txn_date AS l9, r.txn_date AS r9
        FROM swap_ledger l JOIN latest r
          ON l.network = r.network AND l.transaction_id = r.transaction_id)
SELECT column_name, pairs, differing FROM (
  SELECT 'customer_id' AS column_name, count(*) AS pairs, count(*) FILTER (WHERE l1 IS DISTINCT FROM r1) AS differing FROM p
  UNION ALL SELECT 'transaction_time', count(*), count(*) FILTER (WHERE l2 IS DISTINCT FROM r2) FROM p
  UNION ALL SELECT 'execution_plan', count(*), count(*) FILTER (WHERE l3 IS DISTINCT FROM r3) FROM p
  UNION ALL SELECT 'pool_id', count(*), count(*) FILTER (WHERE l4 IS DISTINCT FROM r4) FROM p
  UNION ALL SELECT 'order_book_id', count(*), count(*) FILTER (WHERE l5 IS DISTINCT FROM r5) FROM p
  UNION ALL SELECT 'protocol_fee_token', count(*), count(*) FILTER (WHERE l6 IS DISTINCT FROM r6) FROM p
  UNION ALL SELECT 'protocol_fee_amount', count(*), count(*) FILTER (WHERE l7 IS DISTINCT FROM r7) FROM p
  UNION ALL SELECT 'swap_count', count(*), count(*) FILTER (WHERE l8 IS DISTINCT FROM r8) FROM p
  UNION ALL SELECT 'txn_date', count(*), count(*) FILTER (WHERE l9 IS DISTINCT FROM r9) FROM p)
"""

EVENT_TRANSACTION_MATCH_SQL = inputs.LANDING_VIEWS_SQL + """
, k AS (SELECT DISTINCT network, id FROM rec WHERE id IS NOT NULL),
c AS (SELECT DISTINCT network, id, customer_id FROM rec WHERE id IS NOT NULL AND customer_id IS NOT NULL),
e AS (SELECT e.eventType, e.transaction_id IS NOT NULL AS refers,
             k.id IS NOT NULL AS matched,
             k.id IS NOT NULL AND e.customer_id IS NOT NULL AND c.id IS NULL AS mismatch
      FROM market_events e
      LEFT JOIN k ON k.network = e.network AND k.id = e.transaction_id
      LEFT JOIN c ON c.network = e.network AND c.id = e.transaction_id AND c.customer_id = e.customer_id)
SELECT eventType AS event_type, count(*) AS events, count(*) FILTER (WHERE refers) AS referring,
       count(*) FILTER (WHERE matched) AS matched, count(*) FILTER (WHERE mismatch) AS customer_mismatch
FROM e GROUP BY eventType
"""

MARKET_EVENT_TYPE_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch(event_time) / 86400) AS INTEGER) AS day,
       eventType AS event_type, count(*) AS events, count(DISTINCT customer_id) AS customers,
       sum(amount) AS amount_total
FROM market_events GROUP BY ALL
"""
