"""swaplake: token-swap lakehouse jobs on Apache Spark.

Daily drops of nested swap JSON land in a raw zone.  The package loads them
into a bronze table with file lineage, flattens them into a typed silver
transaction table that is upserted by key, and summarizes silver per day and
customer into gold.  The table operations behind that flow (partition
replacement, keyed upserts, key discovery, schema-checked writes, compaction
and clustering) work on any DataFrame stored as partitioned Parquet.
"""

__all__ = ["schemas"]
