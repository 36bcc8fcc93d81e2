"""The next row of a large table in id order, without sorting it in one place."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES_PER_PARTITION = 8


def in_ranges(table: DataFrame, id_column: str) -> DataFrame:
    """Rows with their id ``range`` and whether they are its ``own``.

    Ids are cut into ranges of about equal size, a few for each shuffle
    partition.  The first row of each range is also given to the range before
    it (that of the first range to the last), as a row that is not its own.
    So within one range every own row finds the next row right behind it, and
    ``window`` functions over (range, own descending, id) reach it.  Ids are
    unique and not NULL; only the first id of each range comes to the driver.
    """
    spark = table.sparkSession
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = table.select(id_column).repartitionByRange(ranges, id_column)
    firsts = spread.groupBy(F.spark_partition_id()).agg(F.min(id_column).alias("first")).select("first").collect()
    cuts = np.sort(np.array([r["first"] for r in firsts], np.int64))

    def places(ids: pa.Array) -> pa.Array:
        values = ids.to_numpy(zero_copy_only=False)
        at = np.searchsorted(cuts, values, "right") - 1
        heads = cuts[at] == values
        return pa.array([[i, (i - 1) % len(cuts)] if head else [i] for i, head in zip(at.tolist(), heads)], pa.list_(pa.int32()))

    place = F.arrow_udf(places, "array<int>")
    return table.select("*", F.posexplode(place(id_column)).alias("copy", "range")).withColumn("own", F.col("copy") == 0).drop("copy")
