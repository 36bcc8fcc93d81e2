"""Made-up silver rows for tests of stored tables."""

import datetime as dt

from swaplake.schemas import SILVER


def silver_row(key, customer, day, *, network="net_a", swaps=1, load=1):
    loaded = dt.datetime(2025, 4, load)
    return (key, customer, dt.datetime(2025, 3, 1), "pool", [key, None], None, "TOK", 5, swaps, network, day, loaded)


def silver_frame(spark, rows):
    return spark.createDataFrame(rows, SILVER)
