"""Exact medians, and fees valued by the rates that charges imply."""

import random
import statistics
from collections import defaultdict

import pytest

from swaplake.operators.quantiles import exact_median
from swaplake.plans.revenue import PROTOCOL_REVENUE_SQL, protocol_revenue
from tests.compare import duck


def test_medians_of_small_large_and_repetitive_groups(spark):
    rnd = random.Random(4)
    rows = [("one", 3.5), ("two", 1.0), ("two", 2.0), ("gap", None), (None, 1.0)]
    rows += [("large", rnd.random()) for _ in range(40_000)] + [("odd", rnd.random()) for _ in range(20_001)]
    rows += [("ties", float(rnd.randrange(3))) for _ in range(20_000)]
    groups = defaultdict(list)
    for key, value in rows:
        if key and value is not None:
            groups[key].append(value)
    got = exact_median(spark.createDataFrame(rows, "key string, value double"), ["key"], "value")
    assert {r.key: r.value for r in got.collect()} == {k: pytest.approx(statistics.median(v), rel=1e-12) for k, v in groups.items()}


def test_revenue_matches_sql(spark, sf001):
    want = {r[:2]: r[2:] for r in duck(sf001).execute(PROTOCOL_REVENUE_SQL).fetchall()}
    got = {tuple(r[:2]): tuple(r[2:]) for r in protocol_revenue(spark, sf001).collect()}
    assert any(revenue for *_, revenue in want.values())
    assert got == {k: (n, unpriced, pytest.approx(revenue, rel=1e-9)) for k, (n, unpriced, revenue) in want.items()}
