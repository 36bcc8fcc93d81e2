"""Gold measures on the branch cases; approximate reports against exact answers."""

import datetime as dt

from pyspark.sql import functions as F
from swaplake.plans import inputs, sketches


def test_approx_distinct_within_five_percent(spark, sf001):
    est = sketches.approx_distinct_customers_daily(spark, sf001)
    latest = inputs.latest(spark, sf001).where("customer_id IS NOT NULL AND transaction_time IS NOT NULL")
    from swaplake.functions.time import utc_day

    exact = latest.groupBy(utc_day(F.col("transaction_time")).alias("day"), "network").agg(
        F.count_distinct("customer_id").alias("exact"), F.count("*").alias("n")
    )
    joined = est.join(exact, ["day", "network"], "full_outer").collect()
    assert all(r.exact is not None and r.customers_estimate is not None for r in joined)
    assert all(abs(r.customers_estimate - r.exact) <= 0.05 * r.exact and r.transactions == r.n for r in joined)


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.token: r for r in sketches.approx_fee_quantiles(spark, sf001).collect()}
    latest = inputs.latest(spark, sf001).select(
        F.upper(F.trim("protocol_fee_token")).alias("token"), "protocol_fee_amount"
    ).where("token IS NOT NULL AND protocol_fee_amount IS NOT NULL")
    values = {}
    for r in latest.collect():
        values.setdefault(r.token, []).append(r.protocol_fee_amount)
    assert set(got) == set(values)
    for token, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[token].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[token], col)
            ranks = [i for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(1, 0.01 * n)


def test_top_pools_thresholds(spark, sf001):
    got = {(r.network, r.pool_id): r.split_swaps_estimate for r in sketches.approx_top_pools(spark, sf001).collect()}
    hops = inputs.latest(spark, sf001).select("network", F.explode("pool_id").alias("p")).where("p IS NOT NULL")
    counts = {(r.network, r.p): r["count"] for r in hops.groupBy("network", "p").count().collect()}
    totals = {}
    for (net, _), c in counts.items():
        totals[net] = totals.get(net, 0) + c
    for key, c in counts.items():
        share = c / totals[key[0]]
        if share >= 0.011:
            assert key in got
        if share < 0.009:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * totals[key[0]]


def test_sample_is_reproducible_and_by_key(spark, sf001):
    a = sketches.sampled_fee_audit(spark, sf001)
    b = sketches.sampled_fee_audit(spark, sf001)
    assert sorted(a.collect()) == sorted(b.collect())
    latest = inputs.latest(spark, sf001)
    half = latest.where(F.col("network") == "arbor")
    sub = sketches.key_sample(half, ["network", "transaction_id"], 0.01, 42)
    assert sub.exceptAll(a.where(F.col("network") == "arbor")).count() == 0
    assert 0 < a.count() <= latest.count()
