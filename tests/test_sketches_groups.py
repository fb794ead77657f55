"""Approximate answers against exact ones, and identity groups against a union-find."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.io import read_inputs
from starmart.plans.lines import priced_lines
from starmart.plans.mart import fact_orders


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approx_distinct_within_bounds(spark, base):
    est = {(r.region, r.order_year): r.est_customers for r in jobs.approx_distinct_customers_by_region(spark, base).collect()}
    exact = {(r.region, r.order_year): r.n_customers for r in jobs.distinct_customers_by_region(spark, base).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, base):
    t = read_inputs(spark, base)
    fact = fact_orders(t["sales"], t["customers"], t["products"])
    values = defaultdict(list)
    for r in fact.filter(F.col("category").isNotNull() & F.col("revenue").isNotNull()).select("category", "revenue").collect():
        values[r.category].append(r.revenue)
    for r in jobs.approx_revenue_quantiles_by_category(spark, base).collect():
        v = sorted(values[r.category])
        n = len(v)
        assert r.n_lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in v if x < got) + 1
            hi = sum(1 for x in v if x <= got)
            assert got in v
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters(spark, base):
    feed = spark.read.parquet(f"{base}/order_feed.parquet").filter(F.col("customer_id").isNotNull())
    counts = Counter({r.customer_id: r["count"] for r in feed.groupBy("customer_id").count().collect()})
    n = sum(counts.values())
    got = {r.customer_id: r.est_lines for r in jobs.approx_top_customers(spark, base).collect()}
    for c, k in counts.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.005 * n:
            assert c not in got
    for c, e in got.items():
        assert abs(e - counts[c]) <= 0.001 * n


def test_sample_is_repeatable(spark, base):
    a = sorted(tuple(r) for r in jobs.sampled_summary_by_region(spark, base).collect())
    b = sorted(tuple(r) for r in jobs.sampled_summary_by_region(spark, base).collect())
    assert a == b
    lines = priced_lines(read_inputs(spark, base)["sales"])
    n = lines.filter(F.col("region").isNotNull() & F.col("order_day").isNotNull()).count()
    sampled = sum(r[2] for r in a)
    assert abs(sampled - 0.01 * n) <= 5 * (0.01 * n) ** 0.5 + 5


def test_identity_groups_match_union_find(spark, base):
    rows = spark.read.parquet(f"{base}/customer_master.parquet").select("customer_id", "email").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_mail = defaultdict(set)
    for r in rows:
        if r.customer_id is None:
            continue
        parent.setdefault(r.customer_id, r.customer_id)
        if r.email is not None and r.email.strip().lower():
            by_mail[r.email.strip().lower()].add(r.customer_id)
    for ids in by_mail.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for c in parent:
        members[find(c)].append(c)
    want = {c: (min(members[find(c)]), len(members[find(c)])) for c in parent}
    got = {r.customer_id: (r.group_id, r.group_size) for r in jobs.customer_identity_groups(spark, base).collect()}
    assert got == want
