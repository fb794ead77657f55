"""The published star schema covers every clean order line once and keeps its keys unique."""

import os
from collections import Counter

import oracle
from starmart import jobs
from starmart.io import read_inputs
from starmart.plans.lines import priced_lines
from starmart.plans.star import publish_star

KEYS = {"customers": "customer_key", "products": "product_key", "calendar": "order_day"}


def test_joins_never_multiply_or_lose_lines(spark, data_dir, tmp_out):
    base = os.path.join(data_dir, "odd")
    inputs = [read_inputs(spark, base)[n] for n in ("sales", "customers", "products")]
    publish_star(*inputs, tmp_out)
    fact = publish_star(*inputs, tmp_out)
    lines = priced_lines(jobs.dedupe_sales_latest(spark, base))
    columns = ["order_id", "product_id", "order_day", "quantity", "revenue"]
    assert Counter(oracle.rows_of_spark(fact.select(columns))) == Counter(oracle.rows_of_spark(lines.select(columns)))
    for name, key in KEYS.items():
        table = spark.read.parquet(os.path.join(tmp_out, name))
        keys = [r[0] for r in table.select(key).collect()]
        assert len(keys) == len(set(keys)) and None not in keys
        assert {r[0] for r in fact.select(key).dropna().distinct().collect()} <= set(keys)
        assert name == "calendar" or keys.count("UNKNOWN") == 1

    # Keys are those of the customer groups and of the active products.
    group = {r.customer_id: r.group_id for r in jobs.customer_identity_groups(spark, base).collect()}
    active = {r.product_id for r in jobs.active_products(spark, base).collect()}
    wanted = {(r.order_id, r.product_id): (group.get(r.customer_id, "UNKNOWN"), r.product_id if r.product_id in active else "UNKNOWN") for r in lines.collect()}
    assert {(r.order_id, r.product_id): (r.customer_key, r.product_key) for r in fact.collect()} == wanted
