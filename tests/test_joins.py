from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.operators.joins import HotKeys, find_hot_keys, lookup_join

keys = st.sampled_from(["a", "b", "c", None])


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_salting_keeps_the_result(spark):
    # Made-up rows: one key holds most of the left side, and a null key.
    left = spark.createDataFrame([(i, "hot" if i % 3 else ("cold" if i % 2 else None)) for i in range(300)], "id int, k string")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "k string, v int")
    plain = lookup_join(left, right, "k")
    hot = find_hot_keys(left, ["k"], fraction=1.0)["k"]
    assert "hot" in hot.buckets
    salted = lookup_join(left, right, "k", hot=hot)
    assert _rows(plain) == _rows(salted)
    assert salted.columns == ["id", "k", "v"]
    forced = lookup_join(left, right, "k", hot=HotKeys({"hot": 5, "cold": 3}, null_buckets=4))
    assert _rows(forced) == _rows(plain)


@settings(max_examples=15, deadline=None)
@given(st.lists(keys, max_size=12), st.lists(keys, max_size=6))
def test_lookup_join_matches_nested_loop(spark, lk, rk):
    left = spark.createDataFrame([(i, k) for i, k in enumerate(lk)], "id int, k string")
    right = spark.createDataFrame([(k, j) for j, k in enumerate(rk)], "k string, v int")
    expected = Counter()
    for i, a in enumerate(lk):
        matches = [j for j, b in enumerate(rk) if a == b]
        for j in matches or [None]:
            expected[(i, a, j)] += 1
    got = lookup_join(left, right, "k", hot=HotKeys({"a": 3}, null_buckets=2))
    assert _rows(got) == expected


def test_clashing_columns_get_suffixes(spark):
    left = spark.createDataFrame([(1, "x")], "k int, name string")
    right = spark.createDataFrame([(1, "y")], "k int, name string")
    assert lookup_join(left, right, "k").columns == ["k", "name_x", "name_y"]


def test_fact_with_forced_salting_equals_plain_fact(spark, data_dir):
    import os

    import oracle
    from starmart.io import read_parquet_table
    from starmart.plans import mart

    base = os.path.join(data_dir, "odd")
    sales = read_parquet_table(spark, base, "order_feed")
    customers = read_parquet_table(spark, base, "customer_master")
    products = read_parquet_table(spark, base, "product_catalog")
    hot = find_hot_keys(sales, ["customer_id", "product_id"], fraction=1.0, min_share=0.005)
    assert hot["customer_id"].buckets and hot["product_id"].buckets
    salted = mart.fact_orders(sales, customers, products, hot_keys=hot)
    plain = mart.fact_orders(sales, customers, products)
    assert Counter(oracle.rows_of_spark(salted)) == Counter(oracle.rows_of_spark(plain))
