"""Edge cases of the mart on small hand-made tables (all values invented for the test)."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.plans import mart
from starmart.plans.refresh import build_mart

CUSTOMERS = [
    ("cust1", "One", "2024-12-31"),
    ("cust2", "Two", "2025-01-02"),
    ("cust3", "Three", "junk"),
    (None, "Walk-in", "2024-01-01"),
]
PRODUCTS = [
    ("item1", "Anvil", "Tools", 4.0, 10.0, "TRUE"),
    ("item2", "Bolt", "Parts", 0.5, 0.0, "true"),
    ("item3", "Crate", "Parts", 2.0, 5.0, "FALSE"),
    ("item4", "Drill", "Tools", 3.0, 8.0, "1"),
]
SALES = [
    ("sale1", "cust1", "item1", "2024-03-31", 2, 10.0, 0.25, "N", "ra"),
    ("sale2", "cust1", "item1", "2024-04-01", 1, 10.0, 0.30, "N", "ra"),
    ("sale3", "cust2", "item3", "2024-04-02", 3, 5.0, 0.0, "S", "rb"),
    ("sale4", "cust9", "item2", "2024-02-30", 1, 1.015, 0.0, "S", "rb"),
    ("sale5", None, "item1", "2024-04-03", 1, 10.0, 1.0, "N", "ra"),
    ("sale6", "cust3", "item1", "2024-04-04", 1, 10.0, None, None, "rb"),
    (None, "cust1", "item4", "2024-04-05", 1, 8.0, 0.05, "N", "ra"),
]
SALES_SCHEMA = "order_id string, customer_id string, product_id string, order_date string, quantity bigint, unit_price double, discount double, region string, sales_rep string"
AS_OF = dt.datetime(2025, 1, 1, 6, 0, 0)


@pytest.fixture()
def inputs(spark):
    return {
        "sales": spark.createDataFrame(SALES, SALES_SCHEMA),
        "customers": spark.createDataFrame(CUSTOMERS, "customer_id string, customer_name string, join_date string"),
        "products": spark.createDataFrame(
            PRODUCTS, "product_id string, product_name string, category string, cost_price double, list_price double, is_active string"
        ),
    }


def test_fact_measures(inputs):
    fact = mart.fact_orders(inputs["sales"], inputs["customers"], inputs["products"])
    got = {r.order_id: (r.revenue, r.cost, r.gross_profit, r.profit_margin_pct, r.high_discount) for r in fact.collect()}
    assert got["sale1"] == (15.0, 8.0, 7.0, 46.67, False)
    assert got["sale2"] == (7.0, 4.0, 3.0, 42.86, True)
    assert got["sale3"] == (15.0, None, None, None, False)
    assert got["sale4"] == (1.01, 0.5, 0.51, 50.74, False)
    assert got["sale5"] == (0.0, 4.0, -4.0, None, True)
    assert got["sale6"] == (None, 4.0, None, None, False)
    assert got[None] == (7.6, None, None, None, False)
    walk_in = [r for r in fact.collect() if r.order_id == "sale5"][0]
    assert walk_in.customer_name == "Walk-in"
    assert fact.count() == len(SALES)


def test_summaries(inputs):
    fact = mart.fact_orders(inputs["sales"], inputs["customers"], inputs["products"])
    region = [tuple(r) for r in mart.summary_by_region(fact).collect()]
    assert region == [("N", 2024, 1, 1, 15.0, 7.0, 0.25), ("N", 2024, 2, 2, 14.6, -1.0, 0.45), ("S", 2024, 2, 1, 15.0, 0.0, 0.0)]
    product = [tuple(r) for r in mart.summary_by_product(fact).collect()]
    assert product == [("Anvil", "Tools", 5, 22.0, 6.0, 44.76), ("Bolt", "Parts", 1, 1.01, 0.51, 50.74)]
    rep = [tuple(r) for r in mart.summary_by_rep(fact).collect()]
    assert rep == [("ra", "N", 3, 29.6, 6.0), ("rb", "S", 2, 16.01, 0.51)]


def test_dimensions(inputs):
    dims = {r.customer_id: r.customer_tenure_days for r in mart.dim_customers(inputs["customers"], AS_OF).collect()}
    assert dims == {"cust1": 1, "cust2": -1, "cust3": None, None: 366}
    prods = {r.product_id: r.margin_pct for r in mart.dim_products(inputs["products"]).collect()}
    assert prods == {"item1": 60.0, "item2": None}


def test_duplicate_dimension_keys_multiply_rows(spark, inputs):
    customers = inputs["customers"].unionByName(inputs["customers"].filter("customer_id = 'cust1'"))
    fact = mart.fact_orders(inputs["sales"], customers, inputs["products"])
    assert fact.count() == len(SALES) + 3


def test_nan_discount_is_missing(spark, inputs):
    sales = spark.createDataFrame([("s", "cust1", "item1", "2024-01-01", 1, 10.0, float("nan"), "N", "ra")], SALES_SCHEMA)
    row = mart.fact_orders(sales, inputs["customers"], inputs["products"]).first()
    assert row.discount is None and row.revenue is None and row.high_discount is False


def test_products_without_flag_keep_all(spark, inputs):
    products = inputs["products"].drop("is_active")
    assert mart.dim_products(products).count() == 4


def test_missing_table_and_column_are_named(spark, inputs):
    with pytest.raises(mart.MissingInputError, match="table products"):
        mart.validate_inputs({"sales": inputs["sales"], "customers": inputs["customers"]})
    with pytest.raises(mart.MissingInputError, match="customers.join_date"):
        mart.validate_inputs({**inputs, "customers": inputs["customers"].drop("join_date")})


def test_empty_sales(spark, inputs):
    empty = spark.createDataFrame([], SALES_SCHEMA)
    assert mart.fact_orders(empty, inputs["customers"], inputs["products"]).count() == 0


def test_an_amount_too_large_for_exact_sums_does_not_stop_a_summary(inputs):
    price = F.when(F.col("order_id") == "sale2", 1e40).otherwise(F.col("unit_price"))
    fact = mart.fact_orders(inputs["sales"].withColumn("unit_price", price), inputs["customers"], inputs["products"])
    revenue = {(r.region, r.order_quarter): (r.total_orders, r.total_revenue) for r in mart.summary_by_region(fact).collect()}
    assert revenue == {("N", 1): (1, 15.0), ("N", 2): (2, 7.6), ("S", 2): (1, 15.0)}


def test_build_mart_is_repeatable(inputs):
    _, a = build_mart(inputs, as_of=AS_OF)
    _, b = build_mart(inputs, as_of=AS_OF)
    rows = sorted(tuple(r) for r in a.collect())
    assert rows == sorted(tuple(r) for r in b.collect())
    assert dict((r[0], r[2]) for r in rows)["fact_orders"] == 25


def test_summaries_do_not_depend_on_partitioning(spark, data_dir):
    import os

    from starmart.io import read_parquet_table

    base = os.path.join(data_dir, "odd")
    sales = read_parquet_table(spark, base, "order_feed")
    customers = read_parquet_table(spark, base, "customer_master")
    products = read_parquet_table(spark, base, "product_catalog")
    results = []
    for parts in (1, 7):
        fact = mart.fact_orders(sales.repartition(parts), customers, products)
        results.append(
            [
                [tuple(r) for r in mart.summary_by_region(fact).collect()],
                [tuple(r) for r in mart.summary_by_product(fact).collect()],
                [tuple(r) for r in mart.summary_by_rep(fact).collect()],
            ]
        )
    assert results[0] == results[1]
    region = results[0][0]
    assert region == sorted(region, key=lambda r: (r[0], r[1], r[2]))


_ids = st.sampled_from(["cust1", "cust2", "cust3", "cust9", None])
_items = st.sampled_from(["item1", "item2", "item3", "item4", "itemX", None])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(_ids, _items, st.integers(-3, 50), st.sampled_from([0.0, 0.1, 0.3, None])), max_size=15))
def test_unique_dimension_keys_preserve_sales_rows(spark, rows):
    # Invented order lines over the fixture's customers and products (keys unique there).
    sales = spark.createDataFrame(
        [(f"s{i}", c, p, "2024-05-01", q, 2.5, d, "N", "ra") for i, (c, p, q, d) in enumerate(rows)], SALES_SCHEMA
    )
    customers = spark.createDataFrame(CUSTOMERS, "customer_id string, customer_name string, join_date string")
    products = spark.createDataFrame(
        PRODUCTS, "product_id string, product_name string, category string, cost_price double, list_price double, is_active string"
    )
    fact = mart.fact_orders(sales, customers, products)
    assert fact.count() == len(rows)
    assert sorted(r.order_id for r in fact.collect()) == sorted(f"s{i}" for i in range(len(rows)))


def test_time_inside_a_clock_change_keeps_its_hour(spark):
    """02:30 does not exist on that night in the session's time zone (Los Angeles)."""
    df = spark.createDataFrame([("03/10/2024 02:30",), ("13/10/2024 02:30",), (None,)], "d string")
    rows = mart.parse_dates(df, ["d"], "MM/dd/yyyy HH:mm").collect()
    assert [r.d for r in rows] == [dt.datetime(2024, 3, 10, 2, 30), None, None]
