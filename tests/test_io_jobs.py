"""Jobs that write and read back: exact round trips and counts against the tables themselves."""

import os
from collections import Counter

from pyspark.sql import types as T

import oracle
from starmart import jobs
from starmart.io import read_inputs


def test_write_csv_round_trip_equals_fact(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    back = jobs.write_csv_round_trip(spark, base)
    fact = jobs.fact_orders(spark, base)
    assert [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in fact.schema.fields]
    assert Counter(oracle.rows_of_spark(back)) == Counter(oracle.rows_of_spark(fact))


def test_stage_and_publish_counts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    t = read_inputs(spark, base)
    staged = {r.table_name: r.n_rows for r in jobs.stage_tables(spark, base).collect()}
    assert staged == {name: df.count() for name, df in t.items()}
    published = {r.table_name: r.n_rows for r in jobs.publish_tables(spark, base).collect()}
    assert set(published) == {"fact_orders", "dim_customers", "dim_products", "summary_by_region", "summary_by_product", "summary_by_rep"}
    assert published["fact_orders"] == jobs.fact_orders(spark, base).count()
    assert published["summary_by_rep"] == jobs.summary_by_rep(spark, base).count()


def test_column_widths_match_brute_force_for_text(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    fact = jobs.fact_orders(spark, base)
    rows = fact.collect()
    got = {r.column_name: (r.max_len, r.width) for r in jobs.column_widths(spark, base).collect()}
    assert set(got) == set(fact.columns)
    for f in fact.schema.fields:
        if not isinstance(f.dataType, T.StringType):
            continue
        longest = max([len(r[f.name]) for r in rows if r[f.name]] + [0, len(f.name)])
        assert got[f.name] == (longest, min(longest + 4, 50))


def test_build_mart_counts_match_tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    shapes = {r.table_name: (r.n_rows, r.n_cols) for r in jobs.build_mart(spark, base).collect()}
    assert shapes["fact_orders"] == (jobs.fact_orders(spark, base).count(), 37)
    assert shapes["sales"][1] == 10 and shapes["products"][0] == spark.read.parquet(f"{base}/product_catalog.parquet").count()
    assert shapes["summary_by_region"] == (len(oracle.rows_of_spark(jobs.summary_by_region(spark, base))), 7)
