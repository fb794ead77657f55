"""Runnable jobs: each takes (spark, base) where ``base`` is a folder holding the
raw inputs as Parquet (``order_feed``, ``customer_master``, ``product_catalog``,
``landing_files``), and returns the job's result as a lazy DataFrame.

Parameters that the reports fix (threshold 0.25, as-of 2026-01-01) are module
constants so that every job of one run agrees on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.flags import is_active as _is_active
from starmart.io import INPUT_FILES, read_inputs, read_parquet_table
from starmart.operators.audit import column_widths as _column_widths
from starmart.operators.audit import filter_audit as _filter_audit
from starmart.operators.audit import table_shapes as _table_shapes
from starmart.plans import asof, baskets, buyers, dependencies, drivers, history, identity, mart, matching, models, quality, reports, sequences, sketches, survival
from starmart.plans.lines import priced_lines
from starmart.plans.refresh import build_mart as _build_mart
from starmart.plans.refresh import refresh_tables
from starmart.plans.screening import screen_drops
from starmart.plans.star import publish_star
from starmart.session import work_path
from starmart.sources.csv import read_directory
from starmart.sources.sinks import publish_tables as _publish_tables
from starmart.sources.sinks import read_written_csv, write_csv
from starmart.sources.sinks import stage_tables as _stage_tables

THRESHOLD = 0.25
AS_OF = dt.datetime(2026, 1, 1)


def _fact(spark: SparkSession, base: str) -> DataFrame:
    t = read_inputs(spark, base)
    return mart.fact_orders(t["sales"], t["customers"], t["products"], threshold=THRESHOLD)


def fact_orders(spark: SparkSession, base: str) -> DataFrame:
    """The enriched order fact."""
    return _fact(spark, base)


def dim_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customer dimension with tenure at the fixed as-of instant."""
    return mart.dim_customers(read_inputs(spark, base)["customers"], AS_OF)


def dim_products(spark: SparkSession, base: str) -> DataFrame:
    """Active product dimension with catalogue margin."""
    return mart.dim_products(read_inputs(spark, base)["products"])


def summary_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Lines, revenue, profit and mean discount per region, year and quarter."""
    return mart.summary_by_region(_fact(spark, base))


def summary_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Units, revenue, profit and mean margin per product name and category."""
    return mart.summary_by_product(_fact(spark, base))


def summary_by_rep(spark: SparkSession, base: str) -> DataFrame:
    """Lines, revenue and profit per sales rep and region."""
    return mart.summary_by_rep(_fact(spark, base))


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return priced_lines(read_inputs(spark, base)["sales"])


def monthly_revenue_by_region(spark, base):
    """Monthly lines, revenue and profit per region."""
    return reports.monthly_revenue_by_region(_fact(spark, base))


def revenue_yoy_by_region(spark, base):
    """Yearly revenue per region with previous year and growth."""
    return reports.revenue_yoy_by_region(_fact(spark, base))


def running_revenue_by_region(spark, base):
    """Daily revenue per region with a running total."""
    return reports.running_revenue_by_region(_lines(spark, base))


def top_products_per_category(spark, base):
    """Ten best-selling active products per category."""
    return reports.top_products_per_category(_fact(spark, base))


def top_customers_by_revenue(spark, base):
    """Hundred customers with the most revenue and their share."""
    return reports.top_customers_by_revenue(_lines(spark, base))


def rep_rank_in_region(spark, base):
    """Reps ranked by revenue within their region."""
    return reports.rep_rank_in_region(mart.summary_by_rep(_fact(spark, base)))


def customer_purchase_stats(spark, base):
    """Per-customer lines, orders, first/last order day and revenue."""
    return reports.customer_purchase_stats(_lines(spark, base))


def rfm_scores(spark, base):
    """Recency, frequency and monetary quintile scores at the fixed as-of day."""
    return reports.rfm_scores(reports.customer_purchase_stats(_lines(spark, base)), AS_OF.date())


def cohort_retention(spark, base):
    """Monthly retention of first-order cohorts."""
    return reports.cohort_retention(_lines(spark, base))


def discount_mix(spark, base):
    """High-discount share of lines and revenue per year."""
    return reports.discount_mix(_fact(spark, base))


def price_realization(spark, base):
    """Net revenue against list value per active product."""
    return reports.price_realization(_fact(spark, base))


def inactive_product_sales(spark, base):
    """Sales of products whose catalogue records are all inactive."""
    t = read_inputs(spark, base)
    return reports.inactive_product_sales(priced_lines(t["sales"]), t["products"])


def orphan_sales(spark, base):
    """Order lines with ids missing from the master tables."""
    t = read_inputs(spark, base)
    return quality.orphan_sales(t["sales"], t["customers"], t["products"])


def duplicate_sales_rows(spark, base):
    """Order lines landed more than once, identical in every column."""
    return quality.duplicate_sales_rows(read_inputs(spark, base)["sales"])


def dedupe_sales_latest(spark, base):
    """Latest landed version of each order line."""
    return quality.dedupe_sales_latest(read_inputs(spark, base)["sales"])


def region_quarter_pivot(spark, base):
    """Revenue per region with one column per quarter of 2024."""
    return reports.region_quarter_pivot(_fact(spark, base), 2024)


def region_rep_rollup(spark, base):
    """Revenue by region and rep with subtotals and a grand total."""
    return reports.region_rep_rollup(_fact(spark, base))


def category_region_cube(spark, base):
    """Revenue and profit for all category/region combinations and subtotals."""
    return reports.category_region_cube(_fact(spark, base))


def distinct_customers_by_region(spark, base):
    """Exact distinct customers and orders per region and year."""
    return reports.distinct_customers_by_region(_lines(spark, base))


def new_vs_returning_revenue(spark, base):
    """Monthly revenue of first-time against returning customers."""
    return reports.new_vs_returning_revenue(_lines(spark, base))


def segment_country_summary(spark, base):
    """Revenue and buying customers per segment and country."""
    return reports.segment_country_summary(_fact(spark, base))


def supplier_summary(spark, base):
    """Units, revenue, cost and profit per supplier."""
    return reports.supplier_summary(_fact(spark, base))


def units_sold_vs_stock(spark, base):
    """Units sold in the last 90 days against stock per active product."""
    t = read_inputs(spark, base)
    return reports.units_sold_vs_stock(priced_lines(t["sales"]), t["products"], AS_OF.date())


def repeat_purchase_gaps(spark, base):
    """Gaps between consecutive distinct order days per customer."""
    return reports.repeat_purchase_gaps(_lines(spark, base))


def late_arriving_sales(spark, base):
    """Lines that landed more than three days after the order, per order month."""
    return reports.late_arriving_sales(_lines(spark, base))


def product_name_collisions(spark, base):
    """Product names shared by several product ids."""
    return quality.product_name_collisions(read_inputs(spark, base)["products"])


def customer_key_duplicates(spark, base):
    """Customer ids held by several master records."""
    return quality.customer_key_duplicates(read_inputs(spark, base)["customers"])


def revenue_anomaly_days(spark, base):
    """Region-days more than three standard deviations from the region's mean."""
    return reports.revenue_anomaly_days(_lines(spark, base))


def customer_identity_groups(spark, base):
    """Customer ids grouped by shared e-mail, transitively."""
    return identity.customer_identity_groups(read_inputs(spark, base)["customers"])


def frequent_product_pairs(spark, base):
    """Product pairs bought together in at least 20 orders."""
    return baskets.frequent_product_pairs(read_inputs(spark, base)["sales"], 20)


def orders_before_join(spark, base):
    """Customers whose first order predates their join date."""
    t = read_inputs(spark, base)
    return reports.orders_before_join(priced_lines(t["sales"]), t["customers"])


def approx_distinct_customers_by_region(spark, base):
    """Estimated distinct customers per region and year."""
    return sketches.approx_distinct_customers_by_region(_lines(spark, base))


def approx_revenue_quantiles_by_category(spark, base):
    """Approximate revenue percentiles per category."""
    return sketches.approx_revenue_quantiles_by_category(_fact(spark, base))


def approx_top_customers(spark, base):
    """Heavy-hitter customers by order lines."""
    return sketches.approx_top_customers(read_inputs(spark, base)["sales"])


def sampled_summary_by_region(spark, base):
    """Yearly revenue per region estimated from a 1% sample.

    The sample is drawn straight from the scan, whose row order is fixed, so a
    rerun keeps the same rows.
    """
    sales = read_parquet_table(spark, base, INPUT_FILES["sales"])
    return reports.sampled_summary_by_region(priced_lines(sales), 0.01, 42)


def filter_audit(spark, base):
    """Catalogue records before and after the active filter."""
    return _filter_audit(read_inputs(spark, base)["products"], _is_active("is_active"))


def table_shapes(spark, base):
    """Row and column counts of the three inputs as read."""
    return _table_shapes({f: read_parquet_table(spark, base, f) for f in INPUT_FILES.values()})


def column_widths(spark, base):
    """Display width per fact column for spreadsheet export."""
    return _column_widths(_fact(spark, base))


def cast_failure_counts(spark, base):
    """Values failing to parse as their column type, per input column."""
    return quality.cast_failure_counts({f: read_parquet_table(spark, base, f) for f in INPUT_FILES.values()})


def build_mart(spark, base):
    """Shapes of the inputs and the six mart tables built in one plan."""
    _, shapes = _build_mart(read_inputs(spark, base), threshold=THRESHOLD, as_of=AS_OF)
    return shapes


# Published file of each mart table.
MART_FILES = {name: name for name in mart.MART_TABLES}


def stage_tables(spark, base):
    """Stage raw CSV copies of the three inputs; count the rows that a directory read returns unchanged."""
    t = read_inputs(spark, base)
    staging = work_path(spark, "staging")
    _stage_tables(t, staging)
    # No text stands for a missing value in these copies: region NA is North America.
    back = read_directory(spark, staging, schemas={name: df.schema for name, df in t.items()}, na_tokens=())
    rows = []
    for name, df in t.items():
        changed = df.exceptAll(back[name].select(df.columns)).count()
        if changed:
            raise RuntimeError(f"{changed} rows of {name} did not come back unchanged")
        rows.append((name, back[name].count()))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def write_csv_round_trip(spark, base):
    """Write the fact as CSV (replacing earlier output) and read it back with its schema."""
    fact = _fact(spark, base)
    path = work_path(spark, "fact_csv")
    write_csv(fact, path)
    write_csv(fact, path)
    return read_written_csv(spark, path, fact.schema)


def publish_tables(spark, base):
    """Publish the six mart tables plus one unmapped name; return counts read back."""
    t = read_inputs(spark, base)
    tables, _ = _build_mart(t, threshold=THRESHOLD, as_of=AS_OF)
    out = work_path(spark, "published")
    files = {**MART_FILES, "missing_table": "missing_table"}
    written = _publish_tables(tables, out, files, fmt="parquet")
    rows = [(name, spark.read.parquet(f"{out}/{files[name]}").count()) for name in written]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def refresh_mart(spark, base):
    """Full refresh from the Parquet inputs into a fresh output folder; the row-count audit."""
    t = read_inputs(spark, base)
    out = work_path(spark, "mart")
    return refresh_tables(spark, t, out, staging_dir=work_path(spark, "staging"), threshold=THRESHOLD, as_of=AS_OF)


def discount_quantity_regression(spark, base):
    """Least-squares line of units per line against discount, per category."""
    return reports.discount_quantity_regression(_fact(spark, base))


def customer_kmeans_segments(spark, base):
    """Behavioural customer segments from k-means over RFM and discount features."""
    t = read_inputs(spark, base)
    return models.customer_kmeans_segments(priced_lines(t["sales"]), t["customers"])


def product_recommendations(spark, base):
    """Ten unbought active products per customer from implicit-feedback ALS."""
    t = read_inputs(spark, base)
    return models.product_recommendations(priced_lines(t["sales"]), t["products"])


def monthly_revenue_forecast(spark, base):
    """Six-month revenue forecast per region from monthly history."""
    return models.monthly_revenue_forecast(_fact(spark, base), 6)


def segment_classifier(spark, base):
    """Predicted segment for customers whose segment is missing."""
    t = read_inputs(spark, base)
    return models.segment_classifier(priced_lines(t["sales"]), t["customers"])


def parse_dates(spark, base):
    """Order lines with ``order_date`` parsed to a zone-less timestamp (bad text is null)."""
    return mart.parse_dates(read_inputs(spark, base)["sales"])


def active_products(spark, base):
    """Catalogue records whose activity flag reads TRUE."""
    return mart.active_products(read_inputs(spark, base)["products"])


def join_customers(spark, base):
    """Cleaned order lines left-joined to the parsed customer master."""
    t = read_inputs(spark, base)
    return mart.join_customers(mart.clean_sales(t["sales"]), mart.parse_dates(t["customers"]))


def join_products(spark, base):
    """Order lines with customer and active product attributes, before measures."""
    t = read_inputs(spark, base)
    lines = mart.join_customers(mart.clean_sales(t["sales"]), mart.parse_dates(t["customers"]))
    return mart.join_products(lines, mart.active_products(mart.parse_dates(t["products"])))


def order_line_history(spark, base):
    """Every version of each order line with the period in which it was the latest."""
    return history.order_line_history(read_inputs(spark, base)["sales"])


def revenue_restatements(spark, base):
    """Per order month, how revenue moved after the month was closed."""
    return history.revenue_restatements(read_inputs(spark, base)["sales"])


def revenue_change_drivers(spark, base):
    """Revenue change from 2024 to 2025 per category: volume, price and range."""
    return drivers.revenue_change_drivers(_fact(spark, base))


def revenue_reconciliation(spark, base):
    """The way from clean order lines to the revenue that each summary covers."""
    return drivers.revenue_reconciliation(read_inputs(spark, base)["sales"], _fact(spark, base))


def customer_golden_records(spark, base):
    """One merged record per group of customer ids that share an e-mail."""
    return identity.customer_golden_records(read_inputs(spark, base)["customers"])


def product_record_at_order(spark, base):
    """Order lines with the one catalogue record in force at their order date."""
    t = read_inputs(spark, base)
    return asof.product_record_at_order(t["sales"], t["products"])


def quarantine_drop_records(spark, base):
    """Unreadable cells and misshapen records of all landing drops; the other records are loaded typed."""
    held = screen_drops(read_parquet_table(spark, base, "landing_files"), work_path(spark, "screened"))
    return held.select("folder", "file_name", "line_no", F.explode("problems").alias("p")).select(
        "folder", "file_name", "line_no", "p.column_name", "p.value"
    )


def customer_fuzzy_matches(spark, base):
    """Pairs of customer ids that are probably one party under differently spelt names."""
    return matching.fuzzy_matches(read_inputs(spark, base)["customers"])


def distinct_customers_any_period(spark, base):
    """Estimated distinct buyers of every run of whole months from 2022 to 2025, from daily summaries."""
    store = work_path(spark, "buyer-days")
    buyers.add_buyers(spark, store, read_inputs(spark, base)["sales"], 0)
    return buyers.distinct_buyers(spark, store, buyers.month_periods(spark, dt.date(2022, 1, 1), dt.date(2025, 12, 31)))


def customer_survival(spark, base):
    """Share of trade accounts still buying after so many days, per segment."""
    accounts, orders = (read_parquet_table(spark, base, t) for t in ("trade_accounts", "account_orders"))
    return survival.account_survival(accounts, orders, AS_OF.date())


def purchase_sequences(spark, base):
    """Orders in which at least a fifth of all customers move from one category to the next."""
    return sequences.purchase_sequences(_fact(spark, base))


def column_dependencies(spark, base):
    """Columns of the customer master that determine others, with at most 1% of exceptions."""
    return dependencies.column_dependencies(read_inputs(spark, base)["customers"])


def publish_star_schema(spark, base):
    """Publish clean sales with customers, products and a calendar whose keys are unique; the fact."""
    t = read_inputs(spark, base)
    return publish_star(t["sales"], t["customers"], t["products"], work_path(spark, "star"))
