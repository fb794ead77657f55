"""Sales reports over the fact or the priced order lines.

Every report is a grouped aggregate, optionally followed by a window over the
*aggregated* rows.  Windows keyed by customer run only after a per-customer (or
per customer-day) pre-aggregation, so one very large account never puts its raw
lines into a single task.  Money is summed exactly (see
:mod:`starmart.operators.aggregate`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import first_of_month
from starmart.functions.flags import is_active
from starmart.functions.numeric import MONEY, decimal_round2, exact_sum, round2
from starmart.operators.aggregate import Measure, mean_round2, money_total, sort_summary, summarize
from starmart.operators.ranking import score_by_quintile
from starmart.plans.mart import parse_dates


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _dec(c: str):
    return F.col(c).try_cast(MONEY)


def monthly_revenue_by_region(fact: DataFrame) -> DataFrame:
    """Lines, revenue and profit per (region, year, month)."""
    keys = ["region", "order_year", "order_month"]
    out = summarize(
        fact,
        keys,
        [
            Measure("n_lines", "rows"),
            Measure("total_revenue", "money", "revenue"),
            Measure("total_profit", "money", "gross_profit"),
        ],
    )
    return sort_summary(out, keys)


def revenue_yoy_by_region(fact: DataFrame) -> DataFrame:
    """Yearly revenue per region with the previous year's revenue and growth percent."""
    yearly = (
        fact.filter(_not_null("region", "order_year"))
        .groupBy("region", "order_year")
        .agg(F.coalesce(F.sum(_dec("revenue")), F.lit(0).cast(MONEY)).alias("rev"))
    )
    w = Window.partitionBy("region").orderBy("order_year")
    prev = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("rev").over(w))
    with_prev = yearly.withColumn("prev", prev)
    growth = F.when(F.col("prev") != 0, (F.col("rev") - F.col("prev")).cast("double") / F.col("prev").cast("double") * 100)
    return with_prev.select(
        "region",
        "order_year",
        decimal_round2("rev").alias("total_revenue"),
        decimal_round2("prev").alias("prev_revenue"),
        round2(growth).alias("yoy_pct"),
    )


def running_revenue_by_region(lines: DataFrame) -> DataFrame:
    """Daily revenue per region and its running total from the region's first day."""
    daily = (
        lines.filter(_not_null("region", "order_day"))
        .groupBy("region", "order_day")
        .agg(F.coalesce(F.sum(_dec("revenue")), F.lit(0).cast(MONEY)).alias("day"))
    )
    w = Window.partitionBy("region").orderBy("order_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "region",
        "order_day",
        decimal_round2("day").alias("day_revenue"),
        decimal_round2(F.sum("day").over(w)).alias("running_revenue"),
    )


def top_products_per_category(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most revenue in each category (ties by product id)."""
    per_product = (
        fact.filter(_not_null("category", "product_id"))
        .groupBy("category", "product_id")
        .agg(
            F.coalesce(F.sum(_dec("revenue")), F.lit(0).cast(MONEY)).alias("rev"),
            F.min("product_name").alias("product_name"),
        )
    )
    w = Window.partitionBy("category").orderBy(F.col("rev").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(
        "category", F.col("rank").cast("int"), "product_id", "product_name", decimal_round2("rev").alias("total_revenue")
    )


def top_customers_by_revenue(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the most revenue and their share of all revenue."""
    known = lines.filter(F.col("customer_id").isNotNull())
    per_customer = known.groupBy("customer_id").agg(F.coalesce(F.sum(_dec("revenue")), F.lit(0).cast(MONEY)).alias("rev"))
    # The grand total comes from the per-customer totals, not a second pass over the lines.
    total = per_customer.agg(F.sum("rev").cast("double").alias("t")).scalar()
    top = per_customer.orderBy(F.col("rev").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("rev").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        decimal_round2("rev").alias("total_revenue"),
        round2(F.when(total != 0, F.col("rev").cast("double") / total * 100)).alias("share_pct"),
    )


def rep_rank_in_region(rep_summary: DataFrame) -> DataFrame:
    """Rank reps within each region by revenue; equal revenue shares a rank."""
    w = Window.partitionBy("region").orderBy(F.col("total_revenue").desc())
    return rep_summary.select("region", "sales_rep", "total_revenue", F.rank().over(w).cast("int").alias("rank"))


def customer_purchase_stats(lines: DataFrame) -> DataFrame:
    """Per customer: lines, distinct orders, first and last order day, revenue."""
    return (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("order_id").alias("n_orders"),
            F.min("order_day").alias("first_order"),
            F.max("order_day").alias("last_order"),
            money_total("revenue").alias("total_revenue"),
        )
    )


def rfm_scores(stats: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 from per-customer purchase stats.

    A score is ``1 + floor(5 * (customers with a strictly worse value) / n)``;
    see :func:`starmart.operators.ranking.score_by_quintile` for how that is
    computed without a global sort.
    """
    base = stats.filter(F.col("last_order").isNotNull()).select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_order")).cast("int").alias("recency_days"),
        F.col("n_orders").alias("frequency"),
        F.col("total_revenue").alias("monetary"),
    )
    scored = score_by_quintile(
        base,
        {
            "r_score": -F.col("recency_days").cast("double"),
            "f_score": F.col("frequency").cast("double"),
            "m_score": F.col("monetary").cast("double"),
        },
    )
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort still ordering N months later."""
    active = (
        lines.filter(_not_null("customer_id", "order_day"))
        .select("customer_id", first_of_month("order_day").alias("month"))
        .distinct()
    )
    w = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("cohort_month", F.min("month").over(w))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    counts = with_cohort.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = counts.filter(F.col("months_since") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    out = counts.join(sizes, "cohort_month")
    return out.select(
        "cohort_month",
        "months_since",
        F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def discount_mix(fact: DataFrame) -> DataFrame:
    """Per year, lines and revenue with and without a high discount, and their line share."""
    per = (
        fact.filter(F.col("order_year").isNotNull())
        .groupBy("order_year", "high_discount")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            money_total("revenue").alias("total_revenue"),
            F.sum("quantity").alias("q_sum"),
            F.count("quantity").alias("q_n"),
        )
    )
    w = Window.partitionBy("order_year")
    return per.select(
        "order_year",
        "high_discount",
        "n_lines",
        "total_revenue",
        (F.rint(F.col("q_sum").cast("double") * 100 / F.col("q_n")) / 100 + F.lit(0.0)).alias("avg_quantity"),
        (F.col("n_lines") / F.sum("n_lines").over(w)).alias("line_share"),
    )


def price_realization(fact: DataFrame) -> DataFrame:
    """Per product, net revenue as a percent of list value of the units sold."""
    rows = fact.filter(
        F.col("product_id").isNotNull()
        & (F.col("list_price") > 0)
        & (F.col("quantity") > 0)
        & F.col("revenue").isNotNull()
    )
    per = rows.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(_dec("revenue")).alias("net"),
        F.sum((F.col("quantity") * F.col("list_price")).cast("decimal(38,6)")).alias("lv"),
    )
    return per.select(
        "product_id",
        "units",
        decimal_round2("net").alias("net_revenue"),
        F.col("lv").cast("double").alias("list_value"),
        round2(F.col("net").cast("double") / F.col("lv").cast("double") * 100).alias("realization_pct"),
    )


def inactive_product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of products whose catalogue records are all inactive."""
    inactive = (
        products.groupBy("product_id")
        .agg(F.max(is_active("is_active").cast("int")).alias("any_active"))
        .filter(F.col("any_active") == 0)
        .select("product_id")
    )
    per = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            money_total("revenue").alias("total_revenue"),
        )
    )
    return per.join(inactive, "product_id", "left_semi")


def region_quarter_pivot(fact: DataFrame, year: int = 2024) -> DataFrame:
    """Revenue per region with one column per quarter of ``year``."""
    rows = fact.filter((F.col("order_year") == year) & _not_null("region", "order_quarter"))
    cols = []
    for q in (1, 2, 3, 4):
        in_q = F.col("order_quarter") == q
        total = F.coalesce(F.sum(F.when(in_q, _dec("revenue"))), F.lit(0).cast(MONEY))
        cols.append(F.when(F.count_if(in_q) > 0, decimal_round2(total)).alias(f"q{q}"))
    return rows.groupBy("region").agg(*cols)


def _grouped(fact: DataFrame, keys: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    """Lines and exact totals per full key: the small table from which subtotals are made."""
    rows = fact.filter(_not_null(*keys))
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"), *[exact_sum(a).alias(a) for a in amounts])


def _subtotal(amount: str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("double") + F.lit(0.0)


def region_rep_rollup(fact: DataFrame) -> DataFrame:
    """Revenue by region and rep with region subtotals and a grand total."""
    agg = _grouped(fact, ["region", "sales_rep"], ["revenue"]).rollup("region", "sales_rep").agg(
        F.grouping_id().alias("gid"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"),
        _subtotal("revenue").alias("total_revenue"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return agg.select(level.cast("int").alias("level"), "region", "sales_rep", "n_lines", "total_revenue")


def category_region_cube(fact: DataFrame) -> DataFrame:
    """Revenue and profit for every combination of category and region with all subtotals."""
    agg = _grouped(fact, ["category", "region"], ["revenue", "gross_profit"]).cube("category", "region").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        _subtotal("revenue").alias("total_revenue"),
        _subtotal("gross_profit").alias("total_profit"),
    )
    return agg.select("grouping_id", "category", "region", "total_revenue", "total_profit")


def distinct_customers_by_region(lines: DataFrame) -> DataFrame:
    """Exact distinct buying customers and orders per region and year."""
    rows = lines.filter(_not_null("region", "customer_id", "order_day"))
    return rows.groupBy("region", F.year("order_day").alias("order_year")).agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("order_id").alias("n_orders"),
    )


def new_vs_returning_revenue(lines: DataFrame) -> DataFrame:
    """Monthly revenue split between first-month customers and returning ones."""
    per_month = (
        lines.filter(_not_null("customer_id", "order_day"))
        .groupBy("customer_id", first_of_month("order_day").alias("order_month"))
        .agg(F.coalesce(F.sum(_dec("revenue")), F.lit(0).cast(MONEY)).alias("rev"))
    )
    w = Window.partitionBy("customer_id")
    flagged = per_month.withColumn("is_new", F.col("order_month") == F.min("order_month").over(w))
    return flagged.groupBy("order_month", "is_new").agg(
        F.count(F.lit(1)).alias("n_customers"),
        decimal_round2(F.sum("rev")).alias("total_revenue"),
    )


def segment_country_summary(fact: DataFrame) -> DataFrame:
    """Revenue and buying customers per customer segment and country."""
    return summarize(
        fact,
        ["segment", "country"],
        [
            Measure("n_customers", "distinct", "customer_id"),
            Measure("n_lines", "rows"),
            Measure("total_revenue", "money", "revenue"),
        ],
    )


def supplier_summary(fact: DataFrame) -> DataFrame:
    """Products, units, revenue, cost and profit per supplier of active products."""
    return summarize(
        fact,
        ["supplier"],
        [
            Measure("n_products", "distinct", "product_id"),
            Measure("units", "units", "quantity"),
            Measure("total_revenue", "money", "revenue"),
            Measure("total_cost", "money", "cost"),
            Measure("total_profit", "money", "gross_profit"),
        ],
    )


def units_sold_vs_stock(lines: DataFrame, products: DataFrame, as_of: dt.date = dt.date(2026, 1, 1), days: int = 90) -> DataFrame:
    """Per active product, units sold in the ``days`` before ``as_of`` against stock on hand."""
    active = (
        products.filter(is_active("is_active"))
        .groupBy("product_id")
        .agg(F.max("stock_quantity").cast("bigint").alias("stock_quantity"))
    )
    start = as_of - dt.timedelta(days=days)
    sold = (
        lines.filter((F.col("order_day") >= F.lit(start)) & (F.col("order_day") < F.lit(as_of)) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("u"))
    )
    out = active.join(sold, "product_id", "left")
    return out.select("product_id", "stock_quantity", F.coalesce(F.col("u"), F.lit(0)).cast("bigint").alias("units_90d"))


def repeat_purchase_gaps(lines: DataFrame) -> DataFrame:
    """Per customer, gaps in days between consecutive distinct order days."""
    days = lines.filter(_not_null("customer_id", "order_day")).select("customer_id", "order_day").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_day")
    gaps = days.withColumn("gap", F.datediff("order_day", F.lag("order_day").over(w))).filter(F.col("gap").isNotNull())
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        mean_round2(F.col("gap"), MONEY).alias("mean_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def late_arriving_sales(lines: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per order month, lines that landed more than ``late_after_days`` after the order day."""
    rows = lines.filter(F.col("order_day").isNotNull())
    lag_micros = F.unix_micros(F.col("ingested_at")) - F.unix_date(F.col("order_day")).cast("bigint") * 86_400_000_000
    lag_days = F.floor(lag_micros / F.lit(86_400_000_000.0))
    return (
        rows.withColumn("lag_days", lag_days)
        .groupBy(first_of_month("order_day").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("lag_days") > late_after_days).alias("n_late"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def revenue_anomaly_days(lines: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Region-days whose revenue is more than ``sigmas`` standard deviations from the region's daily mean."""
    daily = (
        lines.filter(_not_null("region", "order_day"))
        .groupBy("region", "order_day")
        .agg(F.coalesce(F.sum(_dec("revenue")), F.lit(0).cast(MONEY)).alias("day_dec"))
        .withColumn("day_revenue", F.col("day_dec").cast("double"))
    )
    stats = daily.groupBy("region").agg(
        F.avg(F.col("day_dec").cast("decimal(38,6)")).cast("double").alias("mu"),
        F.stddev_pop("day_revenue").alias("sd"),
    )
    out = daily.join(stats, "region").filter(
        (F.col("sd") > 0) & (F.abs(F.col("day_revenue") - F.col("mu")) > sigmas * F.col("sd"))
    )
    return out.select("region", "order_day", "day_revenue", round2((F.col("day_revenue") - F.col("mu")) / F.col("sd")).alias("z"))


def orders_before_join(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose first order day is before their earliest recorded join day."""
    first = lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min("order_day").alias("first_order"))
    joined = (
        parse_dates(customers)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.to_date("join_date")).alias("join_day"))
    )
    out = first.join(joined, "customer_id").filter(F.col("first_order") < F.col("join_day"))
    return out.select("customer_id", "first_order", "join_day", F.datediff("join_day", "first_order").cast("int").alias("days_early"))


def sampled_summary_by_region(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Yearly revenue per region estimated from a seeded Bernoulli row sample."""
    sample = lines.sample(False, fraction, seed).filter(_not_null("region", "order_day"))
    return sample.groupBy("region", F.year("order_day").alias("order_year")).agg(
        F.count(F.lit(1)).alias("sample_lines"),
        round2(F.coalesce(F.sum(_dec("revenue")), F.lit(0).cast(MONEY)).cast("double") / fraction).alias("est_revenue"),
    )


def discount_quantity_regression(fact: DataFrame) -> DataFrame:
    """Per category, the least-squares line of units per line against discount.

    Built from mergeable moments (covariance, variance, correlation), so one
    partial aggregate per task; slope, intercept and r2 are null when every
    discount in the category is the same.
    """
    rows = fact.filter(F.col("category").isNotNull() & F.col("discount").isNotNull() & (F.col("quantity") > 0))
    d, q = F.col("discount"), F.col("quantity").cast("double")
    agg = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.covar_pop(d, q).alias("cov"),
        F.var_pop(d).alias("var_d"),
        F.avg(d).alias("mean_d"),
        F.avg(q).alias("mean_q"),
        F.corr(d, q).alias("r"),
    )
    slope = F.when(F.col("var_d") > 0, F.col("cov") / F.col("var_d"))
    return agg.select(
        "category",
        "n_lines",
        slope.alias("slope"),
        (F.col("mean_q") - slope * F.col("mean_d")).alias("intercept"),
        F.when(F.col("var_d") > 0, F.col("r") * F.col("r")).alias("r2"),
    )
