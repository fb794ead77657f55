"""Approximate answers from mergeable sketches: distinct counts, quantiles, heavy hitters.

Sketches are built per task and merged, so a group of any size costs a bounded
buffer, and nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_customers_by_region(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per region and year (HLL sketch, exact for small counts)."""
    rows = lines.filter(F.col("region").isNotNull() & F.col("customer_id").isNotNull() & F.col("order_day").isNotNull())
    return rows.groupBy("region", F.year("order_day").alias("order_year")).agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))).cast("bigint").alias("est_customers")
    )


def approx_revenue_quantiles_by_category(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line revenue per category (rank error ~1/accuracy)."""
    rows = fact.filter(F.col("category").isNotNull() & F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"))
    return agg.select("category", "n_lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_customers(sales: DataFrame, report_share: float = 0.0075, tracked: int = 20_000) -> DataFrame:
    """Customers with about ``report_share`` or more of all order lines, with estimated line counts.

    A frequent-items sketch tracking ``tracked`` items estimates each count to
    within a small fraction of all lines; reporting at 0.75% keeps every
    customer with 1% and excludes every customer under 0.5%.
    """
    rows = sales.filter(F.col("customer_id").isNotNull())
    k = int(1 / report_share) + 1
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(customer_id, {k}, {tracked})").alias("top"))
    items = agg.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("customer_id"), F.col("t.count").cast("bigint").alias("est_lines"), "n"
    )
    return items.filter(F.col("est_lines") >= F.col("n") * report_share).select("customer_id", "est_lines")
