"""Market-basket analysis: product pairs bought together on the same order.

Products below the support threshold leave the baskets first, since no pair is more
frequent than either of its products.  The pairs of each remaining basket are listed
with array functions and counted with map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_product_pairs(sales: DataFrame, min_support: int = 20) -> DataFrame:
    """Unordered product pairs found together in at least ``min_support`` orders."""
    lines = sales.filter("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    support = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_a"))
    frequent = support.filter(F.col("n_a") >= min_support)
    kept = lines.join(frequent.select("product_id"), "product_id", "left_semi")
    baskets = kept.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"))
    later = lambda i: F.slice(F.col("items"), i + 2, F.size("items"))
    pairs = F.flatten(
        F.transform("items", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    )
    counted = (
        baskets.select(F.explode(pairs).alias("pair"))
        .groupBy("pair.product_a", "pair.product_b")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .filter(F.col("n_orders") >= min_support)
    )
    return counted.join(support.withColumnRenamed("product_id", "product_a"), "product_a").select(
        "product_a", "product_b", "n_orders", (F.col("n_orders") / F.col("n_a")).alias("confidence_ab")
    )
