"""Why revenue differs: between two years, and between the order lines and the summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import MONEY, decimal_round2, exact_sum, round_table
from starmart.plans.lines import priced_lines
from starmart.plans.mart import PRODUCT_KEYS, REGION_KEYS, REP_KEYS
from starmart.plans.quality import dedupe_sales_latest


def revenue_change_drivers(fact: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """Change in revenue per category, split into volume, price and product range.

    Volume and price compare products that sold in both years; the range effect is
    the change from all others.
    """
    rows = fact.filter(
        F.col("order_year").isin(before, after) & F.expr("category is not null and product_id is not null and quantity is not null and revenue is not null")
    )

    def of(year: int, c: str) -> Column:
        return F.when(F.col("order_year") == year, F.col(c))

    products = rows.groupBy("category", "product_id").agg(
        *[F.coalesce(F.sum(of(y, "quantity")), F.lit(0)).alias(f"u{i}") for i, y in enumerate((before, after))],
        *[exact_sum(of(y, "revenue")).cast("double").alias(f"r{i}") for i, y in enumerate((before, after))],
    )
    both = (F.col("u0") > 0) & (F.col("u1") > 0)
    old_price, new_price = F.try_divide("r0", "u0"), F.try_divide("r1", "u1")

    def effect(value: Column, where: Column = both) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0.0))

    return round_table(
        products.groupBy("category").agg(
            F.sum("r0").alias("revenue_before"), F.sum("r1").alias("revenue_after"),
            effect((F.col("u1") - F.col("u0")) * old_price).alias("volume_effect"),
            effect((new_price - old_price) * F.col("u1")).alias("price_effect"),
            effect(F.col("r1") - F.col("r0"), ~both).alias("range_effect"),
        )
    )


def revenue_reconciliation(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and revenue on the way from clean order lines to what each summary covers.

    Steps 1 to 5 add up to step 6: clean lines, lines without a key, re-sent and
    superseded lines, rows multiplied by repeated master records, and rows left out
    for a null group key.
    """
    summaries = {"summary_by_region": REGION_KEYS, "summary_by_product": PRODUCT_KEYS, "summary_by_rep": REP_KEYS}
    every = list(summaries)
    keyless = F.expr("order_id is null or product_id is null")

    def shares(rows: DataFrame, *parts: tuple[Column, list[str], list[tuple[int, int]]]) -> DataFrame:
        """Totals of the rows that meet each condition, in one pass, counted with a sign in each of its steps."""
        found = []
        for where, names, steps in parts:
            places = [F.struct(F.lit(name).alias("s"), F.lit(step).alias("t"), F.lit(sign).alias("g")) for name in names for step, sign in steps]
            revenue = exact_sum(F.when(where, F.col("revenue")))
            found.append(F.struct(F.count_if(where).alias("n"), revenue.alias("revenue"), F.array(*places).alias("places")))
        return rows.agg(F.array(*found).alias("found")).select(F.inline("found")).select("n", "revenue", F.explode("places").alias("at"))

    covered = {name: F.expr(" and ".join(f"{k} is not null" for k in keys)) for name, keys in summaries.items()}
    together = (
        shares(priced_lines(dedupe_sales_latest(sales)), (F.lit(True), every, [(1, 1), (3, -1)]))
        .union(shares(priced_lines(sales), (keyless, every, [(2, 1), (3, -1)]), (F.lit(True), every, [(3, 1), (4, -1)])))
        .union(shares(
            fact, (F.lit(True), every, [(4, 1)]),
            *((~where, [name], [(5, -1)]) for name, where in covered.items()),
            *((where, [name], [(6, 1)]) for name, where in covered.items()),
        ))
    )
    return together.groupBy(F.col("at.s").alias("summary_name"), F.col("at.t").alias("step")).agg(
        F.sum(F.col("n") * F.col("at.g")).alias("n_lines"),
        decimal_round2(F.sum((F.col("revenue") * F.col("at.g")).cast(MONEY))).alias("revenue"),
    )
