"""A star schema of clean sales: a slim fact, and tables whose keys occur once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.identity import customer_golden_records, customer_identity_groups
from starmart.plans.lines import priced_lines
from starmart.plans.mart import active_products
from starmart.plans.quality import dedupe_sales_latest
from starmart.session import stored

# Key of the customer and product that stand for all without a record.
UNKNOWN = "UNKNOWN"


def _with_unknown(table: DataFrame, key: str) -> DataFrame:
    unknown = table.sparkSession.range(1).select(F.lit(UNKNOWN).alias(key))
    return table.unionByName(unknown, allowMissingColumns=True)


def publish_star(sales: DataFrame, customers: DataFrame, products: DataFrame, folder: str) -> DataFrame:
    """Write ``fact``, ``customers``, ``products`` and ``calendar`` under ``folder``; return the fact.

    The fact has the latest version of each order line.  Joining the other tables to it never
    multiplies its rows: customers that share an e-mail are one customer, a product has one
    active record, and lines without either lead to an ``UNKNOWN`` row.  The calendar has
    every day from the first order to the last.  Earlier output is replaced.
    """
    spark = sales.sparkSession
    groups = stored(customer_identity_groups(customers).select("customer_id", F.col("group_id").alias("customer_key")), "customer-keys")
    active = active_products(products).filter("product_id is not null")
    details = [c for c in active.columns if c != "product_id"]
    one = active.groupBy(F.col("product_id").alias("product_key")).agg(F.min(F.struct(*details)).alias("r")).select("product_key", "r.*")
    lines = priced_lines(dedupe_sales_latest(sales)).join(groups, "customer_id", "left")
    lines = lines.join(one.select(F.col("product_key").alias("product_id"), F.lit(True).alias("known")), "product_id", "left")
    fact = lines.select(
        "order_id", "product_id", F.coalesce("customer_key", F.lit(UNKNOWN)).alias("customer_key"),
        F.when(F.col("known"), F.col("product_id")).otherwise(UNKNOWN).alias("product_key"), "order_day", "quantity", "revenue",
    )
    fact.write.mode("overwrite").parquet(f"{folder}/fact")
    fact = spark.read.parquet(f"{folder}/fact")
    days = fact.agg(F.min("order_day").alias("first"), F.max("order_day").alias("last")).filter("first is not null")
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("order_day"))
    merged = customer_golden_records(customers).withColumnRenamed("group_id", "customer_key")
    tables = {
        "customers": _with_unknown(merged, "customer_key"),
        "products": _with_unknown(one, "product_key"),
        "calendar": calendar.select("order_day", *[f("order_day").alias(f.__name__) for f in (F.year, F.quarter, F.month)]),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
    return fact
