"""Buying spells: runs of a customer's order days with no long break between them.

Spells are kept in a store and brought up to date batch by batch.  Each stored spell holds
its days with their totals, so a late line can start, lengthen or join spells without
rereading any order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import MONEY, exact_sum
from starmart.plans.incremental import merge_keyed
from starmart.plans.lines import priced_lines

# The longest break, in days, within one spell.
MAX_BREAK_DAYS = 30


def customer_days(sales: DataFrame) -> DataFrame:
    """(customer_id, order_day, n_lines, amount); lines without a customer or a readable date are left out."""
    known = priced_lines(sales).filter("customer_id is not null and order_day is not null")
    return known.groupBy("customer_id", "order_day").agg(F.count(F.lit(1)).alias("n_lines"), exact_sum("revenue").alias("amount"))


def spells_of(days: DataFrame, max_break: int = MAX_BREAK_DAYS) -> DataFrame:
    """One row per customer and spell, with its days; a customer has at most one row per day in ``days``."""
    by_day = Window.partitionBy("customer_id").orderBy("order_day")
    starts = F.coalesce(F.date_diff("order_day", F.lag("order_day").over(by_day)) > max_break, F.lit(True))
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("spell", F.sum("starts").over(by_day))
    return numbered.groupBy("customer_id", "spell").agg(
        F.min("order_day").alias("first_day"),
        F.max("order_day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.collect_list(F.struct("order_day", "n_lines", "amount")).alias("days"),
    ).drop("spell")


def add_to_spells(
    spark: SparkSession, store: str, sales: DataFrame, batch_id: int, *, max_break: int = MAX_BREAK_DAYS, buckets: int = 64
) -> None:
    """Add a batch of order lines to the stored spells; only its customers' spells are formed anew.

    A batch that was added before changes nothing.
    """

    def merge(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
        if current is None:
            return spells_of(incoming, max_break)
        touched = incoming.select("customer_id").distinct()
        known = current.join(touched, "customer_id", "left_semi").select("customer_id", F.inline("days"))
        days = known.unionByName(incoming).groupBy("customer_id", "order_day").agg(
            F.sum("n_lines").alias("n_lines"), F.sum("amount").cast(MONEY).alias("amount")
        )
        return current.join(touched, "customer_id", "left_anti").unionByName(spells_of(days, max_break))

    merge_keyed(spark, store, customer_days(sales), ["customer_id"], merge, batch_id, buckets=buckets)


def read_spells(spark: SparkSession, store: str) -> DataFrame:
    """The stored spells: customer, first and last day, distinct order days, lines and revenue."""
    revenue = (F.col("amount").cast("double") + F.lit(0.0)).alias("revenue")
    return spark.read.parquet(store).select("customer_id", "first_day", "last_day", "n_days", "n_lines", revenue)
