"""As-of joins: each order line with the one catalogue record in force on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.mart import active_products, parse_dates

DETAILS = ("product_name", "category", "cost_price", "list_price")
# Of records launched at the same time the least by these, in turn.
_PREFERENCE = ("list_price", "cost_price", "product_name", "category")


def record_periods(products: DataFrame) -> DataFrame:
    """(product_id, valid_from, valid_to, launch_date, details): periods of a product's active records.

    A record is in force from its launch until the next one's.  Without a readable launch
    date it counts as launched before all others, and ``valid_from`` is null.  Periods of one
    product never overlap, so a join on them finds at most one record.
    """
    # Null sorts before any value in a structure, so each value follows a mark that puts null last.
    rank = F.struct(*[x for c in _PREFERENCE for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    dated = active_products(parse_dates(products)).filter("product_id is not null")
    one = dated.groupBy("product_id", "launch_date").agg(F.min(rank).alias("r"))
    following = F.lead("launch_date").over(Window.partitionBy("product_id").orderBy(F.asc_nulls_first("launch_date")))
    return one.select(
        "product_id", F.col("launch_date").alias("valid_from"), following.alias("valid_to"), "launch_date",
        *[F.col(f"r.{c}").alias(c) for c in DETAILS],
    )


def product_record_at_order(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with the catalogue record in force at its order date, repeated lines kept.

    Lines without a product or a readable date, or from before any launch, keep null details.
    The join is on the product, with the period as a further condition, so the lines of a
    frequent product can be split over tasks.
    """
    lines = parse_dates(sales).select("order_id", "product_id", "order_date", "quantity", "ingested_at")
    periods = record_periods(products).withColumnRenamed("product_id", "of_product")
    in_force = (
        (F.col("product_id") == F.col("of_product")) & F.col("order_date").isNotNull()
        & (F.col("valid_from").isNull() | (F.col("order_date") >= F.col("valid_from")))
        & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to")))
    )
    return lines.join(periods, in_force, "left").select(*lines.columns, *DETAILS, "launch_date")
