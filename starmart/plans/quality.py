"""Data-quality checks on the raw inputs.

Each check is one or two aggregations over a table; none sorts or collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import is_bad_date_text
from starmart.functions.flags import is_bad_flag_text
from starmart.operators.joins import lookup_join

SALES_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "unit_price",
    "discount",
    "region",
    "sales_rep",
    "ingested_at",
)


def orphan_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose non-null customer or product id is absent from its master table.

    Adaptive execution splits the large account's lines over several tasks.
    """
    cust_ids = customers.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct().withColumn("_c", F.lit(True))
    prod_ids = products.filter(F.col("product_id").isNotNull()).select("product_id").distinct().withColumn("_p", F.lit(True))
    joined = lookup_join(lookup_join(sales, cust_ids, "customer_id"), prod_ids, "product_id")
    flagged = joined.withColumns(
        {
            "missing_customer": F.col("customer_id").isNotNull() & F.col("_c").isNull(),
            "missing_product": F.col("product_id").isNotNull() & F.col("_p").isNull(),
        }
    )
    return flagged.filter(F.col("missing_customer") | F.col("missing_product")).drop("_c", "_p")


def duplicate_sales_rows(sales: DataFrame) -> DataFrame:
    """Rows occurring more than once, identical in every column, with their copy count."""
    cols = list(sales.columns)
    return sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def dedupe_latest(
    df: DataFrame,
    keys: list[str],
    latest: str = "ingested_at",
    tie_breakers: list[str] | None = None,
) -> DataFrame:
    """One row per key: the greatest ``latest``, then the least tie-breakers (nulls last).

    Done as a ``min`` over an ordering struct, so it aggregates map-side and a
    key with many versions never lands whole in one task.
    """
    cols = list(df.columns)
    tie_breakers = tie_breakers if tie_breakers is not None else [c for c in cols if c not in keys and c != latest]
    order_fields = [F.when(F.col(latest).isNull(), 1).otherwise(0), -F.unix_micros(F.col(latest))]
    for t in tie_breakers:
        order_fields += [F.col(t).isNull(), F.col(t)]
    rest = [c for c in cols if c not in keys]
    packed = F.struct(
        *[f.alias(f"o{i}") for i, f in enumerate(order_fields)],
        *[F.col(c).alias(f"r_{c}") for c in rest],
    )
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    best = df.filter(cond).groupBy(*keys).agg(F.min(packed).alias("best"))
    return best.select(*[F.col(k) if k in keys else F.col(f"best.r_{k}").alias(k) for k in cols])


# Decide, in this order, between versions of an order line that landed at the same time.
TIE_BREAKERS = ("quantity", "unit_price", "discount", "customer_id", "order_date", "region", "sales_rep")


def dedupe_sales_latest(sales: DataFrame) -> DataFrame:
    """Latest landed version of each order line (order_id, product_id)."""
    return dedupe_latest(sales, ["order_id", "product_id"], "ingested_at", list(TIE_BREAKERS))


def product_name_collisions(products: DataFrame) -> DataFrame:
    """(product_name, category) pairs held by two or more distinct product ids."""
    ids = products.filter(F.col("product_name").isNotNull() & F.col("category").isNotNull()).select(
        "product_name", "category", "product_id"
    ).distinct()
    grouped = ids.groupBy("product_name", "category").agg(
        F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("product_id")).alias("product_ids")
    )
    return grouped.filter(F.col("n_ids") >= 2)


def customer_key_duplicates(customers: DataFrame) -> DataFrame:
    """Customer ids with two or more master records, split into exact and conflicting repeats."""
    cols = list(customers.columns)
    distinct_records = (
        customers.filter(F.col("customer_id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    )
    per_id = distinct_records.groupBy("customer_id").agg(
        F.sum("c").cast("bigint").alias("n_records"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_id.filter(F.col("n_records") >= 2).withColumn("conflicting", F.col("n_distinct") > 1)


def cast_failure_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): text values that fail to parse as the column's type, and nulls.

    Dates must be ``yyyy-MM-dd`` with optional `` HH:mm:ss``; a NaN discount fails;
    an activity flag must read TRUE or FALSE in any case.
    """
    checks = {
        "order_date": is_bad_date_text,
        "join_date": is_bad_date_text,
        "launch_date": is_bad_date_text,
        "discount": lambda c: F.isnan(c),
        "is_active": is_bad_flag_text,
    }
    parts = []
    for table_name, df in tables.items():
        cols = [c for c in checks if c in df.columns]
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.coalesce(checks[c](F.col(c)), F.lit(False))).alias(f"f{i}"))
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        wide = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"f{i}").cast("bigint").alias("n_failed"),
                F.col(f"n{i}").cast("bigint").alias("n_null"),
            )
            for i, c in enumerate(cols)
        ]
        parts.append(wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
