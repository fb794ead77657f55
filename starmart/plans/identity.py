"""Customer identity groups: ids linked, directly or transitively, by a shared e-mail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.session import stored

# Where the (customer_id, group_id) table of merged records is, under the checkpoint folder.
GROUPS_TABLE = "customer-groups"


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """One row per customer id: its group (smallest id in the group) and the group's size.

    E-mails compare trimmed and lower-cased; null or empty e-mails link nothing.
    """
    ids = customers.filter(F.col("customer_id").isNotNull())
    email = F.lower(F.trim(F.col("email")))
    edges = ids.select("customer_id", email.alias("email_key")).filter(
        F.col("email_key").isNotNull() & (F.col("email_key") != "")
    )
    labels = connected_components(edges, "customer_id", "email_key", nodes=ids.select("customer_id"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("group_id"), "group_size")


def customer_golden_records(customers: DataFrame) -> DataFrame:
    """One record per identity group: for each column the value most of its records carry.

    The table that leads from every customer id to its group is written first.  Ties
    go to the smallest value.  Equal records count once; records without a
    customer id are left out.
    """
    columns = [c for c in customers.columns if c != "customer_id"]
    groups = stored(customer_identity_groups(customers).select("customer_id", "group_id"), GROUPS_TABLE)
    records = customers.filter("customer_id is not null").distinct().join(groups, "customer_id")
    sizes = records.groupBy("group_id").agg(
        F.count_distinct("customer_id").alias("n_ids"), F.count(F.lit(1)).alias("n_records")
    )
    # Numbers are compared by size, text by code point, so each value carries both forms.
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column"), (F.col(c).cast("string") if dict(customers.dtypes)[c] == "string" else F.lit("")).alias("text"),
            (F.lit(0) if dict(customers.dtypes)[c] == "string" else F.col(c)).cast("long").alias("number"),
        )
        for c in columns
    ])
    counted = (
        records.select("group_id", F.explode(cells).alias("cell"))
        .filter("cell.text is not null and cell.number is not null")
        .groupBy("group_id", "cell")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    chosen = F.min(F.struct(-F.col("n"), "cell.number", "cell.text"))
    best = counted.groupBy("group_id", F.col("cell.column").alias("column")).agg(chosen.alias("best"))
    values = [
        F.max(F.when(F.col("column") == c, F.col("best.text" if kind == "string" else "best.number"))).alias(c)
        for c, kind in customers.dtypes
        if c in columns
    ]
    return sizes.join(best.groupBy("group_id").agg(*values), "group_id", "left").select("group_id", "n_ids", "n_records", *columns)
