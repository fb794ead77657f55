"""The sales mart: fact, dimensions and summaries from three raw inputs.

Inputs are the order lines (``sales``), the customer master (``customers``) and
the product catalogue (``products``).  Dates arrive as text, the activity flag as
free text.  Everything here is a lazy DataFrame plan; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import as_of_literal, calendar_parts, parse_timestamp, tenure_days
from starmart.functions.flags import high_discount, is_active
from starmart.functions.measures import cost, gross_profit, list_margin, profit_margin, revenue
from starmart.functions.numeric import nan_to_null, round2
from starmart.operators.aggregate import Measure, sort_summary, summarize
from starmart.operators.joins import HotKeys, lookup_join

DEFAULT_THRESHOLD = 0.25
DATE_COLUMNS = ("order_date", "join_date", "launch_date")

# Columns each input must carry for the mart to be built.
REQUIRED_COLUMNS = {
    "sales": (
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "unit_price",
        "discount",
        "region",
        "sales_rep",
    ),
    "customers": ("customer_id", "join_date"),
    "products": ("product_id", "product_name", "category", "cost_price", "list_price"),
}

MART_TABLES = (
    "fact_orders",
    "dim_customers",
    "dim_products",
    "summary_by_region",
    "summary_by_product",
    "summary_by_rep",
)

REGION_KEYS = ("region", "order_year", "order_quarter")
PRODUCT_KEYS = ("product_name", "category")
REP_KEYS = ("sales_rep", "region")


class MissingInputError(ValueError):
    """An input table or one of its required columns is absent."""


def missing_inputs(
    tables: Mapping[str, DataFrame | None],
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> list[tuple[str, str | None]]:
    """List (table, column) pairs that are missing; column None means the whole table."""
    problems: list[tuple[str, str | None]] = []
    for name, cols in required.items():
        df = tables.get(name)
        if df is None:
            problems.append((name, None))
            continue
        present = set(df.columns)
        problems.extend((name, c) for c in cols if c not in present)
    return problems


def validate_inputs(
    tables: Mapping[str, DataFrame | None],
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> None:
    """Raise :class:`MissingInputError` naming every missing table or column.

    Only schemas are inspected, so this runs before any Spark job starts.
    """
    problems = missing_inputs(tables, required)
    if problems:
        text = ", ".join(f"table {t}" if c is None else f"column {t}.{c}" for t, c in problems)
        raise MissingInputError(f"missing input: {text}")


def parse_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS, fmt: str | None = None) -> DataFrame:
    """Turn each listed date column the table has into TIMESTAMP_NTZ.

    Text must be ``yyyy-MM-dd`` with optional `` HH:mm:ss`` (or match ``fmt``
    when given); other text becomes null.  Date or timestamp columns (typed
    catalog tables) are converted as is.
    """
    out = {}
    for field in df.schema.fields:
        if field.name not in columns:
            continue
        if isinstance(field.dataType, T.StringType):
            out[field.name] = parse_timestamp(F.col(field.name), fmt)
        elif isinstance(field.dataType, T.TimestampNTZType):
            continue
        elif isinstance(field.dataType, T.TimestampType):
            out[field.name] = F.to_timestamp_ntz(F.date_format(F.col(field.name), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        else:
            out[field.name] = F.col(field.name).cast("timestamp_ntz")
    return df.withColumns(out) if out else df


def clean_sales(sales: DataFrame, date_columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Parse ``order_date`` and read a NaN discount as missing."""
    df = parse_dates(sales, date_columns)
    if "discount" in df.columns and isinstance(df.schema["discount"].dataType, (T.DoubleType, T.FloatType)):
        df = df.withColumn("discount", nan_to_null("discount"))
    return df


def active_products(products: DataFrame, enabled: bool = True) -> DataFrame:
    """Keep catalogue records whose flag, upper-cased, is exactly TRUE.

    A no-op when switched off or when the table has no ``is_active`` column.
    """
    if not enabled or "is_active" not in products.columns:
        return products
    return products.filter(is_active(F.col("is_active")))


def add_measures(fact: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Money measures, the discount flag and calendar parts of the order date.

    Profit and margin come from unrounded revenue and cost; all four money
    columns are rounded to two places afterwards.
    """
    rev, cst = revenue(), cost()
    profit = gross_profit(rev, cst)
    cols = {
        "revenue": round2(rev),
        "cost": round2(cst),
        "gross_profit": round2(profit),
        "profit_margin_pct": round2(profit_margin(profit, rev)),
        "high_discount": high_discount(F.col("discount"), threshold),
    }
    cols.update(calendar_parts(F.col("order_date")))
    return fact.withColumns(cols)


def join_customers(
    sales: DataFrame, customers: DataFrame, key: str = "customer_id", hot: HotKeys | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Left-join cleaned sales to parsed customers on ``key`` (null-safe, skew-aware)."""
    return lookup_join(sales, customers, key, hot=hot, salt_by=("order_id", "product_id"), within=within)


def join_products(
    lines: DataFrame, products: DataFrame, key: str = "product_id", hot: HotKeys | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Left-join lines to the already filtered, parsed products on ``key``."""
    return lookup_join(lines, products, key, hot=hot, salt_by=("order_id", "customer_id"), within=within)


def fact_orders(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    drop_inactive: bool = True,
    customer_key: str = "customer_id",
    product_key: str = "product_id",
    hot_keys: Mapping[str, HotKeys] | None = None,
    date_columns: Sequence[str] = DATE_COLUMNS,
    within: Sequence[str] = (),
) -> DataFrame:
    """One enriched row per sale.

    Sales are left-joined to customers, then to the *already filtered* active
    products, so sales of inactive products stay with null product columns.
    Keys match null-safely and repeated dimension keys multiply rows.  Dates in
    ``date_columns`` are parsed, others stay text.  ``hot_keys`` are salted; see
    :mod:`starmart.operators.joins`.  Columns in ``within``, which all three tables
    have, must match too: sales of one delivery meet only its own master records.
    """
    validate_inputs({"sales": sales, "customers": customers, "products": products})
    needed = set(REQUIRED_COLUMNS["sales"]) - {customer_key, product_key}
    clashing = sorted(needed & (set(customers.columns) | set(products.columns)))
    if clashing:
        raise MissingInputError(f"customers or products also have the sales columns {', '.join(clashing)}; rename them first")
    hot_keys = hot_keys or {}
    p = active_products(parse_dates(products, date_columns), drop_inactive)
    fact = join_customers(
        clean_sales(sales, date_columns), parse_dates(customers, date_columns), customer_key,
        hot=hot_keys.get(customer_key), within=within,
    )
    fact = join_products(fact, p, product_key, hot=hot_keys.get(product_key), within=within)
    return add_measures(fact, threshold)


def dim_customers(customers: DataFrame, as_of=None, *, date_columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Every customer record with parsed ``join_date`` and ``customer_tenure_days``.

    ``as_of`` is fixed once per run (a datetime, date or text; now when None).  Where
    ``date_columns`` leave ``join_date`` out, it stays text; the tenure is the same.
    """
    validate_inputs({"customers": customers}, {"customers": REQUIRED_COLUMNS["customers"]})
    as_of_col = as_of if not isinstance(as_of, (str, dt.date, type(None))) else as_of_literal(as_of)
    df = parse_dates(customers.withColumn("__joined", F.col("join_date")), (*date_columns, "__joined"))
    return df.withColumn("customer_tenure_days", tenure_days(F.col("__joined"), as_of_col)).drop("__joined")


def dim_products(
    products: DataFrame, *, drop_inactive: bool = True, date_columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Active catalogue records with parsed ``launch_date`` and ``margin_pct``."""
    validate_inputs({"products": products}, {"products": REQUIRED_COLUMNS["products"]})
    df = active_products(parse_dates(products, date_columns), drop_inactive)
    return df.withColumn("margin_pct", round2(list_margin()))


def summary_by_region(fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Lines, revenue, profit and mean discount per region, year and quarter."""
    out = summarize(
        fact,
        (*within, *REGION_KEYS),
        [
            Measure("total_orders", "count", "order_id"),
            Measure("total_revenue", "money", "revenue"),
            Measure("total_profit", "money", "gross_profit"),
            Measure("avg_discount", "mean_ratio", "discount"),
        ],
    )
    return sort_summary(out, (*within, *REGION_KEYS))


def summary_by_product(fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Units, revenue, profit and mean line margin per product name and category."""
    out = summarize(
        fact,
        (*within, *PRODUCT_KEYS),
        [
            Measure("units_sold", "units", "quantity"),
            Measure("total_revenue", "money", "revenue"),
            Measure("total_profit", "money", "gross_profit"),
            Measure("avg_margin", "mean_money", "profit_margin_pct"),
        ],
    )
    return sort_summary(out, (*within, *PRODUCT_KEYS))


def summary_by_rep(fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Lines, revenue and profit per sales rep and region."""
    out = summarize(
        fact,
        (*within, *REP_KEYS),
        [
            Measure("total_orders", "count", "order_id"),
            Measure("total_revenue", "money", "revenue"),
            Measure("total_profit", "money", "gross_profit"),
        ],
    )
    return sort_summary(out, (*within, *REP_KEYS))
