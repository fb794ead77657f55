"""Column-level helpers: rounding, dates, flags."""

from starmart.functions.dates import (
    as_of_literal,
    calendar_parts,
    first_of_month,
    is_bad_date_text,
    order_month,
    order_month_name,
    order_quarter,
    order_year,
    parse_timestamp,
    tenure_days,
)
from starmart.functions.measures import cost, gross_profit, list_margin, profit_margin, revenue
from starmart.functions.flags import high_discount, is_active, is_bad_flag_text
from starmart.functions.numeric import (
    decimal_round2,
    exact_sum,
    nan_to_null,
    round2,
    round_table,
    safe_ratio,
)

__all__ = [
    "as_of_literal",
    "calendar_parts",
    "cost",
    "gross_profit",
    "list_margin",
    "order_month",
    "order_month_name",
    "order_quarter",
    "order_year",
    "profit_margin",
    "revenue",
    "decimal_round2",
    "exact_sum",
    "first_of_month",
    "high_discount",
    "is_active",
    "is_bad_date_text",
    "is_bad_flag_text",
    "nan_to_null",
    "parse_timestamp",
    "round2",
    "round_table",
    "safe_ratio",
    "tenure_days",
]
