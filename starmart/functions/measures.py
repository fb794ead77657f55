"""Money measures of an order line and of a catalogue record.

Each returns the unrounded double; the fact rounds with
:func:`starmart.functions.numeric.round2` after deriving profit and margin from
the unrounded values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.numeric import safe_ratio


def revenue(quantity: str = "quantity", unit_price: str = "unit_price", discount: str = "discount") -> Column:
    """Net revenue: quantity * unit_price * (1 - discount), in that operand order."""
    return F.col(quantity) * F.col(unit_price) * (F.lit(1) - F.col(discount))


def cost(quantity: str = "quantity", cost_price: str = "cost_price") -> Column:
    """Cost of goods: quantity * cost_price."""
    return F.col(quantity) * F.col(cost_price)


def gross_profit(revenue_col: Column | None = None, cost_col: Column | None = None) -> Column:
    """revenue - cost, from unrounded inputs."""
    return (revenue_col if revenue_col is not None else revenue()) - (cost_col if cost_col is not None else cost())


def profit_margin(profit_col: Column | None = None, revenue_col: Column | None = None) -> Column:
    """gross profit / revenue * 100; null at zero revenue."""
    r = revenue_col if revenue_col is not None else revenue()
    p = profit_col if profit_col is not None else gross_profit(r)
    return safe_ratio(p, r) * 100


def list_margin(list_price: str = "list_price", cost_price: str = "cost_price") -> Column:
    """Catalogue margin percent: (list - cost) / list * 100; null when the list price is 0 or null."""
    return safe_ratio(F.col(list_price) - F.col(cost_price), F.col(list_price)) * 100
