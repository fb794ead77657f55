"""Order lines priced without the dimension joins.

Many reports need only the sales rows: revenue as in the fact (quantity times
unit price times one minus discount, rounded to cents, a NaN discount read as
missing) and the parsed order day.  Skipping the joins keeps these plans to one
scan and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import revenue
from starmart.functions.numeric import round2
from starmart.plans.mart import clean_sales


def line_revenue() -> Column:
    """Fact-style revenue of a cleaned sales row, rounded to two places."""
    return round2(revenue())


def priced_lines(sales: DataFrame) -> DataFrame:
    """Sales rows with a parsed ``order_date``, ``order_day`` (DATE) and ``revenue``."""
    df = clean_sales(sales)
    return df.withColumns({"order_day": F.to_date(F.col("order_date")), "revenue": line_revenue()})
