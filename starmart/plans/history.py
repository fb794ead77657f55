"""What was known when: versions of order lines and how closed months moved since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import first_of_month
from starmart.functions.numeric import decimal_round2, exact_sum
from starmart.plans.lines import priced_lines
from starmart.plans.quality import TIE_BREAKERS, dedupe_latest

LINE = ("order_id", "product_id")
# Days into the next month after which a month's figures are closed.
CLOSING_DAYS = 3


def landed_versions(sales: DataFrame) -> DataFrame:
    """One row per order line and landing time: of several landed at once, the one that counts."""
    return dedupe_latest(sales, [*LINE, "ingested_at"], "ingested_at", list(TIE_BREAKERS))


def order_line_history(sales: DataFrame) -> DataFrame:
    """Every version of each order line with the period in which it was the latest.

    A landing that changes nothing continues the version before it.
    """
    in_time = Window.partitionBy(*LINE).orderBy("ingested_at")
    values = F.struct(*[c for c in sales.columns if c not in (*LINE, "ingested_at")])
    continues = (F.row_number().over(in_time) > 1) & values.eqNullSafe(F.lag(values).over(in_time))
    started = landed_versions(sales).withColumn("continues", continues).filter(~F.col("continues"))
    until = F.lead("ingested_at").over(in_time)
    return started.select(
        *LINE, F.row_number().over(in_time).alias("version"),
        "customer_id", "order_date", "quantity", "unit_price", "discount", "region", "sales_rep",
        F.col("ingested_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"),
    )


def revenue_restatements(sales: DataFrame) -> DataFrame:
    """Per order month, revenue at its close, now, and what lies between: late lines and corrections."""
    in_time = Window.partitionBy(*LINE).orderBy("ingested_at")
    rows = priced_lines(landed_versions(sales)).withColumns(
        {"next_at": F.lead("ingested_at").over(in_time), "first_at": F.min("ingested_at").over(Window.partitionBy(*LINE))}
    )
    month = first_of_month(F.col("order_day"))
    # The session's time zone plays no part: instants are compared as microseconds since 1970 in UTC.
    close = F.unix_date(F.date_add(F.add_months(month, 1), CLOSING_DAYS)).cast("long") * 86_400_000_000
    before = lambda c: F.unix_micros(c) < close
    is_current = F.col("next_at").isNull()
    dated = rows.filter("order_day is not null").withColumns(
        {
            "order_month": month,
            "current": is_current,
            "closed": before("ingested_at") & (is_current | ~before("next_at")),
            "late": is_current & ~before("first_at"),
        }
    )

    def total(flag: str) -> Column:
        return exact_sum(F.when(F.col(flag), F.col("revenue")))

    sums = dated.filter("current or closed").groupBy("order_month").agg(*[total(f).alias(f) for f in ("closed", "late", "current")])
    return sums.select(
        "order_month", decimal_round2("closed").alias("closed_revenue"), decimal_round2("late").alias("late_revenue"),
        decimal_round2(F.col("current") - F.col("closed") - F.col("late")).alias("corrected_revenue"),
        decimal_round2("current").alias("current_revenue"),
    )
