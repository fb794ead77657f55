"""How long accounts keep buying: Kaplan-Meier survival per segment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# An account without an order for longer than this has left.
QUIET_DAYS = 180


def account_survival(accounts: DataFrame, orders: DataFrame, as_of: dt.date, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Per segment and number of days after which accounts left: how many left, and the share still buying.

    An account that has left bought from its first to its last order.  One that still buys
    counts among those at risk up to ``as_of``, without counting as lost.  Orders from
    ``as_of`` on, accounts without orders and accounts without a segment are left out.
    """
    day, now = F.to_date("order_date"), F.lit(as_of)
    spans = orders.filter(day < now).groupBy("account_id").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    known = accounts.filter("segment is not null").select("account_id", "segment").distinct().join(spans, "account_id")
    left = F.date_diff(now, "last") > quiet_days
    lasted = F.date_diff(F.when(left, F.col("last")).otherwise(now), "first")
    # The windows run over one row per segment and number of days, however many accounts there are.
    by_days = known.groupBy("segment", lasted.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count_if(left).alias("n_left"))
    longest_first = Window.partitionBy("segment").orderBy(F.desc("days"))
    at_risk = by_days.withColumn("n_at_risk", F.sum("n").over(longest_first)).filter("n_left > 0")
    survival = F.product(1 - F.col("n_left") / F.col("n_at_risk")).over(Window.partitionBy("segment").orderBy("days"))
    return at_risk.select("segment", "days", "n_at_risk", "n_left", survival.alias("survival"))
