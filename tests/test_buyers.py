"""Buyer summaries tell distinct customers of any period within their error, however lines were loaded."""

import datetime as dt
import os

from starmart.io import read_inputs
from starmart.plans.buyers import add_buyers, distinct_buyers, month_periods
from starmart.plans.lines import priced_lines


def estimates(spark, store, periods):
    return {(r.period_start, r.period_end): r.est_customers for r in distinct_buyers(spark, store, periods).collect()}


def test_estimates_are_near_and_loading_in_parts_changes_nothing(spark, data_dir, tmp_out):
    sales = read_inputs(spark, os.path.join(data_dir, "odd"))["sales"]
    whole, parts = os.path.join(tmp_out, "whole"), os.path.join(tmp_out, "parts")
    add_buyers(spark, whole, sales, 0)
    for n in range(3):
        add_buyers(spark, parts, sales.filter(f"crc32(order_id) % 3 = {n} or order_id is null"), n)
    add_buyers(spark, parts, sales, 3)
    odd = [(dt.date(2023, 1, 17), dt.date(2023, 1, 17)), (dt.date(2023, 1, 17), dt.date(2023, 4, 2)), (dt.date(2031, 1, 1), dt.date(2031, 2, 5))]
    periods = month_periods(spark, dt.date(2022, 1, 1), dt.date(2025, 12, 31))
    assert periods.count() == 1176
    periods = periods.union(spark.createDataFrame(odd, periods.schema))
    found = estimates(spark, whole, periods)
    assert found == estimates(spark, parts, periods) and len(found) == 1179

    bought = {}
    for day, customer in priced_lines(sales).select("order_day", "customer_id").distinct().collect():
        if day and customer:
            bought.setdefault(day, set()).add(customer)
    for (start, end), n in found.items():
        exact = len(set().union(*[c for day, c in bought.items() if start <= day <= end]))
        assert abs(n - exact) <= max(2, 0.05 * exact), (start, end, n, exact)
    assert found[odd[2]] == 0


def test_crowded_bitmaps(spark, tmp_out):
    # Made-up order lines of a million customers on one day, and of three on the next.
    sales = spark.range(1_000_003).selectExpr(
        "'O' order_id", "'C' || id customer_id", "'P' product_id", "if(id < 1000000, '2024-05-01', '2024-05-02') order_date",
        "1L quantity", "1D unit_price", "0D discount", "'North' region", "'R' sales_rep", "timestamp'2024-05-02' ingested_at",
    )
    add_buyers(spark, tmp_out + "/s", sales, 0)
    days = [(dt.date(2024, 5, 1),) * 2, (dt.date(2024, 5, 2),) * 2]
    found = estimates(spark, tmp_out + "/s", spark.createDataFrame(days, "period_start date, period_end date"))
    assert abs(found[days[0]] - 1_000_000) < 30_000 and found[days[1]] == 3
