"""Drop folders appended once, merged customer records, and dates that stay text."""

import os

import pytest
from starmart.plans.identity import GROUPS_TABLE, customer_golden_records
from starmart.plans.mart import dim_customers
from starmart.session import checkpoint_dir

HEADER = "order_id,customer_id,product_id,order_date,quantity,unit_price,discount,region,sales_rep"


def test_merged_customers_take_the_most_common_values(spark):
    rows = [("C1", "Ann", "a@x.example", 5), ("C2", "Ann", "A@x.example ", 7), ("C2", "Anna", "b@x.example", None),
            ("C3", "Bo", "b@x.example", 10), ("C3", "Bo", "b@x.example", 10), ("C4", None, None, None), (None, "Ann", "a@x.example", 1)]
    before = set(os.listdir(checkpoint_dir(spark).removeprefix("file:")))
    customers = spark.createDataFrame(rows, "customer_id string, customer_name string, email string, credit_limit long")
    found = {r.group_id: tuple(r)[1:] for r in customer_golden_records(customers).collect()}
    assert found == {"C1": (3, 4, "Ann", "b@x.example", 5), "C4": (1, 1, None, None, None)}
    [table] = [n for n in set(os.listdir(checkpoint_dir(spark).removeprefix("file:"))) - before if n.startswith(GROUPS_TABLE)]
    groups = spark.read.parquet(f"{checkpoint_dir(spark)}/{table}")
    assert {tuple(r) for r in groups.collect()} == {("C1", "C1"), ("C2", "C1"), ("C3", "C1"), ("C4", "C4")}


@pytest.mark.parametrize("columns, joined", [(("join_date",), "2024-01-01 00:00:00"), ((), "2024-01-01")])
def test_dates_not_configured_stay_text(spark, columns, joined):
    customers = spark.createDataFrame([("C1", "2024-01-01")], "customer_id string, join_date string")
    [row] = dim_customers(customers, "2024-01-11 00:00:00", date_columns=columns).collect()
    assert (str(row.join_date), row.customer_tenure_days) == (joined, 10)
