import os

import pytest

from starmart.io import read_inputs
from starmart.plans.refresh import check_no_overlap, refresh_mart, refresh_tables


def test_refresh_is_repeatable_and_published_tables_read_back(spark, data_dir, tmp_out):
    t = read_inputs(spark, os.path.join(data_dir, "sf0.001"))
    out = os.path.join(tmp_out, "mart")
    a = sorted(tuple(r) for r in refresh_tables(spark, t, out, as_of="2026-01-01 00:00:00").collect())
    first = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "summary_by_region")).collect())
    b = sorted(tuple(r) for r in refresh_tables(spark, t, out, as_of="2026-01-01 00:00:00").collect())
    assert a == b
    assert first == sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "summary_by_region")).collect())
    names = [r[0] for r in a]
    assert set(names) == {"sales", "customers", "products", "fact_orders", "dim_customers", "dim_products",
                          "summary_by_region", "summary_by_product", "summary_by_rep"}


def test_overlapping_output_is_refused(spark):
    here = os.path.basename(os.getcwd())
    for output, source in [("in/mart", "in"), ("x/../in", "in"), (f"{os.getcwd()}/in", "in"), (f"../{here}/in/a", f"file://{os.getcwd()}/in")]:
        with pytest.raises(ValueError):
            check_no_overlap([output], [source])
    with pytest.raises(ValueError):
        check_no_overlap(["/data/in/out"], ["/data/in"])
    check_no_overlap(["/data/out"], ["/data/in/x.parquet"])


def csv_inputs(folder):
    """A made-up drop with one unreadable quantity and an inactive product."""
    texts = {
        "sales": "order_id,customer_id,product_id,order_date,quantity,unit_price,discount,region,sales_rep\n"
        "O1,C1,P1,2024-01-02,2,10,0.2,NA,R\nO2,C1,P1,2024-01-02,two,10,0.2,North,R\n",
        "customers": "customer_id,join_date\nC1,2020-01-01\n",
        "products": "product_id,product_name,category,cost_price,list_price,is_active\nP1,Pen,Office,1,2,no\n",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as f:
            f.write(text)


def test_refresh_honours_its_settings(spark, tmp_out):
    csv_inputs(tmp_out)
    out = os.path.join(tmp_out, "mart")
    audit = refresh_mart(
        spark, "directory", out, location=tmp_out, na_tokens=[""], drop_inactive=False, threshold=0.1,
        date_columns=("order_date",), files={"fact_orders": "orders", "dim_products": "catalogue"},
    )
    assert {r.table_name for r in audit.collect()} == {"sales", "customers", "products", "fact_orders", "dim_products"}
    assert sorted(os.listdir(out)) == ["catalogue", "orders"]
    rows = {r.order_id: r for r in spark.read.parquet(f"{out}/orders").collect()}
    assert (rows["O1"].region, rows["O1"].product_name, rows["O1"].high_discount) == ("NA", "Pen", True)
    assert (rows["O1"].join_date, rows["O2"].quantity, rows["O2"].revenue) == ("2020-01-01", None, None)


def test_refresh_refuses_an_output_inside_an_input_table(spark, tmp_out):
    csv_inputs(tmp_out)
    for name in ("sales", "customers", "products"):
        spark.read.csv(f"{tmp_out}/{name}.csv", header=True).write.parquet(f"{tmp_out}/in/{name}.parquet")
    for bad in (f"{tmp_out}/in/sales.parquet/mart", f"file:{tmp_out}/in/sales.parquet", f"file://{tmp_out}/in"):
        with pytest.raises(ValueError, match="overlaps"):
            refresh_mart(spark, "parquet", bad, location=f"{tmp_out}/in")
