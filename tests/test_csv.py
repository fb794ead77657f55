"""CSV reading and writing with dirty cells (the file content is invented for the test)."""

import os

from pyspark.sql import types as T

from starmart.sources.csv import MISSING_TOKENS, SALES_CSV_SCHEMA, read_csv

HEADER = "order_id,customer_id,product_id,order_date,quantity,unit_price,discount,region,sales_rep"


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_read_csv_tokens_quotes_and_newlines(spark, tmp_out):
    lines = [HEADER, 'o1,c1,p1,2024-01-01, 7 ,1.5,0.1,NA,"Smith, ""Jr""\nSales"', "o2,c2,p2,01/02/2024,x,2,,  West ,rep"]
    lines += [f"t{i},c,p,2024-01-01,1,1,0,{tok},r" for i, tok in enumerate(MISSING_TOKENS) if tok]
    _write(os.path.join(tmp_out, "sales.csv"), lines)
    df = read_csv(spark, os.path.join(tmp_out, "sales.csv"), SALES_CSV_SCHEMA)
    rows = {r.order_id: r for r in df.collect()}
    assert rows["o1"].quantity == 7 and rows["o1"].region is None
    assert rows["o1"].sales_rep == 'Smith, "Jr"\nSales'
    assert rows["o2"].quantity is None and rows["o2"].discount is None
    assert rows["o2"].region == "  West " and rows["o2"].order_date == "01/02/2024"
    assert all(rows[f"t{i}"].region is None for i, tok in enumerate(MISSING_TOKENS) if tok)
    assert df.count() == 2 + len(MISSING_TOKENS) - 1


def write_drops(folder):
    """Two made-up drops whose columns come in another order; one lacks the discount."""
    texts = {
        "a": "order_id,customer_id,quantity,discount\nO1,C1,2,0.5\nO2,C2,1.5d,2f\n",
        "b": "customer_id,order_id,quantity\nC3,O3,7\nC4,O4,many\n",
    }
    for name, text in texts.items():
        os.makedirs(os.path.join(folder, name))
        with open(os.path.join(folder, name, "sales.csv"), "w") as f:
            f.write(text)


def test_columns_follow_each_files_own_header(spark, tmp_out):
    write_drops(tmp_out)
    failures = {}
    found = read_csv(spark, f"{tmp_out}/*/sales.csv", SALES_CSV_SCHEMA, failures=failures)
    rows = {(r.order_id, r.customer_id, r.quantity, r.discount) for r in found.collect()}
    assert rows == {("O1", "C1", 2, 0.5), ("O2", "C2", None, None), ("O3", "C3", 7, None), ("O4", "C4", None, None)}
    assert failures == {"quantity": 2, "discount": 1}
