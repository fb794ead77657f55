"""Screening of drop records against Python's csv module, and records cut from files with quoted line breaks."""

import csv
import datetime as dt
import io
import os
import re

import pytest

from starmart import jobs
from starmart.sources.csv import MISSING_TOKENS

WHOLE, DECIMAL = {"quantity", "credit_limit", "stock_quantity"}, {"unit_price", "discount", "cost_price", "list_price"}
DATES = {"order_date", "join_date", "launch_date"}


def _bad(column, value):
    if value in MISSING_TOKENS:
        return False
    if column in WHOLE:
        return not (re.fullmatch(r" *[+-]?[0-9]+ *", value) and -(2**63) <= int(value) < 2**63)
    if column in DECIMAL:
        return not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value)
    if column in DATES:
        layout = "%Y-%m-%d %H:%M:%S" if len(value) > 10 else "%Y-%m-%d"
        try:
            return dt.datetime.strptime(value, layout).strftime(layout) != value
        except ValueError:
            return True
    return False


def _expected(rows):
    """Findings from the csv module, record by record."""
    fields = lambda record: next(csv.reader(io.StringIO(record, newline="")), [])
    headers = {r[:2]: fields(r[3]) for r in rows if r[2] == 0}
    found = []
    for folder, file, number, record in rows:
        names = headers.get((folder, file))
        if number == 0 or names is None or file not in ("sales.csv", "customers.csv", "products.csv"):
            continue
        cells = fields(record)
        if len(cells) != len(names):
            found.append((folder, file, number, None, record))
        else:
            found += [(folder, file, number, c, v) for c, v in zip(names, cells) if _bad(c, v)]
    return sorted(found, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_findings_equal_the_csv_module(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/landing_files.parquet").select("folder", "file_name", "line_no", "record").collect()]
    assert sorted(map(tuple, jobs.quarantine_drop_records(spark, base).collect()), key=str) == _expected(rows)


# Records made up for the test, most of them damaged.
DAMAGED = [
    "order_id,quantity,order_date,discount,note", "O1,1,2024-01-05,0.1,fine", "O2, +7 ,2024-01-05 10:00:00, 1e-2 ,x", "O3,1.5,2024-02-30,NaN,x",
    "O4,99999999999999999999,01/02/2024,1d,x", 'O5,1,2024-01-05,0.1', 'O6,1,2024-01-05,0.1,x,y', 'O7,1,2024-01-05,0.1,"open', 'O8,"1","","0,1","a ""b"", c"',
    'O9,NULL,N/A,,"two\nlines"', "O10,,,,", 'O11," 12x", 2024-01-05,Infinity,x',
]
