"""Fuzzy customer matches equal a comparison of all pairs."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.plans.matching import fuzzy_matches

COLUMNS = "customer_id string, customer_name string, city string, phone string"


def all_pairs(customers):
    """Every pair of records compared, for small tables."""
    rows = customers.selectExpr(
        "customer_id id", "trim(regexp_replace(lower(customer_name), ' +', ' ')) name", "lower(trim(city)) city",
        "regexp_replace(phone, '[^0-9]', '') phone",
    ).filter("id is not null and name is not null")
    together = "(a.city = b.city and a.city != '') or (length(a.phone) > 6 and length(b.phone) > 6 and right(a.phone, 7) = right(b.phone, 7))"
    near = rows.alias("a").join(rows.alias("b"), F.expr(f"a.id < b.id and ({together}) and levenshtein(a.name, b.name) <= 2"))
    return near.groupBy("a.id", "b.id").agg(F.expr("min(levenshtein(a.name, b.name))"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_pair_is_missed_or_made_up(spark, data_dir, folder):
    customers = spark.read.parquet(os.path.join(data_dir, folder, "customer_master.parquet"))
    found = Counter(map(tuple, fuzzy_matches(customers).collect()))
    assert found or folder != "odd"
    assert found == Counter(map(tuple, all_pairs(customers).collect()))


def test_edits_anywhere_in_short_and_long_names(spark):
    # Made-up names around the length at which names are filed another way, each with one or two edits.
    rows = []
    for n in (0, 1, 2, 3, 20, 39, 40, 41, 42, 43, 44, 130):
        name = "".join(chr(97 + (i * i + n) % 26) for i in range(n))
        variants = {name, name + "é", "é" + name, "éé" + name, name[1:], name[:-2], name[: n // 2] + "é" + name[n // 2 + 1 :], "é" + name[1:-1], name[2:] + "zz"}
        rows += [(f"{n}-{i}", v, "Town", None) for i, v in enumerate(sorted(variants))]
    customers = spark.createDataFrame(rows, COLUMNS)
    assert Counter(map(tuple, fuzzy_matches(customers).collect())) == Counter(map(tuple, all_pairs(customers).collect()))


def test_what_counts_as_shared(spark):
    # Made-up customers.
    rows = [
        ("A", " ACME  Ltd", "Town ", None), ("B", "acme ltd", " town", None), ("B", "acme ltd", " town", None),
        ("C", "Acne Ltd.", None, "+1 (20) 555-1234"), ("D", "Acme Ltd", "", "205551234"), ("E", "Acme Ltd", "", "555-123"),
        ("F", "Acme Ltd", " ", "555123"), (None, "Acme Ltd", "Town", None), ("G", None, "Town", None),
    ]
    found = {tuple(r) for r in fuzzy_matches(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == {("A", "B", 0), ("C", "D", 2)}
    assert fuzzy_matches(spark.createDataFrame([], COLUMNS)).isEmpty()
