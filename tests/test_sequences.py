"""Frequent purchase sequences equal a search through each customer's purchases."""

import os
from collections import Counter

import pytest

from starmart import jobs
from starmart.plans.sequences import purchase_sequences


def follows(days, sequence):
    """Whether purchases, as sets of categories by ascending day, hold the sequence; each day serves once."""
    place = 0
    for categories in days:
        if place < len(sequence) and sequence[place] in categories:
            place += 1
    return place == len(sequence)


def search(rows, share):
    customers = {}
    for customer, category, day in rows:
        if None not in (customer, category, day):
            customers.setdefault(customer, {}).setdefault(str(day)[:10], set()).add(category)
    histories = [[days[d] for d in sorted(days)] for days in customers.values()]
    names = sorted({c for h in histories for d in h for c in d})
    found, level = {}, {(): len(histories)}
    while level:
        longer = {s + (c,): sum(follows(h, s + (c,)) for h in histories) for s in level for c in names}
        before, level = level, {s: n for s, n in longer.items() if n >= share * len(histories)}
        found.update({" > ".join(s): (n, n / before[s[:-1]]) for s, n in level.items() if len(s) > 1})
    return found


@pytest.mark.parametrize("share", [0.2, 0.5])
def test_equals_a_search(spark, data_dir, share):
    fact = jobs.fact_orders(spark, os.path.join(data_dir, "odd"))
    rows = fact.select("customer_id", "category", "order_date").collect()
    got = {r.sequence: (r.n_customers, r.confidence) for r in purchase_sequences(fact, share).collect()}
    assert got == search(rows, share)


def test_hand_worked(spark):
    # Made-up purchases: repeats on one day don't make a sequence, and other purchases may lie between.
    rows = [
        ("A", "Toys", "2024-01-01"), ("A", "Books", "2024-01-02"), ("A", "Toys", "2024-01-03"), ("A", "Toys", "2024-01-03"),
        ("B", "Toys", "2024-01-01"), ("B", "Books", "2024-01-01"), ("B", "Toys", "2024-01-09"), ("B", None, "2024-01-10"),
        ("C", "Books", "2024-01-01"), (None, "Toys", "2024-01-01"), ("D", "Toys", None),
    ]
    fact = spark.createDataFrame(rows, "customer_id string, category string, order_date string")
    got = Counter(tuple(r) for r in purchase_sequences(fact, 0.5).collect())
    assert got == Counter([("Toys > Toys", 2, 1.0), ("Books > Toys", 2, 2 / 3)])
    assert purchase_sequences(fact.limit(0)).isEmpty()
