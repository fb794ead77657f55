import random

from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.ranking import score_by_quintile


def test_quintile_scores_match_brute_force(spark):
    rnd = random.Random(3)
    vals = [(i, rnd.choice([1, 2, 2, 3, 5, 8, 13]) * 1.0, rnd.random()) for i in range(200)]
    df = spark.createDataFrame(vals, "id int, a double, b double")
    got = {r.id: (r.sa, r.sb) for r in score_by_quintile(df, {"sa": F.col("a"), "sb": -F.col("b")}).collect()}
    n = len(vals)
    for i, a, b in vals:
        sa = 1 + (5 * sum(1 for _, x, _ in vals if x < a)) // n
        sb = 1 + (5 * sum(1 for _, _, y in vals if -y < -b)) // n
        assert got[i] == (sa, sb)


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:02d}" for i in range(40)]
    edges = [(rnd.choice(nodes), f"e{rnd.randrange(25)}") for _ in range(30)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_attr = {}
    for n, a in edges:
        by_attr.setdefault(a, []).append(n)
    for group in by_attr.values():
        for other in group[1:]:
            ra, rb = find(group[0]), find(other)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for n in nodes:
        members = [m for m in nodes if find(m) == find(n)]
        expected[n] = min(members)
    got = connected_components(
        spark.createDataFrame(edges, "n string, a string"), "n", "a", nodes=spark.createDataFrame([(n,) for n in nodes], "n string")
    )
    assert {r.n: r.label for r in got.collect()} == expected


def test_components_of_a_long_chain(spark):
    # Invented chain: id i shares address i with id i+1, so one component of 64 ids.
    n = 64
    ids = [f"n{i:03d}" for i in range(n)]
    edges = [(ids[i], f"a{i}") for i in range(n - 1)] + [(ids[i + 1], f"a{i}") for i in range(n - 1)]
    got = connected_components(spark.createDataFrame(edges, "n string, a string"), "n", "a")
    assert {r.n: r.label for r in got.collect()} == {i: ids[0] for i in ids}
