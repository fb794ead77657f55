"""Back-off scores against a plain computation from dictionaries, and the sum of all probabilities."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.katz_backoff import CUTOFF, Vocabulary, _log_probabilities, discounts, score_texts

SCHEMA = "doc_id long, text string, learn boolean, score string"


def _tokens(text):
    return [w for w in (text or "").lower().split(" ") if w] + [""]


def _left(counts, factors):
    """(worth of a discounted count, share left over) of a word's successors, or of all words."""
    total, mass = sum(counts), sum(n * factors[min(n, CUTOFF + 1)] for n in counts)
    left = max(1 - mass / total, 1 / (total + 1))
    return (1 - left) / mass, left


def _factors(counts):
    sizes = Counter(min(n, CUTOFF + 2) for n in counts)
    return discounts(np.array([sizes[r] for r in range(CUTOFF + 3)]))


def _expected(rows, own_discounts):
    """Scores by the definition; with ``own_discounts`` every word has its own, else all share them."""
    words, pairs = Counter(), {}
    for _, text, learn, _ in rows:
        if learn:
            t = _tokens(text)
            words.update(t)
            for a, b in zip([""] + t, t):
                pairs.setdefault(a, Counter())[b] += 1
    factors = _factors(words.values())
    worth, unknown = _left(words.values(), factors)
    single = {w: n * factors[min(n, CUTOFF + 1)] * worth for w, n in words.items()}
    shared = _factors([n for c in pairs.values() for n in c.values()])
    scores = []
    for i, text, _, _ in rows:
        t, log = _tokens(text), 0.0
        for a, b in zip([""] + t, t):
            after = pairs.get(a)
            if not after:
                p = single.get(b, unknown)
            else:
                f = _factors(after.values()) if own_discounts else shared
                w, left = _left(after.values(), f)
                n = after[b]
                p = n * f[min(n, CUTOFF + 1)] * w if n else left / (1 - sum(single[x] for x in after)) * single.get(b, unknown)
            log += math.log10(p)
        scores.append((i, len(t), sum(x in words for x in t), round(log, 6)))
    return sorted(scores)


def _texts(words, length, rows=120):
    rng = random.Random(7)
    text = lambda: " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randint(0, length)))
    return [(i, text(), i % 7 != 2, "kept out") for i in range(rows)]


@pytest.mark.parametrize("own_discounts", [False, True])
def test_scores_equal_the_definition(spark, own_discounts):
    # Few words and small groups: every word is too frequent for one group.
    rows = _texts(list("abc"), 60) if own_discounts else _texts([f"w{k}" for k in range(300)], 30)
    rows += [(900, None, True, ""), (901, "", False, ""), (902, "Never seen A", False, ""), (903, "a B " * 5000, own_discounts, "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = score_texts(docs, F.col("learn"), **({"group_pairs": 64} if own_discounts else {})).collect()
    known = sorted((r.doc_id, r.n_tokens, r.n_known, round(r.score, 6)) for r in found)
    expected = _expected(rows, own_discounts)
    if own_discounts:  # the words of one text are rare and share the discounts of their group
        known, expected = ([r for r in table if r[0] != 902] for table in (known, expected))
    assert [k[:3] for k in known] == [e[:3] for e in expected]
    assert np.allclose([k[3] for k in known], [e[3] for e in expected], rtol=1e-7)


def test_probabilities_after_a_word_add_up_to_one():
    rng = np.random.default_rng(4)
    counts = rng.poisson(0.7, (40, 60)) * rng.integers(1, 4, (40, 60))  # word pairs
    counts[5] = 0  # never seen in front
    of_word = counts.sum(axis=0)
    factors = discounts(np.bincount(np.minimum(of_word, CUTOFF + 2), minlength=CUTOFF + 3))
    mass = float((of_word * factors[np.minimum(of_word, CUTOFF + 1)]).sum())
    left = max(1 - mass / of_word.sum(), 1 / (of_word.sum() + 1))
    vocabulary = Vocabulary(int(of_word.sum()), 60, factors, (1 - left) / mass, left)
    # One more column for all unknown words.
    table, single = np.column_stack([counts, np.zeros(40, int)]), np.append(of_word, 0)
    logs = _log_probabilities(np.repeat(np.arange(40, dtype=np.uint64), 61), table.ravel(), np.tile(single, 40), vocabulary, {})
    assert np.allclose((10**logs).reshape(40, 61).sum(axis=1), 1)


def test_known_words_are_likelier_than_under_plain_frequencies(spark):
    rng = random.Random(1)
    line = [f"w{k}" for k in range(40)]
    rows = []
    for i in range(60):  # words follow each other in a fixed order
        start = rng.randrange(30)
        rows.append((i, " ".join(line[start : start + 10]), i % 5 != 0, ""))
    found = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("learn")).filter("doc_id % 5 = 0").collect()
    assert all(r.score > r.base_score / 2 for r in found)


def test_repeated_and_null_ids_keep_their_rows(spark):
    rows = [(1, "a b", True, ""), (1, "a b c d", True, ""), (None, "a", True, ""), (None, None, None, "")]
    found = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("learn")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.train_tokens) for r in found) == [(0, 1, 10), (0, 2, 10), (1, 3, 10), (1, 5, 10)]


def test_without_training_text_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", False, "")], SCHEMA)
    assert [tuple(r) for r in score_texts(docs, F.col("learn")).collect()] == [(1, 3, 0, 0, 0.0, 0.0)]
    assert score_texts(docs.limit(0), F.col("learn")).collect() == []
