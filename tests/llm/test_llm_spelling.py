"""Spelling variants against a comparison of all pairs; word extraction on odd texts."""

import random

from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.spelling import SLICE, one_edit_apart, spelling_variants, word_counts


def _edits(a, b):
    """The plain edit distance by dynamic programming."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def _expected(words, times=10):
    near = {w: [o for o in words if abs(len(o) - len(w)) < 2 and _edits(w, o) == 1] for w in words}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda o: (-words[o], o), default=None)
        forms[w] = best if best is not None and words[best] >= times * words[w] else None
    rows = set()
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, words[w], len(near[w]), words[forms[w]] if forms[w] else None))
    return rows


@given(st.text("abé", max_size=5), st.text("abé", max_size=5))
def test_one_edit_apart_is_edit_distance_one(a, b):
    assert one_edit_apart(a, b) == (_edits(a, b) == 1)


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 6))): rng.choice([1, 2, 20, 300, 300]) for _ in range(400)}
    found = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == _expected(words)


def test_crowded_groups_are_compared_whole(spark):
    # All words share their first two thirds, so they meet in one group of several slices.
    words = {f"commonstart{chr(97 + i // 676)}{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}": 1 + i % 7 for i in range(SLICE + 500)}
    found = {r.word: r.n_near for r in spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    expected = {}
    for w in words:
        others = (w[:at] + c + w[at + 1 :] for at in (11, 12, 13) for c in "abcdefghijklmnopqrstuvwxyz")
        expected[w] = sum(o != w and o in words for o in others)
    assert found == expected


def test_words_of_odd_texts(spark):
    texts = [None, "", "short", "Éclairs Éclairs éclairs", "Letters-LETTERS letters", "x" * 100_000, "x" * 100_000, "日本語 letters"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r.word: r.n for r in word_counts(docs).collect()}
    assert found == {"Éclairs": 2, "letters": 4, "x" * 100_000: 2}
    assert spelling_variants(word_counts(docs.limit(0))).collect() == []


def test_null_words_are_left_out(spark):
    words = spark.createDataFrame([(None, 5), ("letter", 1), ("letters", 10)], "word string, n long")
    assert {tuple(r) for r in spelling_variants(words).collect()} == {
        ("letter", "letters", "letters", 1, 1, 10), ("letters", None, "letters", 10, 1, None)
    }
