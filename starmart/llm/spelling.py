"""Spelling variants: rare words are led to the frequent word that is one edit away.

Two words one edit apart have almost the same letters: their letter counts, as vectors,
are at most 2 apart in squared distance.  Products of count matrices (Gram matrices)
give these distances for whole blocks of words at once, and only the pairs they leave
are compared letter by letter.

Blocks hold words of two adjacent lengths that can be one edit apart.  A single edit
leaves two thirds of a word as they were, so words meet where two of three parts agree;
the work then grows with the vocabulary, not with its square.  Crowded blocks are
split into slices that meet pairwise in tasks of their own.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared import stored

LETTERS = "A-Za-zÀ-ÿ"
# Members of a group compared in one task; more are dealt out in slices of about this size.
SLICE = 1024
# Words per Gram matrix, unless one group has more.
_BLOCK = 256
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORDS_HELD = 200_000


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): runs of Latin letters with A-Z in lower case, and how often they occur.

    Words under ``min_length`` code points or ``min_count`` occurrences are left out.  A null
    text has no words.
    """
    pattern = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def batch_of(counts: Counter[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

        for batch in batches:
            for i in range(batch.num_rows):
                held.update(pattern.findall((batch.column(0)[i].as_py() or "").translate(_LOWER)))
                if len(held) > _WORDS_HELD:
                    yield batch_of(held)
                    held = Counter()
        if held:
            yield batch_of(held)

    counted = docs.select(text).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return at < len(a) and a[at + 1 :] == b[at + 1 :]
    return len(b) == len(a) + 1 and a[at:] == b[at + 1 :]


def _parts(word: str, shorter: int) -> tuple[tuple[str, str], ...]:
    """What an edit in the last, first or middle third leaves of ``word``, where the shorter word has ``shorter`` letters."""
    one, two, more = shorter // 3, 2 * shorter // 3, len(word) - shorter
    return (word[:two], ""), ("", word[one + more :]), (word[:one], word[two + more :])


def _met_before(a: str, b: str, kind: int) -> bool:
    """Whether the two words also meet in a group of an earlier kind."""
    shorter = min(len(a), len(b))
    return any(x == y for x, y in list(zip(_parts(a, shorter), _parts(b, shorter)))[:kind])


def _letter_counts(words: list[str]) -> np.ndarray:
    """One row per word; letters with the same last five bits share a column, which can only lower distances."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) & 31
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(rows * 32 + letters, minlength=32 * len(words)).reshape(-1, 32).astype(np.float32)


def _close_pairs(words: list[str], groups: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of the same group whose letter counts are at most 2 apart in squared distance."""
    edges = np.append(np.flatnonzero(np.diff(groups, prepend=-1)), len(groups))
    first = 0
    while first < len(edges) - 1:
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + _BLOCK, "right")) - 1)
        a, b = int(edges[first]), int(edges[last])
        counts = _letter_counts(words[a:b])
        gram = counts @ counts.T
        length = np.diag(gram)
        close = (length[:, None] + length - 2 * gram <= 2) & (groups[a:b, None] == groups[a:b])
        for i, j in zip(*np.nonzero(np.triu(close, 1))):
            yield a + int(i), a + int(j)
        first = last


def _near_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and group: its near words found there, and the most frequent of them."""
    for batch in batches:
        members = batch.column("members")
        groups = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy())
        words, counts, slices = (members.flatten().field(i).to_pylist() for i in range(3))
        kinds, pairs = batch.column("kind").to_pylist(), batch.column("pair").to_pylist()
        shorter = batch.column("shorter").to_pylist()
        near: dict[int, tuple[int, int, str]] = {}
        for i, j in _close_pairs(words, groups):
            group = groups[i]
            a, b = words[i], words[j]
            here = sorted((slices[i], slices[j])) == [pairs[group]["x"], pairs[group]["y"]]
            if here and min(len(a), len(b)) == shorter[group] and one_edit_apart(a, b) and not _met_before(a, b, kinds[group]):
                for one, other in ((i, j), (j, i)):
                    n, rank, form = near.get(one, (0, 0, ""))
                    rank, form = min((rank, form), (-counts[other], words[other]))
                    near[one] = n + 1, rank, form
        found = list(near.values())
        yield pa.RecordBatch.from_pydict(
            {
                "word": pa.array([words[i] for i in near], pa.string()), "n_near": pa.array([f[0] for f in found], pa.int64()),
                "rank": pa.array([f[1] for f in found], pa.int64()), "form": pa.array([f[2] for f in found], pa.string()),
            }
        )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for words with a near word; ``form`` is the most frequent one.

    ``words``: different words and their counts ``n``.  Ties go to the first in code-point order.
    """
    size, word = F.char_length("word"), F.col("word")

    def keys(shorter) -> list:
        one, two, more = F.floor(shorter / 3).cast("int"), F.floor(2 * shorter / 3).cast("int"), size - shorter
        start, end = lambda n: F.substring(word, F.lit(1), n), lambda n: F.substring(word, n + more + 1, size)
        parts = [(start(two), F.lit("")), (F.lit(""), end(one)), (start(one), end(two))]
        return [
            F.struct(shorter.alias("shorter"), F.lit(kind).alias("kind"), F.xxhash64(a, b).alias("parts")) for kind, (a, b) in enumerate(parts)
        ]

    placed = words.filter("word != ''").select("word", "n", F.explode(F.array(*keys(size), *keys(size - 1))).alias("key"))
    crowds = (
        placed.groupBy("key").agg(F.count(F.lit(1)).alias("crowd")).filter("crowd > 1")
        .select("key", F.ceil(F.col("crowd") / SLICE).cast("int").alias("slices"))
    )
    own = F.pmod(F.xxhash64("word"), F.col("slices")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("slices") - 1), lambda s: F.struct(F.least(s, own).alias("x"), F.greatest(s, own).alias("y"))
    )
    groups = (
        placed.join(crowds, "key")
        .select("key", F.struct("word", "n", own.alias("slice")).alias("member"), F.explode(pairs).alias("pair"))
        .groupBy("key", "pair").agg(F.collect_list("member").alias("members")).filter(F.size("members") > 1)
        .select("key.shorter", "key.kind", "pair", "members")
    )
    found = groups.mapInArrow(_near_in_groups, "word string, n_near long, rank long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "form")).alias("best"))
    return best.select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached from each ``word`` by following its ``form``."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:  # every step doubles the length of the way that is known
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        roots = steps.select("word", "root")
        if steps.filter("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word.

    ``words`` has different words and their counts ``n``.  Words are near if exactly one
    inserted, deleted or replaced code point lies between them.  A word's ``form`` is its
    most frequent near word, if that is at least ``times`` as frequent; ``root`` is where
    following the forms ends, the word itself without a form.  Null words are left out.
    """
    words = stored(words.filter("word is not null").select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    chosen = F.col("form_n") >= times * F.col("n")
    near = stored(
        near.select(
            "word", F.when(chosen, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(chosen, F.col("form_n")).alias("form_n"),
        ), "near-words",
    )
    found = near.join(_roots(near.filter("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
