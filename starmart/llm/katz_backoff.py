"""Log-probabilities of texts under a Katz back-off model of word pairs.

A word that followed the word before it in training gets its discounted share of what
followed there; any other word gets the share left over, in proportion to its own
frequency.  Good-Turing estimates say how much counts up to ``CUTOFF`` are too high.  Back-off
weights are computed from all successors of a word, so that the probabilities of the
known words and of "unknown" add up to 1 after every word.

The model has about as many entries as the corpus has words, so it is never sent
anywhere.  The vocabulary is a table.  Word pairs are dealt by their first word into groups
of bounded size: there the counts from all documents meet, give the probabilities, and
each document's share of the sum is worked out on the spot; the shares go back packed by
blocks of documents.  Words too frequent for
one group have their weights computed beforehand and their successors spread over all groups.

Pairs travel as sorted arrays, in which a pair found in many documents is named once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared import Shared, stored
from starmart.llm.text import LOWER_ASCII, WordHashes, texts

# Counts above this are taken as they are.
CUTOFF = 5
# Pairs that one group holds, and that one task packs at a time.
GROUP_PAIRS = 3 << 20
# The end of a text, which also stands before its first word.  No word is empty.
END = xxhash.xxh64_intdigest(b"")
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Documents of a block are numbered in 15 bits; the sixteenth marks those that are learnt from.
_BLOCK_DOCS = 1 << 15
# How a block's sums travel.
_SUMS = {"number": "u2", "known": "u4", "base_score": "f8", "score": "f8"}


def discounts(sizes: np.ndarray) -> np.ndarray:
    """Good-Turing factors by count, from 0 to ``CUTOFF`` + 1 (which stands for all above).

    ``sizes[r]`` is the number of entries counted r times.  Where there are too few entries for
    a falling series, a constant is taken off every count instead.
    """
    r = np.arange(1, CUTOFF + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        above = (CUTOFF + 1) * sizes[CUTOFF + 1] / sizes[1]
        factors = ((r + 1) * sizes[r + 1] / (r * sizes[r]) - above) / (1 - above)
    if not ((factors > 0) & (factors < 1)).all():
        factors = 1 - (sizes[1] + 1) / (sizes[1] + 2 * sizes[2] + 2) / r
    return np.concatenate([[0.0], factors, [1.0]])


def _shares(total: np.ndarray, discounted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a discounted count is worth, and what is left for all that was not seen."""
    left = np.maximum(1 - discounted / np.maximum(total, 1), 1 / (total + 1.0))
    return (1 - left) / np.maximum(discounted, 1e-300), left


@dataclass(frozen=True)
class Vocabulary:
    """Word frequencies: ``total`` words in training, ``distinct`` different ones."""

    total: int
    distinct: int
    factors: np.ndarray
    worth: float
    unknown: float

    def probability(self, n: np.ndarray) -> np.ndarray:
        """Of a word counted ``n`` times; 0 stands for all unknown words together."""
        return np.where(n > 0, n * self.factors[np.minimum(n, CUTOFF + 1)] * self.worth, self.unknown)


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[int | None]]]:
    """(first words, second words, document numbers, ids) of up to about ``GROUP_PAIRS`` pairs at a time."""
    hashes, words, ids, learnt, size = WordHashes(300_000), [], [], [], 0

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int | None]]:
        number = np.arange(len(words), dtype=np.uint16) | (np.array(learnt, np.uint16) << np.uint16(15))
        second = np.concatenate(words)
        return np.roll(second, 1), second, np.repeat(number, [len(w) for w in words]), ids

    for batch in batches:
        keys, marks = batch.column("doc_id").to_pylist(), batch.column("learn").to_pylist()
        for row, t in enumerate(texts(batch.column("text"))):
            found = t.translate(LOWER_ASCII).split()
            found.append(b"")
            words.append(np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found)))
            ids.append(keys[row])
            learnt.append(bool(marks[row]))
            size += len(found)
            if size >= GROUP_PAIRS or len(words) == _BLOCK_DOCS:
                yield block()
                words, ids, learnt, size = [], [], [], 0
    if words:
        yield block()


def _edges(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any column."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _counted(docs: DataFrame) -> DataFrame:
    """(word, n, n_all): occurrences of each word in training and in all documents."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, second, number, _ in _word_pairs(batches):
            order = np.argsort(second)
            word, learnt = second[order], (number[order] >> 15).astype(np.int64)
            at = np.flatnonzero(_edges(word))
            columns = [word[at].view(np.int64), np.add.reduceat(learnt, at), np.diff(np.append(at, len(word)))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n", "n_all"])

    return docs.mapInArrow(tally, "word long, n long, n_all long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all"))


def _sizes(n: Column) -> list[Column]:
    """Aggregates that count the entries counted 0 to ``CUTOFF`` + 1 times, then the sum of all greater counts."""
    above = F.coalesce(F.sum(F.when(n > CUTOFF, n)), F.lit(0))
    return [F.array(*[F.count_if(n == r) for r in range(CUTOFF + 2)]).alias("sizes"), above.alias("above")]


def _discounted(sizes: np.ndarray, above: int) -> tuple[np.ndarray, float]:
    factors = discounts(sizes)
    r = np.arange(CUTOFF + 1)
    return factors, float((factors[r] * r * sizes[r]).sum() + above)


def _frequent_weights(docs: DataFrame, words: DataFrame, vocabulary: Vocabulary, least: int) -> dict[int, tuple[np.ndarray, float, float]]:
    """Factors, worth and back-off weight of words that occur at least ``least`` times.

    There are at most as many as the corpus has multiples of ``least`` words.  One that never
    occurs in training has a weight of 1: it tells nothing about the next word.
    """
    frequent = [r.word for r in words.filter(F.col("n_all") >= least).select("word").collect()]
    if not frequent:
        return {}
    wanted = np.sort(np.array(frequent, np.int64).view(np.uint64))

    def successors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, second, number, _ in _word_pairs(batches):
            mine = np.flatnonzero(np.isin(first, wanted) & (number >> 15 == 1))
            mine = mine[np.lexsort((second[mine], first[mine]))]
            a, b = first[mine], second[mine]
            at = np.flatnonzero(_edges(a, b))
            columns = [a[at].view(np.int64), b[at].view(np.int64), np.diff(np.append(at, len(a)))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first", "word", "n"])

    pairs = docs.mapInArrow(successors, "first long, word long, n long").groupBy("first", "word").agg(F.sum("n").alias("n"))
    of_word = F.col("of_word")
    factor = F.element_at(F.array(*map(F.lit, vocabulary.factors.tolist())), F.least(of_word, F.lit(CUTOFF + 1)).cast("int") + 1)
    seen = F.sum(of_word * factor * vocabulary.worth).alias("seen")
    known = pairs.join(words.select("word", F.col("n").alias("of_word")), "word")
    weights = {int(w): (discounts(np.zeros(CUTOFF + 3)), 0.0, 1.0) for w in wanted}
    for r in known.groupBy("first").agg(*_sizes(F.col("n")), F.sum("n").alias("total"), seen).collect():
        factors, mass = _discounted(np.array(r.sizes), r.above)
        worth, left = _shares(np.float64(r.total), np.float64(mass))
        weights[r["first"] % (1 << 64)] = factors, float(worth), float(left / max(1 - r.seen, vocabulary.unknown))
    return weights


def _dealt(docs: DataFrame, frequent: list[int], groups: int) -> DataFrame:
    """Word pairs packed per group: the first words, the second words, where each begins, and document numbers."""
    spread = np.array(sorted(frequent), np.uint64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = count(TaskContext.get().partitionId() << 24)
        for (first, second, number_of, ids), block in zip(_word_pairs(batches), blocks):
            key = np.where(np.isin(first, spread), first ^ (second * _SPREAD), first)
            group = ((key * _SPREAD >> np.uint64(32)) % np.uint64(groups)).astype(np.uint32)
            order = np.lexsort((second, first, group))
            group, a, b, number = group[order], first[order], second[order], number_of[order]
            cuts = np.append(np.flatnonzero(_edges(group)), len(group))
            for i, (x, y) in enumerate(zip(cuts, cuts[1:])):
                new_first = _edges(a[x:y])
                new_second = _edges(a[x:y], b[x:y])
                packed = (a[x:y][new_first], b[x:y][new_second], np.packbits(new_first), np.packbits(new_second), number[x:y])
                named = [ids, np.bincount(number_of & (_BLOCK_DOCS - 1)).tolist()] if i == 0 else [[], []]
                columns = [[int(group[x])], [block], *[[p.tobytes()] for p in packed], *[[n] for n in named]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    names = ["part", "block", "first", "second", "new_first", "new_second", "number", "ids", "lengths"]
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 5, *[pa.list_(pa.int64())] * 2]
    schema = ("part int, block long, first binary, second binary, new_first binary, new_second binary, number binary, "
              "ids array<long>, lengths array<long>")
    return docs.mapInArrow(pack, schema)


def _unpacked(pairs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, second word, document and whether it is learnt from, of every pair of a group.

    Documents are numbered through all blocks, ``_BLOCK_DOCS`` to each.
    """
    numbers = [np.frombuffer(b, np.uint16) for b in pairs["number"].to_pylist()]
    columns = []
    for name in ("first", "second"):
        words = np.empty(sum(map(len, numbers)), np.uint64)
        at = 0
        for packed, new, number in zip(pairs[name].to_pylist(), pairs[f"new_{name}"].to_pylist(), numbers):
            new = np.unpackbits(np.frombuffer(new, np.uint8), count=len(number))
            words[at : at + len(number)] = np.frombuffer(packed, np.uint64)[np.cumsum(new, dtype=np.int32) - 1]
            at += len(number)
        columns.append(words)
    document = np.concatenate([(n & (_BLOCK_DOCS - 1)).astype(np.int32) + _BLOCK_DOCS * i for i, n in enumerate(numbers)])
    return *columns, document, np.concatenate(numbers) >> 15 == 1


def _log_probabilities(
    first: np.ndarray, n: np.ndarray, of_word: np.ndarray, vocabulary: Vocabulary, frequent: dict[int, tuple[np.ndarray, float, float]]
) -> np.ndarray:
    """log10 P(second | first) of different pairs sorted by ``first``.

    ``n`` counts the pair in training, ``of_word`` its second word.
    """
    at = np.flatnonzero(_edges(first))
    size = np.diff(np.append(at, len(first)))
    own = np.array([w in frequent for w in first[at].tolist()])
    rare = ~np.repeat(own, size)
    factors = discounts(np.bincount(np.minimum(n[rare], CUTOFF + 2), minlength=CUTOFF + 3))
    factor, single = factors[np.minimum(n, CUTOFF + 1)], vocabulary.probability(of_word)
    total = np.add.reduceat(n, at)
    worth, left = _shares(total, np.add.reduceat(factor * n, at))
    weight = left / np.maximum(1 - np.add.reduceat(np.where(n > 0, single, 0), at), vocabulary.unknown)
    weight[total == 0] = 1
    for i in np.flatnonzero(own):
        factors, worth[i], weight[i] = frequent[int(first[at[i]])]
        mine = slice(at[i], at[i] + size[i])
        factor[mine] = factors[np.minimum(n[mine], CUTOFF + 1)]
    return np.log10(np.where(n > 0, n * factor * np.repeat(worth, size), np.repeat(weight, size) * single))


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", group_pairs: int = GROUP_PAIRS) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    Tokens are the words between ASCII white space, A-Z in lower case, and one end per
    text; a null text is empty.  The model learns from the rows where ``learn`` is true.  Scores are log10
    probabilities of the whole text: ``base_score`` from word frequencies plus one,
    ``score`` from the back-off model, where all unknown words share one probability.
    Without training text nothing is known and both are 0.  Ids are whole numbers and may
    repeat or be null.  ``docs`` should come from files, so that a repeated task reads the same rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    words = stored(_counted(docs), "vocabulary")
    r = words.agg(*_sizes(F.col("n")), F.sum("n").alias("total"), F.count_if(F.col("n") > 0).alias("distinct"), F.sum("n_all").alias("pairs")).first()
    total = r.total or 0
    factors, mass = _discounted(np.array(r.sizes), r.above)
    worth, left = _shares(np.float64(total), np.float64(mass))
    vocabulary = Vocabulary(total, r.distinct, factors, float(worth), float(left))
    frequent = _frequent_weights(docs, words, vocabulary, min(group_pairs // 4, max(1000, (r.pairs or 0) // 256)))
    shared = Shared(spark, (vocabulary, frequent))

    def needed(pairs: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate([np.frombuffer(b, np.int64) for b in pairs["second"].to_pylist()]))
        return pa.table({"part": pa.array(np.full(len(found), pairs["part"][0].as_py(), np.int32)), "word": found})

    def score(pairs: pa.Table, counts: pa.Table) -> pa.Table:
        """Per block of documents: the numbers of those with pairs in this group, and their sums."""
        vocabulary, frequent = shared.get()
        first, second, document, learnt = _unpacked(pairs)
        order = np.lexsort((second, first))
        first, second, document = first[order], second[order], document[order]
        new = _edges(first, second)
        at = np.flatnonzero(new)
        n = np.add.reduceat(learnt[order].astype(np.int64), at)
        first, second = first[at], second[at].view(np.int64)
        word, of_word = (counts[c].to_numpy() for c in ("word", "n"))
        by_word = np.argsort(word)
        of_word = of_word[by_word[np.searchsorted(word, second, sorter=by_word)]]
        values = {
            "known": of_word > 0,
            "base_score": np.log10((of_word + 1) / (vocabulary.total + vocabulary.distinct + 1)),
            "score": _log_probabilities(first, n, of_word, vocabulary, frequent),
        }
        pair = np.cumsum(new, dtype=np.int32) - 1
        found = np.flatnonzero(np.bincount(document))
        sums = {name: np.bincount(document, v[pair])[found].astype(_SUMS[name]) for name, v in values.items()}
        sums["number"] = (found % _BLOCK_DOCS).astype(_SUMS["number"])
        cuts = np.searchsorted(found, np.arange(len(pairs) + 1) * _BLOCK_DOCS)
        packed = {name: [v[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for name, v in sums.items()}
        return pa.table({"block": pairs["block"], "ids": pairs["ids"], "lengths": pairs["lengths"], **packed})

    def whole(parts: pa.Table) -> pa.Table:
        """The sums of all documents of a block."""
        named = int(np.argmax(parts["ids"].combine_chunks().value_lengths().to_numpy()))
        ids, lengths = (parts[c][named].values for c in ("ids", "lengths"))
        sums = {name: np.zeros(len(ids), "f8") for name in ("known", "base_score", "score")}
        for r in parts.select(list(_SUMS)).to_pylist():
            number = np.frombuffer(r["number"], _SUMS["number"])
            for name, total_of in sums.items():
                total_of[number] += np.frombuffer(r[name], _SUMS[name])
        return pa.table({"doc_id": ids, "n_tokens": lengths, "n_known": sums["known"].astype(np.int64),
                         "base_score": sums["base_score"], "score": sums["score"]})

    # Both uses of the dealt pairs read one shuffle.
    dealt = _dealt(docs, list(frequent), -(-(r.pairs or 1) // group_pairs))
    counts = dealt.groupBy("part").applyInArrow(needed, "part int, word long").join(words.select("word", "n"), "word")
    packed = ", ".join(f"{name} binary" for name in _SUMS)
    parts = dealt.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(
        score, f"block long, ids array<long>, lengths array<long>, {packed}"
    )
    found = parts.groupBy("block").applyInArrow(whole, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return found.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
