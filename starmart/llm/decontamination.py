"""Removal of documents that hold passages of an evaluation set, by suffix arrays.

Documents are read in shards.  Per shard, the suffixes of the word stream are sorted
into a suffix array, and every suffix of every benchmark item is looked up in it by
binary search.  An item *occurs* where a window of its words is found verbatim; from
there the match is followed to its full length.

Only suffixes that could match are sorted: those that begin with enough words known
to the benchmark.  The benchmark's index travels to every task, so its size is
checked first.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import Shared, stored
from starmart.llm.text import texts

# Letters and digits in lower case; every other ASCII character separates words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c) in string.ascii_lowercase + string.digits else 32
    for c in range(256)
)
_WORDS_AT_ONCE = 1 << 19
LARGEST_BENCHMARK = 64 << 20

RESULT = (
    "n_words long, n_hit long, items array<string>, "
    "matches array<struct<item_id: string, start: int, words: int>>"
)
_MATCH = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("words", pa.int32())]))


class BenchmarkTooLarge(ValueError):
    """The benchmark exceeds what one index may hold; check it in slices."""


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class BenchmarkIndex:
    """All distinct windows of the benchmark items, sorted, with the places they come from."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        places: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        self.names = [name for name, _ in items]
        for number, (_, text) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in _words(text)]
            for at in range(max(1, len(ids) - window + 1)) if ids else ():
                places[tuple(ids[at : at + window])].append((number, at))
        windows = sorted(places)
        self.places = [places[w] for w in windows]
        self.lengths = np.array([len(w) for w in windows], dtype=np.int64)
        padded = np.zeros((len(windows), window), dtype=">u4")
        for row, w in enumerate(windows):
            padded[row, : len(w)] = w
        self.low = self._keys(padded)
        padded[np.arange(window) >= self.lengths[:, None]] = 0xFFFFFFFF
        self.high = self._keys(padded)

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        """Word numbers as fixed-width byte strings, which sort like the sequences."""
        return rows.copy().view(f"S{4 * self.window}").ravel()

    def find(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, window number) of all occurrences in a stream of word numbers (0: none of ours)."""
        nowhere = np.zeros(0, dtype=np.int64)
        if not len(self.lengths) or not len(stream):
            return nowhere, nowhere
        place = np.arange(len(stream))
        stop = np.minimum.accumulate(np.where(stream == 0, place, len(stream))[::-1])[::-1]
        suffixes = np.flatnonzero(stop - place >= self.lengths.min())
        if not len(suffixes):
            return nowhere, nowhere
        padded = np.append(stream, np.zeros(self.window, stream.dtype)).astype(">u4")
        keys = self._keys(padded[suffixes[:, None] + np.arange(self.window)])
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        counts = last - first
        window = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = suffixes[np.repeat(first, counts) + within]
        order = np.lexsort((window, at))
        return at[order], window[order]

    def matches(self, at: np.ndarray, window: np.ndarray) -> list[dict]:
        """Longest verbatim matches from one document's occurrences, in order of position."""
        found, open_runs, previous = [], {}, -2
        for position in np.unique(at):
            here = {}
            for w in window[np.searchsorted(at, position) : np.searchsorted(at, position, "right")]:
                for item, offset in self.places[w]:
                    diagonal = (item, offset - int(position))
                    begin = open_runs.get(diagonal, (int(position), 0))[0] if position == previous + 1 else int(position)
                    here[diagonal] = (begin, int(position + self.lengths[w]))
            found += [(k[0], *run) for k, run in open_runs.items() if k not in here or position != previous + 1]
            open_runs, previous = here, position
        found += [(k[0], *run) for k, run in open_runs.items()]
        return [{"item_id": self.names[i], "start": a, "words": b - a} for i, a, b in sorted(found)]

    def search(self, documents: Iterable[bytes]) -> list[tuple[int, int, list[str], list[dict]]]:
        """Per document: words, hit words, items found and their longest matches."""
        known, parts, results, size = self.vocabulary.get, [], [], 0
        for t in documents:
            words = _words(t)
            parts.append(np.fromiter(map(known, words, repeat(0)), np.int64, len(words)))
            size += len(words) + 1
            if size >= _WORDS_AT_ONCE:
                results += self._search_shard(parts)
                parts, size = [], 0
        return results + (self._search_shard(parts) if parts else [])

    def _search_shard(self, parts: list[np.ndarray]) -> list[tuple[int, int, list[str], list[dict]]]:
        end = np.zeros(1, dtype=np.int64)  # keeps matches from crossing into the next document
        stream = np.concatenate([x for part in parts for x in (part, end)])
        at, window = self.find(stream)
        starts = np.cumsum([0] + [len(p) + 1 for p in parts])
        bounds = np.searchsorted(at, starts)
        results = []
        for i, part in enumerate(parts):
            a, w = at[bounds[i] : bounds[i + 1]] - starts[i], window[bounds[i] : bounds[i + 1]]
            if not len(a):
                results.append((len(part), 0, [], []))
                continue
            change = np.zeros(len(part) + 1, dtype=np.int64)
            np.add.at(change, a, 1)
            np.add.at(change, a + self.lengths[w], -1)
            items = sorted({self.names[item] for x in np.unique(w) for item, _ in self.places[x]} - {None})
            results.append((len(part), int((np.cumsum(change[:-1]) > 0).sum()), items, self.matches(a, w)))
        return results


def benchmark_index(
    benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = 10, largest: int = LARGEST_BENCHMARK
) -> BenchmarkIndex:
    """The index of a benchmark of at most ``largest`` bytes of text.

    Items shorter than ``window`` words count as one window; items without words
    never occur.  Items that share an id are one item in the results.  An item without
    an id is found, but not listed.
    """
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    if size > largest:
        raise BenchmarkTooLarge(f"{size} bytes of benchmark text; one index takes {largest}")
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).collect()
    return BenchmarkIndex(sorted(((r[0], bytes(r[1] or b"")) for r in rows), key=lambda r: (r[0] or "", r[1])), window)


def contamination(spark: SparkSession, text: Column, index: BenchmarkIndex) -> Column:
    """A struct per text: ``n_words``, ``n_hit``, ``items`` and ``matches`` (longest verbatim matches).

    A null text has no words and no hits.
    """
    shared = Shared(spark, index)

    @F.arrow_udf(RESULT)
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = list(zip(*shared.get().search(texts(column)))) or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.list_(pa.string()), _MATCH)
            arrays = [pa.array(list(values), kind) for values, kind in zip(found, types)]
            yield pa.StructArray.from_arrays(arrays, names=["n_words", "n_hit", "items", "matches"])

    return search(text)


def _slices(benchmark: DataFrame, text: str, largest: int) -> list[DataFrame]:
    """The benchmark in parts that one index takes each."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = 1 + 4 * size // largest if size > largest else 1
    return [benchmark.filter(F.pmod(F.xxhash64(text), F.lit(count)) == part) for part in range(count)]


def _merged(one: Column, other: Column) -> Column:
    """What two parts of a benchmark found in a text; words that both hit count once."""
    matches = F.array_sort(F.concat(one["matches"], other["matches"]), lambda a, b: a["start"] - b["start"])
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))

    def add(done: Column, match: Column) -> Column:
        end = match["start"] + match["words"]
        new = F.greatest(end - F.greatest(done["end"], match["start"]), F.lit(0))
        return F.struct(F.greatest(done["end"], end).alias("end"), (done["hit"] + new).alias("hit"))

    return F.struct(
        one["n_words"].alias("n_words"), F.aggregate(matches, nothing, add)["hit"].alias("n_hit"),
        F.array_sort(F.array_union(one["items"], other["items"])).alias("items"), matches.alias("matches"),
    )


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, into: str, text: str = "text", item_id: str = "item_id", window: int = 10,
    largest: int = LARGEST_BENCHMARK,
) -> DataFrame:
    """``docs`` with a column ``into``, as :func:`contamination` returns it, for a benchmark of any size.

    A benchmark over ``largest`` bytes is searched in slices, one pass over the
    documents for each, so a task never holds more than one slice.
    """
    found = None
    for mine in _slices(benchmark, text, largest):
        here = contamination(docs.sparkSession, F.col(text), benchmark_index(mine, item_id, text, window, largest))
        if found is None:
            found = docs.withColumn(into, here)
        else:
            both = stored(found, "benchmark-slices").withColumn("__here", here)
            found = both.withColumn(into, _merged(F.col(into), F.col("__here"))).drop("__here")
    return found


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", window: int = 10,
    largest: int = LARGEST_BENCHMARK,
) -> DataFrame:
    """The documents without any verbatim window of the benchmark; all columns stay.

    A benchmark over ``largest`` bytes is checked in slices, one pass over the
    documents for each.
    """
    for mine in _slices(benchmark, text, largest):
        index = benchmark_index(mine, item_id, "text", window, largest)
        docs = docs.filter(contamination(docs.sparkSession, F.col(text), index)["n_hit"] == 0)
    return docs
