"""Removal of passages that repeat an earlier passage, by anchors.

A word goes when it lies in a window of ``window`` consecutive words that also
starts earlier: in a document with a smaller id, or earlier in the same document.

Comparing every full window of a corpus would shuffle one row per word.  Instead:

1. *A quarter of the length.*  Of the short windows inside each full window, the one
   with the smallest hash is its anchor.  Equal full windows have equal anchors,
   and neighbouring windows mostly share one, so only one row per run of windows
   with one anchor travels.  Runs whose anchor occurs once in the corpus are done.
2. *Whole stretches.*  Only runs with repeated anchors are compared.  A run whose whole
   stretch of words equals an earlier run is covered at once.
3. *Single windows.*  Where runs share an anchor but differ as a whole (the edge of a
   shared passage), the full windows of one run per distinct stretch are compared
   one by one.

Copies collapse in the aggregations of steps 1 and 2, so a passage found in a third of
all documents costs one group, not pairs.  Word sequences are compared by 128 bits
of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import WordHashes, texts
from starmart.session import work_path

_ODD_A = np.uint64(0x9E3779B97F4A7C15)
_ODD_B = np.uint64(0xC2B2AE3D27D4EB4F)
_INVERSE_A = np.uint64(pow(int(_ODD_A), -1, 1 << 64))
_POSITION_BITS = 28
# Words whose arrays are held at a time (one document may exceed it).
_WORDS_AT_ONCE = 1 << 18


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of word runs followed by word runs."""
    mixed = (left ^ (left >> np.uint64(29))) * _ODD_B + right * _ODD_A
    return mixed ^ (mixed >> np.uint64(32))


def _window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` consecutive words, built from runs of doubled length."""
    if len(words) < length:
        return words[:0]
    found, done, level, width, rest = None, 0, words, 1, length
    while rest:
        if rest & 1:
            if found is None:
                found = level
            else:
                tail = level[done:]
                found = _join(found[: len(tail)], tail)
            done += width
        rest >>= 1
        if rest:
            level = _join(level[:-width], level[width:])
            width *= 2
    return found[: len(words) - length + 1]


def _smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _anchored_runs(words: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (document, start, windows, anchor hash, stretch hash).

    ``words``: the word hashes of consecutive documents of ``counts`` words.
    """
    anchor = max(1, window // 4)
    ends = np.cumsum(counts)
    document = np.repeat(np.arange(len(counts)), np.maximum(counts - window + 1, 0))
    if not len(document):
        return (document,) * 5
    firsts = np.repeat(ends - counts, np.maximum(counts - window + 1, 0))
    new = np.flatnonzero(np.diff(document, prepend=-1))
    inside = np.arange(len(document)) - np.repeat(new, np.diff(np.append(new, len(document))))
    starts = firsts + inside
    short = _window_hashes(words, anchor)
    position = np.arange(len(short), dtype=np.uint64)
    keyed = (short >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | position
    chosen = _smallest_of(keyed, window - anchor + 1)[starts] & np.uint64((1 << _POSITION_BITS) - 1)
    edge = np.flatnonzero((np.diff(chosen.astype(np.int64), prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0))
    sizes = np.diff(np.append(edge, len(document)))
    powers = np.cumprod(np.full(len(words), _ODD_A))
    inverses = np.cumprod(np.full(len(words), _INVERSE_A))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    lo = starts[edge]
    stretch = (total[lo + sizes + window - 1] - total[lo]) * inverses[lo]
    return document[edge], inside[edge], sizes, short[chosen[edge]], stretch


def _hashed_words(batch: pa.RecordBatch, hashes: WordHashes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of a batch's documents, some documents at a time: (first row, words, counts)."""
    first, held, size = 0, [], 0
    for row, t in enumerate(texts(batch.column("text"))):
        held.append(np.fromiter(map(hashes.__getitem__, t.split()), np.uint64))
        size += len(held[-1])
        if size >= _WORDS_AT_ONCE:
            yield first, np.concatenate(held), np.array([len(w) for w in held])
            first, held, size = row + 1, [], 0
    if held:
        yield first, np.concatenate(held), np.array([len(w) for w in held])


def _runs(docs: DataFrame, window: int) -> DataFrame:
    """Anchored runs of all documents; ``place`` packs the first window and the number of windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids = batch.column("doc_id")
            for first, words, counts in _hashed_words(batch, hashes):
                document, start, windows, anchor, stretch = _anchored_runs(words, counts, window)
                place = (start.astype(np.int64) << 32) | windows
                columns = [
                    pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)),
                    ids.take(pa.array(document + first)), pa.array(place),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "stretch", "doc_id", "place"])

    return docs.mapInArrow(cut, "anchor long, stretch long, doc_id long, place long")


def _single_windows(docs: DataFrame, window: int) -> DataFrame:
    """Hashes of the windows in each row's ``runs`` of (start, windows)."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids, runs = batch.column("doc_id"), batch.column("runs")
            for row, t in enumerate(texts(batch.column("text"))):
                words = np.fromiter(map(hashes.__getitem__, t.split()), np.uint64)
                spans = runs[row].as_py()
                at = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in spans]))
                at = at[at + window <= len(words)]
                pair = [_window_hashes(w, window)[at].view(np.int64) for w in (words, words * _ODD_B)]
                columns = [*map(pa.array, pair), ids.take(pa.array(np.full(len(at), row))), pa.array(at.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["h1", "h2", "doc_id", "start"])

    return docs.mapInArrow(look, "h1 long, h2 long, doc_id long, start int")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The table written once under the shared checkpoint folder and read from there."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """(doc_id, spans) for documents with words to remove; a span has ``start`` and ``words``.

    Spans may overlap.  Documents are told apart by their ids, whole numbers; texts
    that share an id share their spans.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    runs = _runs(docs, window)
    # Written first: only a join whose two sides are plain tables is split where a key is very frequent.
    anchors = _stored(runs.groupBy("anchor").count().filter("count > 1").select("anchor"), "anchors")
    shared = _stored(runs.join(anchors, "anchor"), "repeated-anchors")

    at = F.struct("doc_id", "place")
    stretches = _stored(shared.groupBy("anchor", "stretch").agg(F.min(at).alias("first")), "stretches")
    later = shared.join(stretches, ["anchor", "stretch"]).filter(at != F.col("first"))
    differing = shared.groupBy("anchor").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b")).filter("a != b")
    start, windows = F.shiftright("place", 32).cast("int"), F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")
    edges = (
        stretches.join(differing, "anchor", "left_semi")
        .select("first.*")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(start.alias("start"), windows.alias("windows"))).alias("runs"))
    )
    single = docs.join(edges.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id"))).drop("id")
    single = _stored(_single_windows(single, window), "edge-windows")
    at = F.struct("doc_id", "start")
    firsts = single.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("first")).filter("n > 1")
    firsts = _stored(firsts, "first-windows")
    again = single.join(firsts, ["h1", "h2"]).filter(at != F.col("first"))

    whole = F.struct(start.alias("start"), (windows + (window - 1)).alias("words"))
    return (
        later.select("doc_id", whole.alias("span"))
        .union(again.select("doc_id", F.struct("start", F.lit(window).alias("words")).alias("span")))
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )


def cut_spans(text: Column, spans: Column) -> Column:
    """(n_words, n_removed, kept) of a text without the words in ``spans``; kept words are joined by a space."""

    def cut_one(t: bytes, found: list[dict] | None) -> tuple[int, int, bytes]:
        words = t.split()
        total = len(words)
        if found:
            change = np.zeros(total + 1, dtype=np.int64)
            starts = np.array([s["start"] for s in found])
            ends = starts + np.array([s["words"] for s in found])
            np.add.at(change, np.minimum(starts, total), 1)
            np.add.at(change, np.minimum(ends, total), -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        return total, total - len(words), b" ".join(words)

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, removed in columns:
            for first in range(0, len(column), 256):  # few texts are held at a time
                part = zip(texts(column.slice(first, 256)), removed.slice(first, 256).to_pylist())
                totals, gone, kept = zip(*[cut_one(t, found) for t, found in part])
                arrays = [pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.StructArray.from_arrays(arrays, names=["n_words", "n_removed", "kept"])

    return cut(text, spans)


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20, into: str = "deduplicated"
) -> DataFrame:
    """``docs`` with a struct column ``into``: (n_words, n_removed, kept).

    Words are separated by ASCII white space and compared as they are.  Null and
    empty texts have no words and keep an empty text; texts shorter than ``window``
    lose nothing.  Other columns pass through, except one already named ``into``,
    which is replaced.
    """
    spans = repeated_spans(docs, doc_id, text, window).select(
        F.col("doc_id").alias("__span_id"), F.col("spans").alias("__spans")
    )
    joined = docs.join(spans, docs[doc_id].cast("long").eqNullSafe(spans["__span_id"]), "left")
    return joined.withColumn(into, cut_spans(F.col(text), F.col("__spans"))).drop("__span_id", "__spans")
