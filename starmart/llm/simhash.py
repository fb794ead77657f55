"""Near-duplicate groups of documents by SimHash and pivot distance tables.

A document's fingerprint has 64 bits; bit *i* is set when it is set in more than
half of the hashes of the document's word shingles.  Documents whose fingerprints
differ in few bits are near copies.

Finding close fingerprints:

1. Equal fingerprints are one node from the start, so exact copies cost nothing.
2. For every fingerprint the Hamming distances to a fixed set of reference
   fingerprints (the pivots) are computed once.
3. Fingerprints meet only where they can be close: of ``d + 2`` bit blocks, at least
   two are equal when at most ``d`` bits differ.
4. Two that meet are compared by their pivot distances first.  By the triangle
   inequality these differ by at most ``d`` for a close pair, so a larger
   difference on any pivot discards the pair.  Survivors are verified bit by bit.
5. Each group of meeting fingerprints returns one link per member at most, not all
   pairs; connected links give the groups.  Crowded groups are split into slices
   that meet pairwise in tasks of their own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.links import smallest_reachable
from starmart.llm.text import LOWER_ASCII, texts
from starmart.session import checkpoint_dir

BITS = 64
PIVOTS = 16
# Members of a group compared in one task; more are dealt out in slices of about this size.
SLICE = 1024


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), 42) for s in zip(*shifted)], dtype=">u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 18):  # a bounded bit matrix, however long the text
        bits = np.unpackbits(hashes[part : part + (1 << 18)].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of the lower-cased words as a signed 64-bit number; 0 without words."""

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, shingle_words) for t in texts(column)], pa.int64())

    return simhash(text)


def _pivots() -> list[int]:
    """Reference fingerprints: hashes of the numbers from 0, as signed 64-bit numbers."""
    found = [xxhash.xxh64_intdigest(str(i)) for i in range(PIVOTS)]
    return [p - (1 << 64) if p >> 63 else p for p in found]


def _pivot_table(fp: Column) -> list[Column]:
    """The distances to all pivots, eight to a 64-bit number."""
    distances = [F.bit_count(fp.bitwiseXOR(F.lit(p))).cast("long") for p in _pivots()]
    packed = []
    for first in range(0, PIVOTS, 8):
        word = distances[first]
        for i, d in enumerate(distances[first + 1 : first + 8], 1):
            word = word.bitwiseOR(F.shiftleft(d, 8 * i))
        packed.append(word)
    return packed


def _block_masks(max_bits: int) -> list[int]:
    """Masks of every two blocks out of ``max_bits + 2``, as signed 64-bit numbers."""
    edges = [round(i * BITS / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _group_links(members: np.ndarray, max_bits: int) -> list[dict]:
    """Each member's link to the smallest node it reaches inside the group, if that is another.

    ``members``: rows of node, fingerprint and packed pivot distances.
    """
    members = members[np.argsort(members[:, 0])]
    prints = np.ascontiguousarray(members[:, 1]).view(np.uint64)
    table = np.ascontiguousarray(members[:, 2:]).view(np.uint8).astype(np.int16)
    label = np.arange(len(members))
    for i in range(len(members) - 1):
        close = np.flatnonzero(np.abs(table[i + 1 :] - table[i]).max(axis=1) <= max_bits) + i + 1
        close = close[np.bitwise_count(prints[close] ^ prints[i]) <= max_bits]
        if len(close):
            joined = np.unique(np.append(label[close], label[i]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return [{"a": int(members[i, 0]), "b": int(members[j, 0])} for i, j in enumerate(label) if i != j]


def close_links(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``nodes``: (node long, fp long), one row per fingerprint.  Links are enough to
    connect every close pair; not every pair is listed.
    """
    wide = nodes.select("node", "fp", F.array("node", "fp", *_pivot_table(F.col("fp"))).alias("row"))
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(_block_masks(max_bits))])
    crowds = (
        nodes.select(F.explode(keys).alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("key", F.ceil(F.col("n") / SLICE).cast("int").alias("slices"))
    )
    meeting = wide.select("node", "row", F.explode(keys).alias("key")).join(crowds, "key")
    own = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("slices") - 1), lambda s: F.struct(F.least(s, own).alias("x"), F.greatest(s, own).alias("y"))
    )

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def connect(groups: pa.Array) -> pa.Array:
        found = [_group_links(np.array(g, dtype=np.int64), max_bits) for g in groups.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return (
        meeting.select("key", "row", F.explode(others).alias("pair"))
        .groupBy("key", "pair")
        .agg(F.collect_list("row").alias("rows"))
        .filter(F.size("rows") > 1)
        .select(F.explode(connect("rows")).alias("link"))
        .select("link.a", "link.b")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """(doc_id, fp, component_id) per row: the smallest id among all documents linked to it.

    Ids are whole numbers, unique in ``docs``; rows that repeat an id count as copies
    if their texts agree.  Texts without words share fingerprint 0 and so form one
    group.  A null id gets a component but never names one, unless its whole group
    has no id.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(doc_id).cast("long").alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fp"))
    prints = prints.checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    merged = smallest_reachable(close_links(nodes.filter("node is not null"), max_bits), "a", "b")
    groups = nodes.join(merged, "node", "left").select("fp", F.coalesce("label", "node").alias("component_id"))
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def hex_digits(fp: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")
