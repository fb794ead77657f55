"""Text helpers shared by the corpus operators.

Inside tasks a text is its UTF-8 bytes: splitting, hashing and counting bytes is
several times faster than working on characters, and ``bytes.split()`` separates
words exactly at ASCII white space.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
import xxhash

LOWER_ASCII = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, a few copied at a time; a null text is empty."""
    for first in range(0, len(column), 256):
        for t in column.slice(first, 256).cast(pa.large_binary()).to_pylist():
            yield t or b""


class WordHashes(dict):
    """64-bit hashes of words, each computed once; the memory is bounded by ``limit`` words."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value
