"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

A rank file lists byte strings with their ranks; merging always joins the pair whose
result has the lowest rank.  The library works on characters, so each byte has a
stand-in character.  Decoding reverses that table, and yields bytes first: a
character may be split over several tokens.

Text is cut at single spaces between words, where the split pattern always cuts too.
Each distinct piece is encoded once per task, in Arrow batches.

Token ids travel packed: unsigned 32-bit little-endian numbers in a binary column.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from starmart.llm.shared import Shared

# A space between two words: both neighbours are no white space.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_TWO_SPACES = re.compile(r"\s\s")
_PIECES_KEPT = 100_000


def _parts(columns: Iterator[pa.Array]) -> Iterator[list]:
    """The columns' Python values in short lists, so that few texts are held at a time."""
    for column in columns:
        for first in range(0, len(column), 256):
            yield column.slice(first, 256).to_pylist()


def _stand_ins() -> list[str]:
    """The character for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder of one rank file.  Pickles as its ranks and builds the tokenizer where used."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Lines of a base64-encoded byte string and its rank."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        table, ranks = _stand_ins(), self.ranks

        def shown(token: bytes) -> str:
            return "".join(map(table.__getitem__, token))

        merges = []
        for token in sorted((t for t in ranks if len(t) > 1), key=ranks.__getitem__):
            halves = [(token[:i], token[i:]) for i in range(1, len(token))]
            halves = [(a, b) for a, b in halves if a in ranks and b in ranks]
            merges += [(shown(a), shown(b)) for a, b in sorted(halves, key=lambda h: (ranks[h[0]], ranks[h[1]]))]
        model = models.BPE(vocab={shown(t): r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        return tokenizer

    @cached_property
    def _pieces(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """The bytes of each id; ids without a token are empty."""
        found = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            found[rank] = token
        return found

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return np.array([len(t) for t in self.token_bytes], dtype=np.int64)

    def encode(self, found: Iterable[str | None]) -> list[bytes]:
        """The packed ids of each text, without special tokens."""
        known, results = self._pieces, []
        for text in found:
            if not text:
                results.append(b"")
                continue
            plain = text[0] != " " and text[-1] != " " and not _TWO_SPACES.search(text)
            words = text.split(" ") if plain else _BETWEEN_WORDS.split(text)
            pieces = [words[0], *[" " + w for w in words[1:]]]
            new = [p for p in set(pieces) if p not in known]
            if new:
                if len(known) + len(new) > _PIECES_KEPT:
                    known.clear()
                    new = list(set(pieces))
                encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
                known.update((p, np.array(e.ids, dtype="<u4").tobytes()) for p, e in zip(new, encoded))
            results.append(b"".join(map(known.__getitem__, pieces)))
        return results

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def spans(self, ids: bytes) -> list[tuple[int, int]]:
        """First and last-plus-one character of each token.

        A token that holds part of a character covers the whole of it.
        """
        numbers = np.frombuffer(ids, dtype="<u4")
        if not len(numbers):
            return []
        text = np.frombuffer(self.decode(ids), dtype=np.uint8)
        character = np.cumsum((text & 0xC0) != 0x80) - 1
        ends = np.cumsum(self._token_sizes[numbers])
        return list(zip(character[ends - self._token_sizes[numbers]].tolist(), (character[ends - 1] + 1).tolist()))


class Codec:
    """Column functions of one tokenizer, which every task receives once."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        self._shared = Shared(spark, ByteBpe.from_file(ranks_path))

    def encode(self, text: Column) -> Column:
        """Packed token ids of each text; none for a null or empty text."""
        shared = self._shared

        @F.arrow_udf("binary")
        def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for part in _parts(columns):
                yield pa.array(shared.get().encode(part), pa.binary())

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes of packed ids; cast to string for text whose characters are whole."""
        shared = self._shared

        @F.arrow_udf("binary")
        def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for part in _parts(columns):
                yield pa.array([shared.get().decode(ids or b"") for ids in part], pa.binary())

        return decode(ids)

    def spans(self, ids: Column) -> Column:
        """The character range (start, stop) of each token in the text."""
        shared = self._shared
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

        @F.arrow_udf("array<struct<start: int, stop: int>>")
        def spans(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for part in _parts(columns):
                found = [[{"start": a, "stop": b} for a, b in shared.get().spans(ids or b"")] for ids in part]
                yield pa.array(found, kind)

        return spans(ids)


def token_count(ids: Column) -> Column:
    """The number of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
