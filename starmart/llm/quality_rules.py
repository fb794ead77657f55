"""Rule-based quality filter that tries the most productive rule first.

Every rule looks at one text and says whether it is to be rejected.  A text is
out at the first rule that rejects it, so the order decides the cost but never
the verdict.  The order is learnt: each rule is timed and counted on a sample of
the corpus, and rules run by rejected texts per second spent.

Measures such as the word list are computed when a rule first asks for them and
shared by later rules of the same text.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import texts

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))


class Measures:
    """Counts of one text, each computed on first use."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        joined = self.text.translate(None, _SPACE)
        return len(joined) if joined.isascii() else len(joined.decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        return len(self._lines)

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self._lines) - len(set(self._lines))

    @cached_property
    def _word_numbers(self) -> tuple[np.ndarray, int]:
        seen: dict[bytes, int] = {}
        ids = [seen.setdefault(w, len(seen)) for w in self.words]
        return np.array(ids, dtype=np.int64), len(seen)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur twice or more, the first included."""
        if self.n_words < 4:
            return 0
        ids, distinct = self._word_numbers
        pairs, base = ids[:-1] * distinct + ids[1:], distinct
        if distinct > 2_000_000:  # three numbers would not fit one 64-bit key
            pairs = np.unique(pairs, return_inverse=True)[1]
        keys = pairs[:-1] * base + ids[2:]
        ordered = np.sort(keys)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            return 0
        starts = np.flatnonzero(np.isin(keys, twice))
        covered = np.zeros(len(ids), dtype=bool)
        for shift in range(3):
            covered[starts + shift] = True
        return int(covered.sum())

    @cached_property
    def upper_share(self) -> float:
        """Share of capitals among ASCII letters."""
        upper = len(self.text) - len(self.text.translate(None, _UPPER))
        lower = len(self.text) - len(self.text.translate(None, _LOWER))
        return upper / max(1, upper + lower)

    @cached_property
    def stutter_share(self) -> float:
        """Share of words that equal the word before."""
        if self.n_words < 2:
            return 0.0
        ids, _ = self._word_numbers
        return float((ids[1:] == ids[:-1]).mean())


@dataclass(frozen=True)
class Rule:
    """``rejects`` says whether a text with these measures is to go."""

    name: str
    rejects: Callable[[Measures], bool]


def too_short(m: Measures) -> bool:
    return m.n_words < 50


def too_repetitive(m: Measures) -> bool:
    return 100 * m.n_repeat_words > 50 * m.n_words


def symbol_noise(m: Measures) -> bool:
    return m.n_symbols > 0.1 * m.n_words


def repeated_lines(m: Measures) -> bool:
    return m.n_dup_lines > 0.5 * m.n_lines


def shouting(m: Measures) -> bool:
    return m.upper_share > 0.3


def exclamations(m: Measures) -> bool:
    return m.text.count(b"!") > 0.1 * m.n_words


def stutter(m: Measures) -> bool:
    return m.stutter_share > 0.1


BASE_RULES = (Rule("too_short", too_short), Rule("too_repetitive", too_repetitive))
STYLE_RULES = (
    Rule("stutter", stutter),
    Rule("repeated_lines", repeated_lines),
    Rule("shouting", shouting),
    Rule("exclamations", exclamations),
    Rule("symbol_noise", symbol_noise),
)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 2000, seed: int = 7
) -> list[Rule]:
    """The rules by rejections per second spent, measured on about ``sample_rows`` rows.

    Only the order comes from the sample.  Without rows, or when no rule rejects
    anything, the given order stays.
    """
    rows = docs.select(F.count(F.lit(1))).first()[0]
    if not rows:
        return list(rules)
    sample = docs.select(F.col(text).alias("text")).sample(min(1.0, sample_rows / rows), seed)

    def trial(batches):
        for batch in batches:
            spent, rejected = [0.0] * len(rules), [0] * len(rules)
            for t in texts(batch.column(0)):
                for i, rule in enumerate(rules):
                    m = Measures(t)  # fresh, so that a rule's cost holds all it needs
                    began = time.perf_counter()
                    rejected[i] += bool(rule.rejects(m))
                    spent[i] += time.perf_counter() - began
            yield pa.RecordBatch.from_pydict({"rule": range(len(rules)), "spent": spent, "rejected": rejected})

    found = (
        sample.mapInArrow(trial, "rule long, spent double, rejected long")
        .groupBy("rule")
        .agg(F.sum("spent").alias("spent"), F.sum("rejected").alias("rejected"))
        .collect()
    )
    gain = {r["rule"]: r["rejected"] / max(r["spent"], 1e-9) for r in found}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))]


def measure(text: Column, rules: Sequence[Rule], base: Sequence[Rule] = ()) -> Column:
    """A struct of counts for every text, and where it fails.

    ``base_failed`` is true when one of ``base`` rejects the text; ``rejected_by``
    names the first rule of ``base`` and then ``rules`` that does, null for a text
    that stays.  A null text counts as empty.
    """
    rules, base = tuple(rules), tuple(base)
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.arrow_udf(", ".join(f"{f} long" for f in fields) + ", base_failed boolean, rejected_by string")
    def counts(column: pa.Array) -> pa.Array:
        out = {f: [] for f in (*fields, "base_failed", "rejected_by")}
        for t in texts(column):
            m = Measures(t)
            for f in fields:
                out[f].append(getattr(m, f))
            failed = next((r.name for r in base if r.rejects(m)), None)
            out["base_failed"].append(failed is not None)
            out["rejected_by"].append(failed or next((r.name for r in rules if r.rejects(m)), None))
        types = [pa.int64()] * len(fields) + [pa.bool_(), pa.string()]
        return pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], names=list(out))

    return counts(text)


def accepted(text: Column, rules: Sequence[Rule]) -> Column:
    """True for texts that no rule rejects; stops at the first rule that does."""
    rules = tuple(rules)

    @F.arrow_udf("boolean")
    def keeps(column: pa.Array) -> pa.Array:
        return pa.array([not any(r.rejects(m) for r in rules) for m in map(Measures, texts(column))], pa.bool_())

    return keeps(text)


def score_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_rows: int = 2000) -> DataFrame:
    """Counts and verdict per document: the base rules, then the style rules in learnt order.

    One row per input row, whatever other columns there are; repeated rows give
    repeated results, an empty table an empty result.  Null and empty texts have no
    words and fail ``too_short``.
    """
    rules = order_rules(docs, STYLE_RULES, text, sample_rows)
    m = measure(F.col(text), rules, BASE_RULES)
    return docs.select(F.col(doc_id).alias("doc_id"), m.alias("m")).select(
        "doc_id",
        *[F.col("m")[f].alias(f) for f in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.col("m")["base_failed"].alias("base_failed"),
        F.col("m")["rejected_by"].isNull().alias("kept"),
        F.col("m")["rejected_by"].alias("rejected_by"),
    )
