"""Quality scores from compression against good and bad example texts.

Two Zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad.  A text that resembles the good examples becomes smaller with
the good dictionary.  The difference of the two compressed sizes over their sum,
together with the plain compression ratio and the length, goes through a logistic
calibration fitted on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import texts

LEVEL = 3
DICTIONARY_BYTES = 112 << 10
# Labelled texts over this size are not used as examples; every text is scored whole.
LONGEST_EXAMPLE = 1 << 20


def _dictionary(examples: list[bytes]) -> bytes:
    """A trained dictionary, or the examples themselves where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, examples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(examples)[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class CompressionModel:
    """Both dictionaries and the calibration weights."""

    good: bytes
    bad: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = [zstandard.ZstdCompressionDict(d) if d else None for d in (self.good, self.bad)]
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=d) for d in (*dictionaries, None)]

    def score(self, compressors: list[zstandard.ZstdCompressor], found: list[bytes]) -> np.ndarray:
        """Probability of the good label for each text."""
        return _sigmoid(_terms(_features(compressors, found), self.mean, self.scale) @ self.weights)


def _features(compressors: list[zstandard.ZstdCompressor], found: list[bytes]) -> np.ndarray:
    rows = np.empty((len(found), 3))
    for i, t in enumerate(found):
        good, bad, plain = (len(c.compress(t)) for c in compressors)
        rows[i] = (bad - good) / (bad + good), plain / (len(t) + 16), np.log(len(t) + 16)
    return rows


def _terms(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    z = np.clip((features - mean) / scale, -6, 6)
    return np.column_stack([np.ones(len(z)), z, z**2, z[:, 0] * z[:, 1], z[:, 0] * z[:, 2], z[:, 1] * z[:, 2]])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Ridge-penalised logistic regression by damped Newton steps."""
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-6

    def loss(w: np.ndarray) -> float:
        p = np.clip(_sigmoid(x @ w), 1e-12, 1 - 1e-12)
        return float(-(weight * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum() + w @ penalty @ w / 2)

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = _sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + penalty @ w
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + penalty, slope)
        rate = 1.0
        while rate > 1e-6 and loss(w - rate * step) > loss(w):
            rate /= 2
        w = w - rate * step
        if np.abs(rate * step).max() < 1e-8:
            break
    return w


def fit(
    docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text", max_examples: int = 2400
) -> CompressionModel:
    """Learn from at most ``max_examples`` labelled texts of each label (1 good, 0 bad).

    The examples are those with the smallest id hashes, so the choice is the same on
    every run.  Half of them build the dictionaries, the other half the calibration,
    weighted back to the labels' true shares.  With a label missing altogether, every
    text gets the share of the good label (one half without labels).
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("y")).filter("y in (0, 1)")
    totals = {r["y"]: r["n"] for r in known.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = F.xxhash64("id")
    picked = [known.filter(F.col("y") == y).orderBy(order, "id").limit(max_examples) for y in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]).select("id", "y", order.alias("o")))
    rows = (
        docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("t"))
        .join(chosen, "id")
        .filter(F.length("t") <= LONGEST_EXAMPLE)
        .select("o", "y", "t")
        .collect()
    )
    seen = sorted({bytes(r["t"]): (r["o"], r["y"]) for r in rows}.items(), key=lambda x: (x[1][0], x[0]))
    by_label = {y: [t for t, (_, of) in seen if of == y] for y in (0, 1)}
    share = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
    if min(map(len, by_label.values())) < 2:
        flat = np.zeros(_terms(np.zeros((1, 3)), np.zeros(3), np.ones(3)).shape[1])
        flat[0] = np.log(share / (1 - share))
        return CompressionModel(b"", b"", np.zeros(3), np.ones(3), flat)
    good, bad = (_dictionary(by_label[y][::2]) for y in (1, 0))
    unfitted = CompressionModel(good, bad, np.zeros(3), np.ones(3), np.zeros(0))
    features, ys, weights = [], [], []
    for y in (0, 1):
        rest = by_label[y][1::2]
        features.append(_features(unfitted.compressors(), rest))
        ys += [y] * len(rest)
        weights += [totals[y] / sum(totals.values()) / len(rest)] * len(rest)
    x, weight = np.vstack(features), np.array(weights) * len(ys)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    return CompressionModel(good, bad, mean, scale, _logistic(_terms(x, mean, scale), np.array(ys, float), weight))


def quality_score(text: Column, model: CompressionModel) -> Column:
    """The probability, 0 to 1, that a text deserves the good label.

    A null text scores as an empty one.  Only the text enters the score.
    """

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = model.compressors()
        for column in columns:
            yield pa.array(model.score(compressors, list(texts(column))), pa.float64())

    return score(text)
