"""A text quality classifier learnt from good examples and unlabelled text.

People mark good texts, but bad web text comes in more kinds than anyone labels. So
the classifier learns from trusted positives and a mix of unlabelled texts, of which
a known share, the class prior, is good. It minimises the non-negative unbiased risk:
the loss on unlabelled texts as negatives, less the part that its good texts cause,
and never below zero, which would mean that single examples are being learnt by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm import arrays

SAMPLE = 10_000
_STEPS, _RATE, _DECAY = 400, 0.05, 1e-4

# Lower case, upper case, digit, space, line end, sentence mark, other mark, beyond ASCII.
_KIND = np.full(256, 6)
_KIND[ord("a") : ord("z") + 1] = 0
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[[9, 11, 12, 13, 32]] = 3
_KIND[10] = 4
_KIND[[ord(c) for c in ".,;:?'\"-()"]] = 5
_KIND[128:] = 7
N_FEATURES = 256 + 64 + 5


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte and byte-kind pair shares, length, word length and repetition of each text."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    row = np.repeat(np.arange(n), np.diff(offsets))
    out = np.zeros((n, N_FEATURES), dtype=np.float32)
    out[:, :256] = np.sqrt(np.bincount(row * 256 + data, minlength=n * 256).reshape(n, 256) / size[:, None])
    kind = _KIND[data]
    inside = np.flatnonzero(row[1:] == row[:-1])
    pair = row[inside] * 64 + kind[inside] * 8 + kind[inside + 1]
    out[:, 256:320] = np.sqrt(np.bincount(pair, minlength=n * 64).reshape(n, 64) / size[:, None])
    starts, ends, rows = arrays.word_spans(data, offsets)
    words = arrays.span_hash(arrays.prefix_hash(data), starts, ends)
    count = np.bincount(rows, minlength=n)
    out[:, 320] = np.log1p(count) / 10
    out[:, 321] = np.bincount(rows, ends - starts, minlength=n) / np.maximum(count, 1) / 10
    for k, length in enumerate((1, 2, 3)):
        grams, first = arrays.shingles(words, rows, length)
        owner = rows[first]
        order = np.lexsort((grams, owner))
        again = (grams[order][1:] == grams[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        repeated = np.bincount(owner[order][1:][again], minlength=n)
        out[:, 322 + k] = repeated / np.maximum(np.bincount(owner, minlength=n), 1)
    return out


@dataclass(frozen=True)
class Model:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        return _sigmoid(((x - self.mean) / self.spread) @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Gradient descent on the non-negative risk with logistic loss."""
    mean = unlabelled.mean(axis=0)
    spread = unlabelled.std(axis=0) + 0.01
    p, u = ((x - mean) / spread for x in (positive, unlabelled))
    at = np.zeros(p.shape[1] + 1)
    at[-1] = np.log(prior / (1 - prior))
    speed, power = np.zeros_like(at), np.zeros_like(at)
    slope = lambda x, g: np.append(x.T @ g, g.sum()) / len(x)
    for step in range(1, _STEPS + 1):
        good_p, good_u = _sigmoid(p @ at[:-1] + at[-1]), _sigmoid(u @ at[:-1] + at[-1])
        as_negative = lambda s: -np.log(np.maximum(1 - s, 1e-12)).mean()
        negative_slope = slope(u, good_u) - prior * slope(p, good_p)
        if as_negative(good_u) - prior * as_negative(good_p) >= 0:
            gradient = negative_slope + prior * slope(p, good_p - 1)
        else:
            gradient = -negative_slope
        gradient[:-1] += _DECAY * at[:-1]
        speed = 0.9 * speed + 0.1 * gradient
        power = 0.999 * power + 0.001 * gradient**2
        at -= _RATE * speed / (1 - 0.9**step) / (np.sqrt(power / (1 - 0.999**step)) + 1e-8)
    return Model(mean, spread, at[:-1], float(at[-1]))


def _sampled(docs: DataFrame, ids: DataFrame, sample: int, id_col: str, text_col: str) -> np.ndarray:
    """Features of at most ``sample`` texts, those with the smallest id hashes."""
    chosen = ids.select(F.col(id_col).alias("chosen")).where("chosen IS NOT NULL").distinct()
    chosen = chosen.orderBy(F.xxhash64("chosen"), "chosen").limit(sample)
    texts = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("chosen")).select(F.col(text_col).cast("string"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in arrays.chunks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in features(data, offsets)], pa.binary())], ["x"])

    found = texts.mapInArrow(measure, "x binary").toArrow().column("x").to_pylist()
    return np.frombuffer(b"".join(found), np.float32).reshape(-1, N_FEATURES)


def train(
    docs: DataFrame, trusted: DataFrame, unlabelled: DataFrame, prior: float,
    sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text",
) -> Model:
    """Fits a model to at most ``sample`` trusted and ``sample`` unlabelled texts.

    ``trusted`` and ``unlabelled`` hold ids of ``docs``. Without texts on either side
    the model gives every text the prior.
    """
    prior = min(max(prior, 0.01), 0.99)
    good, mixed = (_sampled(docs, ids, sample, id_col, text_col) for ids in (trusted, unlabelled))
    if not len(good) or not len(mixed):
        return Model(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), float(np.log(prior / (1 - prior))))
    return fit(good.astype(np.float64), mixed.astype(np.float64), prior)


def scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` of every row; a null text scores as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in arrays.chunks(batch.column(1)):
                found = model.score(features(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(found)), pa.array(found, pa.float64())], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(score, f"`{id_col}` {kind}, score double")


def held_out(id_column: Column, folds: int = 5) -> Column:
    """True for the fold of ids whose labels are kept for testing."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == 0, F.lit(False))
