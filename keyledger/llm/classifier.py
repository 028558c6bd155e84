"""Document quality from learned embeddings of hashed words and character n-grams.

A text is the average of the vectors of its words, of their immediate repeats and
of its runs of three and four bytes; a softmax layer turns it into the probabilities of the two labels.
Vectors and layer are learned together by stochastic gradient descent.  With
two labels the learned model comes down to one weight per hash bucket, so
scoring a text of any length takes one look-up for each of its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.tables import sample_by_hash
from keyledger.llm.texts import SPACE, bytes_of, pieces, slices, word_bounds, word_hashes

BUCKET_BITS = 16
DIMENSIONS = 16
ONE_SPACE = np.where(SPACE, 32, np.arange(256)).astype(np.uint32)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hash bucket of each feature and the first feature of each text, once for each kind of feature.

    The kinds are words, whether each word repeats the one before it, and runs
    of three and four bytes that touch white space at their ends only.
    """
    starts, ends, first = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    yield (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), first
    again = np.zeros(len(words), np.int64)
    again[1:] = words[1:] == words[:-1]
    again[first[:-1][first[:-1] < len(words)]] = 0
    yield again, first
    codes, space = ONE_SPACE[data], SPACE[data]
    for length in (3, 4):
        places = max(len(data) - length + 1, 0)
        key, whole = codes[:places].copy(), np.ones(places, bool)
        for i in range(1, length):
            key |= codes[i:places + i] << np.uint32(8 * i)
            if i < length - 1:
                whole &= ~space[i:places + i]
            across = offsets[1:-1] - i  # runs that would reach into the next text
            whole[across[(across >= 0) & (across < places)]] = False
        at = np.flatnonzero(whole)
        key = (key[at] + np.uint32(length)) * np.uint32(2_654_435_761)
        yield (key >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), np.searchsorted(at, offsets)


def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, label, buckets, shares): each text's distinct buckets and their shares of its features."""
    for batch in slices(batches, "text"):
        kinds = list(features(*bytes_of(batch.column("text"))))
        buckets, shares = [], []
        for i in range(batch.num_rows):
            found, n = np.unique(np.concatenate([b[at[i]:at[i + 1]] for b, at in kinds]), return_counts=True)
            buckets.append(found.astype("<u4").tobytes())
            shares.append((n / max(n.sum(), 1)).astype("<f4").tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label").cast(pa.int32()), pa.array(buckets, pa.binary()),
             pa.array(shares, pa.binary())], ["id", "label", "buckets", "shares"])


@dataclass
class QualityModel:
    """One weight per bucket and a constant: their average over a text's features is the log-odds of label 1."""

    weights: np.ndarray
    constant: float


def learn_quality(examples: DataFrame, rows: int = 6000, epochs: int = 12, rate: float = 5.0) -> QualityModel:
    """A model from rows of ``id``, ``text`` and ``label`` (0 or 1); rows without a label teach nothing.

    At most about ``rows`` labelled texts are read, chosen by a hash of ``id``.
    Without any, every text scores one half.
    """
    examples = examples.select("id", "text", "label").where("label in (0, 1)")
    chosen = sample_by_hash(examples, "id", rows).mapInArrow(bags, "id long, label int, buckets binary, shares binary")
    texts = [(r["label"], np.frombuffer(r["buckets"], "<u4").astype(np.int64), np.frombuffer(r["shares"], "<f4"))
             for r in sorted(chosen.toLocalIterator(), key=lambda r: r["id"])]
    random = np.random.default_rng(7)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        for step, i in enumerate(random.permutation(len(texts))):
            label, buckets, shares = texts[i]
            pace = rate * (1 - (epoch + step / len(texts)) / epochs)
            mean = shares @ vectors[buckets]
            odds = np.exp((z := mean @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            back = layer @ error
            layer -= np.float32(pace / 20) * np.outer(mean, error)
            bias -= np.float32(pace / 400) * error
            vectors[buckets] -= np.outer(np.float32(pace) * shares, back)
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability of label 1 for each text.

    A null or empty text has no features and gets the score of the constant alone.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        odds = [np.zeros(0)]
        for part in pieces(texts):
            total, n = np.zeros(len(part)), np.zeros(len(part))
            for buckets, first in features(*bytes_of(part)):
                weights = model.weights[buckets].astype(np.float64)
                total += np.bincount(np.repeat(np.arange(len(part)), np.diff(first)), weights, len(part))
                n += np.diff(first)
            odds.append(total / np.maximum(n, 1) + model.constant)
        return pa.array(1 / (1 + np.exp(-np.concatenate(odds))))

    return score(text)
