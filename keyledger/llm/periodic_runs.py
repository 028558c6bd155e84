"""Stretches of a text that repeat the same words over and over, and the text with one copy of each left.

A run is a stretch of words with smallest period ``q`` and at least four such
periods that no neighbouring word extends.  At every dyadic scale ``L`` the
words are cut into blocks of ``L``.  The sum of squared differences between a
block and the words at each distance from ``L`` to ``2L - 1`` is a convolution,
computed exactly by number-theoretic transforms; it is zero just where the
block occurs again.  Each such distance is a seed, extended to both sides as
long as the words agree.  A run with a period of this scale holds a whole block
with its next copy, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from keyledger.llm.texts import slices

LEAST_WORDS, LEAST_TIMES = 6, 4
#: Primes below 2^31 with a generator; each has roots of unity for transforms of up to 2^25 values.
FIELDS = ((2013265921, 31), (469762049, 3), (167772161, 3))
POINTS_AT_ONCE = 1 << 19

RUNS = "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def powers(root: int, count: int, prime: int) -> np.ndarray:
    """``root`` to the powers 0 to ``count - 1`` modulo ``prime``; ``count`` is a power of two."""
    out = np.ones(1, np.int64)
    while len(out) < count:
        out = np.concatenate([out, out * pow(root, len(out), prime) % prime])
    return out


def transform(values: np.ndarray, prime: int, root: int) -> np.ndarray:
    """The number-theoretic transform of each row; ``root`` is a primitive root of unity of the rows' length."""
    rows, size = values.shape
    place = np.zeros(1, np.int64)
    while len(place) < size:
        place = np.concatenate([2 * place, 2 * place + 1])
    order = values[:, place]  # even places before odd ones, at every level
    length = 1
    while length < size:
        turns = powers(pow(root, size // (2 * length), prime), length, prime)
        pairs = order.reshape(rows, size // (2 * length), 2, length)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * turns % prime
        order = np.stack([(low + high) % prime, (low - high) % prime], axis=2).reshape(rows, size)
        length *= 2
    return order


def products(blocks: np.ndarray, windows: np.ndarray, prime: int, generator: int) -> np.ndarray:
    """For each row and shift the sum of products of the block and the window from there, modulo ``prime``."""
    size = windows.shape[1]
    root = pow(generator, (prime - 1) // size, prime)
    block = np.zeros_like(windows)
    block[:, -np.arange(blocks.shape[1]) % size] = blocks
    both = transform(block % prime, prime, root) * transform(windows % prime, prime, root) % prime
    back = transform(both, prime, pow(root, -1, prime))
    return back[:, :blocks.shape[1]] * pow(size, -1, prime) % prime


def recurrences(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All (start, distance) at which a block of ``size`` words occurs again ``size`` to ``2 size - 1`` words later."""
    largest = size * int(words.max()) ** 2
    fields = 1
    while np.prod([float(p) for p, _ in FIELDS[:fields]]) <= 2.0 * largest:
        fields += 1  # the sum of squares is zero only if it is so in enough fields
    found = []
    for at in range(0, len(starts), max(1, POINTS_AT_ONCE // (2 * size))):
        own = starts[at:at + max(1, POINTS_AT_ONCE // (2 * size))]
        spread = words[np.minimum(own[:, None] + np.arange(3 * size), len(words) - 1)]
        block, window = spread[:, :size], spread[:, size:]
        equal = own[:, None] + size + np.arange(size) + size <= len(words)
        for prime, generator in FIELDS[:fields]:
            squares = np.cumsum(np.pad(window * window % prime, ((0, 0), (1, 0))), axis=1)
            apart = ((block * block % prime).sum(1)[:, None] + squares[:, size:2 * size] - squares[:, :size]
                     - 2 * products(block, window, prime, generator))
            equal &= apart % prime == 0
        row, shift = np.nonzero(equal)
        found.append((own[row], shift + size))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (starts[:0], starts[:0])


def agreeing(words: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, in direction ``step``, equal those ``distance`` after them."""
    length, going, width = np.zeros(len(at), np.int64), np.arange(len(at)), 16
    while len(going):
        i = at[going, None] + step * (length[going, None] + np.arange(width))
        j = i + distance[going, None]
        inside = (i >= 0) & (j < len(words))
        same = inside & (words[np.where(inside, i, 0)] == words[np.where(inside, j, 0)])
        run = np.where(same.all(1), width, np.argmin(same, 1))
        length[going] += run
        going = going[run == width]
        width = min(2 * width, max(16, (1 << 20) // max(len(going), 1)))
    return length


def inside_runs(runs: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether one of the ``runs`` (start, end, period) holds each stretch whole."""
    if not len(runs):
        return np.zeros(len(start), bool)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(runs[:, 1])
    before = np.searchsorted(runs[:, 0], start, "right") - 1
    return (before >= 0) & (reach[before] >= end)


def runs_of(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs (start, end, period) in a sequence of word numbers, by start and period.

    ``longest`` is the length of the longest text in it, if it holds several.
    """
    words, total = words.astype(np.int64), len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(total, total)  # the distance to the next equal word
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    runs, size, farthest = np.zeros((0, 3), np.int64), 1, again
    while LEAST_TIMES * size <= (longest or total):
        # inside a run every word comes again within a period, so only blocks of such words can seed one
        near = np.flatnonzero((farthest < 2 * size) & (np.append(farthest[1:], total) < 2 * size)) * size
        # a stretch inside a run of a shorter period cannot belong to a run of this scale
        near = near[~inside_runs(runs, near, near + 3 * size)]
        at, period = recurrences(words, near, size)
        new = ~inside_runs(runs, at, at + period + size)
        at, period = at[new], period[new]
        chain = np.lexsort((at, period))
        at, period = at[chain], period[chain]
        first = np.append([True], (period[1:] != period[:-1]) | (at[1:] != at[:-1] + size))[:len(at)]
        at, period = at[first], period[first]
        start = at - agreeing(words, at - 1, period, -1)
        end = at + agreeing(words, at, period, 1) + period
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        runs = np.concatenate([runs, np.unique(np.stack([start, end, period], 1)[long], axis=0)])
        farthest = np.pad(farthest, (0, len(farthest) % 2), constant_values=total).reshape(-1, 2).max(1)
        size *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repetitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text.  Texts are searched together, with a word of its own after each."""
    for batch in slices(batches, "text"):
        lists = pc.ascii_split_whitespace(pc.fill_null(batch["text"].cast(pa.large_string()), ""))
        row, words = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
        real = pc.not_equal(words, "")
        row, words = row[real.to_numpy(zero_copy_only=False)], words.filter(real)
        n = np.bincount(row, minlength=len(batch))
        ends = np.cumsum(n + 1) - 1  # where the word after each text stands
        starts = ends - n
        place = np.arange(len(words)) + row
        numbers = np.zeros(len(words) + len(batch), np.int64)
        encoded = words.dictionary_encode()
        numbers[place] = encoded.indices.to_numpy()
        numbers[ends] = len(encoded.dictionary) + np.arange(len(batch))

        runs = runs_of(numbers, int(n.max()))
        text = np.searchsorted(ends, runs[:, 0])
        change = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        kept = np.cumsum(change)[place] == 0

        def by_text(rows: np.ndarray, values: pa.Array) -> pa.ListArray:
            sizes = np.bincount(rows, minlength=len(batch))
            return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)

        collapsed = pc.binary_join(by_text(row[kept], words.filter(pa.array(kept))), pa.scalar(" ", pa.large_string()))
        found = pa.StructArray.from_arrays([pa.array(runs[:, 0] - starts[text]), pa.array(runs[:, 1] - runs[:, 0]),
                                            pa.array(runs[:, 2])], fields=list(RUN_TYPE))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(n.astype(np.int64)), by_text(text, found), collapsed.cast(pa.string())],
            ["id", "n_words", "runs", "collapsed"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Rows (id, n_words, runs, collapsed) for ``docs`` with ``id`` (long) and ``text``.

    Words are what stands between ASCII white space and are numbered from 0.
    ``runs`` lists each run's start, length and period by start and period.
    ``collapsed`` is the text without the words that a run holds after its first
    period, joined by spaces.  A null text counts as empty and has no runs; ids
    may repeat or be null, and each row has its own result.
    """
    return docs.selectExpr("cast(id as long) as id", "text").mapInArrow(repetitions, RUNS)
