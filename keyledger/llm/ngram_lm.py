"""A word model of the corpus: interpolated modified Kneser-Ney over runs of words, three by default.

Spark counts words and runs over the whole training part.  Counts are kept as
sorted arrays of hashes, in files of the shared folder that the workers map into
memory, so no process has to hold the model.  A word is known by a 64-bit hash,
and inside runs by the upper half of it.  Every text ends with one end token,
and end tokens also stand before its first word.

All runs with the same second last word are counted in the same file.  Every
shorter run that they end in, and every run of words that they continue, is then
complete in that file too, so one shuffle serves all lengths.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.texts import LOWER, bytes_of, mixed, pieces, slices, word_bounds, word_hashes
from keyledger.session import run_dir

END = np.uint64(0x5EED_0F_7E87_E4D1)
HALF = np.uint64(32)
ODD = np.uint64(0x9E3779B97F4A7C15)
SHORT_END = np.uint32(END >> HALF)
ORDER = 3
TOKENS_AT_ONCE = 4_000_000
TOKENS_PER_FILE = 2_000_000
#: Bytes of arrays that a worker keeps if the shared folder cannot be mapped into memory.
UNMAPPED_BYTES = 256 << 20
KEYS_PER_BUCKET = 24
#: A word that makes up this share of all tokens has the runs through it spread over all files.
FREQUENT = 1 / 200


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's lower-cased words and its end token, and where each text begins and the last ends."""
    data, offsets = bytes_of(column)
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    first = first + np.arange(len(first))
    tokens = np.full(first[-1], END)
    word = np.ones(len(tokens), bool)
    word[first[1:] - 1] = False
    tokens[word] = word_hashes(data, starts, ends)
    return tokens, first


def runs_of(tokens: np.ndarray, first: np.ndarray, order: int) -> np.ndarray:
    """For each token a column of ``order`` short hashes: the token below those before it in its text."""
    short = (tokens >> HALF).astype(np.uint32)
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    runs = np.full((order, len(tokens)), SHORT_END)
    runs[-1] = short
    for back in range(1, order):
        runs[-1 - back, back:] = np.where(place[back:] >= back, short[:-back], SHORT_END)
    return runs


def hash_of(runs: np.ndarray) -> np.ndarray:
    """One 64-bit number for each run of any length."""
    whole = np.zeros(runs.shape[1], np.uint64)
    for words in runs:
        whole = mixed(whole * ODD + words)
    return whole


def file_of(runs: np.ndarray, files: int, frequent: np.ndarray) -> np.ndarray:
    """The file of each run: that of its second last word, if that is frequent also by the word before it (of pairs: after it)."""
    other = runs[-3] if len(runs) > 2 else runs[-1]
    spread = np.where(np.isin(runs[-2], frequent), other.astype(np.uint64) * np.uint64(0x9E3779B1), np.uint64(0))
    return (mixed(runs[-2] ^ spread) % np.uint64(files)).astype(np.int32)


def in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of 64-bit keys in rising order, equal ones as they stand, and the keys in that order.

    The upper bits of each key and its place are sorted as one number, which takes
    a fraction of an ``argsort``.  Keys that differ in lower bits only are sorted after it.
    """
    spare = np.uint64(64 - int(keys.max(initial=1)).bit_length())
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    both = keys << spare
    both &= ~low
    both |= np.arange(len(keys), dtype=np.uint64)
    both.sort()
    both &= low
    order = both.view(np.int64)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        again = np.argsort(keys, kind="stable")  # quick, as few are out of place
        order, keys = order[again], keys[again]
    return order, keys


def heads_of(keys: np.ndarray) -> np.ndarray:
    """Where each distinct key begins among sorted ones."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def sums(values: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """The sum of the values from each head to the next."""
    return np.add.reduceat(values, heads, dtype=np.int64) if len(heads) else np.zeros(0, np.int64)


def totals(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of ``n`` for each."""
    order, keys = in_order(keys)
    heads = heads_of(keys)
    return keys[heads], sums(n[order], heads)


def distinct_runs(runs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the distinct runs in order, these runs, and the sum of ``n`` for each."""
    order, whole = in_order(hash_of(runs))
    heads = heads_of(whole)
    return whole[heads], runs[:, order[heads]], sums(n[order], heads)


def places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each distinct key stands, in the order of the keys, and for every key its place among those."""
    order, keys = in_order(keys)
    heads = heads_of(keys)
    which = np.empty(len(keys), np.int64)
    which[order] = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(keys)))
    return order[heads], which


def packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers from 0 on; distinct values go as gaps, and all numbers byte by byte, which compresses best."""
    sizes, parts = [], []
    for column in columns:
        column = column.astype(np.uint64)
        first, code = places(column)
        gaps = np.diff(column[first], prepend=np.uint64(0))
        for part, most in ((gaps, gaps.max()), (code, len(first) - 1)):
            part = part.astype(np.min_scalar_type(most))
            sizes += [part.itemsize, len(part)]
            parts.append(part.view(np.uint8).reshape(len(part), -1).T.tobytes())
    held = b"".join([np.array(sizes, np.int64).tobytes(), *parts])
    return len(held).to_bytes(8, "little") + pa.compress(held, "zstd", asbytes=True)


def unpacked(blobs: list[bytes], kinds: list[type]) -> list[np.ndarray]:
    """The columns of all packed rows, end to end, each of its kind of number."""
    found: list[list[np.ndarray]] = [[] for _ in kinds]
    for blob in blobs:
        held = pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), "zstd", asbytes=True)
        sizes = np.frombuffer(held, np.int64, 4 * len(kinds)).reshape(-1, 2).tolist()
        at, parts = 32 * len(kinds), []
        for width, length in sizes:
            part = np.frombuffer(held, np.uint8, width * length, at).reshape(width, length)
            parts.append(np.ascontiguousarray(part.T).view(f"u{width}").ravel())
            at += width * length
        for column, kind, gaps, code in zip(found, kinds, parts[::2], parts[1::2]):
            column.append(np.cumsum(gaps, dtype=np.uint64).astype(kind)[code])
    return [np.concatenate(column) for column in found]


def by_file(file: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each file with its rows, packed; ``file`` rises."""
    cuts = np.flatnonzero(np.diff(file, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(file[a]), packed(*(c[a:b] for c in columns))


def how_many(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def followed(before: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """What follows each beginning: in total, and how many words once, twice and more often."""
    order, before = in_order(before)
    heads, n = heads_of(before), n[order]
    return before[heads], sums(n, heads), sums(n == 1, heads), sums(n == 2, heads), sums(n > 2, heads)


class SharedArrays:
    """Arrays by name in a shared folder.  Writing one again, as a repeated task does, replaces it as a whole."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.held: dict[str, np.ndarray | None] = {}

    def __reduce__(self) -> tuple:
        return SharedArrays, (self.folder,)

    def save(self, name: str, values: np.ndarray) -> None:
        store, path = fs.FileSystem.from_uri(self.folder)
        store.create_dir(path, recursive=True)
        attempt = f"{path}/{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(attempt) as out:
            head = io.BytesIO()
            np.lib.format.write_array_header_1_0(head, np.lib.format.header_data_from_array_1_0(values))
            out.write(head.getvalue())
            out.write(np.ascontiguousarray(values).data)
        store.move(attempt, f"{path}/{name}.npy")

    def load(self, name: str) -> np.ndarray | None:
        """The array mapped into memory, or None if there is none.

        A folder that is no file system of this machine cannot be mapped: its
        arrays are read, and the oldest ones are let go again.
        """
        if name not in self.held:
            store, path = fs.FileSystem.from_uri(self.folder)
            found = store.get_file_info(f"{path}/{name}.npy")
            if found.type == fs.FileType.NotFound:
                self.held[name] = None
            elif isinstance(store, fs.LocalFileSystem):
                self.held[name] = np.asarray(np.load(found.path, mmap_mode="r" if found.size > 4096 else None))
            else:
                while self.held and sum(a.nbytes for a in self.held.values() if a is not None) > UNMAPPED_BYTES:
                    del self.held[next(iter(self.held))]
                with store.open_input_stream(found.path) as held:
                    self.held[name] = np.load(io.BytesIO(held.read()))
        return self.held[name]

    def save_counts(self, name: str, keys: np.ndarray, *columns: np.ndarray) -> None:
        """Distinct 64-bit hashes in rising order, and their counts.

        The upper bits of a hash only say in which bucket of the sorted array it
        lies, so the array holds the next 32.  Equal rows of counts are kept once,
        with one or two bytes for each key that has them.
        """
        if len(keys):
            bits = max(len(keys) // KEYS_PER_BUCKET, 1).bit_length()
            bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
            self.save(f"{name}-starts", np.searchsorted(bucket, np.arange((1 << bits) + 1)).astype(np.uint32))
            self.save(f"{name}-keys", (keys >> np.uint64(32 - bits)).astype(np.uint32))
            first, code = places(hash_of(np.stack(columns).astype(np.uint64)))
            self.save(f"{name}-kinds", np.stack([c[first] for c in columns]))
            self.save(f"{name}-codes", code.astype(np.min_scalar_type(len(first) - 1)))

    def counts(self, name: str, wanted: np.ndarray, columns: int = 1) -> np.ndarray:
        """For each wanted hash a column of its counts, 0 if it is not there; sorted ones are found fastest."""
        starts = self.load(f"{name}-starts")
        if starts is None:
            return np.zeros((columns, len(wanted)), np.int64)
        keys, bits = self.load(f"{name}-keys"), (len(starts) - 1).bit_length() - 1
        bucket = (wanted >> np.uint64(64 - bits)).astype(np.int64)
        rest = (wanted >> np.uint64(32 - bits)).astype(np.uint32)
        low, high = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
        for step in 1 << np.arange(int((high - low).max(initial=0)).bit_length())[::-1]:  # pass smaller keys in ever shorter steps
            ahead = low + step
            low += step * ((keys.take(ahead - 1, mode="clip") < rest) & (ahead <= high))
        there = (keys.take(low, mode="clip") == rest) & (low < high)
        return self.load(f"{name}-kinds").take(self.load(f"{name}-codes").take(low, mode="clip"), axis=1) * there


def discounts(kinds: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more lose, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(float(n), 1.0) for n in kinds)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, .1, .1, .1], [0, 1, 2, 3])


def file_by_file(find, keys: np.ndarray, file: np.ndarray, columns: int) -> np.ndarray:
    """``find(file, keys)`` for keys in any order: one row of the result for each column found."""
    order, both = in_order(file.astype(np.uint64) << np.uint64(40) | keys >> np.uint64(24))
    file, keys = (both >> np.uint64(40)).astype(np.int64), keys[order]
    cuts = np.flatnonzero(np.diff(file, prepend=-1, append=-1))
    found = np.zeros((columns, len(keys)), np.int64)
    for a, b in zip(cuts[:-1], cuts[1:]):
        found[:, a:b] = find(int(file[a]), keys[a:b])
    out = np.empty_like(found)
    out[:, order] = found
    return out


@dataclass
class WordModel:
    """Where the arrays lie, and the few numbers that concern the whole corpus."""

    arrays: SharedArrays
    order: int
    word_files: int
    files: int
    last_files: int
    tokens: int
    words: int
    frequent: np.ndarray  # short hashes of frequent words, in order
    after_frequent: np.ndarray  # what follows each of them: in total, and how many words once, twice and more often
    run_kinds: np.ndarray  # for each length from 2 on, how many runs count 1, 2, 3 and 4
    word_kinds: np.ndarray  # how many words follow 1, 2, 3 and 4 different words, and how many follow any
    pairs: int

    def seen(self, tokens: np.ndarray) -> np.ndarray:
        """How often the training texts have each token."""
        at, which = places(tokens)
        words = tokens[at]
        file = (words % np.uint64(self.word_files)).astype(np.int64)
        return file_by_file(lambda i, keys: self.arrays.counts(f"words-{i}", keys), words, file, 1)[0][which]

    def counted(self, runs: np.ndarray) -> np.ndarray:
        """For each run its count, then what follows its beginning: in total, once, twice and more often."""
        length = len(runs)
        spread = np.isin(runs[0], self.frequent) if length == 2 else np.zeros(runs.shape[1], bool)
        file = np.where(spread, runs[-1] % self.last_files, file_of(runs, self.files, self.frequent))
        out = np.zeros((5, len(file)), np.int64)
        keys, before = hash_of(runs), hash_of(runs[:-1])
        for name, own in ((f"runs-{length}", ~spread), ("spread", spread)):
            out[:1, own] = file_by_file(lambda i, k: self.arrays.counts(f"{name}-{i}", k), keys[own], file[own], 1)
        out[1:, ~spread] = file_by_file(lambda i, k: self.arrays.counts(f"before-{length}-{i}", k, 4),
                                        before[~spread], file[~spread], 4)
        out[1:, spread] = self.after_frequent[np.searchsorted(self.frequent, runs[0, spread])].T
        return out

    def chances(self, runs: np.ndarray) -> np.ndarray:
        """The probability of each run's last word after the others."""
        at, which = places(runs[-1].astype(np.uint64))
        words = runs[-1, at]
        led = file_by_file(lambda i, k: self.arrays.counts(f"led-{i}", k), hash_of(words[None]),
                           (words % self.last_files).astype(np.int64), 1)[0]
        ones, twos, _, _, every = self.word_kinds
        lose = discounts(self.word_kinds[:4])
        left = (lose[1] * ones + lose[2] * twos + lose[3] * (every - ones - twos)) / self.pairs if self.pairs else 1.0
        chance = ((led - lose[np.minimum(led, 3)]) / max(self.pairs, 1) + left / (self.words + 1))[which]
        for length in range(2, self.order + 1):
            at, which = places(hash_of(runs[-length:]))
            count, total, once, twice, more = self.counted(runs[-length:, at])
            lose = discounts(self.run_kinds[length - 2])
            own = (count - lose[np.minimum(count, 3)]) / np.maximum(total, 1)
            spare = np.where(total > 0, (lose[1] * once + lose[2] * twice + lose[3] * more) / np.maximum(total, 1), 1.0)
            chance = own[which] + spare[which] * chance
        return chance

    def score(self, texts: pa.Array) -> pd.DataFrame:
        """Per text: n_tokens, n_known, base_score and score."""
        tokens, first = tokens_of(texts)
        seen = self.seen(tokens)
        return pd.DataFrame({
            "n_tokens": np.diff(first),
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), first[:-1]),
            "base_score": np.add.reduceat(np.log10((seen + 1) / (self.tokens + self.words + 1)), first[:-1]),
            "score": np.add.reduceat(np.log10(self.chances(runs_of(tokens, first, self.order))), first[:-1]),
        })


def learned_model(docs: DataFrame, order: int = ORDER) -> WordModel:
    """The model of all texts of ``docs`` (text) over runs of ``order`` words, two at least; a null text counts as empty.

    One pass counts words, another runs.  Tasks sum up what they read and pack it
    before it is shuffled, and each task after a shuffle writes one file.  There
    are as many files of runs as the number of tokens asks for, and of last words
    as the number of words asks for.  Runs shorter than ``order`` count the
    different words before them, or, where a text begins, how often they occur.
    """
    if order < 2:
        raise ValueError("a run has two words at least")
    spark = docs.sparkSession
    arrays = SharedArrays(run_dir(spark, "word-runs"))
    word_files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("text")

    def summed(batches: Iterator[pa.RecordBatch], take, add_up) -> Iterator[pa.RecordBatch]:
        """Rows (file, rows) of what ``add_up`` makes of some million tokens at a time."""
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            joined = np.concatenate(held, axis=-1)
            held.clear()
            file, blobs = zip(*add_up(joined))
            return pa.RecordBatch.from_arrays([pa.array(file, pa.int32()), pa.array(blobs, pa.binary())], ["file", "rows"])

        for batch in slices(batches, "text"):
            held.append(take(*tokens_of(batch.column("text"))))
            if sum(h.shape[-1] for h in held) > TOKENS_AT_ONCE:
                yield rows()
        if held:
            yield rows()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def add_up(tokens: np.ndarray) -> Iterator[tuple[int, bytes]]:
            keys, n = np.unique(tokens, return_counts=True)
            file = keys % np.uint64(word_files)
            by = np.argsort(file, kind="stable")
            return by_file(file[by].astype(np.int64), keys[by], n[by])

        return summed(batches, lambda tokens, first: tokens, add_up)

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, blobs = gathered(batches)
        if blobs:
            keys, n = totals(*unpacked(blobs, [np.uint64, np.int64]))
            arrays.save_counts(f"words-{file}", keys, n)
            top = np.argsort(-n)[:int(1 / FREQUENT)]
            yield pa.RecordBatch.from_pylist([{"tokens": int(n.sum()), "words": len(n), "counts": n[top].tolist(),
                                               "top": (keys[top] >> HALF).astype(np.int64).tolist()}])

    rows = (texts.mapInArrow(count_words, "file int, rows binary").repartitionById(word_files, "file")
            .mapInArrow(write_words, "tokens long, words long, counts array<long>, top array<long>").collect())
    tokens, words = sum(r["tokens"] for r in rows), sum(r["words"] for r in rows)
    frequent = np.unique(np.array([k for r in rows for k, n in zip(r["top"], r["counts"]) if n >= FREQUENT * tokens], np.uint32))
    files = max(word_files, -(-tokens // TOKENS_PER_FILE))
    # a word has one row of its own and at most one for each frequent word before it
    last_files = min(files, max(word_files, -(-words * (1 + len(frequent)) // TOKENS_PER_FILE)))

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def add_up(runs: np.ndarray) -> Iterator[tuple[int, bytes]]:
            _, runs, n = distinct_runs(runs, np.ones(runs.shape[1], np.uint8))
            file = file_of(runs, files, frequent)
            by, _ = in_order(file.astype(np.uint64) << HALF | runs[-2])  # equal words side by side take little room
            return by_file(file[by], *runs[:, by], n[by])

        return summed(batches, lambda tokens, first: runs_of(tokens, first, order), add_up)

    def write_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Writes a file's runs of all lengths; pairs after frequent words and the words that end pairs go on, by last word."""
        file, blobs = gathered(batches)
        if not blobs:
            return
        *runs, n = unpacked(blobs, [np.uint32] * order + [np.int64])
        whole, runs, n = distinct_runs(np.stack(runs), n)
        kinds = np.zeros((order - 1, 4), np.int64)
        for length in range(order, 1, -1):
            own = ~np.isin(runs[0], frequent) if length == 2 else np.ones(len(n), bool)
            arrays.save_counts(f"runs-{length}-{file}", whole[own], n[own])
            arrays.save_counts(f"before-{length}-{file}", *followed(hash_of(runs[:-1, own]), n[own]))
            kinds[length - 2] = how_many(n[own])
            if length > 2:
                whole, runs, n = distinct_runs(runs[1:], np.where(runs[1] == SHORT_END, n, 1))
        word, led = totals(runs[1, own].astype(np.uint64), np.ones(own.sum(), np.int64))
        before = np.concatenate([runs[0, ~own], np.zeros(len(word), np.uint32)])
        last = np.concatenate([runs[1, ~own], word.astype(np.uint32)])
        pair = np.arange(len(last)) < (~own).sum()
        n = np.concatenate([n[~own], led])
        to = (last % last_files).astype(np.int32)
        by = np.argsort(to, kind="stable")
        for at, (to, blob) in enumerate(by_file(to[by], pair[by], before[by], last[by], n[by])):
            yield pa.RecordBatch.from_arrays(
                [pa.array([to], pa.int32()), pa.array([blob], pa.binary()),
                 pa.array([(kinds if at == 0 else 0 * kinds).ravel().tolist()], pa.list_(pa.int64()))], ["file", "rows", "kinds"])

    def write_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = np.zeros((order - 1, 4), np.int64)

        def noted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for own in batch.column("kinds").to_pylist():
                    kinds[:] += np.reshape(own, kinds.shape)
                yield batch

        file, blobs = gathered(noted())
        if blobs:
            pair, before, last, n = unpacked(blobs, [bool, np.uint32, np.uint32, np.int64])
            whole, runs, count = distinct_runs(np.stack([before[pair], last[pair]]), n[pair])
            arrays.save_counts(f"spread-{file}", whole, count)
            kinds[0] += how_many(count)
            word, led = totals(hash_of(np.concatenate([last[~pair], runs[1]])[None]),
                               np.concatenate([n[~pair], np.ones(len(count), np.int64)]))
            arrays.save_counts(f"led-{file}", word, led)
            yield pa.RecordBatch.from_pylist([{
                "kinds": kinds.ravel().tolist(), "follow": [*how_many(led).tolist(), len(led)], "pairs": int(led.sum()),
                "after": np.concatenate([c.astype(np.int64) for c in followed(runs[0].astype(np.uint64), count)]).tolist()}])

    rows = (texts.mapInArrow(count_runs, "file int, rows binary").repartitionById(files, "file")
            .mapInArrow(write_runs, "file int, rows binary, kinds array<long>").repartitionById(last_files, "file")
            .mapInArrow(write_ends, "kinds array<long>, follow array<long>, pairs long, after array<long>").collect())
    after = np.zeros((len(frequent), 4), np.int64)
    for row in rows:
        word, *sums = np.reshape(row["after"], (5, -1)).astype(np.int64)
        after[np.searchsorted(frequent, word.astype(np.uint32))] += np.array(sums).T
    return WordModel(arrays, order, word_files, files, last_files, tokens, words, frequent, after,
                     np.sum([np.zeros(4 * order - 4, np.int64), *(r["kinds"] for r in rows)], 0).reshape(-1, 4),
                     np.sum([np.zeros(5, np.int64), *(r["follow"] for r in rows)], 0), sum(r["pairs"] for r in rows))


def gathered(batches: Iterator[pa.RecordBatch]) -> tuple[int, list[bytes]]:
    """The file that a task writes and its packed rows."""
    file, blobs = 0, []
    for batch in batches:
        if batch.num_rows:
            file = batch.column("file")[0].as_py()
            blobs += batch.column("rows").to_pylist()
    return file, blobs


def likelihood(text: Column, model: WordModel) -> Column:
    """A struct (n_tokens, n_known, base_score, score) for each text; scores are log10 probabilities of all its tokens.

    ``base_score`` takes each token by its frequency alone, one more than counted.
    """

    # each piece is looked up in all files, so more files ask for larger pieces
    size = (1 << 21) * min(max(model.files // 64, 1), 2)

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(part) for part in pieces(texts, size)]
        names = ["n_tokens", "n_known", "base_score", "score"]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[c].to_numpy() for p in parts]) if parts else []) for c in names], names)

    return score(text)
