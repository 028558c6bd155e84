"""Byte-pair encoding and decoding of whole texts, equal to the sequential merge procedure.

New words are encoded in bulk.  A greedy longest match proposes tokens; the
proposal is what merging would give exactly when every two neighbouring tokens
are compatible, that is, when merging would never join bytes across their
border.  Compatibility is tested for all neighbours at once in numpy, and only
words with an incompatible pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.texts import pieces

#: How byte-level vocabularies cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_WORDS = 60_000
AT_ONCE = 1 << 19  # bytes
SHORT = 48
NEVER = 1 << 40


def byte_letters() -> list[str]:
    """The character that stands for each byte in a vocabulary file: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """A byte-level vocabulary: its tokens, merges and special tokens, from the text of its JSON file."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        ids: dict[str, int] = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        letters = byte_letters()
        self.spelling = np.array(list(map(ord, letters)), "<u4")
        byte_of = {c: b for b, c in enumerate(letters)}
        self.byte_tokens = np.array([ids[c] for c in letters], np.int64)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_pattern = regex.compile("(" + "|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

        size = max([*ids.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()

        self.joined = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.products = np.array([ids[a + b] for a, b in merges], np.int64)
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank[self.products] = np.arange(len(merges))
        self.left[self.products], self.right[self.products] = np.array(list(self.joined), np.int64).T
        pairs = np.array([a << 32 | b for a, b in self.joined], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], order.astype(np.int64)
        self.ids = ids
        self.cache: dict[str, bytes] = {}

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """Finds the longest token at each place; only encoding needs it."""
        matcher = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if token not in self.special:
                matcher.add_word(token, i)
        matcher.make_automaton()
        return matcher

    def compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging would keep each two neighbours apart.

        Both tokens are taken apart from the last merge back to the first.  At
        every stage the two parts at the border exist side by side; if they
        form a merge that comes before either part is used up, it would have
        crossed the border.  Of equal merges the one further left comes first.
        """
        good = np.ones(len(first), bool)
        rows = np.arange(len(first))
        a, b = first.copy(), second.copy()
        a_used, b_used = np.full(len(a), NEVER), np.full(len(b), NEVER)
        while len(rows):
            rank = self.pair_rank(a, b)
            crossed = (rank < a_used) & (rank <= b_used)
            good[rows[crossed]] = False
            split_a = self.rank[a] > self.rank[b]
            a_used, b_used = np.where(split_a, self.rank[a], a_used), np.where(split_a, b_used, self.rank[b])
            live = ~crossed & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            a, b = np.where(split_a, self.right[a], a), np.where(split_a, b, self.left[b])
            rows, a, b, a_used, b_used = rows[live], a[live], b[live], a_used[live], b_used[live]
        return good

    def pair_rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The place of each pair's merge in the order of merges; ``NEVER`` if there is none."""
        pair = first << 32 | second
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NEVER)

    def merged_together(self, words: list[bytes]) -> list[bytes]:
        """The packed tokens of each short word: every round makes each word's next merge, for all words at once."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        rank = np.full(len(tokens), NEVER)  # of each token with the next one
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self.pair_rank(tokens[inner], tokens[inner + 1])
        packed = [b""] * len(words)
        while len(tokens):
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.minimum.reduceat(rank, begins)
            sizes = np.diff(begins, append=len(tokens))
            over = least == NEVER
            flat = tokens[np.repeat(over, sizes)].astype("<u4").tobytes()
            ends = (4 * np.cumsum(sizes[over])).tolist()
            for i, a, b in zip(word[begins[over]].tolist(), [0, *ends], ends):
                packed[i] = flat[a:b]
            at = np.flatnonzero((rank == np.repeat(least, sizes)) & (rank < NEVER))
            at = at[np.diff(word[at], prepend=-1) != 0]  # the leftmost in each word
            tokens[at] = self.products[rank[at]]
            keep = np.repeat(~over, sizes)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            tokens, word, rank, at = tokens[keep], word[keep], rank[keep], place[at]
            for near in (at, at[at > 0] - 1):
                same = near[near + 1 < len(tokens)]
                same = same[word[same] == word[same + 1]]
                rank[near] = NEVER
                rank[same] = self.pair_rank(tokens[same], tokens[same + 1])
        return packed

    def merged_alone(self, word: bytes) -> bytes:
        """The packed tokens of one long word, with its possible merges in a priority queue."""
        tokens = self.byte_tokens[np.frombuffer(word, np.uint8)].tolist()
        after = [*range(1, len(tokens)), -1]
        before = [*range(-1, len(tokens) - 1)]
        joined = self.joined
        waiting = [(joined[pair], i) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in joined]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if tokens[i] < 0 or j < 0 or joined.get((tokens[i], tokens[j])) != rank:
                continue  # one of the two has been merged meanwhile
            tokens[i], tokens[j], after[i] = int(self.products[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (pair := (tokens[a], tokens[b])) in joined:
                    heapq.heappush(waiting, (joined[pair], a))
        return np.array([t for t in tokens if t >= 0], "<u4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Put the encodings of new words into the cache."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        begins = np.cumsum(lengths + 1) - lengths - 1
        # no byte is spelled as a line feed, so it can part the words
        spelled = self.spelling[np.frombuffer(b"\n".join(raw), np.uint8)]
        spelled[begins[1:] - 1] = ord("\n")
        text = spelled.tobytes().decode("utf-32-le")
        found = np.fromiter(self.matcher.iter_long(text), np.dtype((np.int64, 2)))
        ends, tokens = found[:, 0], found[:, 1]
        word = np.searchsorted(begins, ends, side="right") - 1
        inner = np.flatnonzero(word[:-1] == word[1:])
        pairs, which = np.unique(tokens[inner] << 32 | tokens[inner + 1], return_inverse=True)
        wrong = np.zeros(len(raw), bool)
        wrong[word[inner[~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[which]]]] = True
        packed, cuts = tokens.astype("<u4").tobytes(), (4 * np.searchsorted(word, np.arange(len(raw) + 1))).tolist()
        self.cache.update(zip(words, (packed[a:b] for a, b in zip(cuts, cuts[1:]))))
        short = np.flatnonzero(wrong & (lengths <= SHORT)).tolist()
        self.cache.update(zip((words[i] for i in short), self.merged_together([raw[i] for i in short])))
        for i in np.flatnonzero(wrong & (lengths > SHORT)).tolist():
            self.cache[words[i]] = self.merged_alone(raw[i])

    def cut(self, text: str) -> list[str]:
        """The words of a text; special tokens stay whole."""
        if self.special_pattern and any(s in text for s in self.special):
            return [w for part in self.special_pattern.split(text)
                    for w in ([part] if part in self.special else WORDS.findall(part))]
        return WORDS.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        if len(self.cache) > CACHED_WORDS or not self.cache:
            self.cache = {s: np.array([i], "<u4").tobytes() for s, i in self.special.items()}
        cut = [self.cut(t) for t in texts]
        if new := list(set().union(*cut).difference(self.cache)):
            self.learn(new)
        return [b"".join(map(self.cache.__getitem__, words)) for words in cut]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        tokens = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file at ``path``, read once and sent to the executors; such files hold a few MB."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def in_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The values of all batches, about ``AT_ONCE`` bytes at a time.

    Each piece's results go back to Spark before the next is read: a whole
    batch's would take several times the memory of its texts.
    """
    for batch in batches:
        yield from pieces(batch, AT_ONCE)


def encoded(text: Column, shared: Broadcast) -> Column:
    """The packed token ids of a text column, as binary; a null text has none."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = vocabulary(shared.value)
        for texts in in_pieces(batches):
            yield pa.array(own.encode(texts.fill_null("").to_pylist()), pa.binary())

    return encode(text)


def decoded(ids: Column, shared: Broadcast) -> Column:
    """The text of a column of packed token ids; null has the empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = vocabulary(shared.value)
        for packed in in_pieces(batches):
            yield pa.array([own.decode(i or b"") for i in packed.to_pylist()], pa.string())

    return decode(ids)


def round_trip(text: Column, shared: Broadcast) -> Column:
    """A struct (ids, text): the packed token ids of each text and what they decode to, from one pass in Python."""

    @F.arrow_udf("ids binary, text string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = vocabulary(shared.value)
        for texts in in_pieces(batches):
            packed = own.encode(texts.fill_null("").to_pylist())
            back = pa.array(map(own.decode, packed), pa.string())
            yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), back], ["ids", "text"])

    return encode_and_decode(text)
