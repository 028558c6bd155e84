"""The tree of all conversations that begin alike: how many share each prefix, and what sharing it saves.

A conversation is written as a path of turn marks, and equal paths are merged
before anything else.  The paths are then sorted into shards of neighbouring
prefixes.  Each shard numbers its turns densely, packs its paths into a
double-array trie and walks it for the nodes.  A prefix that reaches over the
border of a shard is an upper node of several tries: each shard adds up its own
part, and these parts are merged over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.llm.texts import bytes_of
from keyledger.session import stored

MARK = 20  # bytes of a turn in a path: 16 of its digest, 4 for the length of its text
SHARD_BYTES = 16 << 20
BAND = 256  # conversations with neighbouring ids whose ids are joined before the shuffle
LAST = np.iinfo(np.int64).max

PATHS = "shard int, path binary, n long, least long, ends binary"
NODES = """key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long,
           n_children long, n_leaves long, saved_tokens long, ends binary"""


def conversations(turns: DataFrame) -> DataFrame:
    """Rows (id, turns) from rows (id, turn, role, text): each conversation's turns in order, null first.

    Turns with the same number are ordered by role and text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                    .alias("turns")))


def path_of(turns: Column) -> Column:
    """The marks of all turns end to end: equal for equal turns, and a prefix for a conversation that begins alike."""

    def mark(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        told = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
        return F.concat(F.md5(told.cast("binary")), F.lpad(F.hex(F.char_length(text)), 8, "0"))

    return F.unhex(F.array_join(F.transform(turns, mark), ""))


def one_row_a_path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each path, which come one after another, and hash the ids that end there as one list."""
    path = ids = None
    shard = n = least = 0
    schema = pa.schema([("shard", pa.int32()), ("path", pa.binary()), ("n", pa.int64()), ("least", pa.int64()),
                        ("ends", pa.binary())])
    for batch in batches:
        done = []
        for row_shard, row_path, row_n, row_least, row_ids in zip(*(c.to_pylist() for c in batch.columns)):
            if row_path == path:
                ids.update(b",")
                n, least = n + row_n, min(least, row_least)
            else:
                if path is not None:
                    done.append((shard, path, n, least, ids.digest()))
                shard, path, n, least, ids = row_shard, row_path, row_n, row_least, hashlib.sha256()
            ids.update(row_ids)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
    if path is not None:
        last = (shard, path, n, least, ids.digest())
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, schema.types)], schema=schema)


class DoubleArray:
    """A trie in two arrays: from state ``s`` the turn ``c`` leads to ``base[s] + c``, if ``check`` there names ``s``."""

    def __init__(self, codes: int) -> None:
        self.codes = codes
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, -1)
        self.used = np.ones(1, bool)
        self.free = 1  # no slot below is free

    def reserve(self, size: int) -> None:
        if size > len(self.used):
            more = max(size, 2 * len(self.used)) - len(self.used)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])
            self.used = np.concatenate([self.used, np.zeros(more, bool)])

    def first_fit(self, apart: np.ndarray) -> int:
        """The first slot from which all slots at the distances ``apart`` are free."""
        width, at = max(1, min(64, (1 << 18) // len(apart))), self.free
        while True:
            self.reserve(at + width + self.codes)
            taken = self.used[np.arange(at, at + width)[:, None] + apart].any(1)
            if not taken.all():
                return at + int(np.argmin(taken))
            at += width

    def add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Pack the children of one level; those of a parent follow each other."""
        heads = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff(np.append(heads, len(parents)))
        lowest = np.minimum.reduceat(codes, heads)
        slots = np.empty(len(heads), np.int64)
        for family in np.flatnonzero(sizes > 1):
            own = codes[heads[family]:heads[family] + sizes[family]] - lowest[family]
            slots[family] = self.first_fit(own)
            self.used[slots[family] + own] = True
            while self.used[self.free]:
                self.free += 1
                self.reserve(self.free + 1)
        alone = np.flatnonzero(sizes == 1)
        found = np.zeros(0, np.int64)
        width = len(alone)
        while len(found) < len(alone):  # single children fill the gaps
            width *= 2
            self.reserve(self.free + width)
            found = self.free + np.flatnonzero(~self.used[self.free:self.free + width])
        slots[alone] = found[:len(alone)]
        if len(alone):
            self.used[slots[alone]] = True
            self.free = int(slots[alone[-1]]) + 1
        self.base[parents[heads]] = slots - lowest
        self.check[self.base[parents] + codes] = parents

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        after = self.base[states] + codes
        if (self.check[after] != states).any():
            raise ValueError("a path leaves the trie")
        return after


class Paths:
    """Sorted paths with dense turn ids, level by level."""

    def __init__(self, column: pa.Array) -> None:
        data, offsets = bytes_of(column)
        marks = pa.FixedSizeBinaryArray.from_buffers(pa.binary(MARK), len(data) // MARK, [None, pa.py_buffer(data)])
        numbered = marks.dictionary_encode()
        self.codes = numbered.indices.to_numpy().astype(np.int64)
        self.kinds = len(numbered.dictionary)
        self.chars = np.ascontiguousarray(data.reshape(-1, MARK)[:, 16:]).view(">u4").ravel().astype(np.int64)
        self.starts, self.lengths = offsets[:-1] // MARK, np.diff(offsets) // MARK
        self.data = data

    def trie(self) -> DoubleArray:
        trie = DoubleArray(self.kinds)
        state, alive, depth = np.zeros(len(self.starts), np.int64), np.arange(len(self.starts)), 0
        while len(alive := alive[self.lengths[alive] > depth]):
            own, parents = self.codes[self.starts[alive] + depth], state[alive]
            heads = np.concatenate([[True], (parents[1:] != parents[:-1]) | (own[1:] != own[:-1])])
            trie.add(parents[heads], own[heads])
            state[alive] = trie.step(parents, own)
            depth += 1
        return trie

    def prefix(self, row: int, depth: int) -> bytes:
        begin = self.starts[row] * MARK
        return self.data[begin:begin + depth * MARK].tobytes()


def shard_nodes(own: pa.Table, beside: pa.Table) -> pa.Table:
    """The nodes of one shard of paths; those shared with the shards beside it carry a key and only this shard's part.

    ``beside`` holds the nearest path of either neighbour.  They take part as
    conversations of nobody, so that the shard knows which prefixes continue
    elsewhere, and which have been seen before and are counted there.
    """
    own = own.sort_by("path").combine_chunks()
    before, after = beside["before"][0].as_py(), beside["after"][0].as_py()
    guests = [pa.array([p], pa.binary()) if p is not None else pa.array([], pa.binary()) for p in (before, after)]
    paths = Paths(pa.concat_arrays([guests[0], *own["path"].chunks, guests[1]]))
    trie, rows, lead = paths.trie(), len(paths.starts), len(guests[0])
    weight, least = np.zeros(rows, np.int64), np.full(rows, LAST)
    weight[lead:lead + len(own)], least[lead:lead + len(own)] = own["n"].to_numpy(), own["least"].to_numpy()

    count, first, saved, children, leaves, row_of, depth_of, chars = (np.zeros(len(trie.used), np.int64) for _ in range(8))
    end, old, shared, inner = np.full(len(trie.used), -1), *(np.zeros(len(trie.used), bool) for _ in range(3))
    state, alive, levels = np.zeros(rows, np.int64), np.arange(rows), []
    while len(alive):
        depth, at = len(levels), state[alive]
        heads = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        slots, tails = at[heads], np.append(heads[1:], len(alive)) - 1
        count[slots], first[slots] = np.add.reduceat(weight[alive], heads), np.minimum.reduceat(least[alive], heads)
        row_of[slots], depth_of[slots] = alive[heads], depth
        chars[slots] = paths.chars[paths.starts[alive[heads]] + depth - 1] if depth else 0
        old[slots] = (alive[heads] == 0) & (before is not None)
        shared[slots] = old[slots] | (alive[tails] == rows - 1) & (after is not None) | (depth == 0)
        whole = paths.lengths[alive] == depth
        end[at[whole]] = alive[whole]
        levels.append(slots)
        alive = alive[~whole]
        state[alive] = trie.step(state[alive], paths.codes[paths.starts[alive] + depth])
    for slots in reversed(levels):
        new = (count[slots] > 0) & ~old[slots]
        leaves[slots] += (count[slots] > 0) & ~inner[slots]
        saved[slots] += (count[slots] - new) * chars[slots]
        parents = trie.check[slots]
        if parents[0] >= 0:
            inner[parents] = True
            np.add.at(children, parents, new)
            np.add.at(leaves, parents, leaves[slots])
            np.add.at(saved, parents, saved[slots])

    slots = np.concatenate(levels)
    slots = slots[count[slots] > 0]
    keys = {s: hashlib.blake2b(paths.prefix(row_of[s], depth_of[s]), digest_size=16).digest() for s in slots[shared[slots]]}
    parents, ending = trie.check[slots], end[slots] - lead
    ends = own["ends"].take(pa.array(np.where((ending >= 0) & (ending < len(own)), ending, 0),
                                     mask=(ending < 0) | (ending >= len(own))))
    return pa.table({
        "key": pa.array([keys.get(s) for s in slots], pa.binary()),
        "parent_key": pa.array([keys.get(s) for s in parents], pa.binary()),
        "conv_id": first[slots], "depth": depth_of[slots],
        "parent_conv_id": pa.array(first[parents], mask=parents < 0),
        "n_convs": count[slots], "n_children": children[slots], "n_leaves": leaves[slots], "saved_tokens": saved[slots],
        "ends": ends,
    })


def prefix_nodes(chats: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row for each distinct beginning of the conversations ``chats`` (id: long, turns: array of role and text).

    ``conv_id`` is the smallest id that begins so and ``depth`` the number of
    turns; together they name the node.  Then come the parent's ``conv_id``, the
    number of conversations, children and leaves, the characters saved if every
    node below were kept once (``saved_tokens``), and ``ends_sha256``, the digest
    of the ascending ids that end here.  The root has depth 0 and holds also
    conversations without turns.  Null roles and texts count as empty, a null id
    is left out and a repeated one counts each time.  Without conversations there
    is no node.
    """
    chats = chats.where("id is not null").select(F.col("id").cast("long"), path_of(F.col("turns")).alias("path"))
    ids = F.transform(F.sort_array(F.collect_list("id")), lambda i: i.cast("string"))
    groups = chats.groupBy("path", F.floor(F.col("id") / BAND).alias("band")).agg(
        F.count("id").alias("n"), F.min("id").alias("least"), F.array_join(ids, ",").cast("binary").alias("ids"))
    groups = stored(groups, "turn-paths")
    size = groups.agg(F.sum(F.length("path") + MARK)).first()[0] or 0
    paths = (groups.repartitionByRange(1 + size // shard_bytes, "path").sortWithinPartitions("path", "band")
             .select(F.spark_partition_id().alias("shard"), "path", "n", "least", "ids"))
    paths = stored(paths.mapInArrow(one_row_a_path, PATHS), "turn-shards")
    in_order = Window.orderBy("shard")  # one row for each shard
    beside = (paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
              .select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")))
    nodes = stored(paths.groupBy("shard").cogroup(beside.groupBy("shard")).applyInArrow(shard_nodes, NODES), "turn-nodes")

    upper = nodes.where("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends").alias("ends"))
    upper = stored(upper, "turn-upper-nodes")
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    lower = nodes.where("key is null")
    under = lower.where("parent_key is not null").drop("parent_conv_id").unionByName(upper).join(parents, "parent_key", "left")
    return lower.where("parent_key is null").unionByName(under).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce(F.lower(F.hex("ends")), F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
