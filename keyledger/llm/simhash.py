"""Near-duplicate texts by SimHash fingerprints, linked through a vantage-point tree.

Equal fingerprints are merged first.  A vantage-point tree then cuts the space
of fingerprints into shards: each node has a vantage point, and a fingerprint
goes to one side if it lies within the node's radius of that point and to the
other side if not.  By the triangle inequality two fingerprints that differ in
at most ``k`` bits lie on different sides only if both are within ``k`` bits of
the border, so only fingerprints at the border visit the other side as guests.
A shard is large, so that few fingerprints are copied between tasks, and is cut
in the same way into cells, in memory.  Every pair is then compared exactly in
one cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.components import components
from keyledger.llm.tables import sample_by_hash
from keyledger.session import stored

SEED = 42
SHARD_ROWS = 1 << 16
CELL_ROWS = 512
MOST_SHARDS = 1 << 14
SAMPLE_PER_SHARD = 32
COMPARED_AT_ONCE = 1 << 22


def fingerprint(text: str, width: int) -> int:
    """A bit is set if more than half of the hashes of the text's runs of ``width`` words have it set.

    A to Z are lower-cased.  A text of fewer words has one run, all of it; one
    without words has the fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:])] or [digest(joined, SEED)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    whole = len(bits) // 255 * 255  # sums of up to 255 bits fit in a byte
    counts = bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0) + bits[whole:].sum(0)
    return int(np.packbits(2 * counts > len(bits), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, width: int) -> Column:
    """The SimHash of each text as a signed 64-bit integer; a null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or "", width) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


class VantageTree:
    """A complete binary tree of vantage points and radii, in the order of a heap."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        random = np.random.default_rng(11)
        self.depth = depth
        self.points = np.zeros(1 << depth, np.uint64)
        self.radii = np.zeros(1 << depth, np.int64)
        groups = {1: sample}
        for node in range(1, 1 << depth):
            own = groups.pop(node)
            if len(own):
                tried = random.choice(own, min(len(own), 8), replace=False)
                spread = [np.bitwise_count(own ^ t).std() for t in tried]
                self.points[node] = tried[int(np.argmax(spread))]
            far = np.bitwise_count(own ^ self.points[node]).astype(np.int64)
            self.radii[node] = np.median(far) if len(own) else 32
            groups[2 * node], groups[2 * node + 1] = own[far <= self.radii[node]], own[far > self.radii[node]]

    def shards(self, prints: np.ndarray, bits: int, guest: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows (row, shard, guest): where each fingerprint lives, and where it has to be compared as a guest.

        Fingerprints marked in ``guest`` live nowhere and are guests wherever they are.
        """
        row, node = np.arange(len(prints)), np.ones(len(prints), np.int64)
        guest = np.zeros(len(prints), bool) if guest is None else guest
        for _ in range(self.depth):
            far = np.bitwise_count(prints[row] ^ self.points[node]).astype(np.int64) - self.radii[node]
            near_side = np.where(guest, far <= bits, far <= 0)
            far_side = far > -bits  # those within the radius cross it as guests only
            row, node, guest = (np.concatenate(x) for x in (
                (row[near_side], row[far_side]), (2 * node[near_side], 2 * node[far_side] + 1),
                (guest[near_side], guest[far_side] | (far[far_side] <= 0))))
        return row, node - (1 << self.depth), guest


def united(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each node's component, for nodes 0 to ``size - 1`` linked by ``a`` and ``b``."""
    least = np.arange(size)
    while True:
        low = np.minimum(least[a], least[b])
        now = least.copy()
        np.minimum.at(now, a, low)
        np.minimum.at(now, b, low)
        now = now[now]
        if (now == least).all():
            return least
        least = now


def shard_links(rows: pd.DataFrame, bits: int, cell_rows: int = CELL_ROWS) -> pd.DataFrame:
    """Links (a, b) that connect whatever is within ``bits`` bits in a shard: at most one for each fingerprint."""
    prints, guest = rows["print"].to_numpy().view(np.uint64), rows["guest"].to_numpy()
    own = prints[~guest]
    tree = VantageTree(own, (len(own) // cell_rows).bit_length())
    row, cell, visits = tree.shards(prints, bits, guest)
    order = np.lexsort((visits, cell))  # those at home come first in each cell
    row, cell, visits = row[order], cell[order], visits[order]
    edges = np.searchsorted(cell, np.arange((1 << tree.depth) + 1))
    root = np.arange(len(rows))
    for start, end in zip(edges[:-1], edges[1:]):
        held = row[start:end]
        home = held[:np.searchsorted(visits[start:end], True)]
        for left in range(0, len(home), COMPARED_AT_ONCE):
            part = home[left:left + COMPARED_AT_ONCE]
            step = max(1, COMPARED_AT_ONCE // len(part))
            for at in range(0, len(held), step):
                i, j = np.nonzero(np.bitwise_count(prints[held[at:at + step], None] ^ prints[part]) <= bits)
                i, j = held[i + at], part[j]
                if (i != j).any():
                    root = united(len(rows), np.concatenate([i, np.arange(len(rows))]), np.concatenate([j, root]))
    linked = np.flatnonzero(root != np.arange(len(rows)))
    return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[root[linked]].view(np.int64)})


def near_duplicates(docs: DataFrame, width: int = 3, bits: int = 2, carried: tuple[str, ...] = ()) -> DataFrame:
    """Rows (id, print, group, component) and the ``carried`` columns for ``docs`` with ``id`` (long) and ``text``.

    Texts are linked if their fingerprints differ in at most ``bits`` bits.
    ``group`` is a fingerprint that all texts within reach of each other share,
    and ``component`` their smallest id, or null if none has an id.  Texts
    without words all have the fingerprint 0 and link like any others; a repeated
    id keeps all its rows and links nothing by itself.  The tree is built from a
    bounded sample of fingerprints and only decides where pairs meet, never which
    are found.
    """
    prints = docs.select(F.col("id").cast("long"), *carried, fingerprints(F.col("text"), width).alias("print"))
    prints = stored(prints, "prints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("id")), "distinct-prints")
    size = distinct.count()
    depth = min(MOST_SHARDS, max(1, size // SHARD_ROWS)).bit_length() - 1 + (size > SHARD_ROWS)
    sample = sample_by_hash(distinct, "print", SAMPLE_PER_SHARD << depth, size).select("print").toPandas()["print"]
    tree = VantageTree(np.sort(sample.to_numpy(np.int64)).view(np.uint64), depth)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["print"].to_numpy()
            row, shard, guest = tree.shards(own.view(np.uint64), bits)
            yield pd.DataFrame({"shard": shard, "guest": guest, "print": own[row]})

    links = (distinct.select("print").mapInPandas(dealt, "shard long, guest boolean, print long")
             .groupBy("shard").applyInPandas(lambda rows: shard_links(rows, bits), "a long, b long"))
    reached = components(stored(links, "print-links")).select(F.col("id").alias("print"), F.col("component").alias("group"))
    grouped = stored(distinct.join(reached, "print", "left").withColumn("group", F.coalesce("group", "print")), "print-groups")
    least = grouped.groupBy("group").agg(F.min("id").alias("component"))
    return prints.join(grouped.drop("id").join(least, "group"), "print").select("id", *carried, "print", "group", "component")
