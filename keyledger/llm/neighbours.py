"""Approximate nearest neighbours by inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under one of
its leaves.  A query walks the tree best bin first: a priority queue holds the
branches seen so far, and the one whose centre has the largest product with the
query is opened next.  How many leaves a query visits is calibrated: it grows
until queries with known answers find enough of them, on average and one by one,
and each query goes on until its leaves hold as many vectors as it asks for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyledger.llm.tables import sample_by_hash
from keyledger.session import stored

BRANCHES = 8
LEAF_ROWS = 512
SHARD_ROWS = 8192
QUERIES_AT_ONCE = 256


class MeansTree:
    """Nodes with the centres of their children; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, leaf_rows: float, rounds: int = 8) -> None:
        self.random = np.random.default_rng(5)
        self.leaf_rows, self.rounds = max(leaf_rows, BRANCHES), rounds
        self.leaves = 0
        self.nodes: list[tuple[np.ndarray, list[tuple[bool, int]]]] = []  # centres; (is a leaf, its number)
        self.root = self.grow(sample)

    def grow(self, own: np.ndarray) -> tuple[bool, int]:
        if len(own) > self.leaf_rows:
            centres = own[self.random.choice(len(own), BRANCHES, replace=False)]
            for _ in range(self.rounds):
                near = nearest(own, centres)
                centres = np.stack([own[near == i].mean(0) for i in np.unique(near)])
            near = nearest(own, centres)
            if len(centres) > 1 and len(np.unique(near)) == len(centres):
                at = len(self.nodes)
                self.nodes.append((centres, []))
                self.nodes[at][1].extend(self.grow(own[near == i]) for i in range(len(centres)))
                return False, at
        self.leaves += 1
        return True, self.leaves - 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre at every node."""
        leaf = np.zeros(len(vectors), np.int64)
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            (is_leaf, at), rows = waiting.pop()
            if is_leaf:
                leaf[rows] = at
            elif len(rows):
                near = nearest(vectors[rows], self.nodes[at][0])
                waiting += [(child, rows[near == i]) for i, child in enumerate(self.nodes[at][1])]
        return leaf

    def visits(self, query: np.ndarray, leaves: int, rows_of: np.ndarray | None = None, rows: int = 0) -> list[int]:
        """The first ``leaves`` leaves that a query visits, and more until they hold ``rows`` of the ``rows_of`` each."""
        found: list[int] = []
        waiting = [(0.0, self.root)]
        while waiting and (len(found) < leaves or rows > 0):
            _, (is_leaf, at) = heapq.heappop(waiting)
            if is_leaf:
                found.append(at)
                rows -= 0 if rows_of is None else rows_of[at]
            else:
                centres, children = self.nodes[at]
                for score, child in zip((-centres @ query).tolist(), children):
                    heapq.heappush(waiting, (score, child))
        return found


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)


def best_of(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Rows (query_id, vec_id, score, leaf): each query's ``k`` best among ``rows``, ties to the smaller id.

    ``queries`` may name the ``leaves`` that each one visits.  Of equal vectors
    only the first ``k + 1`` ids can be among the best, so the others are left
    out at once.  A matrix product finds the candidates; each gets its score from
    a sum in fixed order, so that equal vectors always tie.
    """
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "leaf": []}).astype(
        {"query_id": int, "vec_id": int, "leaf": int})]
    if len(rows) and len(queries):
        rows = rows.sort_values("id", ignore_index=True)
        vectors = np.stack(rows["vector"])
        kind = pd.Series(np.unique(vectors, axis=0, return_inverse=True)[1].ravel())
        first = (kind.groupby(kind).cumcount() <= k).to_numpy()
        vectors, ids, leaf = vectors[first], rows["id"].to_numpy()[first], rows["leaf"].to_numpy()[first]
        held, of_leaf = np.unique(leaf, return_inverse=True)
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            block = queries.iloc[at:at + QUERIES_AT_ONCE]
            asked, names = np.stack(block["vector"]), block["id"].to_numpy()
            open_to = ids != names[:, None]
            if "leaves" in block:
                open_to &= np.stack([np.isin(held, own) for own in block["leaves"]])[:, of_leaf]
            rough = np.where(open_to, asked @ vectors.T, -np.inf)
            slack = 1e-9 * (1 + np.abs(rough, where=open_to, out=np.zeros_like(rough)).max())
            least = np.partition(rough, -min(k, len(ids)), 1)[:, -min(k, len(ids))]
            query, row = np.nonzero(open_to & (rough >= least[:, None] - slack))
            score = (vectors[row] * asked[query]).sum(1)
            order = np.lexsort((ids[row], -score, query))
            place = np.arange(len(order)) - np.searchsorted(query, query[order])
            query, row, score = (x[order[place < k]] for x in (query, row, score))
            found.append(pd.DataFrame({"query_id": names[query], "vec_id": ids[row], "score": score, "leaf": leaf[row]}))
    return pd.concat(found)


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame) -> DataFrame:
    """The vectors, in double precision, that are not null, not zero, finite in every component and as long as most."""
    whole = vectors.select("id", F.col("vector").cast("array<double>").alias("vector")).where(
        "id is not null and vector is not null and forall(vector, x -> x is not null and abs(x) < double('Infinity'))"
        " and exists(vector, x -> x <> 0)")
    usual = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("vector") == (usual["n"] if usual else 0))


def calibrated_visits(tree: MeansTree, filed: DataFrame, queries: DataFrame, k: int, recall: float,
                      steady: float = 0.99) -> int:
    """How many leaves the queries must visit to find ``recall`` of their true ``k`` nearest on average.

    A share of ``steady`` of them must also find at least half of its own.
    """
    asked = queries.toPandas()
    true = filed.mapInPandas(lambda batches: (best_of(asked, batch, k) for batch in batches),
                             "query_id long, vec_id long, score double, leaf long")
    true = ranked(true, k).select("query_id", "leaf").toPandas()
    place = {q: {leaf: i + 1 for i, leaf in enumerate(tree.visits(v, tree.leaves))}
             for q, v in zip(asked["id"], asked["vector"])}
    needed = pd.Series([place[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"])], dtype=float)
    if needed.empty:
        return 1
    half = needed.groupby(true["query_id"]).quantile(0.5, interpolation="higher")
    return int(max(needed.quantile(recall, interpolation="higher"), half.quantile(steady, interpolation="higher")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97,
                       sample_rows: int = 50_000, calibration_rows: int = 200) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` vectors found with the largest inner product, itself excepted.

    ``vectors`` and ``queries`` have ``id`` and ``vector``; ids are unique.
    Vectors that are null, zero or hold a null or non-finite component take no
    part.  The tree is fitted on about ``sample_rows`` vectors and its visits are
    calibrated for ``recall`` with about ``calibration_rows`` of the queries.
    Each task searches a shard of some thousand vectors.
    """
    vectors, queries = stored(usable(vectors), "vectors"), stored(usable(queries), "vector-queries")
    size = vectors.count()
    sample = sample_by_hash(vectors, "id", sample_rows, size).orderBy("id").toPandas()
    points = np.stack(sample["vector"]) if len(sample) else np.zeros((0, 1))
    tree = MeansTree(points, LEAF_ROWS * len(sample) / max(size, 1))

    def filed_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.file(np.stack(batch["vector"])))

    filed = stored(vectors.mapInPandas(filed_in, "id long, vector array<double>, leaf long"), "filed-vectors")
    most = calibrated_visits(tree, filed, sample_by_hash(queries, "id", calibration_rows), k, recall)

    # neighbouring leaves share a shard, and a leaf with very many vectors is spread over several
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}
    rows_of = np.array([sizes.get(i, 0) for i in range(tree.leaves)], np.int64)
    shard, parts = (np.cumsum(rows_of) - rows_of) // SHARD_ROWS, rows_of // SHARD_ROWS + 1

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaf = batch["leaf"].to_numpy()
            yield batch.assign(shard=shard[leaf] + batch["id"].to_numpy() % parts[leaf])

    def walked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, vector in zip(batch["id"], batch["vector"]):
                leaves = np.array(tree.visits(vector, most, rows_of, k + 1))
                at = np.concatenate([np.arange(shard[i], shard[i] + parts[i]) for i in leaves])
                of = np.repeat(leaves, parts[leaves])
                rows += [(name, vector, of[at == s], s) for s in np.unique(at)]
            yield pd.DataFrame(rows, columns=["id", "vector", "leaves", "shard"])

    rows = filed.mapInPandas(dealt, "id long, vector array<double>, leaf long, shard long")
    visits = queries.mapInPandas(walked, "id long, vector array<double>, leaves array<long>, shard long")
    found = visits.groupBy("shard").cogroup(rows.groupBy("shard")).applyInPandas(
        lambda asked, own: best_of(asked, own, k), "query_id long, vec_id long, score double, leaf long")
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")
