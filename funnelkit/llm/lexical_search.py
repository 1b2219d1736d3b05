"""The highest-scoring documents for each query text, by the terms that they share.

A document is a sparse vector of integer term scores, a query one of term counts, and a
document's score is their inner product. Each task sorts its documents, block by block, into
ball trees: a node keeps the mean of its documents' vectors and how far they lie from it. That
bounds the score of everything below the node, so a query visits nodes from the highest bound
down and stops where none can reach its best documents so far, which carry over from block to
block. Scores themselves are computed in integers, at the leaves.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Distinct query terms that are searched for at once; bounds what is sent to the tasks.
TERMS_AT_ONCE = 20_000
#: Numbers in a block's table of documents and terms; bounds the memory of a task.
BLOCK_CELLS = 6_000_000
#: Documents in a leaf of a tree.
LEAF = 16
#: Relative slack on bounds, far above what rounding in doubles can take from a sum.
SLACK = 1e-9

# A to Z in lower case; ASCII characters other than letters and digits separate terms.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_FOLD).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class BallTree:
    """Nested halves of a block of vectors, nodes in breadth-first order (children of i: 2i + 1, 2i + 2)."""

    def __init__(self, vectors: np.ndarray):
        depth = max(math.ceil(math.log2(max(len(vectors), 1) / LEAF)), 0)
        groups = [np.arange(len(vectors))]
        for node in range(2**depth - 1):
            groups += self._halves(vectors, groups[node])
        self.groups, self.leaves = groups, 2**depth - 1
        width = vectors.shape[1]
        self.centre, self.radius = np.zeros((len(groups), width)), np.zeros(len(groups))
        self.reach = np.zeros((len(groups), width))
        for node, group in enumerate(groups):
            if len(group):
                below = vectors[group]
                self.centre[node] = below.mean(axis=0)
                below = below - self.centre[node]
                self.radius[node] = math.sqrt(np.einsum("ij,ij->i", below, below).max())
                self.reach[node] = below.max(axis=0)

    @staticmethod
    def _halves(vectors: np.ndarray, group: np.ndarray) -> list[np.ndarray]:
        """Part vectors by which of two distant ones they lie nearer to, into equal halves."""
        if len(group) < 2:
            return [group, group[:0]]
        below = vectors[group]
        square = np.einsum("ij,ij->i", below, below)
        one = below[np.argmax(square - 2 * (below @ below.mean(axis=0)))]
        other = below[np.argmax(square - 2 * (below @ one))]
        order = np.argsort(below @ (other - one), kind="stable")
        return [group[order[:len(group) // 2]], group[order[len(group) // 2:]]]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No document below a node scores more: (queries, nodes).

        The lesser of two bounds counts, by the distance from the centre as a whole and by the
        distance along each of the query's terms.
        """
        at_centre = queries @ self.centre.T
        length = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        whole = at_centre + np.outer(length, self.radius)
        return np.minimum(whole, at_centre + queries @ self.reach.T) * (1 + SLACK) + 1


class Best:
    """The ``limit`` best documents of one query so far: higher scores first, then smaller ids, null last."""

    def __init__(self, limit: int):
        self.limit, self.heap = limit, []

    def least(self) -> int:
        """The score below which a document can't enter."""
        return self.heap[0][0] if len(self.heap) == self.limit else 1

    def offer(self, score: int, doc_id: int | None) -> None:
        entry = (score, doc_id is not None, -(doc_id or 0))
        if len(self.heap) < self.limit:
            heapq.heappush(self.heap, entry)
        elif entry > self.heap[0]:
            heapq.heapreplace(self.heap, entry)

    def found(self) -> list[tuple[int, int | None]]:
        return [(score, -negative if known else None) for score, known, negative in self.heap]


def search_tree(tree: BallTree, vectors: np.ndarray, ids: list, bounds: np.ndarray, at: np.ndarray, counts: np.ndarray, best: Best) -> int:
    """Offer a query's documents to ``best``, by the highest bound first; returns the leaves visited.

    ``at`` and ``counts`` are the query's terms and how often it has them.
    """
    open_nodes, visited = [(-bounds[0], 0)], 0
    while open_nodes:
        bound, node = heapq.heappop(open_nodes)
        if -bound < best.least():
            break
        if node < tree.leaves:
            for child in (2 * node + 1, 2 * node + 2):
                heapq.heappush(open_nodes, (-bounds[child], child))
            continue
        visited += 1
        group = tree.groups[node]
        scores = vectors[np.ix_(group, at)].astype(np.int64) @ counts
        for i in np.flatnonzero(scores >= best.least()):
            best.offer(int(scores[i]), ids[group[i]])
    return visited


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each numbered term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(numbers), np.int64), 0, 0
        for batch in batches:
            for text in batch.column(0):
                found = terms(text.as_py())
                documents, length = documents + bool(found), length + len(found)
                known = [numbers[t] for t in set(found) if t in numbers]
                holding[known] += 1
        held = np.flatnonzero(holding)
        yield pa.record_batch({"term": pa.array([-2, -1, *held], pa.int64()), "n": pa.array([documents, length, *holding[held]], pa.int64())})

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    total = {term: n for term, n in sums}  # a row per query term at most
    return total.get(-2, 0), total.get(-1, 0), np.array([total.get(i, 0) for i in range(len(numbers))], np.int64)


def _search(docs: DataFrame, queries: list[tuple[int | None, Counter]], limit: int) -> DataFrame:
    """The best documents of each task for some queries: item_id, doc_id and score."""
    numbers = {term: i for i, term in enumerate(sorted({t for _, counts in queries for t in counts}))}
    documents, length, holding = _term_counts(docs, numbers)
    weights = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    items = [item for item, _ in queries]
    wanted = [(np.array([numbers[t] for t in counts], np.int64), np.array(list(counts.values()), np.int64)) for _, counts in queries]
    rows_at_once = max(BLOCK_CELLS // max(len(numbers), 1), LEAF)

    def vector(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        at, tf = np.unique(np.array([numbers[t] for t in found if t in numbers], np.int64), return_counts=True)
        damping = 100 - 25 + (25 * len(found) * documents) // length
        return at, weights[at] * ((1_000_000_000 * tf) // (1000 * tf + 12 * damping))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(limit) for _ in queries]
        questions = np.zeros((len(queries), len(numbers)))
        for row, (at, counts) in zip(questions, wanted):
            row[at] = counts
        for ids, vectors in blocks(batches):
            tree = BallTree(vectors)
            bounds = tree.bounds(questions)
            for (at, counts), bound, top in zip(wanted, bounds, best):
                search_tree(tree, vectors, ids, bound, at, counts, top)
        rows = [(item, doc_id, score) for item, top in zip(items, best) for score, doc_id in top.found()]
        yield pa.record_batch({"item_id": pa.array([r[0] for r in rows], pa.int64()), "doc_id": pa.array([r[1] for r in rows], pa.int64()),
                               "score": pa.array([r[2] for r in rows], pa.int64())})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray]]:
        ids, vectors = [], np.zeros((rows_at_once, len(numbers)))
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                at, scores = vector(terms(text.as_py()))
                if len(at):
                    vectors[len(ids), at] = scores
                    ids.append(doc_id.as_py())
                if len(ids) == rows_at_once:
                    yield ids, vectors
                    ids, vectors = [], np.zeros((rows_at_once, len(numbers)))
        if ids:
            yield ids, vectors[:len(ids)]

    return docs.mapInArrow(search, "item_id long, doc_id long, score long")


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, Counter]]]:
    """Queries as term counts, read a part at a time, so that no block passes ``TERMS_AT_ONCE`` by more than one query."""
    queries, held = [], 0
    texts = items.groupBy("item_id").agg(F.array_sort(F.collect_set(F.col("text").cast("binary"))).alias("texts")).orderBy("item_id")
    for item_id, found in texts.toLocalIterator():
        counts = Counter(t for text in found for t in terms(bytes(text)))
        if counts:
            queries.append((item_id, counts))
            held += len(counts)
        if held >= TERMS_AT_ONCE:
            yield queries
            queries, held = [], 0
    if queries:
        yield queries


def top_documents(docs: DataFrame, items: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` best documents (doc_id, text) for each query of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores by ascending doc_id, null
    last. Only documents that share a term are ranked. Repeated documents are ranked each for
    itself. A query row that repeats counts once, and different texts under one item_id are one
    query. Null and empty texts have no terms. Further columns are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for queries in _query_blocks(items.select("item_id", "text")):
        found = found.union(_search(docs, queries, limit))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")
