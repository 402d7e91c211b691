"""Nearest neighbours of a set of query vectors among all vectors, by a join of blocks.

Queries and candidates are dealt into blocks of bounded size, and every query
block meets every candidate block in a task of its own.  There the vectors are
rounded to int8 and multiplied tile by tile.  How far rounding moved each vector
is known, so every product gives a lower and an upper bound of the true distance.
Only pairs that can still be among the nearest are measured in double precision.
Heaps keep the nearest of each query in a task; sorted lists are then merged.

The result is exact: no candidate is left out by sampling or by an index.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.texts import summarise

TILE = 2048
# Products of int8 values are whole numbers; sums of so many stay exact in 32-bit floats.
EXACT_TERMS = 1024
PAIRS_AT_ONCE = 1 << 17

Vectors = tuple[np.ndarray, np.ndarray]


def usable_vectors(table: pa.Table) -> dict[int, Vectors]:
    """Ids and vectors of a table ``id, vector`` by vector length, sorted by id.

    Leaves out vectors with null or non-finite components, and zero vectors.  Of rows with one id the smallest vector counts.
    """
    if not table.num_rows:
        return {}
    ids, lists = (table[c].combine_chunks() for c in ("id", "vector"))
    ids, lengths = ids.to_numpy(), lists.value_lengths().to_numpy()
    components = lists.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    found = {}
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        vectors = components[starts[rows][:, None] + np.arange(size)]
        rows, vectors = (x[np.isfinite(vectors).all(1) & vectors.any(1)] for x in (ids[rows], vectors))
        order = np.argsort(rows, kind="stable")
        if (np.diff(rows[order]) == 0).any():
            order = np.lexsort((*vectors.T[::-1], rows))
        rows, vectors = rows[order], vectors[order]
        first = np.diff(rows, prepend=rows[:1] - 1) != 0
        if len(rows):
            found[int(size)] = rows[first], vectors[first]
    return found


def without_late_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> Vectors:
    """The vectors, but of equal ones only the ``k + 1`` with the smallest ids, which come before all others."""
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1])))[:, 0]
    same = np.unique(rows, return_inverse=True)[1]
    order = np.argsort(same, kind="stable")
    starts = np.flatnonzero(np.diff(same[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    kept = np.sort(order[place <= k])
    return ids[kept], vectors[kept]


def round_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, the scale of each vector, the squared length of the rounded one, and how far rounding moved it."""
    exact = vectors.astype(np.float64)
    scale = np.abs(exact).max(1) / 127
    codes = np.rint(exact / scale[:, None]).astype(np.int8)
    rounded = codes * scale[:, None]
    return codes, scale, (rounded ** 2).sum(1), np.sqrt(((exact - rounded) ** 2).sum(1))


def int8_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of ``a`` and ``b``."""
    total = np.zeros((len(a), len(b)))
    for start in range(0, a.shape[1], EXACT_TERMS):
        part = slice(start, start + EXACT_TERMS)
        total += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    return total


def nearest_in_block(queries: Vectors, candidates: Vectors, k: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """Each query's ``k`` nearest candidates as sorted ``(distance, id)``, other than the query itself."""
    ids, vectors = without_late_copies(*candidates, k)
    codes, scales, squares, moved = round_vectors(vectors)
    for first in range(0, len(queries[0]), TILE):
        names, wanted = (x[first:first + TILE] for x in queries)
        q_codes, q_scales, q_squares, q_moved = round_vectors(wanted)
        heaps: list[list[tuple[float, int]]] = [[] for _ in names]
        limit = np.full(len(names), np.inf)
        for start in range(0, len(ids), TILE):
            tile = slice(start, start + TILE)
            products = int8_products(q_codes, codes[tile]) * q_scales[:, None] * scales[tile]
            squared = q_squares[:, None] + squares[tile]
            # Rounding errors of this arithmetic are far below the margin added here.
            margin = q_moved[:, None] + moved[tile] + 1e-6 * np.sqrt(squared)
            rough = np.sqrt(np.maximum(squared - 2 * products, 0))
            same = names[:, None] == ids[tile]
            if rough.shape[1] > k:
                highest = np.where(same, np.inf, rough + margin)
                limit = np.fmin(limit, np.partition(highest, k - 1, axis=1)[:, k - 1])
            # Written so that an overflow (not a number) keeps the pair.
            at_q, at_c = np.nonzero(~((rough - margin > limit[:, None]) | same))
            for part in range(0, len(at_q), PAIRS_AT_ONCE):
                qs, cs = at_q[part:part + PAIRS_AT_ONCE], at_c[part:part + PAIRS_AT_ONCE] + start
                apart = wanted[qs].astype(np.float64) - vectors[cs]
                for q, distance, other in zip(qs.tolist(), np.sqrt((apart * apart).sum(1)).tolist(), ids[cs].tolist()):
                    heap, entry = heaps[q], (-distance, -other)
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
            limit = np.fmin(limit, [-heap[0][0] if len(heap) == k else np.inf for heap in heaps])
        for name, heap in zip(names.tolist(), heaps):
            if heap:
                yield name, sorted((-distance, -other) for distance, other in heap)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, block_mb: int = 64, least_blocks: int = 64,
                       vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``is_query`` holds, by Euclidean distance.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the
    smaller id; fewer than ``k`` where there are not so many.  Vectors that are
    null, zero or hold null or non-finite components take no part, and only
    vectors of equal length are compared.  Blocks hold up to ``block_mb``
    of components; there are at least ``least_blocks`` of candidates, to keep
    a cluster busy.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asked")).dropna(subset=["id", "vector"])
    width = 8 if "double" in dict(rows.dtypes)["vector"] else 4
    size = F.size("vector").cast("long") * width
    whole, asked = rows.agg(F.coalesce(F.sum(size), F.lit(0)), F.coalesce(F.sum(F.when(F.col("asked"), size)), F.lit(0))).first()
    columns = max(least_blocks, -(-whole // (block_mb << 20)))
    bands = max(1, -(-asked // (block_mb << 20)))
    # One cell per pair of blocks; blocks are chosen by a hash of the id.
    place = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks))
    cells = lambda cell: F.explode(cell).alias("cell")
    queries = rows.where("asked").select("id", "vector", cells(F.transform(
        F.sequence(F.lit(0), F.lit(columns - 1)), lambda c: place(bands) * columns + c)))
    candidates = rows.select("id", "vector", cells(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: b * columns + place(columns))))

    def meet(asked: pa.Table, given: pa.Table) -> pa.Table:
        by_size = usable_vectors(given)
        found = [(name, [d for d, _ in near], [i for _, i in near])
                 for size, queries in usable_vectors(asked).items() if size in by_size
                 for name, near in nearest_in_block(queries, by_size[size], k)]
        types = (pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int64()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else ((), (), ()), types)],
                        ["id", "distances", "ids"])

    lists = queries.groupBy("cell").cogroup(candidates.groupBy("cell")).applyInArrow(
        meet, "id long, distances array<double>, ids array<long>")

    def merge(rows: Iterator[tuple]) -> Iterator[tuple[int, int, int, float]]:
        for name, group in groupby(rows, itemgetter(0)):
            nearest = heapq.merge(*(zip(distances, ids) for _, distances, ids in group))
            for rank, (distance, other) in enumerate(islice(nearest, k), 1):
                yield name, rank, other, distance

    return summarise(lists.repartition("id").sortWithinPartitions("id"), merge,
                     {"query_id": "long", "rank": "int", "vec_id": "long", "score": "double"})
