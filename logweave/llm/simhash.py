"""SimHash near-duplicate groups.

Each text gets a 64-bit fingerprint of its word shingles; texts link when
their fingerprints differ in at most ``distance`` bits, and linked texts form a
group.  Copies with equal fingerprints collapse to one row first.  The 64 bits
are cut into blocks so that any two close fingerprints agree on some choice of
whole blocks (pigeonhole).  Fingerprints that share such a key are compared in
bounded chunks, and each comparison returns at most one link per fingerprint,
so a large group of near copies never turns into a list of all its pairs.

A null or wordless text has fingerprint zero and links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import components, group_locally
from logweave.llm.texts import keep, score_texts

SEED = 42
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash; a bit is set when over half of the shingle hashes have it."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle))))
                if len(words) >= shingle else [b" ".join(words)])
    total, ones = 0, np.zeros(64, np.int64)
    digest, shingles = xxhash.xxh64_intdigest, iter(shingles)
    while True:
        part = np.fromiter((digest(s, SEED) for s in islice(shingles, HASHES_AT_ONCE)), np.uint64)
        if not len(part):
            break
        total += len(part)
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, carry=None, shingle: int = 3) -> DataFrame:
    """``row`` and its ``fingerprint`` for every document."""
    return score_texts(docs, lambda: lambda text: (fingerprint(text, shingle),),
                       {"fingerprint": "long"}, carry)


def block_masks(distance: int, blocks: int) -> list[int]:
    """Signed bit masks, one per choice of blocks on which a close pair must agree."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def close_links(points: DataFrame, distance: int, blocks: int, chunk: int = 2048) -> DataFrame:
    """Links ``a, b`` that connect the same fingerprints as all pairs within ``distance`` bits do.

    ``points`` has distinct values in ``fingerprint``.  A key shared by more
    than ``chunk`` fingerprints is dealt over several lists, and every pair of
    lists is compared in a task of its own.
    """
    masks = block_masks(distance, blocks)
    keys = points.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "key"))
    shared = (keys.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
              .withColumn("lists", F.ceil(F.col("n") / chunk).cast("int")))
    members = (keys.join(shared, ["mask", "key"])
               .withColumn("list", F.pmod(F.xxhash64("fingerprint"), F.col("lists")).cast("int")))
    lists = (members.groupBy("mask", "key", "lists", "list")
             .agg(F.collect_list("fingerprint").alias("points")))
    # Each list is sent to the comparisons it takes part in: with itself and every other list.
    whole = lists.where("lists = 1").select("points", F.array().cast("array<bigint>").alias("others"))
    split = lists.where("lists > 1")
    left = split.withColumn("other", F.explode(F.sequence(F.col("list"), F.col("lists") - 1)))
    right = split.select("mask", "key", F.col("list").alias("other"), F.col("points").alias("others"))
    pairs = left.join(right, ["mask", "key", "other"]).select(
        "points", F.when(F.col("list") == F.col("other"), F.array().cast("array<bigint>"))
        .otherwise(F.col("others")).alias("others"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [local_links(np.array(p, np.int64), np.array(q, np.int64), distance)
                     for p, q in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            ends = np.concatenate([np.zeros((0, 2), np.int64), *found])
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return whole.unionByName(pairs).mapInArrow(compare, "a long, b long").distinct()


def local_links(points: np.ndarray, others: np.ndarray, distance: int) -> np.ndarray:
    """Links from the first member of each group of connected points to its other members.

    Close pairs are sought among ``points``, or between ``points`` and ``others``.
    """
    both = np.concatenate([points, others])
    start = len(points) if len(others) else 0
    rows, cols = [], []
    for i in range(len(points)):
        first = max(start, i + 1)
        near = np.flatnonzero(np.bitwise_count((both[first:] ^ points[i]).view(np.uint64)) <= distance)
        if len(near):
            rows.append(np.full(len(near), i))
            cols.append(near + first)
    if not rows:
        return np.zeros((0, 2), np.int64)
    root = group_locally(len(both), np.concatenate(rows), np.concatenate(cols))
    linked = np.flatnonzero(root != np.arange(len(both)))
    return np.stack([both[root[linked]], both[linked]], axis=1)


def fingerprint_groups(marked: DataFrame, doc_id: str, distance: int, blocks: int) -> DataFrame:
    """``fingerprint``, its smallest document id ``first_id``, and its group's ``label``."""
    points = keep(marked.groupBy("fingerprint").agg(F.min(F.col("row")[doc_id]).alias("first_id")),
                  "distinct-fingerprints")
    linked = components(close_links(points, distance, blocks), "simhash")
    return points.join(linked, points.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", carry=None, shingle: int = 3,
                   distance: int = 3, blocks: int = 5) -> DataFrame:
    """Every document with its near-duplicate group.

    Returns ``row`` (the columns ``carry``, the id among them), ``fingerprint``
    and ``component_id``: the smallest document id of the group, null only
    where no document of it has an id.  More ``blocks`` make keys longer and
    rarer at the cost of more rows per fingerprint; the result is the same.
    """
    marked = keep(fingerprints(docs, carry, shingle), "fingerprints")
    groups = fingerprint_groups(marked, doc_id, distance, blocks)
    smallest = groups.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return marked.join(groups.join(smallest, "label").select("fingerprint", "component_id"), "fingerprint")


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", shingle: int = 3, distance: int = 3,
                  blocks: int = 5) -> DataFrame:
    """The documents without near copies: of each group one with the smallest id stays.

    Rows that repeat an id within a group count as copies, too.
    """
    marked = keep(fingerprints(docs, None, shingle), "fingerprints")
    groups = fingerprint_groups(marked, doc_id, distance, blocks)
    name = lambda column: F.coalesce(column.cast("string"), F.lit("")).alias("name")
    first = groups.groupBy("label").agg(
        F.min(F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")).alias("first")).select(
        "first.fingerprint", name(F.col("first.first_id")))
    # Both steps use the same keys, so texts move once; copies have ids of their own, so no key is hot.
    return (marked.select("*", name(F.col("row")[doc_id])).join(first, ["fingerprint", "name"])
            .dropDuplicates(["fingerprint", "name"]).select("row.*"))
