"""How corpus filters act together: what each removes in every order, and its fair share.

Each document fails some of the filters.  One table per part of the corpus says
how many documents every set of filters (a coalition) removes together.  All
else follows from its rows: a filter's step in an order removes what the
coalition with it removes beyond the one without it.

A filter's Shapley value, its mean removal over all orders, is the exact
solution of a constrained least-squares problem: values whose sums come
closest to every coalition's removal, weighted by the Shapley kernel, and that
add up to the removal of all filters together.  It is solved in rationals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.texts import keep, summarise

WORD = r"[^ \t-\r]+"


def text_failures(text: str = "text") -> dict[str, Column]:
    """Which documents each text filter refuses: short (A), repetitive (B), shouting (C), with symbols (D)."""
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.regexp_extract_all(content, F.lit(WORD), F.lit(0))
    capitals = F.length(content) - F.length(F.regexp_replace(content, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(content),
        "D": content.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, part: str = "lang", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, part`` and one boolean per filter ``A`` to ``E`` for every document.

    ``E`` refuses copies: documents whose text also has a smaller id.  A null
    text counts as empty and a null part as ``''``; a document without an id is
    no copy of another.  Copies are found by digest, and only ids and digests move.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    judged = keep(docs.select(
        F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest"),
        *[failed.alias(name) for name, failed in text_failures(text).items()]), "filter-failures")
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return judged.join(first, ["id", "digest"], "left").select(
        "id", "part", "A", "B", "C", "D", (F.col("id").isNotNull() & F.col("first").isNull()).alias("E"))


def coalition_removals(failed: DataFrame, filters: Sequence[str], tallies: dict[str, Column]) -> DataFrame:
    """Per ``part``, an array per tally: entry ``s`` sums what the filters in bit set ``s`` remove together.

    ``total`` is the number of documents.
    """
    mask = sum((F.col(f).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    groups = failed.select("part", mask.alias("mask"), *[t.cast("long").alias(name) for name, t in tallies.items()]) \
        .groupBy("part", "mask").agg(F.count("*").alias("total"), *[F.sum(name).alias(name) for name in tallies])

    def removed(name: str, coalition: int):
        return F.sum(F.when(F.col("mask").bitwiseAND(coalition) != 0, F.col(name)).otherwise(0))

    return groups.groupBy("part").agg(F.sum("total").alias("total"), *[
        F.array(*[removed(name, s) for s in range(1 << len(filters))]).alias(name) for name in tallies])


def solve(matrix: list[list[Fraction]]) -> list[Fraction]:
    """Solution of the linear equations whose rows are coefficients and right side."""
    rows = [row[:] for row in matrix]
    for i in range(len(rows)):
        at = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[at] = rows[at], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r, row in enumerate(rows):
            if r != i and row[i]:
                rows[r] = [x - row[i] * y for x, y in zip(row, rows[i], strict=True)]
    return [row[-1] for row in rows]


def shapley_values(removed: Sequence[int], n: int) -> list[Fraction]:
    """Shapley values of ``n`` filters from the removals of all their coalitions.

    The normal equations of the weighted least-squares fit, with one more
    unknown and equation for the condition that the values sum to the whole.
    """
    if n == 1:
        return [Fraction(removed[1])]
    matrix = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, (1 << n) - 1):
        members = [i for i in range(n) if coalition >> i & 1]
        size = len(members)
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        for i in members:
            for j in members:
                matrix[i][j] += weight
            matrix[i][-1] += weight * removed[coalition]
    for i in range(n):
        matrix[i][n] = matrix[n][i] = Fraction(1)
    matrix[n][-1] = Fraction(removed[-1])
    return solve(matrix)[:n]


def order_steps(total: int, removed: Sequence[int], good: Sequence[int], toxic: Sequence[int],
                filters: Sequence[str]) -> Iterator[tuple]:
    """One tuple per order of the filters and step in it, with what the step does."""
    n, everyone = len(filters), (1 << len(filters)) - 1
    shares = [int(value * factorial(n)) for value in shapley_values(removed, n)]
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            yield ("".join(filters[f] for f in order), step, total - removed[after], here, removed[1 << i] - here,
                   removed[everyone] - removed[everyone ^ 1 << i], good[after] - good[before],
                   toxic[after] - toxic[before], shares[i])
            before = after


def audit_filters(failed: DataFrame, labels: DataFrame, filters: Sequence[str] = "ABCDE",
                  doc_id: str = "doc_id") -> DataFrame:
    """What every filter removes at every step of all orders, per part of the corpus.

    ``failed`` has ``id``, ``part`` and a boolean per filter; ``labels`` has
    ``quality`` and ``toxic`` of some documents (repeated ones count if any row
    says 1).  Per part, order and step: ``kept`` after it, ``removed`` by it,
    ``redundant`` (failing it but removed before), ``unique_fails`` (failing no
    other), ``good_lost`` and ``toxic_lost``, and ``shapley``, the filter's
    removals summed over all orders.  An empty table has no parts.
    """
    known = labels.groupBy(F.col(doc_id).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    tallies = {"removed": F.lit(1), "good": F.coalesce("good", F.lit(0)), "toxic": F.coalesce("bad", F.lit(0))}
    table = coalition_removals(failed.join(known, "id", "left"), filters, tallies)
    fields = {"part": "string", "filter_order": "string", "step": "int", "kept": "long", "removed": "long",
              "redundant": "long", "unique_fails": "long", "good_lost": "long", "toxic_lost": "long", "shapley": "long"}
    names = "".join(filters)
    return summarise(table.select("part", "total", "removed", "good", "toxic"),
                     lambda rows: ((part, *step) for part, *counts in rows for step in order_steps(*counts, names)),
                     fields)
