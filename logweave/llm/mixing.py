"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic.  Raking scales the
cells' token weights in turn until the totals of every source, language and
topic meet their targets.  A document is then kept with a probability that is
proportional to its cell's scale, so the sample has the target mixture.

Cells and totals stay in tables, so no dimension is limited in size.  Null
values form a category of their own, and texts without words have no tokens.  Targets for categories without any text
are left out and the others scaled up to fill the whole.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.language import UNKNOWN, learn_centroids, nearest_labels
from logweave.llm.texts import keep

log = logging.getLogger(__name__)


def with_topics(docs: DataFrame, label: str, carry=None, topics: int = 4, text: str = "text") -> DataFrame:
    """``row`` (the columns ``carry``) and its ``topic``: the nearest of ``topics`` text clusters per language."""
    weights, labels, centroids = learn_centroids(docs, label, topics, text=text)
    names = [f"{language} {i}" for i, language in enumerate(labels)]
    rated = nearest_labels(docs, (weights, names, centroids), carry, text)
    return rated.select("row", F.when(F.col("nearest") != UNKNOWN, F.col("nearest")).alias("topic"))


def tempered_targets(cells: DataFrame, dimension: str, power: float = 0.5) -> DataFrame:
    """Target ``share`` of each category: its tokens to a ``power``; under 1, small ones gain."""
    return cells.groupBy(dimension).agg((F.sum("tokens") ** power).alias("share"))


def nested_targets(cells: DataFrame, inner: str, outer: str, outer_targets: DataFrame, power: float) -> DataFrame:
    """Targets of ``inner`` that split each ``outer`` target among the categories found mostly in it."""
    sums = cells.groupBy(inner).agg((F.sum("tokens") ** power).alias("size"), F.max_by(outer, "tokens").alias("main"))
    whole = F.sum("size").over(Window.partitionBy("main"))
    targets = outer_targets.select(F.col(outer).alias("main of"), "share")
    return sums.withColumn("part", F.col("size") / whole).join(
        targets, F.col("main").eqNullSafe(F.col("main of"))).select(inner, (F.col("part") * F.col("share")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.01) -> DataFrame:
    """``cells`` (``tokens`` and one column per dimension) with the ``scale`` that meets all ``targets``.

    Each target table has its dimension and ``share``, in any unit.  Ends when
    no total is off by more than ``tolerance`` of its target, or when a round
    brings the worst one less than a hundredth nearer: targets that contradict
    each other are met as nearly as they can be, and the log says how nearly.
    The scaled tokens sum to one.
    """
    table = cells.withColumn("scale", F.lit(1.0))
    for i, (dimension, target) in enumerate(targets.items()):
        named = target.select(F.col(dimension).alias("category"), F.col("share").cast("double").alias(f"share{i}"))
        table = table.join(named, F.col(dimension).eqNullSafe(F.col("category")), "left").drop("category")
    table = keep(table.fillna(0.0, [f"share{i}" for i in range(len(targets))]), "mixture-cells")
    # The shares of the categories that have text sum to one in each dimension.
    sums = [table.groupBy(d).agg(F.max(f"share{i}").alias("share")).agg(F.sum("share")).first()[0] or 1.0
            for i, d in enumerate(targets)]
    before = math.inf
    while True:
        for i, dimension in enumerate(targets):
            now = F.sum(F.col("tokens") * F.col("scale")).over(Window.partitionBy(dimension))
            table = table.withColumn(f"factor{i}", F.coalesce(F.col(f"share{i}") / sums[i] / F.nullif(now, F.lit(0.0)),
                                                              F.lit(0.0)))
            table = table.withColumn("scale", F.col("scale") * F.col(f"factor{i}"))
        table = keep(table, "mixture-cells")
        off = F.greatest(*[F.when(F.col("scale") > 0, F.abs(F.col(f"factor{i}") - 1)) for i in range(len(targets))],
                         F.lit(0.0))
        worst = table.agg(F.max(off)).first()[0]
        if worst is None or worst <= tolerance:
            break
        if worst > 0.99 * before:
            log.warning("targets contradict each other: one total is off by %.1f %%", 100 * worst)
            break
        before = worst
    return table.select(*targets, "tokens", "scale")


def sampling_factor(cells: DataFrame, budget: float) -> float:
    """What turns ``scale`` into a chance so that a ``budget`` share of all tokens is expected.

    Chances end at one: scarce cells are then taken whole, and the others fill the budget.
    """
    factor, taken = 0.0, -1
    while True:
        whole = F.col("scale") * factor >= 1
        total, cells_taken, sure, rest = cells.agg(
            F.coalesce(F.sum("tokens"), F.lit(0)), F.count_if(whole), F.sum(F.when(whole, F.col("tokens"))),
            F.sum(F.when(~whole, F.col("tokens") * F.col("scale")))).first()
        if cells_taken == taken or not rest:
            return factor
        factor, taken = max(factor, (budget * total - (sure or 0)) / rest), cells_taken


def chance(*columns: str | Column, seed: int) -> Column:
    """A number from 0 to 1 that depends only on the columns and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 30)) / (1 << 30)


def mix_documents(docs: DataFrame, carry=None, source: str = "source", language: str = "lang",
                  targets: dict[str, DataFrame] | None = None, power: float = 0.5, budget: float = 0.5,
                  seed: int = 42, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's chance to be in the mixture, and whether it is.

    ``targets`` may hold tables for ``source``, ``language`` and ``topic``
    (category and ``share``); the default tempers each by ``power``, topics
    within their language.  ``budget`` is the share of all tokens to keep.
    Returns ``row``, ``topic``, ``n_tokens``, ``probability`` and ``chosen``.
    """
    columns = list(docs.columns if carry is None else carry)
    about = F.struct(F.col(source).cast("string").alias("source"), F.col(language).cast("string").alias("language"),
                     F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
                     chance(doc_id, text, seed=seed).alias("chance"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(text).alias("text"),
                       about.alias("about"), F.col(language).alias("label"))
    marked = keep(with_topics(rows, "label", ["row", "about"]).select("row.row", "row.about.*", "topic"),
                  "mixture-documents")
    names = ["source", "language", "topic"]
    cells = keep(marked.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mixture-cells")
    wanted = {d: tempered_targets(cells, d, power) for d in names[:2]} | (targets or {})
    wanted.setdefault("topic", nested_targets(cells, "topic", "language", wanted["language"], power))
    raked = rake(cells, wanted)
    factor = sampling_factor(raked, budget)
    chances = raked.select(*[F.col(d).alias(f"cell {d}") for d in names],
                           F.least(F.lit(1.0), F.col("scale") * factor).alias("probability"))
    same = [F.col(d).eqNullSafe(F.col(f"`cell {d}`")) for d in names]
    return marked.join(chances, same, "left").select(
        "row", "topic", F.col("tokens").alias("n_tokens"), "probability",
        (F.col("chance") < F.col("probability")).alias("chosen"))
