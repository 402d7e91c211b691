"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of a text.  Its covariance
is shrunk towards its diagonal, and the score compares the two log densities,
whose Mahalanobis distances use Cholesky factors computed once.

Every text has a score; a null or empty one is scored by its all-zero counts.
Without labels of both classes every score is the share of good labels, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.texts import keep, score_texts, some_labels, summarise

SYMBOLS = b"#*$%&|<>{}[]\\/=+^~_@"
MARKS = b"!?"
STOPS = b".,;:"
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))


def statistics(text: str | None) -> list[float]:
    """Transformed statistics: sizes as logarithms, shares as square roots."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    size, n = max(len(data), 1), max(len(words), 1)
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    shares = [
        share(SYMBOLS), share(MARKS), share(STOPS), share(UPPER), share(DIGITS),
        1 - len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / max(len(lines), 1),
    ]
    return [np.log1p(len(words)), np.log1p(size / n), np.log1p(n / max(len(lines), 1)), *np.sqrt(shares)]


def class_sums(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """For each ``label``: rows, sum of ``x`` and sum of its outer products."""

    def add(rows: Iterator[tuple]):
        sums: dict[int, np.ndarray] = {}
        for label, x in rows:
            x = np.array([1.0, *x])
            sums[label] = sums.get(label, 0) + np.outer(x, x)
        for label, total in sums.items():
            yield from ((label, i, float(v)) for i, v in enumerate(total.ravel()))

    parts = summarise(rows.select(F.col("label").cast("int"), "x"), add, {"label": "int", "i": "int", "v": "double"})
    found: dict[int, dict[int, float]] = {}
    for label, i, v in parts.groupBy("label", "i").agg(F.sum("v")).collect():
        found.setdefault(label, {})[i] = v
    out = {}
    for label, cells in found.items():
        side = int(len(cells) ** 0.5)
        total = np.array([cells[i] for i in range(side * side)]).reshape(side, side)
        out[label] = total[0, 0], total[0, 1:], total[1:, 1:]
    return out


class Discriminant:
    """Log-density difference of two Gaussians with shrunk covariances."""

    def __init__(self, sums: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float):
        sizes = {label: sums[label][0] if label in sums else 0.0 for label in (0, 1)}
        self.prior = (sizes[1] + 0.5) / (sizes[0] + sizes[1] + 1)
        self.classes = []
        if min(sizes.values()) < 2:
            return
        for label in (0, 1):
            n, total, outer = sums[label]
            mean = total / n
            spread = outer / n - np.outer(mean, mean)
            own = np.diag(np.maximum(np.diag(spread), 1e-4))
            root = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * own + 1e-6 * np.eye(len(mean)))
            self.classes.append((mean, np.linalg.inv(root), float(np.log(np.diag(root)).sum())))

    def score(self, x: list[float]) -> float:
        """Probability of class 1, with evidence averaged over the statistics so that it stays graded."""
        if not self.classes:
            return self.prior
        bad, good = (-0.5 * float(((inverse @ (np.array(x) - mean)) ** 2).sum()) - size
                     for mean, inverse, size in self.classes)
        odds = (good - bad + np.log(self.prior / (1 - self.prior))) / len(x)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def rate_quality(docs: DataFrame, labels: DataFrame, carry=None, label: str = "quality", doc_id: str = "doc_id",
                 text: str = "text", shrinkage: float = 0.1, doubtful: float = 0.2,
                 labelled: int = 100_000) -> DataFrame:
    """``row`` (the columns ``carry``, the id among them) and its ``score``: how likely ``label`` is 1.

    ``labels`` has the ids and labels (0 or 1) to learn from; rows with others
    are left out, and at most ``labelled`` count.  After a first fit, labels to which it gives less than
    ``doubtful`` are taken for mistakes and left out of the second.
    """
    described = keep(score_texts(docs, lambda: lambda t: (statistics(t),), {"x": "array<double>"}, carry, text),
                     "document-statistics")
    known = some_labels(labels, label, doc_id, labelled)
    learned = described.select(F.col("row")[doc_id].alias("id"), "x").join(known, "id").select("label", "x")
    first = Discriminant(class_sums(learned), shrinkage)

    def credible(rows: Iterator[tuple]):
        for given, x in rows:
            score = first.score(x)
            if (score if given else 1 - score) >= doubtful:
                yield given, x

    sure = summarise(learned.select(F.col("label").cast("int"), "x"), credible, {"label": "int", "x": "array<double>"})
    model = Discriminant(class_sums(sure), shrinkage)
    return score_texts(described, lambda: lambda x: (model.score(x),), {"score": "double"}, ["row"],
                       F.col("x")).select("row.row", "score")
