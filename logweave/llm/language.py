"""Language identification by nearest centroid.

A text is a vector of its letter n-grams: square-root counts, weighted by
inverse document frequency, scaled to length one.  Every language has several
centroids, found by clustering a bounded sample of its labelled texts.  A text
belongs to the language of its most similar centroid (cosine), and is rejected
when even that one is too far away.

A text that is null or has no letter has no language: ``und``, similarity 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.ngrams import ngrams
from logweave.llm.texts import score_texts, summarise_texts

UNKNOWN = "und"
SIZE, BUCKETS = 3, 4096
# ASCII characters that are no letters part words.
LETTERS_ONLY = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def letter_counts(text: str | None) -> np.ndarray:
    """How often each hashed n-gram of the text's words occurs."""
    words = (text or "").lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split()
    total = np.zeros(BUCKETS)
    if words:
        for part in ngrams(b" " + b" ".join(words) + b" ", SIZE, BUCKETS):
            total += np.bincount(part, minlength=BUCKETS)
    return total


def unit_vector(text: str | None, weights: np.ndarray) -> np.ndarray:
    """The text's weighted n-gram vector, of length one unless it is zero."""
    vector = np.sqrt(letter_counts(text)) * weights
    return vector / (np.linalg.norm(vector) or 1)


def inverse_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """Weight of each n-gram from the share of all texts that hold it."""

    def count(texts: Iterator[str | None]):
        n, total = 0, np.zeros(BUCKETS, np.int64)
        for content in texts:
            n += 1
            total += letter_counts(content) > 0
        yield -1, n
        yield from ((i, int(total[i])) for i in np.flatnonzero(total))

    found = dict(summarise_texts(docs, count, {"bucket": "int", "n": "long"}, text)
                 .groupBy("bucket").agg(F.sum("n")).collect())
    texts = found.pop(-1, 0)
    return np.array([np.log((1 + texts) / (1 + found.get(i, 0))) + 0.1 for i in range(BUCKETS)])


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of spherical k-means."""
    start = np.random.default_rng(0).choice(len(vectors), min(clusters, len(vectors)), replace=False)
    found = vectors[start]
    for _ in range(rounds):
        own = np.argmax(vectors @ found.T, axis=1)
        sums = np.stack([vectors[own == i].sum(axis=0) if (own == i).any() else found[i] for i in range(len(found))])
        found = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return found


def learn_centroids(docs: DataFrame, label: str, clusters: int = 4, sample: int = 1000,
                    text: str = "text") -> tuple[np.ndarray, list[str], np.ndarray]:
    """N-gram weights, and the label and vector of every centroid.

    Weights come from all of ``docs``; centroids from about ``sample``
    different texts with letters per label, chosen by a hash of the text.
    Labels are few, as their centroids go to every executor.
    """
    weights = inverse_frequencies(docs, text)
    named = (docs.select(F.col(label).cast("string").alias("label"), F.col(text).cast("string").alias("text"))
             .where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .withColumn("order", F.xxhash64("text")))
    # A share of all hashes gives about the wanted number; only those texts are moved, each copy once.
    share = named.groupBy(F.col("label").alias("of")).agg(
        (sample / F.approx_count_distinct("order")).alias("share"))
    part = F.pmod("order", F.lit(1 << 30)) / (1 << 30)
    texts = (named.join(F.broadcast(share), (F.col("label") == F.col("of")) & (part < F.col("share")))
             .select("label", "order", "text").dropDuplicates(["label", "order"]))

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        found = cluster(np.stack([unit_vector(t, weights) for t in sorted(group.text)]), clusters)
        return pd.DataFrame({"label": group.label.iloc[0], "centroid": list(found)})

    rows = texts.groupBy("label").applyInPandas(centroids, "label string, centroid array<double>").collect()
    rows.sort(key=lambda r: (r.label, r.centroid))
    return weights, [r.label for r in rows], np.array([r.centroid for r in rows]).reshape(-1, BUCKETS)


def nearest_labels(docs: DataFrame, model: tuple[np.ndarray, list[str], np.ndarray], carry=None,
                   text: str = "text") -> DataFrame:
    """``row`` (the columns ``carry``), its ``nearest`` label and the ``similarity`` to it (0 to 1)."""
    weights, labels, centroids = model

    def rate(content: str | None) -> tuple:
        if not labels or not any(map(str.isalpha, content or "")):
            return UNKNOWN, 0.0
        similar = centroids @ unit_vector(content, weights)
        best = int(np.argmax(similar))
        return labels[best], float(min(max(similar[best], 0.0), 1.0))

    return score_texts(docs, lambda: rate, {"nearest": "string", "similarity": "double"}, carry, text)


def keep_known_languages(docs: DataFrame, label: str = "lang", least: float = 0.05, brief: int = 200,
                         text: str = "text", **settings) -> DataFrame:
    """The documents in one of the languages that ``label`` names, in their own columns.

    Goes: what has no letter, and what has a similarity under ``least`` to all
    centroids.  Texts under ``brief`` characters hold too few n-grams for a
    reliable distance, so they only need a letter.
    """
    rated = nearest_labels(docs, learn_centroids(docs, label, text=text, **settings), None, text)
    near = (F.col("similarity") >= least) | (F.length(F.col("row")[text]) < brief)
    return rated.where((F.col("nearest") != UNKNOWN) & near).select("row.*")
