"""Quality rules: does a text read more like a trusted set than like the raw corpus?

Hashed byte n-grams of trusted texts and of all texts give two multinomials.
A document's score is its log-likelihood ratio between them, divided by its
number of n-grams, and one fixed threshold decides for every document.

Texts too short for an n-gram score zero.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from logweave.llm.ngrams import ngram_counts, ngrams, spaced
from logweave.llm.texts import score_texts

def log_ratio(trusted: np.ndarray, raw: np.ndarray, prior: float = 1.0) -> np.ndarray:
    """Log ratio of each bucket's smoothed probability in the two sets."""
    return (np.log((trusted + prior) / (trusted.sum() + prior * len(trusted)))
            - np.log((raw + prior) / (raw.sum() + prior * len(raw))))


def likeness(text: str | None, ratio: np.ndarray, size: int = 3) -> float:
    """Mean log ratio of a text's n-grams."""
    total, n = 0.0, 0
    for part in ngrams(spaced(text), size, len(ratio)):
        total += float(ratio[part].sum())
        n += len(part)
    return total / n if n else 0.0


SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"


def text_rules(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated 3-word windows."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    word_chars = len(text) - sum(text.count(c) for c in BLANKS)
    symbols = sum(text.count(c) for c in SYMBOLS)
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = 0
    if len(times) < len(windows):
        covered = 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 3 - max(covered, at)
                covered = at + 3
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated


def rate_documents(docs: DataFrame, trusted: DataFrame, carry=None, least: float = -0.25, size: int = 3,
                   buckets: int = 16_384, text: str = "text") -> DataFrame:
    """Rule figures and likeness to ``trusted`` texts for every document.

    Returns ``row``, the figures of ``text_rules``, ``likeness`` and ``alike``
    (likeness of at least ``least``).
    """
    ratio = log_ratio(ngram_counts(trusted, size, buckets, text), ngram_counts(docs, size, buckets, text))

    def rate(content: str | None) -> tuple:
        score = likeness(content, ratio, size)
        return *text_rules(content), score, score >= least

    fields = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
              "n_repeat_words": "long", "likeness": "double", "alike": "boolean"}
    return score_texts(docs, lambda: rate, fields, carry, text)
