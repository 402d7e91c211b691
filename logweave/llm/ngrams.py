"""Hashed byte n-grams of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.texts import summarise_texts

BYTES_AT_ONCE = 1 << 20


def ngrams(data: bytes, size: int, buckets: int) -> Iterator[np.ndarray]:
    """Bucket numbers of the byte n-grams of ``data``, in bounded pieces."""
    codes = np.frombuffer(data, np.uint8)
    for start in range(0, max(len(codes) - size + 1, 0), BYTES_AT_ONCE):
        part = codes[start:start + BYTES_AT_ONCE + size - 1].astype(np.uint32)
        mixed = np.zeros(len(part) - size + 1, np.uint32)
        for i in range(size):
            mixed = (mixed + part[i:len(part) - size + 1 + i]) * np.uint32(0x9E3779B1)
        yield (mixed >> np.uint32(7)) % np.uint32(buckets)


def spaced(text: str | None) -> bytes:
    """The words of a text in lower case, parted and enclosed by single spaces."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    return b" " + b" ".join(words) + b" " if words else b""


def ngram_counts(docs: DataFrame, size: int = 3, buckets: int = 16_384, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts together."""

    def count(texts: Iterator[str | None]):
        total = np.zeros(buckets, np.int64)
        for content in texts:
            for part in ngrams(spaced(content), size, buckets):
                total += np.bincount(part, minlength=buckets)
        yield from ((i, int(total[i])) for i in np.flatnonzero(total))

    parts = summarise_texts(docs, count, {"bucket": "int", "n": "long"}, text)
    total = np.zeros(buckets)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total
