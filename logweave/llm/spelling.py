"""Spelling variants: words that differ from a far more frequent word by one character.

Every word gets an end mark and is written in all its rotations.  Leaving out
a rotation's last character leaves one character of the word open: words that
differ only in that character then have the same rotation, and so has the
shorter word that lacks it.  Rotations are sorted, and one scan over equal
ones finds every replaced, added or missing character.

At most one word per character of the alphabet, and the shorter word, have a
rotation in common, so no group is large however frequent its words are.
Rotations travel as 128-bit digests, so a long word costs no more than a short
one.  Null, empty and blank texts have no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.texts import keep, summarise, summarise_texts

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
END = "\0"

# What a rotation stands for: the whole word, or the word without one character.  Of a run of equal
# characters only the first is FIRST_OPEN, as leaving out any of them gives the same shorter word.
WHOLE, OPEN, FIRST_OPEN = 0, 1, 2

COUNTED_AT_ONCE = 200_000


def letter_runs(text: str | None) -> list[str]:
    """The runs of letters in a text; only A to Z lose their case."""
    return LETTERS.findall((text or "").encode().lower().decode())


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often every run of letters occurs in all texts."""

    def count(texts: Iterator[str | None]) -> Iterator[tuple[str, int]]:
        counts: Counter = Counter()
        for content in texts:
            counts.update(letter_runs(content))
            if len(counts) > COUNTED_AT_ONCE:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    parts = summarise_texts(docs, count, {"word": "string", "n": "long"}, text)
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def rotations(word: str) -> Iterator[tuple[bytes, int]]:
    """Digests of a word's rotations, whole and with one character left open."""
    size = len(word) + len(END)
    ring = memoryview(((word + END) * 2).encode("utf-32-le"))
    for start in range(size):
        yield xxhash.xxh3_128_digest(ring[4 * start:4 * (start + size)]), WHOLE
        if start:  # the open character is the one before the start
            role = OPEN if start > 1 and word[start - 1] == word[start - 2] else FIRST_OPEN
            yield xxhash.xxh3_128_digest(ring[4 * start:4 * (start + size - 1)]), role


def neighbours(group: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """For each word ``(id, role)`` of one rotation: its id, its number of neighbours and the smallest of them."""
    group = sorted(group)
    for word, role in group:
        near = [other for other, its in group if other != word and
                ((role and its) or (role == FIRST_OPEN and its == WHOLE) or (role == WHOLE and its == FIRST_OPEN))]
        if near:
            yield word, len(near), near[0]


def near_words(words: DataFrame) -> DataFrame:
    """``id, n_near, best`` of every word (``id, word``) with a neighbour: their number and the smallest id."""
    rows = summarise(words.select("id", "word"),
                     lambda given: ((digest, key, role) for key, word in given for digest, role in rotations(word)),
                     {"rotation": "binary", "id": "long", "role": "int"})

    def scan(rows: Iterator[tuple]) -> Iterator[tuple[int, int, int]]:
        for _, group in groupby(rows, itemgetter(0)):
            first = next(group)
            if second := next(group, None):
                yield from neighbours(row[1:] for row in (first, second, *group))

    found = summarise(rows.repartition("rotation").sortWithinPartitions("rotation"), scan,
                      {"id": "long", "near": "long", "best": "long"})
    return found.groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each ``word`` by following ``form``.

    Each round doubles the length of the path behind every row, so rounds grow
    with the logarithm of the longest path.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = keep(roots.join(ahead, "root", "left"), "spelling-roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: float = 5,
                      text: str = "text") -> DataFrame:
    """Every word of the texts with the more frequent word that it may be a variant of.

    Words have at least ``least_length`` characters and ``least_count``
    occurrences.  Two are near if one inserted, deleted or replaced character
    turns one into the other.  ``form`` is the most frequent near word (the
    first in code-point order of several), if it occurs at least ``ratio``
    times as often as the word, else null.  ``root`` is reached by following
    forms to the last.  Returns ``word, form, root, n, n_near, form_n``.
    """
    counts = word_counts(docs, text).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    # Ids follow frequency, then code points: of several near words the one with the smallest id is wanted.
    words = keep(counts.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()),
                 "spelling-words")
    best = words.select(F.col("id").alias("best"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    frequent = F.col("near_n") >= ratio * F.col("n")
    known = keep(words.join(near_words(words), "id", "left").join(best, "best", "left").select(
        "word", F.when(frequent, F.col("near_word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("near_n")).alias("form_n")),
        "spelling-forms")
    roots = last_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
