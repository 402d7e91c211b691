"""Small made-up corpora for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Names that operators use for their own results; documents may have them, too.
CLASHING = "row string, label string, score double, text2 string, topic string, fingerprint long"
SCHEMA = f"doc_id long, text string, lang string, source string, {CLASHING}"
OWN = ("a row", "a label", 0.5, "other", "a topic", 7)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Documents ``(doc_id, text, lang, source)`` with extra columns whose names clash."""
    return spark.createDataFrame([(*row, *OWN) for row in rows], SCHEMA)


def prose(seed: int, words: int, vocabulary: str = "the of and river stone house walks green morning under") -> str:
    """Random sentences over a few words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(vocabulary.split()) for _ in range(words))


# Null, empty, blank, wordless, very long without white space, beyond ASCII, repeated rows and ids.
ODD = [
    (None, None, None, None), (1, None, "en", "a"), (2, "", None, "a"), (3, " \n\t ", "en", None),
    (4, "... 123 !!!", "en", "a"), (5, "x" * 30_000, "en", "a"), (6, "word " * 20_000, "en", "b"),
    (7, "Ärger über 東京 😀", "de", "b"), (8, "same row", "en", "b"), (8, "same row", "en", "b"),
    (8, "same id, other text", "en", "b"), (None, "no id", "en", "b"),
]
