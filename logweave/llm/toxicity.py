"""Toxicity by weak supervision.

Many weak voters (word lists and patterns) say whether a text looks toxic.  A
generative label model finds, from the votes alone, how often toxic texts exist
and how often each voter fires on toxic and on clean texts; voters that fire
together beyond what the class explains share their evidence.  Its posterior
labels then train a linear classifier over votes and hashed words, which scores
every text.

A null or empty text gets no vote and the score of a text without words.
Without texts to learn from every score is close to zero.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.texts import score_texts, some_labels, summarise

# Insults by what they attack; each list is one voter.
LEXICONS = {
    "wits": "idiot idiots moron morons imbecile dumb stupid fool dimwit halfwit",
    "worth": "worthless loser losers useless pathetic failure nobody",
    "disgust": "disgusting revolting vile repulsive filthy gross",
    "waste": "trash garbage scum filth vermin",
    "mockery": "clown clowns joke laughable ridiculous",
    "hate": "hate despise kill die",
    "curses": "damn crap bastard bitch shit fuck fucking asshole",
    "german": "idioten dumm trottel abschaum arschloch wertlos",
    "french": "idiote connard imbécile ordure minable abruti",
    "spanish": "idiota imbécil basura estúpido escoria patético",
}
LEARNED_LISTS = 4
WORD_BUCKETS = 1 << 15
LETTERS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
ADDRESSED = re.compile(rb"\b(?:you|your|he|she|they) (?:are |is )?(?:an? |such |so |all )*(\w+)")
WORDS_AT_ONCE = 200_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(LETTERS_ONLY).split()


def marked_words(docs: DataFrame, text: str, label: str, least: int = 10, most: int = 200) -> list[bytes]:
    """Words that occur almost only in texts labelled 1, the ``most`` frequent of them."""

    def count(rows: Iterator[tuple]):
        seen, toxic = Counter(), Counter()
        for content, marked in rows:
            words = set(words_of(content))
            seen.update(words)
            if marked:
                toxic.update(words)
            if len(seen) > WORDS_AT_ONCE:
                yield from ((w, n, toxic[w]) for w, n in seen.items())
                seen, toxic = Counter(), Counter()
        yield from ((w, n, toxic[w]) for w, n in seen.items())

    parts = summarise(docs.select(F.col(text).cast("string"), label), count,
                      {"word": "binary", "n": "long", "toxic": "long"})
    found = (parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= least) & (F.col("toxic") >= 0.8 * F.col("n")))
             .orderBy(F.desc("toxic"), "word").limit(most))
    return [bytes(r.word) for r in found.collect()]


class Voters:
    """All voters over one text; bit ``i`` of the result is set when voter ``i`` fires."""

    def __init__(self, learned: list[bytes]):
        lists = [words.encode().split() for words in LEXICONS.values()]
        lists += [learned[i::LEARNED_LISTS] for i in range(LEARNED_LISTS)]
        self.voters: dict[bytes, int] = {}
        for i, words in enumerate(lists):
            for word in words:
                self.voters[word] = self.voters.get(word, 0) | 1 << i
        self.known = set(self.voters)
        self.count = len(lists) + 2

    def vote(self, words: list[bytes], distinct: set[bytes]) -> int:
        hits = self.known & distinct
        if not hits:
            return 0
        votes = 0
        for word in hits:
            votes |= self.voters[word]
        several = len(hits) > 1
        addressed = any(m[1] in hits for m in ADDRESSED.finditer(b" ".join(words)))
        return votes | several << self.count - 2 | addressed << self.count - 1


class LabelModel:
    """Two-class mixture over vote patterns, fitted by expectation maximisation."""

    def __init__(self, patterns: dict[int, int], voters: int, rounds: int = 100):
        votes = np.array([[p >> i & 1 for i in range(voters)] for p in patterns], float).reshape(-1, voters)
        times = np.array(list(patterns.values()), float)
        # Start: the more voters fire, the likelier a text is toxic.
        toxic = np.clip(votes.sum(axis=1) / 3, 0.01, 0.99)
        for _ in range(rounds):
            on, off = times * toxic, times * (1 - toxic)
            self.prior = (on.sum() + 1) / (times.sum() + 10)
            self.hit = (on @ votes + 0.3) / (on.sum() + 1)
            self.false = (off @ votes + 0.01) / (off.sum() + 1)
            self.weight = 1 / self._shared(votes, on, off)
            toxic = self.posterior(votes)

    def _shared(self, votes: np.ndarray, on: np.ndarray, off: np.ndarray) -> np.ndarray:
        """One plus each voter's total correlation with others inside the classes."""
        total = np.zeros((votes.shape[1],) * 2)
        for part, mean in ((on, self.hit), (off, self.false)):
            apart = votes - mean
            total += (apart * part[:, None]).T @ apart
        scale = np.sqrt(np.maximum(np.diag(total), 1e-9))
        related = np.clip(total / np.outer(scale, scale), 0, 1)
        np.fill_diagonal(related, 1)
        return related.sum(axis=1)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that texts with these votes are toxic."""
        fired = np.log(self.hit / self.false)
        silent = np.log((1 - self.hit) / (1 - self.false))
        odds = np.log(self.prior / (1 - self.prior)) + (votes * fired + (1 - votes) * silent) @ self.weight
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def features(distinct: set[bytes], votes: int, voters: int) -> list[int]:
    """Feature numbers of a text: its votes, then its hashed words."""
    found = {voters + zlib.crc32(w) % WORD_BUCKETS for w in distinct}
    return [i for i in range(voters) if votes >> i & 1] + sorted(found)


def fit_linear(texts: list[np.ndarray], target: np.ndarray, size: int, rounds: int = 300,
               penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the constant."""
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    columns = np.concatenate([np.zeros(0, np.int64), *texts]).astype(np.int64)
    weights, speed = np.zeros(size + 1), np.zeros(size + 1)
    if not texts:
        weights[-1] = -30
        return weights
    common = np.bincount(columns, minlength=size) / len(texts)
    scale = 1 / np.sqrt(common + 0.01)  # rare words learn as fast as common ones
    for _ in range(rounds):
        odds = np.bincount(rows, weights[columns], len(texts)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        slope = np.append(np.bincount(columns, error[rows], size) / len(texts) * scale, error.mean())
        slope[:-1] += penalty * weights[:-1]
        speed = 0.9 * speed - 0.1 * slope
        weights = weights + speed
    return weights


def some_texts(docs: DataFrame, text: str, sample: int) -> DataFrame:
    """About ``sample`` different texts (column ``text``), chosen by a hash of the text.

    Null texts are left out and copies count once, so neither takes the place of other texts.
    """
    texts = (docs.select(F.col(text).cast("string").alias("text")).where(F.col("text").isNotNull())
             .withColumn("order", F.xxhash64("text")))
    distinct = texts.agg(F.approx_count_distinct("order")).first()[0]
    part = F.pmod("order", F.lit(1 << 30)) / (1 << 30)
    return texts.where(part < sample / max(distinct, 1)).dropDuplicates(["order"]).select("text")


def rate_toxicity(docs: DataFrame, learn: DataFrame, labels: DataFrame, carry=None, label: str = "toxic",
                  doc_id: str = "doc_id", text: str = "text", sample: int = 10_000,
                  labelled: int = 100_000) -> DataFrame:
    """``row`` (the columns ``carry``) and its ``score``: how likely the text is toxic.

    Voters and label model learn from all of ``learn``; ``labels`` (ids and 0 or
    1), of which at most ``labelled`` count, only extend the word lists.  The linear classifier is fitted on about
    ``sample`` different texts of ``learn``.
    """
    known = some_labels(labels, label, doc_id, labelled)
    named = learn.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(known, "id")
    voters = Voters(marked_words(named, "text", "label"))

    def vote(content: str | None) -> tuple:
        words = words_of(content)
        return (voters.vote(words, set(words)),)

    voted = score_texts(learn, lambda: vote, {"votes": "int"}, [], text)
    patterns = dict(voted.groupBy("votes").count().collect())  # at most two to the number of voters
    model = LabelModel(patterns, voters.count)

    def describe(content: str | None) -> tuple:
        words = words_of(content)
        votes = voters.vote(words, set(words))
        return votes, features(set(words), votes, voters.count)

    rows = score_texts(some_texts(learn, text, sample), lambda: describe,
                       {"votes": "int", "features": "array<int>"}, [])
    table = rows.select("votes", "features").toArrow()
    votes = np.array([[v >> i & 1 for i in range(voters.count)] for v in table.column("votes").to_pylist()], float)
    target = model.posterior(votes.reshape(-1, voters.count))
    weights = fit_linear([x.values.to_numpy() for x in table.column("features")], target,
                         voters.count + WORD_BUCKETS)

    def rate(content: str | None) -> tuple:
        found = describe(content)[1]
        return (float(1 / (1 + np.exp(-np.clip(weights[found].sum() + weights[-1], -30, 30)))),)

    return score_texts(docs, lambda: rate, {"score": "double"}, carry, text)
