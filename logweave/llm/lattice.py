"""Language-model scores from a subword lattice.

An existing subword vocabulary spans a lattice over each text: every way to cut
it into pieces is a path.  A path's probability is the product of its pieces'
probabilities, and the score is the log10 of the sum over all paths, by forward
recursion in log space.  Piece probabilities start from the vocabulary's order,
which lists frequent pieces first, and are fitted to the counts of all training
words by expectation maximisation over all segmentations.  The end of a text is
one more piece, so every text has a proper probability.

Pieces do not cross white space, so a text's score is the sum of its words'
scores and of one end mark, and every distinct word is scored once.  The most
frequent words travel to the executors as a table of bounded size; all other
words meet their scores in a join.

A null text is an empty one: it has only the end mark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.texts import keep, score_texts, summarise

SPACE = "▁"  # how vocabularies write the space before a word
WORD_END = 0x110000  # beyond all characters
WORDS_AT_ONCE = 200_000
LN10 = math.log(10)


def words_of(text: str | None) -> list[bytes]:
    """Words between white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def count_words(docs: DataFrame, text: str, trained: str) -> DataFrame:
    """``word``, its count ``n`` in all texts and ``c`` in the training texts."""

    def count(rows: Iterator[tuple]):
        seen, learned = Counter(), Counter()
        for content, learn in rows:
            words = words_of(content)
            seen.update(words)
            if learn:
                learned.update(words)
            if len(seen) > WORDS_AT_ONCE:
                yield from ((w, n, learned[w]) for w, n in seen.items())
                seen, learned = Counter(), Counter()
        yield from ((w, n, learned[w]) for w, n in seen.items())

    parts = summarise(docs.select(F.col(text).cast("string"), trained), count,
                      {"word": "binary", "n": "long", "c": "long"})
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


class Lattice:
    """The pieces of a vocabulary laid over words, many words at a time.

    Units are the pieces, then the 256 bytes, which spell characters that are no
    piece.  ``weights`` holds a natural logarithm for each unit.
    """

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        steps: dict[int, int] = {}
        named = [-1]
        for unit, piece in enumerate(pieces):
            state = 0
            for char in piece:
                key = state << 21 | ord(char)
                if key not in steps:
                    steps[key] = len(named)
                    named.append(-1)
                state = steps[key]
            named[state] = unit
        # The trie: from a state and a character (one sorted key) to the next state, and each state's piece.
        self.keys = np.array([*sorted(steps), np.iinfo(np.int64).max])
        self.after = np.array([*map(steps.get, self.keys[:-1].tolist()), 0])
        self.named = np.array(named)

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end and unit of every piece that fits; units from ``size`` on stand for the characters in the last array."""
        at, state, size = np.arange(len(text)), np.zeros(len(text), np.int64), 0
        spelled = text < WORD_END
        found = []
        while len(at):
            key = state << 21 | text[at + size]
            place = np.searchsorted(self.keys, key)
            fits = self.keys[place] == key
            at, state, size = at[fits], self.after[place[fits]], size + 1
            unit = self.named[state]
            whole = unit >= 0
            found.append((at[whole], at[whole] + size, unit[whole]))
            if size == 1:
                spelled[at[whole]] = False
        alone = np.flatnonzero(spelled)
        chars, which = np.unique(text[alone], return_inverse=True)
        found.append((alone, alone + 1, self.size + which))
        return *map(np.concatenate, zip(*found, strict=True)), chars

    def read(self, words: list[str], weights: np.ndarray, times: np.ndarray | None = None):
        """Log probability of each word over all its segmentations.

        With ``times``, how often each word occurs, also the expected number of
        uses of every unit.
        """
        text = np.frombuffer("".join(f"{SPACE}{w}\n" for w in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        last = np.flatnonzero(text == ord("\n"))
        text[last] = WORD_END
        first = np.append(0, last[:-1] + 1)
        depth = np.arange(len(text)) - np.repeat(first, last - first + 1)
        start, end, unit, chars = self._edges(text)
        spellings = [np.frombuffer(chr(c).encode(), np.uint8) + self.size for c in chars]
        cost = np.append(weights[:self.size], [weights[s].sum() for s in spellings])[unit]

        def recur(reached: np.ndarray, came: np.ndarray, order: np.ndarray) -> np.ndarray:
            """Sum the paths into each place ``reached``, all words in step, in the given order of depths."""
            total = np.zeros(len(text))
            to, source, weight = reached[order], came[order], cost[order]
            groups = np.flatnonzero(np.append(True, to[1:] != to[:-1]))
            level = depth[to[groups]]
            bounds = [*np.flatnonzero(np.append(True, level[1:] != level[:-1])).tolist(), len(groups)]
            cuts = np.append(groups, len(to))
            for low, high in zip(bounds, bounds[1:]):
                a, b = cuts[low], cuts[high]
                total[to[groups[low:high]]] = np.logaddexp.reduceat(total[source[a:b]] + weight[a:b], groups[low:high] - a)
            return total

        forward = recur(end, start, np.argsort(depth[end] * len(text) + end))
        if times is None:
            return forward[last]
        backward = recur(start, end, np.argsort(start - depth[start] * len(text)))
        word = np.searchsorted(last, start)
        uses = np.bincount(unit, np.exp(forward[start] + cost + backward[end] - forward[last][word]) * times[word],
                           self.size + len(chars))
        expected = np.append(uses[:self.size], np.zeros(256))
        for n, units in zip(uses[self.size:], spellings, strict=True):
            np.add.at(expected, units, n)
        return forward[last], expected


def in_parts(rows: Iterable[tuple], most: int = 30_000) -> Iterator[list[tuple]]:
    """Rows that start with a word, in lists of about ``most`` bytes."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[0]) + 1
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def decoded(part: list[tuple]) -> list[str]:
    return [row[0].decode("utf-8", "replace") for row in part]


def read_vocabulary(path: str) -> list[str]:
    """The pieces of a vocabulary file, without control signs and single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]


def shares(uses: np.ndarray) -> np.ndarray:
    """Smoothed log shares of units that were used so often."""
    return np.log((uses + 0.5) / (uses + 0.5).sum())


def count_uses(rows: Iterable[tuple], lattice: Lattice, weights: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Expected uses of every unit in words (``word, times``), their log probability and their number."""
    uses, score, words = np.zeros(lattice.size + 256), 0.0, 0.0
    for part in in_parts(rows):
        times = np.array([n for _, n in part], float)
        found, expected = lattice.read(decoded(part), weights, times)
        uses, score, words = uses + expected, score + float(found @ times), words + times.sum()
    return uses, score, words


def fit_weights(words: DataFrame, lattice: Lattice, texts: int, least_gain: float = 0.005,
                first: int = 20_000) -> np.ndarray:
    """Weights of all units and, last, of the end mark, fitted to the training words (``word``, ``c``).

    Rounds of expectation maximisation go on while one adds at least
    ``least_gain`` to the mean log10 probability of a word.  A fit to the
    ``first`` most frequent words is where the rounds over all words start,
    which saves about half of them.
    """
    trained = words.where("c > 0").select("word", "c")

    def fit(weights: np.ndarray, count: Callable) -> np.ndarray:
        before = -math.inf
        while True:
            uses, score, n = count(weights)
            weights = shares(np.append(uses, texts))
            mean = score / max(n, 1) / LN10
            if mean - before < least_gain:
                return weights
            before = mean

    def count_everywhere(weights: np.ndarray) -> tuple[np.ndarray, float, float]:
        def count(rows: Iterator[tuple]):
            uses, score, n = count_uses(rows, lattice, weights)
            yield from ((i, float(uses[i])) for i in np.flatnonzero(uses).tolist())
            yield from ((-1, score), (-2, float(n)))

        parts = summarise(trained, count, {"unit": "int", "uses": "double"})
        sums = dict(parts.groupBy("unit").agg(F.sum("uses")).collect())  # one row per unit
        score, n = sums.pop(-1, 0.0), sums.pop(-2, 0.0)
        uses = np.zeros(lattice.size + 256)
        uses[list(sums)] = list(sums.values())
        return uses, score, n

    ranks = np.arange(1.0, lattice.size + 258)
    frequent = [(bytes(w), c) for w, c in trained.orderBy(F.desc("c"), "word").limit(first).collect()]
    start = fit(np.log(1 / ranks / (1 / ranks).sum()), lambda weights: count_uses(frequent, lattice, weights))
    return fit(start, count_everywhere)


def score_documents(docs: DataFrame, trained: str, vocabulary_path: str, carry=None, text: str = "text",
                    frequent: int = 100_000) -> DataFrame:
    """Score every text under a model of the texts whose column ``trained`` is true.

    Returns ``row`` (the columns ``carry``), ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (a smoothed word model,
    for comparison) and ``score`` (the lattice's log10 probability).  The
    ``frequent`` most frequent words are looked up in memory, the rest joined.
    """
    lattice = Lattice(read_vocabulary(vocabulary_path))
    texts = docs.where(F.col(trained)).count()
    words = keep(count_words(docs, text, trained), "word-counts")
    size, kinds = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    size, kinds = size + texts, kinds + (texts > 0)
    weights = fit_weights(words, lattice, texts)
    rare = math.log10(size + 0.5 * (kinds + 1))

    def rate(rows: Iterator[tuple]):
        for part in in_parts(rows):
            for (word, n, c), score in zip(part, lattice.read(decoded(part), weights).tolist(), strict=True):
                yield word, n, int(c > 0), math.log10(c + 0.5) - rare, score / LN10

    scored = keep(summarise(words.select("word", "n", "c"), rate,
                            {"word": "binary", "n": "long", "known": "int", "base": "double", "lattice": "double"}),
                  "word-scores")
    top = scored.orderBy(F.desc("n"), "word").limit(frequent).drop("n").toArrow()
    frequent_words = [bytes(w) for w in top.column("word").to_pylist()]
    # The last row stands for words that are not in the table.
    table = np.array([*zip(*(top.column(c).to_pylist() for c in ("known", "base", "lattice")), strict=True),
                      (0, 0, 0)], float)

    def make():
        places = {w: i for i, w in enumerate(frequent_words)}

        def look_up(content: str | None) -> tuple:
            found = words_of(content)
            at = np.fromiter(map(places.get, found, repeat(-1)), np.int64, len(found))
            known, base, paths = table[at].sum(axis=0) if found else (0, 0, 0)
            return len(found), int(known), float(base), float(paths), [found[i] for i in np.flatnonzero(at < 0)]
        return look_up

    fields = {"n_words": "long", "known": "long", "base": "double", "lattice": "double", "others": "array<binary>"}
    first = keep(score_texts(docs, make, fields, carry, text).withColumn("at", F.monotonically_increasing_id()),
                 "frequent-words")
    others = (first.select("at", F.explode("others").alias("word")).join(scored.drop("n"), "word")
              .groupBy("at").agg(*[F.sum(c).alias(f"more_{c}") for c in ("known", "base", "lattice")]))
    end_known, end_base = int(texts > 0), math.log10(texts + 0.5) - rare
    total = lambda c, end: F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0)) + F.lit(end)
    return first.drop("others").join(others, "at", "left").select(
        "row", (F.col("n_words") + 1).alias("n_tokens"), total("known", end_known).alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"), total("base", end_base).alias("base_score"),
        total("lattice", float(weights[-1]) / LN10).alias("score"))
