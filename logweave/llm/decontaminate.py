"""Benchmark decontamination with a suffix automaton of the benchmark's words.

All benchmark items go into one generalised suffix automaton over words.
Document words stream through it, which yields at every word the longest run
of words that ends there and occurs in an item.  A run of at least ``window``
words, or a whole item shorter than that, is a contaminated passage.

An automaton is kept in flat arrays and takes items until it holds
``block_bytes``.  A larger benchmark is scanned in several automata, one after
the other, so the size of what executors hold is bounded; between them only the
passages found are written, by a digest of their text.

Null texts have no words.  Items without words, and items without an id, match
nothing that could be reported: the former are skipped, the latter mark words
but are not listed.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.texts import keep, score_texts

# Words are runs of letters a-z, digits and characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class PassageAutomaton:
    """Suffix automaton of word sequences that reports the items behind each match.

    Takes items (name, words) from an iterator until it holds ``most_bytes``.
    Words are numbered.  Most states have one next word, which is kept in arrays
    (``word``, ``next``); dictionaries hold the other next words of a state.
    """

    STATE_BYTES, BRANCH_BYTES, WORD_BYTES = 48, 320, 200

    def __init__(self, items: Iterator[tuple[str | None, list[bytes]]], window: int, most_bytes: float = float("inf")):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.word, self.next, self.link, self.length = (array("i") for _ in range(4))
        self.more: dict[int, dict[int, int]] = {}
        self.branches = 0  # entries of ``more``
        self._state(0, -1)
        self.ids: list[str | None] = []
        ends, owners = array("i"), array("i")  # the state after each word of each item
        whole: dict[int, tuple[int, list[int]]] = {}  # short items by their last state
        for item_id, words in items:
            state = 0
            for word in words:
                state = self._append(state, self.numbers.setdefault(word, len(self.numbers)))
                ends.append(state)
                owners.append(len(self.ids))
            if 0 < len(words) < window:
                whole.setdefault(len(ends) - 1, (len(words), []))[1].append(len(self.ids))
            self.ids.append(item_id)
            if self.size() >= most_bytes:
                break
        self._finish(ends, owners, whole)

    def size(self) -> int:
        """Bytes held, at most; dictionaries are counted by their entries."""
        return (self.STATE_BYTES * len(self.link) + self.BRANCH_BYTES * self.branches
                + self.WORD_BYTES * (len(self.numbers) + len(self.ids)))

    def _finish(self, ends: array, owners: array, whole: dict[int, tuple[int, list[int]]]) -> None:
        """Note for every state what a match there means."""
        count, link, length = len(self.link), self.link, self.length
        complete: dict[int, dict[int, list[int]]] = {}
        for end, (words, found) in whole.items():
            state = ends[end]
            while length[link[state]] >= words:
                state = link[state]
            complete.setdefault(state, {}).setdefault(words, []).extend(found)
        # Items whose words contain the sequences of a state end in it or below it.  In ``owners``, sorted
        # so that every state has its own ends first and then those of the states below, they are one range.
        own = np.bincount(np.frombuffer(ends, np.int32), minlength=count) if ends else np.zeros(count, np.int64)
        by_length = array("i", np.argsort(np.frombuffer(length, np.int32), kind="stable").astype(np.int32).tobytes())
        below = array("i", own.astype(np.int32).tobytes())
        for state in reversed(by_length):
            if state:
                below[link[state]] += below[state]
        self.low, free = array("i", bytes(4 * count)), array("i", own.astype(np.int32).tobytes())
        # For every state: the state of its last ``window`` words, and the short items that end there.
        self.last_window, self.short = array("i", bytes(4 * count)), array("i", bytes(4 * count))
        self.shorts: list[tuple] = [()]
        for state in by_length:
            if not state:
                continue
            above = link[state]
            self.low[state] = free[above]
            free[above] += below[state]
            free[state] += self.low[state]
            self.last_window[state] = self.last_window[above] or (state if length[state] >= self.window else 0)
            self.short[state] = self.short[above]
            if state in complete:
                self.short[state] = len(self.shorts)
                self.shorts.append(self.shorts[self.short[above]] + tuple(complete[state].items()))
        self.below = below
        self.starts = array("i", [self._step(0, word) for word in range(len(self.numbers))])
        place = array("i", self.low)
        self.owners = array("i", bytes(4 * len(ends)))
        for state, owner in zip(ends, owners, strict=True):
            self.owners[place[state]] = owner
            place[state] += 1

    def items(self, state: int) -> set[int]:
        """The items that contain the sequences of a state."""
        return set(self.owners[self.low[state]:self.low[state] + self.below[state]])

    def _step(self, state: int, word: int) -> int:
        """The state after ``word``, or -1."""
        if self.word[state] == word:
            return self.next[state]
        return self.more[state].get(word, -1) if state in self.more else -1

    def _lead(self, state: int, word: int, to: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.next[state] = word, to
        else:
            others = self.more.setdefault(state, {})
            self.branches += word not in others
            others[word] = to

    def _append(self, last: int, word: int) -> int:
        """Extend the sequence that ends in state ``last`` by ``word``; the state of the result."""
        known = self._step(last, word)
        if known >= 0:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0)
        at = last
        while at >= 0 and (known := self._step(at, word)) < 0:
            self._lead(at, word, new)
            at = self.link[at]
        if at >= 0:
            exact = self.length[known] == self.length[at] + 1
            self.link[new] = known if exact else self._split(at, word, known)
        return new

    def _state(self, length: int, link: int) -> int:
        self.word.append(-1)
        self.next.append(-1)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the sequences of ``known`` that are no longer than those reached from ``at`` a state."""
        shorter = self._state(self.length[at] + 1, self.link[known])
        self.word[shorter], self.next[shorter] = self.word[known], self.next[known]
        if known in self.more:
            self.more[shorter] = dict(self.more[known])
            self.branches += len(self.more[known])
        self.link[known] = shorter
        while at >= 0 and self._step(at, word) == known:
            self._lead(at, word, shorter)
            at = self.link[at]
        return shorter

    def passages(self, words: list[bytes]) -> tuple[list[int], set[int]]:
        """Flat list of passage bounds (first word, word after the last) and the items found."""
        number, link, length, starts = self.numbers.get, self.link, self.length, self.starts
        only, to, more = self.word, self.next, self.more
        last_window, short, window = self.last_window, self.short, self.window
        bounds: list[int] = []
        states: set[int] = set()
        items: set[int] = set()
        state = run = 0
        for at, name in enumerate(words):
            word = number(name)
            if word is None:
                state = run = 0
                continue
            after = -1
            while state:
                if only[state] == word:
                    after = to[state]
                elif state in more:
                    after = more[state].get(word, -1)
                if after >= 0:
                    break
                state = link[state]
                run = length[state]
            else:
                after = starts[word]
            state = after
            run += 1
            size = 0
            if run >= window:
                size = window
                states.add(last_window[state])
            if short[state]:
                for words_in, found in self.shorts[short[state]]:
                    if words_in <= run:
                        size = max(size, words_in)
                        items.update(found)
            if size:
                start, end = at + 1 - size, at + 1
                while bounds and bounds[-1] >= start:
                    bounds.pop()
                    start = min(start, bounds.pop())
                bounds += (start, end)
        for found in states:
            items |= self.items(found)
        return bounds, items


def automata(items: DataFrame, item_id: str, text: str, window: int,
             block_bytes: int) -> Iterator[PassageAutomaton]:
    """Automata of all items, each of at most ``block_bytes`` and one item more."""
    rows = items.select(F.col(item_id).cast("string"), F.col(text).cast("string")).distinct()
    named = ((name, words) for name, content in rows.toLocalIterator() if (words := words_of(content)))
    first = next(named, None)
    if first is None:
        yield PassageAutomaton(iter(()), window)
    while first:
        yield PassageAutomaton(chain([first], named), window, block_bytes)
        first = next(named, None)


def merged(bounds: list[int]) -> list[int]:
    """Flat bounds in order, with overlapping and touching spans joined."""
    out: list[int] = []
    for start, end in sorted(zip(bounds[::2], bounds[1::2], strict=True)):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += (start, end)
    return out


def find_passages(docs: DataFrame, items: DataFrame, carry=None, window: int = 13, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  block_bytes: int = 200_000_000) -> DataFrame:
    """Benchmark passages of every document.

    Returns ``row`` (the columns ``carry``), ``n_words``, ``n_hit`` (words
    inside a passage), ``passages`` (flat word bounds, in order) and
    ``item_ids`` (sorted as strings).
    """
    fields = {"n_words": "long", "n_hit": "long", "passages": "array<int>", "item_ids": "array<string>"}
    columns = list(docs.columns if carry is None else carry)
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                        F.col(text).cast("string").alias("text"))
    none = {"passages": F.array().cast("array<int>"), "item_ids": F.array().cast("array<string>")}

    def scan(found: DataFrame, automaton: PassageAutomaton, carried: str) -> DataFrame:
        """Add the passages of one automaton to those in ``found``."""

        def read(doc: dict) -> tuple:
            words = words_of(doc["text"])
            bounds, hits = automaton.passages(words)
            bounds = merged(doc["passages"] + bounds)
            names = {automaton.ids[i] for i in hits} - {None}
            return len(words), sum(bounds[1::2]) - sum(bounds[::2]), bounds, sorted(names.union(doc["item_ids"]))

        done = score_texts(found, lambda: read, fields, [carried], F.struct("text", "passages", "item_ids"))
        return done.select(f"row.{carried}", *fields)

    blocks = automata(items, item_id, item_text, window, block_bytes)
    automaton, earlier = next(blocks), []
    for following in blocks:
        part = scan(texts.select(F.sha2("text", 256).alias("digest"), "text").withColumns(none), automaton, "digest")
        earlier.append(keep(part.where("n_hit > 0").select("digest", "passages", "item_ids").dropDuplicates(["digest"]),
                            "benchmark-scan"))
        automaton = following
    if not earlier:
        return scan(texts.withColumns(none), automaton, "row")
    # A text has at most one row for each automaton.
    found = reduce(DataFrame.union, earlier).groupBy("digest").agg(
        *[F.flatten(F.collect_list(c)).alias(c) for c in none])
    joined = texts.withColumn("digest", F.sha2("text", 256)).join(found, "digest", "left")
    return scan(joined.withColumns({c: F.coalesce(c, empty) for c, empty in none.items()}), automaton, "row")


def contaminated(words_per_hit: int = 20):
    """Column: do passages cover at least one in ``words_per_hit`` words of the document?"""
    return (F.col("n_hit") > 0) & (words_per_hit * F.col("n_hit") >= F.col("n_words"))


def cut_passages(text: str, passages: list[int]) -> str:
    """The text without its passages; what stood around one is parted by a line break."""
    words = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for first, end in zip(passages[::2], passages[1::2], strict=True):
        parts.append(text[at:words[first][0]])
        at = words[end - 1][1]
    return "\n".join(p for p in (*parts, text[at:]) if WORD.search(p))


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 13, words_per_hit: int = 20,
                    most_cut: float = 0.5, text: str = "text") -> DataFrame:
    """The documents without benchmark passages, in their own columns.

    Only documents over the coverage limit (see ``contaminated``) change: their
    passages are cut out, and a document that passages cover by more than
    ``most_cut`` goes as a whole.
    """
    found = find_passages(docs, items, None, window, text).withColumn("over", contaminated(words_per_hit))
    left = found.where(~F.col("over") | (F.col("n_hit") <= most_cut * F.col("n_words")))

    def make():
        return lambda doc: (cut_passages(doc["text"], doc["passages"]) if doc["over"] else doc["text"],)

    cut = score_texts(left.withColumn("text", F.col("row")[text]), make, {"clean": "string"}, ["row"],
                      F.struct("text", "passages", "over"))
    return cut.select(*[F.col("clean").alias(c) if c == text else F.col("row.row")[c].alias(c)
                        for c in docs.columns])
