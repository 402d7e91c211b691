"""Spelling variants equal a comparison of all pairs of words."""

import random
import re
from collections import Counter

from corpus import ODD, documents
from logweave.llm.spelling import spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts, least_length, least_count, ratio):
    lower = lambda w: "".join(c.lower() if c < "\x80" else c for c in w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= least_count and len(w) >= least_length}
    near = {w: sorted((v for v in counts if one_apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] if vs and counts[vs[0]] >= ratio * counts[w] else None for w, vs in near.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    pick = random.Random(5)
    words = ["".join(pick.choice("aabéÉ") for _ in range(pick.randint(2, 6))) for _ in range(150)]
    texts = [" ".join(pick.choices(words, [1 / (i + 1) ** 2 for i in range(150)], k=60)) for _ in range(60)]
    texts += ["Aaaa, aaaa; AAAAA-aaaaa_aaa", "x" * 5_000 + "y", "x" * 5_000]  # runs of one letter, and long words
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    for limits in ((2, 1, 2), (4, 3, 5)):
        got = [tuple(r) for r in spelling_variants(docs, *limits).collect()]
        assert set(got) == expected(texts, *limits) and len(got) == len(set(got))


def test_forms_are_followed_to_the_last(spark):
    chain = {"a" * i: 3 ** i for i in range(2, 8)}  # every word is the form of the one before it
    docs = documents(spark, [(1, " ".join(" ".join([w] * n) for w, n in chain.items()), None, None)])
    got = {r["word"]: r["root"] for r in spelling_variants(docs, 2, 1, 3).collect()}
    assert got == dict.fromkeys(chain, "a" * 7)


def test_odd_and_empty_tables(spark):
    docs = documents(spark, ODD)
    got = {r["word"]: r["n"] for r in spelling_variants(docs, 3, 2).collect()}
    assert got["word"] == 20_000 and got["same"] == 3 and "ärger" not in got
    assert spelling_variants(docs.limit(0)).collect() == []
