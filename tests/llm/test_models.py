"""Learned operators: language, quality, likeness to trusted texts, toxicity and the subword lattice."""

import math
import os
import random
from itertools import combinations

import numpy as np
import pytest
from corpus import ODD, documents, prose
from pyspark.sql import functions as F

from logweave.llm import importance, language, lattice, quality, queries, toxicity

ENGLISH = "the and of with there house morning walking something through water"
GERMAN = "der und die nicht werden Straße Wasser morgen gehen über schön"


def corpus(spark):
    rows = [(100 + i, prose(i, 30, ENGLISH if i % 2 else GERMAN), "en" if i % 2 else "de", "a") for i in range(60)]
    return documents(spark, [*ODD, *rows])


def test_languages(spark):
    docs = corpus(spark)
    model = language.learn_centroids(docs.where("doc_id >= 120"), "lang")
    found = {r.row.doc_id: r for r in language.nearest_labels(docs, model, ["doc_id", "lang"]).collect()}
    assert all(found[i].nearest == found[i].row.lang for i in range(100, 160))
    assert {found[i].nearest for i in (1, 2, 3, 4)} == {"und"}
    assert all(0 <= r.similarity <= 1 for r in found.values())
    signs = documents(spark, [(1, "½ ² Ⅷ 42 _", "en", "a"), (2, "… 7 ß", "de", "a")])
    assert [r.nearest == "und" for r in language.nearest_labels(signs, model).orderBy("row.doc_id").collect()] == [True, False]
    left = language.keep_known_languages(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} >= {7, 8, *range(100, 160)}
    assert left.where("doc_id in (1, 2, 3, 4)").count() == 0
    assert language.keep_known_languages(docs.limit(0)).count() == 0


def test_long_texts_far_from_every_language_go(spark):
    foreign = "все люди рождаются свободными и равными в своем достоинстве и правах " * 5
    known = [(i, prose(i, 60), "en", "a") for i in range(100, 160)]
    docs = documents(spark, [*known, (1, foreign, None, "a"), (2, foreign[:60], None, "a")])
    left = {r.doc_id for r in language.keep_known_languages(docs).collect()}
    assert left == {2, *range(100, 160)}


def test_quality_tells_junk_from_prose(spark):
    rows = [(i, prose(i, 60) + "." if i % 2 else " ".join(f"{w}###" for w in prose(i, 60).split()), "en", "a")
            for i in range(100, 300)]
    docs = documents(spark, [*ODD, *rows])
    labels = spark.createDataFrame([*((i, i % 2) for i in range(100, 200)), (None, 1), (100, None), (101, 5), (9999, 1)],
                                   "doc_id long, quality int")
    found = {r.row.doc_id: r.score for r in quality.rate_quality(docs, labels, ["doc_id"]).collect()}
    assert all((found[i] >= 0.5) == (i % 2 == 1) for i in range(200, 300))
    assert all(0 <= s <= 1 for s in found.values())
    alone = quality.rate_quality(docs, labels.limit(0), ["doc_id"])
    assert {r.score for r in alone.collect()} == {0.5} and alone.count() == docs.count()


def test_discriminant_equals_gaussian_densities():
    pick = np.random.default_rng(1)
    rows = {0: pick.normal(0, 1, (50, 3)), 1: pick.normal(1, 2, (70, 3))}
    model = quality.Discriminant({k: (len(x), x.sum(0), x.T @ x) for k, x in rows.items()}, 0.0)
    point = np.array([0.3, -0.2, 0.9])
    logs = []
    for x in rows.values():
        spread = np.cov(x.T, bias=True) + 1e-6 * np.eye(3)
        apart = point - x.mean(0)
        logs.append(-0.5 * apart @ np.linalg.solve(spread, apart) - 0.5 * np.linalg.slogdet(spread)[1])
    odds = (logs[1] - logs[0] + math.log(70.5 / 50.5)) / 3
    assert model.score(point) == pytest.approx(1 / (1 + math.exp(-odds)), rel=1e-6)


def plain_rules(text):
    words = [w for w in (text or "").replace("\v", " ").replace("\f", " ").split(" ") for w in w.split()]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(covered)


def test_text_rules():
    pick = random.Random(2)
    for _ in range(100):
        text = "".join(pick.choice("ab é\n") for _ in range(60))
        n, chars, symbols, lines, repeated = importance.text_rules(text)
        assert (n, chars, repeated) == plain_rules(text) and symbols == 0
    assert importance.text_rules("a#\n\na#\n \nb\na#|") == (4, 8, 4, 1, 0)
    assert importance.text_rules(None) == (0, 0, 0, 0, 0)


def test_likeness_to_trusted_texts(spark):
    docs = documents(spark, [*ODD, *((i, prose(i, 60) if i % 2 else "%$ &&& zq|" * 20, "en", "a") for i in range(100, 160))])
    found = importance.rate_documents(docs, docs.where("doc_id >= 100 and doc_id % 2 = 1"), ["doc_id"])
    alike = {r.row.doc_id: r.alike for r in found.collect()}
    assert all(alike[i] == (i % 2 == 1) for i in range(100, 160))
    assert found.count() == docs.count()
    assert importance.rate_documents(docs.limit(0), docs, ["doc_id"]).count() == 0


def test_every_good_document_is_trusted(spark, tmp_path, monkeypatch):
    ids = spark.range(100_300).withColumnRenamed("id", "doc_id")
    ids.withColumn("text", F.lit("a text")).write.parquet(f"{tmp_path}/documents.parquet")
    ids.withColumn("quality", (F.col("doc_id") >= 100).cast("int")).write.parquet(f"{tmp_path}/labels.parquet")
    trusted, rate = [], importance.rate_documents

    def watched(docs, good, carry):
        trusted.append(good.count())
        return rate(docs, good, carry)

    monkeypatch.setattr(importance, "rate_documents", watched)
    queries.quality_rules(spark, str(tmp_path))
    assert trusted == [100_200]


def test_toxicity(spark):
    pick = random.Random(5)
    insults = "idiot moron pathetic worthless trash scum clown disgusting".split()

    def text(i):
        words = prose(i, 40).split()
        return " ".join([*words[:20], *pick.sample(insults, 3), *words[20:]] if i % 4 == 0 else words)

    docs = documents(spark, [*ODD, *((i, text(i), "en", "a") for i in range(100, 500))])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100, 200)] + [(None, 1), (101, None)],
                                   "doc_id long, toxic int")
    found = {r.row.doc_id: r.score for r in toxicity.rate_toxicity(docs, docs, labels, ["doc_id"]).collect()}
    assert all((found[i] >= 0.3) == (i % 4 == 0) for i in range(200, 500))
    assert found[1] < 0.3 and found[6] < 0.3
    nothing = toxicity.rate_toxicity(docs, docs.limit(0), labels.limit(0), ["doc_id"])
    assert all(0 <= r.score < 0.01 for r in nothing.collect())


def test_toxicity_is_learned_despite_null_texts_and_copies(spark):
    insults = "idiot moron pathetic worthless trash scum clown disgusting".split()
    rows = [(i, prose(i, 40) + (" " + " ".join(random.Random(i).sample(insults, 3)) if i % 4 == 0 else ""), "en", "a")
            for i in range(100, 500)]
    docs = documents(spark, rows)
    learn = documents(spark, [*rows, *((i, None, "en", "a") for i in range(1000, 5000)),
                              *((i, "one text, many copies", "en", "a") for i in range(5000, 7000))])
    chosen = [r.text for r in toxicity.some_texts(learn, "text", 200).collect()]
    assert None not in chosen and len(set(chosen)) == len(chosen) and 140 < len(chosen) < 260
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100, 200)], "doc_id long, toxic int")
    found = toxicity.rate_toxicity(docs, learn, labels, ["doc_id"], sample=200).collect()
    assert all((r.score >= 0.3) == (r.row.doc_id % 4 == 0) for r in found)


PIECES = ["▁", "▁a", "a", "b", "ab", "ba", "▁ab"]


def segmentations(word, weights):
    """Every way to cut a word into pieces, with its probability."""
    whole, ways = "▁" + word, []
    for n in range(len(whole)):
        for cuts in combinations(range(1, len(whole)), n):
            edges = [0, *cuts, len(whole)]
            parts = [whole[a:b] for a, b in zip(edges, edges[1:])]
            if all(p in PIECES for p in parts):
                ways.append((parts, math.exp(sum(weights[PIECES.index(p)] for p in parts))))
    return ways


def test_lattice_sums_over_all_segmentations():
    model = lattice.Lattice(PIECES)
    weights = np.append([-1.0, -1.2, -0.9, -1.1, -1.5, -2.0, -2.2], np.full(256, -3.0))
    words, times = ["a", "abab", "bbaab", "a", "b" * 9], np.array([1.0, 5, 2, 3, 1])
    scores, uses = model.read(words, weights, times)
    expected = np.zeros(len(PIECES))
    for word, n, score in zip(words, times, scores):
        ways = segmentations(word, weights)
        total = sum(p for _, p in ways)
        assert score == pytest.approx(math.log(total))
        for parts, p in ways:
            for part in parts:
                expected[PIECES.index(part)] += n * p / total
    assert uses[:len(PIECES)] == pytest.approx(expected) and not uses[len(PIECES):].any()
    scores, uses = model.read(["é", "", "aé"], weights, np.ones(3))
    assert scores[:2] == pytest.approx([-7.0, -1.0])  # two bytes after the space; the space alone
    assert uses[len(PIECES) + 0xC3] == pytest.approx(2)
    assert model.read(["x" * 50_000], weights)[0] == pytest.approx(-1 - 3 * 50_000)


def test_fitting_raises_the_likelihood(spark):
    words = spark.createDataFrame([(b"abab", 50), (b"ba", 9), (b"b", 1), (b"zz", 0)], "word binary, c long")
    model = lattice.Lattice(PIECES)
    weights = lattice.fit_weights(words, model, 10, least_gain=1e-4)
    assert np.exp(weights).sum() == pytest.approx(1)

    def likelihood(w):
        return float(model.read(["abab", "ba", "b"], w) @ [50, 9, 1]) + 10 * w[-1]

    flat = np.full(len(weights), -math.log(len(weights)))
    once = lattice.shares(np.append(model.read(["abab", "ba", "b"], flat, np.array([50.0, 9, 1]))[1], 10))
    assert likelihood(flat) < likelihood(once) < likelihood(weights)


def test_document_likelihood(spark):
    docs = documents(spark, [*ODD, *((i, prose(i, 30), "en", "a") for i in range(100, 140))])
    docs = docs.withColumn("learn", F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False)))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    results = [sorted(lattice.score_documents(docs, "learn", path, ["doc_id", "text", "learn"], frequent=n).collect(),
                      key=str) for n in (100_000, 2)]
    for a, b in zip(*results, strict=True):  # looked up or joined: the same figures
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:])
    tokens = [w for r in results[0] if r.row.learn for w in [*lattice.words_of(r.row.text), None]]
    kinds = len(set(tokens))
    for r in results[0]:
        own = [*lattice.words_of(r.row.text), None]
        assert (r.n_tokens, r.train_tokens) == (len(own), len(tokens))
        counts = {w: tokens.count(w) for w in set(own)}
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(
            sum(math.log10((counts[w] + 0.5) / (len(tokens) + 0.5 * (kinds + 1))) for w in own))
        assert r.score < 0
    ends = {r.score for r in results[0] if r.n_tokens == 1}  # null, empty and blank texts
    assert len(ends) == 1 and max(r.score for r in results[0]) in ends
    empty = lattice.score_documents(docs.limit(0), "learn", path, ["doc_id"])
    assert empty.count() == 0
