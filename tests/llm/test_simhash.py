import random
from collections import Counter

import numpy as np
import xxhash
from corpus import ODD, documents, prose

from logweave.llm import simhash
from logweave.llm.components import components


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points, linked):
    """Smallest connected index of every point, by repeated search."""
    group = list(range(len(points)))
    changed = True
    while changed:
        changed = False
        for i in range(len(points)):
            for j in range(len(points)):
                if linked(points[i], points[j]) and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprint_equals_its_definition():
    for text in (None, "", "one", "One two", "a b c", prose(1, 200), "é è ê " * 30, "a b c d e"):
        assert simhash.fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_fingerprint_of_long_text_does_not_depend_on_pieces(monkeypatch):
    text = prose(2, 1000)
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "HASHES_AT_ONCE", 64)
    assert simhash.fingerprint(text) == whole


def test_links_connect_exactly_the_close_fingerprints(spark):
    pick = random.Random(3)
    points = set()
    for _ in range(12):
        base = pick.getrandbits(64)
        for _ in range(12):
            base ^= sum(1 << b for b in pick.sample(range(64), pick.choice((1, 2, 3, 4))))
            points.add(base - (1 << 64) if base >> 63 else base)
    points = sorted(points)
    close = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    want = plain_groups(points, close)
    rows = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    for chunk in (2048, 4):  # 4: every key is dealt over several lists
        links = simhash.close_links(rows, 3, 5, chunk)
        label = dict(components(links, "test").collect())
        assert [points.index(label.get(p, p)) for p in points] == want


def test_components_of_a_long_chain_and_a_star(spark):
    order = list(range(200))
    random.Random(4).shuffle(order)
    links = [*zip(order, order[1:]), *((1000, i) for i in range(1001, 1100)), (5000, 5000)]
    found = dict(components(spark.createDataFrame(links, "a long, b long"), "test").collect())
    assert {found[i] for i in range(200)} == {0}
    assert {found[i] for i in range(1000, 1100)} == {1000}
    assert 5000 not in found


def test_local_links_span_every_group():
    points = np.array([0, 1, 3, 7, 15, 1 << 40], np.int64)
    links = simhash.local_links(points, np.array([], np.int64), 1)
    assert len(links) == 5
    assert simhash.local_links(points[:1], points[5:], 1).shape == (1, 2)


def test_one_document_of_each_group_stays(spark):
    text = prose(5, 60)
    rows = [*ODD, (20, text, "en", "a"), (21, text.upper(), "en", "a"), (22, prose(6, 60), "en", "a")]
    docs = documents(spark, rows)
    left = simhash.one_per_group(docs)
    assert left.columns == docs.columns
    ids = Counter(r.doc_id for r in left.collect())
    # Texts without words (ids none, 1, 2, 3) are copies of each other.
    assert ids == Counter([1, 4, 5, 6, 7, 8, 8, None, 20, 22])
    assert simhash.one_per_group(docs.limit(0)).count() == 0
