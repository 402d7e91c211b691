"""The audit from coalitions equals applying the filters one after another in every order."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

from corpus import ODD, documents, prose
from logweave.llm.filter_audit import audit_filters, failed_filters, shapley_values


def failures(rows):
    """Filters that each document ``(id, text)`` fails, stated plainly."""
    out = []
    for key, text in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        failed = {"A"} if len(words) < 200 else set()
        if 100 * len(set(words)) < 50 * len(words):
            failed.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text):
            failed.add("C")
        if re.search("[#$%&*|]", text):
            failed.add("D")
        if key is not None and any((t or "") == text and k is not None and k < key for k, t in rows):
            failed.add("E")
        out.append(failed)
    return out


def simulate(docs, labels):
    failed = failures([d[:2] for d in docs])
    parts = defaultdict(list)
    for doc, fails in zip(docs, failed):
        parts[doc[2] or ""].append((fails, labels.get(doc[0], (0, 0))))
    rows = {}
    for part, members in parts.items():
        shares = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[0]]
                left = [m for m in left if f not in m[0]]
                shares[f] += len(gone)
                all_failing = sum(f in m[0] for m in members)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), all_failing - len(gone), sum(m[0] == {f} for m in members),
                    sum(m[1][0] == 1 for m in gone), sum(m[1][1] == 1 for m in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return rows


def test_audit_equals_applying_filters_in_turn(spark):
    long = prose(3, 300, " ".join(f"w{i}" for i in range(400)))
    docs = [*ODD, (20, long, "en", "a"), (21, long, "de", "a"), (22, long + " #", "en", "a"), (23, "SHOUT", None, "a"),
            (24, "word " * 300, "en", "a"), (25, "SHOUT", "en", "a"), (26, long.upper(), "de", "a")]
    labels = {20: (1, 0), 21: (1, 1), 24: (0, 1), 25: (1, None), 99: (1, 1)}
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(20, 0, 0)], "doc_id long, quality int, toxic int")
    got = audit_filters(failed_filters(documents(spark, docs)), marks).collect()
    want = simulate(docs, labels)
    assert len(got) == len(want) == 600 * len({d[2] or "" for d in docs})
    for row in got:
        assert list(row[3:]) == want[row["part"], row["filter_order"], row["step"]], row


def test_shapley_values_of_a_known_game():
    # A removes 6 documents, B removes 4, and 2 of them fail both: the shared ones are split.
    assert shapley_values([0, 6, 4, 8], 2) == [5, 3]
    assert shapley_values([0, 3, 3, 3, 3, 3, 3, 3], 3) == [1, 1, 1]
    assert shapley_values([0, 1, 0, 1, 0, 1, 0, 2], 3) == [Fraction(4, 3), Fraction(1, 3), Fraction(1, 3)]


def test_no_documents(spark):
    docs = documents(spark, ODD).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(failed_filters(docs), labels).collect() == []
