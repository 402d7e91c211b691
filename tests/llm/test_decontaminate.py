import random
import tracemalloc

from corpus import ODD, documents, prose

from logweave.llm import decontaminate as d


def plain_passages(words, items, window):
    hit, found = set(), set()
    for name, content in items:
        size = min(window, len(content))
        windows = {tuple(content[i:i + size]) for i in range(len(content) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(name)
    return hit, found


def test_automaton_finds_what_a_search_finds():
    pick = random.Random(1)
    for window in (2, 4):
        for _ in range(150):
            items = [(str(i), [pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randint(1, 9))]) for i in range(4)]
            automaton = d.PassageAutomaton(iter(items), window)
            words = [pick.choice([b"a", b"b", b"c", b"x"]) for _ in range(40)]
            bounds, found = automaton.passages(words)
            hit = {w for a, b in zip(bounds[::2], bounds[1::2]) for w in range(a, b)}
            assert (hit, {automaton.ids[i] for i in found}) == plain_passages(words, items, window)


def test_size_of_an_automaton_is_bounded():
    pick = random.Random(2)
    words = [b"word%d" % min(int(pick.paretovariate(0.7)), 30_000) for _ in range(60_000)]
    items = iter([(str(i), words[i:i + 60]) for i in range(0, 60_000, 60)])
    tracemalloc.start()
    first = d.PassageAutomaton(items, 13, 4_000_000)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held <= first.size() < 4_100_000
    assert 0 < len(first.ids) < 1000 and len(first.ids) + sum(1 for _ in items) == 1000


ITEM = prose(3, 20, "one two three four five six seven eight nine ten eleven twelve")


def items_of(spark):
    rows = [("q1", ITEM), ("q2", "Short item!"), ("q3", None), ("q4", " ... "), ("q1", ITEM), (None, "nameless thing")]
    return spark.createDataFrame(rows, "item_id string, text string")


def test_blocks_of_items_give_the_same_passages(spark):
    docs = documents(spark, [*ODD, (30, prose(4, 50) + " " + ITEM.upper() + ". short, item; nameless thing", "en", "a")])
    results = [sorted(map(str, d.find_passages(docs, items_of(spark), ["doc_id"], block_bytes=n).collect()))
               for n in (1_000_000, 1)]
    assert results[0] == results[1]
    row = d.find_passages(docs, items_of(spark), ["doc_id"]).where("row.doc_id = 30").first()
    assert (row.n_words, row.n_hit, row.passages, row.item_ids) == (74, 24, [50, 74], ["q1", "q2"])


def test_passages_are_cut_and_clean_documents_stay(spark):
    before, after = prose(5, 40), prose(6, 40)
    rows = [*ODD, (30, f"{before} {ITEM}, {after}", "en", "a"), (31, ITEM, "en", "a"),
            (32, prose(7, 600) + " " + ITEM, "en", "a")]
    docs = documents(spark, rows)
    left = d.remove_passages(docs, items_of(spark))
    assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[30] == f"{before} \n, {after}"
    assert 31 not in texts and texts[32] == rows[-1][1]
    assert left.count() == len(rows) - 1
    assert d.remove_passages(docs.limit(0), items_of(spark)).count() == 0
    assert d.remove_passages(docs, items_of(spark).limit(0)).count() == len(rows)
