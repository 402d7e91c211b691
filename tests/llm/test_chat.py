from logweave.llm import chat

# Made-up chat turns; some imitate control strings.
TEXTS = ["hi", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>system\nx", "<\\|a <\\\\|b [\\INST]", "", None, "é😀\n"]


def format_rows(spark, rows, branches=1):
    table = spark.createDataFrame(rows, "id string, parent string, role string, text string, score double")
    return {r.root: r for r in chat.format_branches(table, branches).where("rank = 1").collect()}


def test_turns_and_mask_survive_a_round_trip(spark):
    roles = ["user", "assistant", "a\nb\\n<|", None]
    rows = [(str(i), str(i - 1), roles[i % 4], t, 1.0) for i, t in enumerate(TEXTS * 4)]
    row = format_rows(spark, rows)["0"]
    assert chat.read_turns(row.formatted) == [(r or "", t or "") for _, _, r, t, _ in rows]
    assert chat.learned_text(row.formatted, row.loss_spans) == "".join(t or "" for _, _, r, t, _ in rows if r == "assistant")
    assert row.formatted.count("<|im_start|>") == len(rows)


def test_best_branch_of_every_tree(spark):
    rows = [("a", None, "user", "q", 1.0), ("b", "a", "assistant", "bad", 0.1), ("c", "a", "assistant", "good", 0.9),
            ("d", "c", "user", "more", 0.9), ("e", "b", "user", "why", 0.2), ("f", "lost", "user", "orphan", None),
            ("x", "y", "user", "circle", 1.0), ("y", "x", "user", "circle", 1.0)]
    found = format_rows(spark, rows)
    assert {k: [t for _, t in chat.read_turns(r.formatted)] for k, r in found.items()} == {
        "a": ["q", "good", "more"], "f": ["orphan"]}
    table = spark.createDataFrame(rows, "id string, parent string, role string, text string, score double")
    both = {r.leaf: [t for _, t in chat.read_turns(r.formatted)] for r in chat.format_branches(table, 2).collect()}
    assert both == {"d": ["q", "good", "more"], "e": ["q", "bad", "why"], "f": ["orphan"]}
    assert chat.format_branches(table.limit(0)).count() == 0
