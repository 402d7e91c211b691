r"""Chat formatting from reply trees.

Messages point to the message they answer, so a thread is a tree and every path
from its root to a leaf is one conversation.  Self-joins over doubling
distances find each message's root, depth and path score in a number of rounds
that grows with the logarithm of the longest path.  The best-scored branches of
each tree are then written out, one formatted conversation per branch:

    <|im_start|>role
    text<|im_end|>

Control strings inside texts are escaped with a backslash, reversibly.  The
loss mask covers assistant texts.

A null text or role is empty.  A message that answers an unknown one starts a
tree of its own; messages that answer each other in a circle have no root and
are left out.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.texts import keep, score_texts

START, END = "<|im_start|>", "<|im_end|>"
# What opens a control string in common chat templates, with any backslashes already there.
CONTROL = r"([<\[])(\\*)(?=\||/|s>|INST\])"
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/|s>|INST\])")
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.S)


def escaped(column):
    """Column: the text with every control string broken by one more backslash."""
    return F.regexp_replace(column, CONTROL, r"$1\\$2")


def restored(text: str) -> str:
    """The text before escaping."""
    return ESCAPED.sub(r"\1\2", text)


def escaped_role(column):
    """Column: the role on one line, with backslashes doubled, and without control strings."""
    return escaped(F.replace(F.replace(column, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def restored_role(role: str) -> str:
    """The role before escaping."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], restored(role))


def branch_ends(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Root, depth and path score of every message, and its ancestors at distances 1, 2, 4, ...

    ``messages`` has ``id`` (unique), ``parent`` and ``score``.
    """
    known = messages.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    paths = keep(messages.join(known, "parent", "left").select(
        "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.col("id").alias("root"),
        F.lit(0).cast("long").alias("depth"), F.coalesce("score", F.lit(0.0)).alias("total")), "reply-paths")
    finished, open_paths = paths.where("up is null"), paths.where("up is not null")
    jumps, left = [], None
    while True:
        before, left = left, open_paths.count()
        if left == 0 or left == before:  # only circles never get shorter
            return finished.drop("up"), jumps
        jumps.append(open_paths.select("id", "up"))
        above = finished.unionByName(open_paths).select(
            F.col("id").alias("up"), F.col("up").alias("next"), F.col("root").alias("up_root"),
            F.col("depth").alias("up_depth"), F.col("total").alias("up_total"))
        # Only paths that have not reached their root take part in the next round.
        moved = keep(open_paths.join(above, "up").select(
            "id", F.col("next").alias("up"), F.col("up_root").alias("root"),
            (F.col("up_depth") + 2 ** (len(jumps) - 1)).alias("depth"),
            (F.col("total") + F.col("up_total")).alias("total")), "reply-paths")
        finished, open_paths = finished.unionByName(moved.where("up is null")), moved.where("up is not null")


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every tree, each as one conversation.

    ``messages`` has ``id`` (unique), ``parent``, ``role``, ``text`` and
    ``score``.  A path's rank is its mean score, then its length, then its last
    id.  Returns ``root``, ``leaf``, ``rank``, ``formatted`` and ``loss_spans``
    (flat bounds in code points of the texts to learn from).
    """
    paths, jumps = branch_ends(messages.select("id", "parent", "score"))
    answered = messages.select(F.col("parent").alias("id"))
    best = Window.partitionBy("root").orderBy(F.desc(F.col("total") / (F.col("depth") + 1)), F.desc("depth"), "id")
    chosen = (paths.join(answered, "id", "left_anti").withColumn("rank", F.row_number().over(best))
              .where(F.col("rank") <= branches))
    # Ancestors at every distance: each round adds those further up by half the last step.
    members = keep(chosen.select(F.col("id").alias("leaf"), "root", "rank", "id", "depth"), "reply-branches")
    for power in reversed(range(len(jumps))):
        further = members.join(jumps[power], "id").select(
            "leaf", "root", "rank", F.col("up").alias("id"), (F.col("depth") - 2 ** power).alias("depth"))
        members = members.unionByName(keep(further, "reply-branches"))
    turn = F.struct("depth", escaped_role(F.coalesce("role", F.lit(""))).alias("role"),
                    escaped(F.coalesce("text", F.lit(""))).alias("text"))
    turns = (members.join(messages.select("id", "role", "text"), "id").groupBy("root", "leaf", "rank")
             .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    written = F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"],
                                                      F.lit(END + "\n")))
    begin = F.lit(0).cast("long")
    # Walk over the turns with the place reached so far and the spans found.
    spans = F.aggregate(
        "turns", F.struct(begin.alias("at"), F.array().cast("array<bigint>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["role"]) + F.length(t["text"]) + len(START + END) + 2).alias("at"),
            F.when(t["role"] == "assistant", F.concat(done["spans"], F.array(
                done["at"] + len(START) + F.length(t["role"]) + 1,
                done["at"] + len(START) + F.length(t["role"]) + 1 + F.length(t["text"]))))
            .otherwise(done["spans"]).alias("spans")), lambda done: done["spans"])
    return turns.select("root", "leaf", "rank", F.array_join(written, "").alias("formatted"),
                        spans.alias("loss_spans"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(restored_role(role), restored(text)) for role, text in TURN.findall(formatted)]


def learned_text(formatted: str, loss_spans: list[int]) -> str:
    """All text under the loss mask, as it was before escaping."""
    return "".join(restored(formatted[a:b]) for a, b in zip(loss_spans[::2], loss_spans[1::2], strict=True))


def read_back(conversations: DataFrame, digest, fields: dict[str, str], carry=None) -> DataFrame:
    """Columns that ``digest(turns, learned, formatted)`` makes from each formatted conversation."""

    def read(row: dict) -> tuple:
        return digest(read_turns(row["formatted"]), learned_text(row["formatted"], row["loss_spans"]),
                      row["formatted"])

    return score_texts(conversations, lambda: read, fields, carry, F.struct("formatted", "loss_spans"))
