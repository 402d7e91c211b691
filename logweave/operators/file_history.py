"""Where is the file now that an audit event touched?  Follows files through renames and deletes.

A file at some path is next changed by the first later rename or delete of that
path or of a directory above it.  The path and that change together make a
place in the file's history: whoever is at the path before the change goes on
the same way.  Each place leads to the next one, which often belongs to other
events as well; only places that no event mentions are added, round by round,
such as those of a file whose directory moves several times.  The ends are then
found by doubling: every round makes each place lead twice as far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.records import IDENTITY
from logweave.operators.sequence import with_latest
from logweave.session import write_through

SLICE = 1 << 17


def path_and_above(path: str):
    """The path itself and the directories above it: the path cut before each of its slashes."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def next_changes(places: DataFrame, changes: DataFrame) -> DataFrame:
    """``path, after, change``: the first change later than ``after`` that acts on ``path``, if any.

    Looks up each path and the directories above it among the changes' sources.
    A directory's rows are scanned in slices of time, latest first.
    """
    asked = (places.distinct().select("path", "after", F.explode(path_and_above("path")).alias("src"))
             .join(changes.select("src").distinct(), "src", "left_semi"))
    rows = asked.select("src", "path", "after", (-2 * F.col("after") - 1).alias("back"), F.lit(None).cast("bigint").alias("value")).union(
        changes.select("src", F.lit(None), F.lit(None), (-2 * F.col("id")).alias("back"), (-F.col("id")).alias("value")))
    found = with_latest(rows, ["src"], ["back"], F.floor(F.col("back") / F.lit(SLICE)), "value")
    return (found.where(F.col("path").isNotNull() & F.col("latest").isNotNull())
            .groupBy("path", "after").agg(F.min(-F.col("latest")).alias("change")))


def steps_from(places: DataFrame, changes: DataFrame) -> DataFrame:
    """What happens at each place ``path, change``: the new path (NULL if deleted) and the change after it."""
    acted = places.join(changes.withColumnRenamed("id", "change"), "change").select(
        "path", "change", "renamed", F.when(
            F.col("renamed"), F.concat("dst", F.substring("path", F.length("src") + 1, F.lit(2147483647)))).alias("to_path"))
    after = next_changes(acted.where("renamed").select(F.col("to_path").alias("path"), F.col("change").alias("after")), changes)
    return acted.join(after.select(F.col("path").alias("to_path"), F.col("after").alias("change"),
                                   F.col("change").alias("to_change")), ["to_path", "change"], "left").select(
        "path", "change", "to_path", "to_change", F.col("renamed").cast("bigint").alias("renames"))


def file_present_paths(audit: DataFrame) -> DataFrame:
    """Every permitted event with the ``present_path`` of the file it touched, and how many ``renames`` led there.

    ``present_path`` is NULL once the file was deleted.  An event acts on its
    own file, too.  Events that use a name after the file was renamed concern
    another file.  Copies of a record count once.
    """
    kept = (audit.where("allowed").select(*IDENTITY, "time", "ugi", "cmd", "src", "dst").dropDuplicates(IDENTITY)
            .orderBy("time", *IDENTITY).withColumn("id", F.monotonically_increasing_id()))
    events = write_through(kept, "file-events")
    renamed = F.col("cmd") == F.lit("rename")
    changes = events.where(F.col("src").startswith("/") & ((F.col("cmd") == F.lit("delete"))
                                                           | (renamed & F.col("dst").startswith("/")))
                           ).select("id", "src", "dst", renamed.alias("renamed"))
    started = write_through(events.join(next_changes(
        events.select(F.col("src").alias("path"), (F.col("id") - 1).alias("after")), changes
    ).select(F.col("path").alias("src"), (F.col("after") + 1).alias("id"), "change"), ["src", "id"], "left"), "file-starts")

    steps = write_through(steps_from(started.where("change IS NOT NULL").select(
        F.col("src").alias("path"), "change").distinct(), changes), "file-steps")
    fresh = steps
    while True:
        reached = fresh.where("to_change IS NOT NULL").select(F.col("to_path").alias("path"), F.col("to_change").alias("change"))
        missing = write_through(reached.distinct().join(steps, ["path", "change"], "left_anti"), "file-places")
        if missing.isEmpty():
            break
        fresh = write_through(steps_from(missing, changes), "file-steps")
        steps = steps.union(fresh)
    while not steps.where("to_change IS NOT NULL").isEmpty():
        ahead = steps.select(F.col("path").alias("to_path"), F.col("change").alias("to_change"), F.col("to_path").alias("far_path"),
                             F.col("to_change").alias("far_change"), F.col("renames").alias("more"))
        moved = F.col("more").isNotNull()
        steps = write_through(steps.join(ahead, ["to_path", "to_change"], "left").select(
            "path", "change", F.when(moved, F.col("far_path")).otherwise(F.col("to_path")).alias("to_path"),
            F.when(moved, F.col("far_change")).alias("to_change"),
            (F.col("renames") + F.coalesce("more", F.lit(0))).alias("renames")), "file-steps")
    ends = steps.select(F.col("path").alias("src"), "change", "to_path", "renames")
    return started.join(ends, ["src", "change"], "left").select(
        *IDENTITY, "time", "ugi", "cmd", "src",
        F.when(F.col("change").isNull(), F.col("src")).otherwise(F.col("to_path")).alias("present_path"),
        F.coalesce("renames", F.lit(0)).cast("bigint").alias("renames"))
