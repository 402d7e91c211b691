"""Files followed through renames equal a replay of all events in order."""

import random

from logweave.operators.file_history import file_present_paths

SCHEMA = "topic string, partition int, offset long, time long, ugi string, cmd string, src string, dst string, allowed boolean"


def replay(rows):
    rows = sorted({r for r in rows if r[8]}, key=lambda r: (r[3], r[0], r[1], r[2]))
    out = {}
    for i, event in enumerate(rows):
        path, renames = event[6], 0
        for _, _, _, _, _, cmd, src, dst, _ in rows[i:]:
            if path is None or not (path == src or path.startswith(src + "/")) or not src.startswith("/"):
                continue
            if cmd == "delete":
                path = None
            elif cmd == "rename" and dst.startswith("/"):
                path, renames = dst + path[len(src):], renames + 1
        out[event[2]] = (path, renames)
    return out


def check(spark, rows):
    got = file_present_paths(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()
    want = replay(rows)
    assert {r["offset"]: (r["present_path"], r["renames"]) for r in got} == want and len(got) == len(want)


def test_random_histories(spark):
    pick = random.Random(7)
    path = lambda: "/" + "/".join(pick.choice("ab") for _ in range(pick.randint(1, 3)))
    rows = []
    for i in range(160):
        cmd = pick.choice(["open", "open", "create", "rename", "rename", "rename", "delete"])
        src = pick.choice(["a/b", "", "/", "//a", "/a/"]) if i % 20 == 0 else path()
        rows.append(("t", 0, i, pick.randrange(90), "u", cmd, src, "null" if i % 17 == 0 else path(), i % 11 != 0))
    check(spark, rows)


def test_a_directory_that_moves_to_and_fro(spark):
    rows = [("t", 0, 0, 0, "u", "create", "/d/x", "null", True), ("t", 0, 1, 0, "u", "create", "/e/y", "null", True)]
    rows += [("t", 0, i, i, "u", "rename", "/d" if i % 2 else "/e", "/e" if i % 2 else "/d", True) for i in range(3, 10)]
    rows += [("t", 0, i, i, "u", "rename", f"/f{i % 2}", f"/f{(i + 1) % 2}", True) for i in range(10, 30)]
    check(spark, rows)
