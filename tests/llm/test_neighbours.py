"""Block search equals measuring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm.neighbours import TILE, nearest_in_block, nearest_neighbours


def brute_force(rows, asked, k):
    usable = {}
    for key, vector in rows:
        if key is None or vector is None or any(x is None or not np.isfinite(x) for x in vector) or not any(vector):
            continue
        usable[key] = min(usable.get(key, vector), vector)
    out = []
    for key in sorted(k for k in usable if asked(k)):
        near = sorted((float(np.sqrt(((np.array(usable[key]) - np.array(v)) ** 2).sum())), other)
                      for other, v in usable.items() if other != key and len(v) == len(usable[key]))
        out += [(key, rank, other, distance) for rank, (distance, other) in enumerate(near[:k], 1)]
    return out


@pytest.mark.parametrize("kind", ["float", "double"])
@pytest.mark.parametrize("blocks", [1, 7])
def test_search_equals_all_pairs(spark, kind, blocks):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(400, 9)).astype(np.float32).astype(float)
    vectors[100:220] = vectors[3]  # many copies of one vector
    vectors[230] = vectors[3] * (1 + 2e-7)  # nearly the same
    vectors[240:250] *= 1e3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, None), (505, []), (510, [0.0] * 9), (515, [1.0, None, 2.0]), (520, [float("nan")] * 9),
             (525, [float("inf")] + [1.0] * 8), (None, [1.0] * 9), (530, [1.0, 2.0]), (531, [2.0, 2.0]), (535, [4.0]),
             (5, [9.0] * 9), (10, rows[10][1])]
    rows = [(i, v and np.array(v, float).astype(np.float32 if kind == "float" else float).tolist() if i != 515 else v)
            for i, v in rows]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], f"vec_id long, embedding array<{kind}>, id string, cell int")
    got = nearest_neighbours(table, F.col("vec_id") % 5 == 0, 10, least_blocks=blocks).collect()
    want = brute_force(rows, lambda k: k % 5 == 0, 10)
    got = sorted(tuple(r) for r in got)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r[3] for r in got], [r[3] for r in want], rtol=1e-12, atol=0)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(table, F.lit(True)).collect() == []


def test_blocks_of_several_tiles():
    random = np.random.default_rng(8)
    vectors = np.concatenate([random.normal(c, 0.3, (TILE, 1100)) for c in (0, 0.1, 5)]).astype(np.float32)
    ids = np.arange(len(vectors)) * 3
    asked = np.array([5, TILE + 7, 3 * TILE - 1])
    for name, near in nearest_in_block((ids[asked], vectors[asked]), (ids, vectors), 10):
        apart = np.sqrt(((vectors.astype(float) - vectors[name // 3]) ** 2).sum(1))
        apart[name // 3] = np.inf
        best = np.lexsort((ids, apart))[:10]
        assert [i for _, i in near] == ids[best].tolist()
        assert np.allclose([d for d, _ in near], apart[best], rtol=1e-12)
