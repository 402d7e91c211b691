"""The whole corpus pipeline over small tables, and over none."""

import tempfile

from corpus import ODD, documents, prose

import corpus_pipeline


def test_pipeline(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    words = " ".join(f"{a}{b}" for a in ("stone", "river", "morning", "house") for b in ("", "s", "like", "less", "wards"))
    item = prose(999, 30, words)
    password = "password = hunter2hunter2"  # made up for the test
    rows = [(100 + i, prose(i, 80, words), "en", "ab"[i % 2]) for i in range(40)]
    rows += [(200, rows[0][1], "en", "a"), (201, prose(201, 80, words) + " " + item, "en", "b"),
             (202, prose(202, 80, words) + " " + password, "en", "b")]
    documents(spark, [*ODD, *rows]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id: r.text for r in left.collect()}
    assert left.columns == docs.columns and kept
    assert set(kept) <= {r.doc_id for r in docs.collect()} - {1, 2, 3, 4}
    assert not {100, 200} <= set(kept)
    assert all(item not in text and "hunter2" not in text for text in kept.values())

    empty = tempfile.mkdtemp(prefix="corpus-")
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
