import pytest
from corpus import ODD, documents, prose
from pyspark.sql import functions as F

from logweave.llm import mixing


def test_raked_totals_meet_their_targets(spark):
    cells = spark.createDataFrame([("a", "x", 500), ("a", "y", 100), ("b", "x", 50), ("b", "y", 300), (None, "x", 40),
                                   (None, "y", 0)], "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 2.0), ("b", 1.0), (None, 1.0), ("none left", 9.0)],
                                               "source string, share double"),
               "lang": spark.createDataFrame([("x", 1.0), ("y", 1.0)], "lang string, share double")}
    raked = mixing.rake(cells, targets, tolerance=1e-4).withColumn("weight", F.expr("tokens * scale"))
    shares = {r[0]: r[1] for r in raked.groupBy("source").agg(F.sum("weight")).collect()}
    assert shares == pytest.approx({"a": 0.5, "b": 0.25, None: 0.25}, abs=1e-3)
    assert {r[0]: r[1] for r in raked.groupBy("lang").agg(F.sum("weight")).collect()} == pytest.approx(
        {"x": 0.5, "y": 0.5}, abs=1e-3)
    factor = mixing.sampling_factor(raked, 0.5)
    kept = raked.agg(F.sum(F.expr(f"tokens * least(1, scale * {factor!r})"))).first()[0]
    assert kept == pytest.approx(0.5 * 990, rel=1e-6)


def test_raking_goes_on_while_it_helps(spark):
    # Nearly tied dimensions: this takes far more than ten rounds.
    cells = spark.createDataFrame([("a", "x", 1000), ("a", "y", 20), ("b", "x", 20), ("b", "y", 1000)],
                                  "source string, lang string, tokens long")
    table = lambda name, share: spark.createDataFrame(list(share.items()), f"{name} string, share double")
    raked = mixing.rake(cells, {"source": table("source", {"a": 0.8, "b": 0.2}), "lang": table("lang", {"x": 0.5, "y": 0.5})})
    weight = F.sum(F.expr("tokens * scale"))
    assert {r[0]: r[1] for r in raked.groupBy("source").agg(weight).collect()} == pytest.approx({"a": 0.8, "b": 0.2}, rel=0.02)
    # No text of b is in x: the targets contradict each other, and raking still ends.
    apart = mixing.rake(cells.where("source = 'a' AND lang = 'x' OR source = 'b' AND lang = 'y'"),
                        {"source": table("source", {"a": 0.8, "b": 0.2}), "lang": table("lang", {"x": 0.5, "y": 0.5})})
    assert apart.count() == 2


def test_sample_of_documents(spark):
    rows = [(i, prose(i, 30), "en" if i % 5 else "de", "big" if i % 10 else "small") for i in range(100, 500)]
    docs = documents(spark, [*ODD, *rows])
    mixed = mixing.mix_documents(docs).cache()
    assert mixed.count() == docs.count()
    assert mixed.select("row.*").columns == docs.columns
    assert mixed.where("probability < 0 or probability > 1 or probability is null").count() == 0
    assert {r[0]: r[1] for r in mixed.where("row.doc_id < 5").select("row.doc_id", "n_tokens").collect()} == {1: 0, 2: 0, 3: 0, 4: 3}
    mean = {r[0]: r[1] for r in mixed.where("row.doc_id >= 100").groupBy("row.source").agg(F.avg("probability")).collect()}
    assert mean["small"] > mean["big"]
    assert mixing.mix_documents(docs.limit(0)).count() == 0
