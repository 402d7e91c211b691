"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, base_dir)``; ``base_dir`` holds
``documents.parquet`` (``doc_id, text, lang, source``), ``labels.parquet``
(``doc_id, quality, toxic``) and ``benchmark.parquet`` (``item_id, text``).
Results have one row per document.  Rows that are held out of a model's
training are marked, so its quality can be measured on them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm import (
    decontaminate,
    filter_audit,
    importance,
    language,
    lattice,
    mixing,
    neighbours,
    quality,
    secret_scan,
    simhash,
    toxicity,
)
from logweave.llm.chat import format_branches, read_back
from logweave.llm.texts import held_out, only_ids
from logweave.sources.records import table_path


def table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table."""
    return spark.read.parquet(table_path(base_dir, name)).select(*columns)


def sha256(joined: Column) -> Column:
    return F.sha2(joined.cast("binary"), 256)


def subword_likelihood(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Log probability of every document under the subword lattice, beside a plain word model."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, base_dir, "documents", "doc_id", "text").withColumns({
        "held_out": held_out("doc_id", 5, 1), "trained": ~held_out("doc_id", 5, 1)})
    return lattice.score_documents(docs, "trained", path, ["doc_id", "held_out"]).select(
        "row.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from labelled ones."""
    docs = table(spark, base_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", held_out("doc_id", 4, 2))
    model = language.learn_centroids(docs.where(~F.col("held_out")), "lang")
    return language.nearest_labels(docs, model, ["doc_id", "held_out"]).select(
        "row.*", F.col("nearest").alias("lang_pred"), F.col("similarity").alias("score"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    docs = table(spark, base_dir, "documents", "doc_id", "text")
    items = table(spark, base_dir, "benchmark", "item_id", "text")
    found = decontaminate.find_passages(docs, items, ["doc_id"])
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from weak voters."""
    docs = table(spark, base_dir, "documents", "doc_id", "text").withColumn("held_out", held_out("doc_id", 4, 2))
    labels = table(spark, base_dir, "labels", "doc_id", "toxic").where(~held_out("doc_id", 4, 2))
    rated = toxicity.rate_toxicity(docs, docs.where(~F.col("held_out")), labels, ["doc_id", "held_out"])
    return rated.select("row.*", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from labelled ones."""
    docs = table(spark, base_dir, "documents", "doc_id", "text").withColumn("held_out", held_out("doc_id", 3, 1))
    labels = table(spark, base_dir, "labels", "doc_id", "quality").where(~held_out("doc_id", 3, 1))
    rated = quality.rate_quality(docs, labels, ["doc_id", "held_out"])
    return rated.select("row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length and repetition figures of every document, and whether it reads like trusted texts.

    The trusted texts are all documents labelled as good.
    """
    docs = table(spark, base_dir, "documents", "doc_id", "text")
    good = table(spark, base_dir, "labels", "doc_id", "quality").where("quality = 1")
    rated = importance.rate_documents(docs, only_ids(docs, good, "doc_id"), ["doc_id"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rated.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & F.col("alike")).alias("kept"), "likeness")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sample of the documents that evens out sources, languages and topics."""
    docs = table(spark, base_dir, "documents", "doc_id", "text", "lang", "source")
    return mixing.mix_documents(docs, ["doc_id", "source", "lang"]).select(
        "row.*", "topic", "n_tokens", "probability", "chosen")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document, as kinds and code-point spans."""
    found = secret_scan.find_secrets(table(spark, base_dir, "documents", "doc_id", "text"), ["doc_id"])
    spans = F.transform(F.arrays_zip("kinds", "starts", "ends"),
                        lambda x: F.concat_ws(":", x["kinds"], x["starts"], x["ends"]))
    plain = F.filter(spans, lambda x: F.split_part(x, F.lit(":"), F.lit(1)).isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("kinds", lambda k: k == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", count("assign"), count("access"), count("hex"),
                        sha256(F.array_join(plain, ",")).alias("base_sha256"), F.array_join(spans, ",").alias("spans"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(table(spark, base_dir, "documents", "doc_id", "text"), carry=["doc_id"])
    return groups.select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove in every order, per language, and each filter's Shapley value."""
    failed = filter_audit.failed_filters(table(spark, base_dir, "documents", "doc_id", "text", "lang"))
    return filter_audit.audit_filters(failed, table(spark, base_dir, "labels", "doc_id", "quality", "toxic"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    return neighbours.nearest_neighbours(table(spark, base_dir, "embeddings", "vec_id", "embedding"),
                                         F.col("vec_id") % 100 == 0)


def replies(conversations: DataFrame) -> DataFrame:
    """Messages of a reply tree from rows ``conv_id, turn, role, text``: each answers the one before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    return (conversations.select("conv_id", "turn", "role", "text")
            .withColumn("place", F.row_number().over(order))
            .select(F.concat_ws(":", name, "place").alias("id"),
                    F.concat_ws(":", name, F.col("place") - 1).alias("parent"),
                    "role", "text", F.lit(1.0).alias("score")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training, as digests of what can be read back from the output."""

    def digest(turns: list, learned: str, formatted: str) -> tuple:
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        return (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                hashlib.sha256(learned.encode()).hexdigest(), len(formatted))

    fields = {"n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string",
              "formatted_chars": "long"}
    return read_back(format_branches(replies(conversations)), digest, fields, ["root"]).select(
        F.split_part("row.root", F.lit(":"), F.lit(1)).try_cast("long").alias("conv_id"), *fields)
