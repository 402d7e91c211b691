"""Prepare a corpus of documents for language-model training.

``run`` reads ``documents.parquet`` and applies the stages in order; each is
written to shared storage and read back before the next one starts:

1. language: drop documents in no known language;
2. near duplicates: keep one document of each group;
3. benchmark: cut passages of benchmark items;
4. secrets: replace credentials by a mark;
5. mixture: sample documents so that sources, languages and topics even out.

Every stage returns the columns of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm import decontaminate, language, mixing, secret_scan, simhash
from logweave.llm.texts import keep
from logweave.sources.records import table_path


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that are written in one of the corpus's languages."""
    return language.keep_known_languages(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without the passages of ``benchmark.parquet`` that contaminate them."""
    return decontaminate.remove_passages(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with their credentials replaced."""
    return secret_scan.redact_secrets(docs)


def balanced_sample(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """A sample with even shares of sources, languages and topics."""
    return mixing.mix_documents(docs).where("chosen").select("row.*")


STAGES = [
    ("language", known_languages),
    ("near duplicates", distinct_documents),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("mixture", balanced_sample),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of ``base_dir`` after all stages."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
