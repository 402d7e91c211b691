"""Record-level queries over an archive folder: each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import envelopes as E
from logweave.operators import records as R
from logweave.operators import validation as V
from logweave.plans.tables import AUDIT, JMX, SERVICE, envelopes, records, routes
from logweave.sources.records import RECORD_TABLES, read_topics as read_topic_records, table_path

def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def all_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three record tables as one record table (topics never overlap).

    """
    return _union([records(spark, base_dir, t) for t in RECORD_TABLES])


def read_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of every configured topic, as one subscription per table delivers them."""
    topics = sorted({t for t, _ in E.route_pairs(routes(spark, base_dir))})
    return _union([read_topic_records(spark, topics, path=table_path(base_dir, t))
                   for t in RECORD_TABLES])


def decode_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes of all three record tables."""
    return _union([envelopes(spark, base_dir, t) for t in RECORD_TABLES])


def only_log_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service-log envelopes of topics containing _log."""
    return E.only_log_topics(envelopes(spark, base_dir, SERVICE))


def only_audit_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit envelopes from the live hdfs-audit.log file."""
    return E.only_audit_file(envelopes(spark, base_dir, AUDIT))


def only_metric_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric envelopes from data-node metrics files."""
    return E.only_metric_files(envelopes(spark, base_dir, JMX))


def route_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes of all tables labelled with their family from the topic configuration."""
    env = _union([envelopes(spark, base_dir, t) for t in RECORD_TABLES])
    return E.route_families(env, routes(spark, base_dir)).select(
        "topic", "partition", "offset", "family", "message", "host", "path")


def dedup_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records of the three record tables."""
    return R.dedup_records(all_records(spark, base_dir))


def resent_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values resent under new offsets, over the three record tables."""
    return R.resent_records(all_records(spark, base_dir))


def offset_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset ranges and gaps per topic and partition of the three record tables."""
    return R.offset_coverage(all_records(spark, base_dir))


def validate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejects of all three flows."""
    return V.validate_records(records(spark, base_dir, SERVICE), records(spark, base_dir, AUDIT),
                              records(spark, base_dir, JMX))


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per topic and reason with first and last arrival."""
    rejects = V.validate_records(records(spark, base_dir, SERVICE), records(spark, base_dir, AUDIT),
                                 records(spark, base_dir, JMX), with_arrival=True)
    return V.reject_summary(rejects)
