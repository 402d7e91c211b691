"""Restart scenario for the audit feed flow.

To exercise a stop and restart the archive's records are first dealt into four
folders (by a hash of the record identity, so copies stay
together).  Two of them are present for the first run; the other two are added
while the flow is stopped, and the flow is restarted on the same checkpoint.
The returned messages are everything the topic received across both runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import scratch_folder
from logweave.sources.records import RECORD_SCHEMA, read_records_stream, table_path
from logweave.streaming import flows as FL

PARTS = 4


def stage_part(spark: SparkSession, base_dir: str, folder: str, part: int) -> None:
    """Write one part of the archive's audit records to ``folder``."""
    records = spark.read.schema(RECORD_SCHEMA).parquet(table_path(base_dir, "audit_log_records"))
    slot = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(PARTS))
    records.where(slot == F.lit(part)).write.parquet(f"{folder}/part{part}")


def audit_feed_resume_after_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The messages of an audit flow that was stopped halfway and restarted."""
    root = scratch_folder(spark, "resume")
    source = f"{root}/in"
    flow = FL.audit_flow("hdfs_audit_test", topic_path=f"{root}/topic")

    def run() -> None:
        stream = read_records_stream(spark, f"{source}/part*", maxFilesPerTrigger=8)
        FL.start_flow(stream, flow, f"{root}/checkpoint", available_now=True,
                      reject_path=f"{root}/rejects").awaitTermination()

    for part in (0, 1):
        stage_part(spark, base_dir, source, part)
    run()
    for part in (2, 3):
        stage_part(spark, base_dir, source, part)
    run()
    return spark.read.parquet(f"{root}/topic").select("topic", "key", "value")
