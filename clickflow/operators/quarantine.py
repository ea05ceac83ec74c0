"""Setting bad rows aside.

Operators mark each row with a nullable ``reason`` column.  Rows without one go
on; the others are written beside the job's output, so no input is lost
silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import workspace

SET_ASIDE = "topic string, partition_id int, msg_offset bigint, reason string"


def write_set_aside(bad: DataFrame, folder: str) -> None:
    """Write messages with a reason, one row each, in place of what the folder held."""
    given = set(bad.columns)
    topic = F.col("topic") if "topic" in given else F.lit(None).cast("string").alias("topic")
    bad.select(topic, "partition_id", "msg_offset", "reason").distinct().write.mode("overwrite").parquet(folder)


def set_aside(marked: DataFrame, job: str) -> DataFrame:
    """Write the messages that have a ``reason`` to the quarantine of a new run
    of ``job`` and give the others."""
    write_set_aside(marked.where(F.col("reason").isNotNull()), f"{workspace.run_dir(marked.sparkSession, job)}/quarantine")
    return marked.where(F.col("reason").isNull()).drop("reason")


def read_set_aside(spark: SparkSession, job: str) -> DataFrame:
    """What all runs of ``job`` in this workspace have set aside."""
    return spark.read.schema(SET_ASIDE).parquet(f"{workspace.base_dir(spark)}/clickflow/{job}-*/quarantine")
