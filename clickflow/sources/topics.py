"""Topics as folders: selecting, publishing and reading back.

Offline, a topic is a folder of Parquet files under a root, one folder per
topic (``topic=<name>``), so that selecting topics prunes whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def whole_name(pattern: str) -> str:
    """A regular expression that must match the entire topic name."""
    return rf"\A(?:{pattern})\z"


def select_topics(df: DataFrame, pattern: str, column: str = "topic") -> DataFrame:
    """Rows whose topic matches ``pattern`` over the whole name (case
    sensitive): 'male-topic' selects male-topic but not female-topic."""
    return df.where(F.col(column).rlike(whole_name(pattern)))


def write_topics(df: DataFrame, root: str, mode: str = "append") -> None:
    """Publish each row (topic, msg_key, msg_value, ...) to the folder of
    the topic named in its ``topic`` column.  Each task writes the topics it
    holds, so a large topic is written by many tasks."""
    df.write.mode(mode).partitionBy("topic").parquet(root)


def read_topics(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Read published topics back (optionally those matching ``pattern``)."""
    df = spark.read.parquet(root)
    return df if pattern is None else select_topics(df, pattern)
