"""Broker topics as Spark DataFrames.

A topic dump holds one row per broker message: ``topic``, ``partition_id``,
``msg_offset``, ``broker_time``, ``msg_key`` and ``msg_value``.  The same
shape comes from three places: a Parquet table (batch), a directory of
Parquet files that grows over time (file stream) and a Kafka topic (stream).
``(topic, partition_id, msg_offset)`` identifies a message; a redelivered
message repeats that identity with identical content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_ID = ["topic", "partition_id", "msg_offset"]

# Arrival order of messages: broker time, then partition, then offset.
ARRIVAL_ORDER = ["broker_time", "partition_id", "msg_offset"]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Decoding a topic is CPU-bound and row-local.  A large dump has far more
    splits than task slots; a small one, with few row groups, is dealt out to
    all slots first.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    slots = spark.sparkContext.defaultParallelism
    return df.repartition(slots) if name.startswith("log_") and df.rdd.getNumPartitions() < slots else df


def unique_messages(df: DataFrame) -> DataFrame:
    """Drop redelivered copies: keep one row per topic, partition and offset.

    Copies of a message are identical rows, and so is anything computed
    from them row by row, so a row-level ``distinct`` removes exactly the
    copies.  It plans as a hash aggregate with a map-side pre-aggregation,
    unlike a keyed ``dropDuplicates`` whose ``first()`` buffers over strings
    force a sort-based aggregate.  Apply it after narrowing to the columns a
    query needs, so the shuffle carries only those.  Producer retries (equal
    text at another offset) are distinct messages and stay.
    """
    return df.distinct()


def arrival_ms(ts: Column | str = "broker_time") -> Column:
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def as_records(df: DataFrame) -> DataFrame:
    """Rename a message table to the broker-record view: topic, key, value,
    arrival, partition, seq."""
    return df.select(
        F.col("topic"),
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.col("broker_time").alias("arrival"),
        F.col("partition_id").alias("partition"),
        F.col("msg_offset").alias("seq"),
    )


def read_log(
    df: DataFrame,
    starting: str = "earliest",
    start_time=None,
) -> DataFrame:
    """Read a topic dump as broker records.

    ``starting='earliest'`` returns every message once; ``'latest'`` returns
    only messages that arrived after ``start_time``, as a consumer that joins
    at the end of the topic at that time would see them.  Works the same on a
    batch or a streaming DataFrame.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError(f"starting must be 'earliest' or 'latest', not {starting!r}")
    if starting == "latest":
        if start_time is None:
            raise ValueError("starting='latest' needs a start_time")
        df = df.where(F.col("broker_time") > F.lit(start_time).cast("timestamp"))
    if df.isStreaming:
        df = first_deliveries(df)
    else:
        df = unique_messages(df)
    return as_records(df)


def first_deliveries(df: DataFrame) -> DataFrame:
    """Drop redelivered copies from a stream, however late or out of order its
    messages come.

    A watermark would bound the state but also drop late messages that were
    never seen before, so the identity of every message is kept.  Use the
    RocksDB state store for long-running topics.
    """
    return df.dropDuplicates(MESSAGE_ID)


def stream_dump(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """A growing directory of Parquet topic dumps as a stream of messages."""
    return (
        spark.readStream.schema(LOG_SCHEMA)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .parquet(path)
    )


def kafka_messages(df: DataFrame) -> DataFrame:
    """Normalise a Kafka source DataFrame (``spark.read[Stream].format('kafka')``)
    to the message shape used throughout the library."""
    return df.select(
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("topic"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str | None = None,
    pattern: str | None = None,
    starting_offsets: str = "earliest",
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic (or a whole-name pattern) as a message stream.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if pattern is not None:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", topic or "web-log-topic")
    reader = reader.option("startingOffsets", starting_offsets)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return kafka_messages(reader.load())
