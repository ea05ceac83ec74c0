"""Queries over the output topics: envelope checks, unwrapping, schema
census, volumes, sink loading and topic I/O."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import workspace
from clickflow.functions import json as J
from clickflow.operators import envelopes as E
from clickflow.operators import erasure
from clickflow.operators import sequence as S
from clickflow.operators import sinks as K
from clickflow.sources import broker as B
from clickflow.sources import topics as T

EXIT_TOPIC = "exit-event-topic"

# Reference SQL (DuckDB, tables as views) for the default topic selection.
SELECTED_TOPICS_SQL = """
SELECT DISTINCT topic, partition_id, msg_offset
FROM log_envelopes
WHERE regexp_full_match(topic, 'female-topic|male-topic')
"""


def envelope_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output-topic messages, redelivered copies dropped."""
    return B.unique_messages(B.load_table(spark, data_dir, "log_envelopes"))


def parsed_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output-topic messages with their envelope parsed and checked."""
    return E.parse(envelope_messages(spark, data_dir))


def envelope_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes that are malformed or disagree with their schema, with the
    first reason."""
    return (
        parsed_envelopes(spark, data_dir)
        .where(F.col("env_reason").isNotNull())
        .select("topic", "partition_id", "msg_offset", F.col("env_reason").alias("reason"))
    )


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed values of every described field of every valid envelope."""
    vals = E.payload_values(
        parsed_envelopes(spark, data_dir)
        .where(F.col("env_reason").isNull())
        .select("topic", "partition_id", "msg_offset", "payload")
    )
    kind, v = F.col("kind"), F.col("value")
    typ = (
        F.when(kind == "string", "string")
        .when(kind == "boolean", "boolean")
        .when(kind == "number", "double")
        .otherwise("json")
    )
    return vals.select(
        "topic",
        "partition_id",
        "msg_offset",
        "field",
        typ.alias("type"),
        F.when(kind == "string", F.variant_get(v, "$", "string")).alias("str_value"),
        F.when(kind == "number", F.try_variant_get(v, "$", "double")).alias("num_value"),
        F.when(kind == "boolean", F.variant_get(v, "$", "boolean")).alias("bool_value"),
        F.when(kind.isin("object", "array"), F.col("value_json")).alias("json_value"),
    )


def envelope_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct embedded schemas per topic with message counts and first and
    last broker time."""
    return (
        parsed_envelopes(spark, data_dir)
        .where(F.col("descriptors").isNotNull())
        .groupBy("topic", E.signature(F.col("descriptors"), F.col("schema_name")).alias("signature"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )


def topic_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, distinct keys, bytes and tombstones per topic and hour."""
    return (
        envelope_messages(spark, data_dir)
        .groupBy("topic", F.date_trunc("hour", "broker_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("msg_key").alias("keys"),
            F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).cast("bigint").alias("bytes"),
            F.count_if(F.col("msg_value").isNull()).alias("tombstones"),
        )
    )


def _catalog(spark, data_dir) -> DataFrame:
    return B.load_table(spark, data_dir, "sink_catalog").distinct()


def sink_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope fields that cannot load into their existing sink table."""
    catalog = _catalog(spark, data_dir)
    tables = catalog.select(F.col("table_name").alias("topic")).distinct()
    envs = parsed_envelopes(spark, data_dir).join(F.broadcast(tables), "topic", "left_semi")
    return K.conflicts(envs, catalog).select(
        "table_name", "field", "kind", "column_name", "column_type", "reason", "messages"
    )


def sink_load_job(spark: SparkSession, data_dir: str, pattern: str = "female-topic|male-topic") -> DataFrame:
    """Load envelopes of topics matching ``pattern`` into their tables; the
    loaded rows, one per message and table column."""
    envs = T.select_topics(parsed_envelopes(spark, data_dir), pattern)
    catalog = T.select_topics(_catalog(spark, data_dir), pattern, column="table_name")
    out = workspace.run_dir(spark, "sink_load_job")
    K.load(envs, catalog, out)
    return K.read_values(spark, out)


def append_table(spark: SparkSession, data_dir: str, topic: str = "male-topic") -> DataFrame:
    """Load one topic into a new keyless table created on first load."""
    envs = parsed_envelopes(spark, data_dir).where(F.col("topic") == F.lit(topic))
    out = workspace.run_dir(spark, "append_table")
    K.load(envs, None, out, case_clash=False)
    return K.read_values(spark, out)


def evolve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final columns of every sink table after loading all envelopes hour by
    hour, with the hour that added each new column."""
    out = workspace.run_dir(spark, "evolve_table")
    K.load(parsed_envelopes(spark, data_dir), _catalog(spark, data_dir), out)
    return K.read_columns(spark, out).select(
        "table_name",
        "column_name",
        "column_type",
        "position",
        F.date_trunc("hour", "added_at").alias("added_hour"),
    )


def sink_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every sink table so that all readable records fit, those that a
    load sets aside included.  One row per record and column of its table."""
    base = workspace.run_dir(spark, "sink_rebuild_job")
    K.rebuild(envelope_messages(spark, data_dir), _catalog(spark, data_dir), base)
    return K.read_values(spark, K.current(spark, base), "column_type").select("table_name", "partition_id", "msg_offset", "column_name", "column_type", "value")


def exit_topic_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published exits whose key differs from the payload Uid, or whose user
    exited less than 101 s before (arrival order)."""
    envs = (
        parsed_envelopes(spark, data_dir)
        .where((F.col("topic") == EXIT_TOPIC) & F.col("env_reason").isNull())
        .withColumn("uid", J.as_text(J.lookup(J.field_map("payload"), "Uid")))
        .select("partition_id", "msg_offset", "broker_time", "msg_key", "uid")
        .withColumn("arrival_ms", F.unix_millis("broker_time"))
    )
    order = ["broker_time", "partition_id", "msg_offset"]
    with_prev = S.prev_value(envs, "uid", order, "arrival_ms", "prev_ms", "arrival_ms")
    problem = F.when(
        F.col("msg_key").isNull() | ~F.col("msg_key").eqNullSafe(F.col("uid")), F.lit("key_mismatch")
    ).when(F.col("prev_ms") > F.col("arrival_ms") - 101000, F.lit("too_soon"))
    return (
        with_prev.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("partition_id", "msg_offset", "msg_key", "uid", "problem")
    )


def select_topics(spark: SparkSession, data_dir: str, pattern: str = "female-topic|male-topic") -> DataFrame:
    """Messages whose topic matches ``pattern`` over the whole name."""
    messages = T.select_topics(B.load_table(spark, data_dir, "log_envelopes"), pattern)
    return B.unique_messages(messages.select("topic", "partition_id", "msg_offset"))


def write_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every envelope to a location per topic, then read all topics
    back."""
    out = workspace.run_dir(spark, "write_topics")
    T.write_topics(envelope_messages(spark, data_dir), out)
    return T.read_topics(spark, out).select("topic", "msg_key", "msg_value")


def erase_users_job(spark: SparkSession, data_dir: str, ids: Sequence[str] = ("987654321",)) -> DataFrame:
    """Erase users from the click topic and all output topics: every topic is
    written anew without the messages that name them.  Gives what was erased."""
    messages = B.load_table(spark, data_dir, "log_messages").unionByName(B.load_table(spark, data_dir, "log_envelopes"))
    erased = workspace.checkpointed(erasure.messages_naming(messages, ids))
    erasure.write_without(messages, erased, f"{workspace.run_dir(spark, 'erase_users_job')}/topics")
    return erased


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition of both dumps: offset range, messages, gaps,
    redelivered copies, broker time range and out-of-order messages."""
    both = B.load_table(spark, data_dir, "log_messages").unionByName(B.load_table(spark, data_dir, "log_envelopes"))
    ids = both.select("topic", "partition_id", "msg_offset", "broker_time")
    rows = ids.groupBy("topic", "partition_id").agg(F.count(F.lit(1)).alias("rows"))
    msgs = ids.distinct().withColumn("tp", F.concat_ws("\u0000", "topic", F.col("partition_id").cast("string")))
    # Latest broker time among lower offsets; offsets bucket the partition.
    seq = S.max_before(msgs, "tp", ["msg_offset"], "broker_time", "max_before", "msg_offset", bucket_ms=100_000)
    per = seq.groupBy("topic", "partition_id").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("broker_time").alias("first_time"),
        F.max("broker_time").alias("last_time"),
        F.count_if(F.col("broker_time") < F.col("max_before")).alias("out_of_order"),
    )
    return per.join(rows, ["topic", "partition_id"]).select(
        "topic",
        "partition_id",
        "first_offset",
        "last_offset",
        "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("gaps"),
        (F.col("rows") - F.col("messages")).alias("copies"),
        "first_time",
        "last_time",
        "out_of_order",
    )
