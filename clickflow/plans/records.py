"""Record-level views of the click topic: decode, encode, field reads,
quarantine and profiling.  Each function takes the folder holding the tables
and returns a DataFrame; nothing is collected to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow import workspace
from clickflow.functions import json as J
from clickflow.operators import records as R
from clickflow.operators.quarantine import SET_ASIDE, write_set_aside
from clickflow.sources import broker as B


def click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click topic with redelivered copies dropped."""
    return B.unique_messages(B.load_table(spark, data_dir, "log_messages"))


def click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable click records, one per message."""
    return R.records(click_messages(spark, data_dir))


def set_aside_unusable(spark: SparkSession, data_dir: str, job: str, *required: str) -> DataFrame:
    """Write the messages that can't be decoded or lack a required field, with
    the first reason, to the quarantine of a new run of ``job``, and read them
    back.  The few bad ones are picked before copies are dropped, so this
    shuffles next to nothing."""
    folder = f"{workspace.run_dir(spark, job)}/quarantine"
    marked = R.decode_messages(B.load_table(spark, data_dir, "log_messages")).withColumn("reason", R.first_failure("rec", required))
    write_set_aside(marked.where(F.col("reason").isNotNull()), folder)
    return spark.read.schema(SET_ASIDE).parquet(folder)


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record and distinct top-level key, in order, with its
    JSON kind and value text; other messages are set aside."""
    set_aside_unusable(spark, data_dir, "decode_json")
    return (
        click_records(spark, data_dir)
        .select("partition_id", "msg_offset", F.explode("fields").alias("f"))
        .select(
            "partition_id",
            "msg_offset",
            F.col("f.pos").alias("pos"),
            F.col("f.field").alias("field"),
            F.col("f.kind").alias("kind"),
            J.value_json(F.col("f")).alias("value"),
        )
    )


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record written back as compact JSON in its original key order."""
    return click_records(spark, data_dir).select("partition_id", "msg_offset", J.encode("fields").alias("json"))


def _field_read(spark, data_dir, job, name, reader, out_col) -> DataFrame:
    set_aside_unusable(spark, data_dir, job, name)
    recs = click_records(spark, data_dir).where(J.has_field("fields", name))
    return recs.select("partition_id", "msg_offset", reader(name).alias(out_col))


def extract_text(spark: SparkSession, data_dir: str, name: str = "gender") -> DataFrame:
    """Field ``name`` read as text; records lacking it are set aside."""
    return _field_read(spark, data_dir, "extract_text", name, R.text_of, "text")


def extract_long(spark: SparkSession, data_dir: str, name: str = "total_price") -> DataFrame:
    """Field ``name`` read leniently as a 64-bit integer (junk is 0); records
    lacking it are set aside."""
    return _field_read(spark, data_dir, "extract_long", name, R.long_of, "value")


def parse_event_time(spark: SparkSession, data_dir: str, name: str = "evt_time") -> DataFrame:
    """Event time in epoch milliseconds, 0 when unparseable; records lacking it
    are set aside."""
    return _field_read(spark, data_dir, "parse_event_time", name, R.event_ms_of, "evt_ms")


def infer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope field descriptors: field, lower-case JSON kind, optional."""
    return (
        click_records(spark, data_dir)
        .select("partition_id", "msg_offset", F.explode("fields").alias("f"))
        .select(
            "partition_id",
            "msg_offset",
            F.col("f.pos").alias("pos"),
            F.col("f.field").alias("field"),
            F.col("f.kind").alias("type"),
            F.lit(True).alias("optional"),
        )
    )


def wrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record wrapped as a schema-and-payload envelope, key untouched."""
    return click_records(spark, data_dir).select(
        "partition_id", "msg_offset", "msg_key", J.envelope("fields").alias("envelope")
    )


def typed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per decodable record: the base for analysis."""
    cols = ["arrival", "uid", "gender", "price", "evt_ms", "label", "page"]
    return R.typed(B.load_table(spark, data_dir, "log_messages"), cols).select(
        "partition_id", "msg_offset", "arrival", "uid", "gender", "price", "evt_ms", "label", "page"
    )


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level field name: how many records carry it, by JSON kind,
    and the first and last broker time it was seen."""
    exploded = click_records(spark, data_dir).select("broker_time", F.explode("fields").alias("f"))
    kind = F.col("f.kind")
    return exploded.groupBy(F.col("f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(kind == k).alias(f"n_{k}") for k in J.KINDS],
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside the click messages that routing or exit detection cannot use,
    with the first reason each fails."""
    return set_aside_unusable(spark, data_dir, "quarantine_bad_records", *R.REQUIRED_FIELDS).select("partition_id", "msg_offset", "reason")


def malformed_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly message counts per quarantine reason ('ok' for good messages)
    and their share of the hour."""
    per = (
        R.decode_messages(click_messages(spark, data_dir))
        .select(
            F.date_trunc("hour", "broker_time").alias("hour"),
            F.coalesce(R.first_failure("rec"), F.lit("ok")).alias("reason"),
        )
        .groupBy("hour", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    hour_total = F.sum("messages").over(Window.partitionBy("hour"))
    return per.select("hour", "reason", "messages", (F.col("messages") / hour_total).cast("double").alias("share"))


def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per topic, partition and offset, all six columns unchanged."""
    return click_messages(spark, data_dir).select(
        "topic", "partition_id", "msg_offset", "broker_time", "msg_key", "msg_value"
    )


def read_log(spark: SparkSession, data_dir: str, starting: str = "earliest", start_time=None) -> DataFrame:
    """The click topic as broker records, from the earliest offset or from
    the end at ``start_time``."""
    return B.read_log(B.load_table(spark, data_dir, "log_messages"), starting, start_time)
