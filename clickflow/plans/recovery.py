"""Messages that a service owes its output topics.

A service that starts at the end of its topic skips what arrived while it was
down.  Comparing what it should have published with what the output topics hold
shows the difference, which is then published late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow import workspace
from clickflow.functions import json as J
from clickflow.operators import envelopes as E
from clickflow.plans import activity
from clickflow.plans import envelopes as PE
from clickflow.plans import routing as PR
from clickflow.sources import broker as B
from clickflow.streaming import jobs as SJ

#: Strings, numbers and what lies between them in JSON text.
TOKENS = r'("(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+)'


def same_json(value: Column) -> Column:
    """A digest that equal JSON objects share: key order and the way a number is
    written don't matter, and a repeated key counts by its last value."""
    text = F.to_json(value)  # a variant keeps its keys in order of name

    def plain(token: Column) -> Column:
        short = token.rlike("^-?[0-9]") & (F.length(token) <= 20)
        return F.when(short, F.coalesce(token.try_cast("decimal(38,18)").cast("string"), token)).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(TOKENS), F.lit(1))
    return F.sha2(F.when(text.rlike(r"[:,\[]-?[0-9]"), F.array_join(F.transform(tokens, plain), "")).otherwise(text), 256)


def same_texts(texts: str) -> Column:
    """The same digest of an object that holds only text, given as a map."""
    return F.sha2(F.to_json(F.map_from_entries(F.sort_array(F.map_entries(texts)))), 256)


def expected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that the service publishes if it never stops: records routed by the
    request in force, and exits."""
    messages, rules = (B.load_table(spark, data_dir, t) for t in ("log_messages", "routing_rules"))
    routed = PR.route_under_rules(B.unique_messages(messages), rules, PR.RULED_FIELDS).where(F.col("topic").isNotNull())
    exits = activity.exits(spark, data_dir, "msg_value").withColumnsRenamed({"uid": "msg_key", "arrival": "broker_time"})
    exits = exits.withColumn("topic", F.lit(SJ.EXIT_TOPIC))
    columns = ["topic", "partition_id", "msg_offset", "msg_key", "broker_time", "msg_value"]
    both = J.wrap_frame(routed.select(columns).unionByName(exits.select(columns)))
    same = F.coalesce(same_texts("texts"), same_json(F.parse_json(J.encode("rec.fields"))))
    return J.materialize(both.withColumn("same", same).drop("rec", "texts", "msg_value"))


def missing_messages(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Expected messages that no published one covers.

    A published message covers one expected message of its topic with an equal
    payload, the earliest first.  Its embedded schema doesn't matter."""
    payload = J.lookup(J.field_map("env.fields"), "payload")
    known = E.text_payload(published.select("topic", "msg_value")).withColumn("msg_value", F.when(F.col("texts").isNull(), F.col("msg_value")))
    found = J.decode_frame(known, "msg_value", "env").select("topic", "texts", payload.alias("payload"))
    same = F.coalesce(same_texts("texts"), F.when(F.col("payload.kind") == "object", same_json(F.col("payload.value"))))
    covers = J.materialize(found.select("topic", same.alias("same"))).where("same is not null").groupBy("topic", "same").agg(F.count(F.lit(1)).alias("covers"))
    both = workspace.checkpointed(expected.join(covers, ["topic", "same"], "left"))
    # Only messages with a published twin need an order, and equal payloads are few.
    place = F.row_number().over(Window.partitionBy("topic", "same").orderBy(*B.ARRIVAL_ORDER))
    more = both.where("covers is not null").withColumn("place", place).where("place > covers").drop("place")
    return both.where("covers is null").unionByName(more).drop("covers", "same")


def publish_missed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the messages that never reached their output topics, with their
    keys, and load them into the sink tables.  Gives what was published."""
    missed = missing_messages(expected_messages(spark, data_dir), PE.envelope_messages(spark, data_dir))
    out = workspace.run_dir(spark, "publish_missed_job")
    SJ.publish(missed.withColumn("reason", F.lit(None).cast("string")), out, 0)
    return SJ.read_routed(spark, out)
