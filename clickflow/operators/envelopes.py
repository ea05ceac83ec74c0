"""Self-describing envelopes on the output topics.

An envelope is ``{"schema": {"type": "struct", "fields": [descriptor, ...],
"optional": false, "name": ...}, "payload": {...}}`` where each descriptor
is ``{"type": KIND, "optional": true, "field": NAME}``.  A sink loader reads
the payload using the embedded schema, so envelopes that disagree with it
must be set aside.  Parsing reuses the click-record decoder on the message,
then on its ``schema`` and ``payload`` objects, so field order, kinds and
nested text are read the same way everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions import json as J

# Sink column type for each JSON kind.
COLUMN_TYPE_OF_KIND = {
    "string": "string",
    "boolean": "boolean",
    "number": "double",
    "null": "string",
    "object": "string",
    "array": "string",
}


def column_type(kind: Column) -> Column:
    expr = None
    for k, t in COLUMN_TYPE_OF_KIND.items():
        expr = F.when(kind == k, F.lit(t)) if expr is None else expr.when(kind == k, F.lit(t))
    return expr


def _nested_text(entry: Column, kind: str) -> Column:
    return F.when(entry["kind"] == kind, entry["raw"])


def parse(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add envelope columns to a message DataFrame.

    ``env_reason``: NULL for a valid envelope, else the first failure of
    null_value, malformed_json, no_envelope, undescribed_field,
    missing_field, kind_mismatch.  ``descriptors``: array<struct<field,
    type>> in schema order (NULL when ``schema.fields`` is not an array).
    ``schema_name``: the schema's name as text.  ``payload``: decoded
    payload fields (see :mod:`clickflow.functions.json`), NULL when the
    payload is not an object.

    Most envelopes carry just the schema that :func:`clickflow.functions.json.envelope`
    writes for their payload.  These are valid as they stand, so only their
    payload is decoded; the schema of all others is read in full.
    """
    given = own_schema(df, value)
    given = given.withColumn("_other", F.when(F.col("_own").isNull(), F.col(value)))
    top = J.decode_frame(given, "_other", "_env")
    top = top.withColumn("_env_map", J.field_map("_env.fields"))
    schema_entry = J.lookup("_env_map", "schema")
    payload_entry = J.lookup("_env_map", "payload")
    top = top.withColumn("_schema_text", _nested_text(schema_entry, "object")).withColumn(
        "_payload_text", _nested_text(payload_entry, "object")
    )
    with_schema = J.decode_frame(top, "_schema_text", "_schema")
    with_schema = with_schema.withColumn("_schema_map", J.field_map("_schema.fields"))
    fields_entry = J.lookup("_schema_map", "fields")
    name_entry = J.lookup("_schema_map", "name")
    descriptors = F.transform(
        F.from_json(_nested_text(fields_entry, "array"), "array<map<string,string>>", J.STRICT_JSON),
        lambda d: F.struct(
            F.try_element_at(d, F.lit("field")).alias("field"),
            F.try_element_at(d, F.lit("type")).alias("type"),
        ),
    )
    with_schema = with_schema.withColumn("descriptors", descriptors).withColumn(
        "schema_name", J.as_text(name_entry)
    )
    with_payload = J.decode_frame(with_schema, "_payload_text", "_payload")
    parsed = with_payload.withColumn(
        "payload", F.when(F.col("_payload").status.isNull(), F.col("_payload").fields)
    )
    parsed = J.materialize(parsed.drop("_env_map", "_schema_map", "_schema", "_payload", "_other"))
    own = F.col("_own")
    described = F.transform(own, lambda f: F.struct(f["field"].alias("field"), f["kind"].alias("type")))
    return (
        parsed.withColumn("env_reason", F.when(own.isNull(), _reason()))
        .withColumn("descriptors", F.coalesce(described, "descriptors"))
        .withColumn("schema_name", F.when(own.isNull(), F.col("schema_name")).otherwise(J.SCHEMA_NAME))
        .withColumn("payload", F.coalesce(own, "payload"))
        .drop("_schema_text", "_payload_text", "_env", "_own")
    )


def text_payload(df: DataFrame, value: str = "msg_value", out: str = "texts") -> DataFrame:
    """Add ``out``: the payload of an envelope with its own schema, if it holds only
    text (see :func:`clickflow.functions.json.text_frame`).  NULL for any other text."""
    cut = J.text_frame(_split(df, value), "_own_payload", out)
    same = F.coalesce(F.col("_own_schema") == J.text_schema(out), F.lit(False))
    return J.materialize(cut.withColumn(out, F.when(same, F.col(out))).drop("_own_schema", "_own_payload"))


def own_schema(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add ``_own``: the decoded payload of an envelope whose schema is word for
    word the one written for that payload, NULL for any other text."""
    cut = J.decode_frame(_split(df, value), "_own_payload", "_own")
    own = F.col("_own.fields")
    same = F.coalesce(F.col("_own_schema") == J.schema_json(own), F.lit(False))
    return J.materialize(cut.withColumn("_own", F.when(same, own)).drop("_own_schema", "_own_payload"))


def _split(df: DataFrame, value: str) -> DataFrame:
    """Cut texts of the form ``{"schema":{...},"payload":{...}}`` in two.  Quotes
    within JSON strings are escaped, so the cut can't fall inside a name."""
    text, start, cut = F.col(value), '{"schema":', ',"payload":'
    at = F.instr(text, cut + "{")
    fits = text.startswith(start) & text.endswith("}") & (at > 0)
    schema = F.substring(text, F.lit(len(start) + 1), at - len(start) - 1)
    payload = F.substring(text, at + len(cut), F.length(text) - at - len(cut))
    return df.withColumn("_own_schema", F.when(fits, schema)).withColumn("_own_payload", F.when(fits, payload))


def _reason() -> Column:
    status = F.col("_env").status
    descs = F.col("descriptors")
    payload = F.col("payload")
    no_envelope = descs.isNull() | payload.isNull() | F.col("_schema_text").isNull()
    undescribed = F.exists(payload, lambda f: ~F.exists(descs, lambda d: d["field"] == f["field"]))
    missing = F.exists(
        descs, lambda d: d["field"].isNotNull() & ~F.exists(payload, lambda f: f["field"] == d["field"])
    )
    mismatch = F.exists(
        descs,
        lambda d: F.exists(
            payload, lambda f: (f["field"] == d["field"]) & ~F.coalesce(f["kind"] == d["type"], F.lit(False))
        ),
    )
    return (
        F.when(status == "null_value", F.lit("null_value"))
        .when(status == "malformed_json", F.lit("malformed_json"))
        .when(status.isNotNull() | no_envelope, F.lit("no_envelope"))
        .when(undescribed, F.lit("undescribed_field"))
        .when(missing, F.lit("missing_field"))
        .when(mismatch, F.lit("kind_mismatch"))
    )


def signature(descriptors: Column, name: Column) -> Column:
    """``field:type`` of each descriptor joined by ',', then '|' and the name."""
    parts = F.transform(
        descriptors,
        lambda d: F.concat(F.coalesce(d["field"], F.lit("")), F.lit(":"), F.coalesce(d["type"], F.lit(""))),
    )
    return F.concat(F.array_join(parts, ","), F.lit("|"), F.coalesce(name, F.lit("")))


def payload_values(df: DataFrame) -> DataFrame:
    """One row per valid envelope and payload field: field, kind and the
    value's JSON text (``value_json``) besides the message columns."""
    return df.select("*", F.explode("payload").alias("pf")).select(
        *[c for c in df.columns if c != "payload"],
        F.col("pf.pos").alias("pos"),
        F.col("pf.field").alias("field"),
        F.col("pf.kind").alias("kind"),
        J.value_json(F.col("pf")).alias("value_json"),
        F.col("pf.value").alias("value"),
    )
