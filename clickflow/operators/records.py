"""Click records: decoding, quarantine and the typed view.

Every job starts from broker messages on the click topic.  These operators
decode the JSON once into a ``rec`` column (see :mod:`clickflow.functions.json`)
and read the fields the jobs use with the same coercions everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions import json as J
from clickflow.sources.broker import unique_messages

# Fields that routing or exit detection need, in the order they are checked.
REQUIRED_FIELDS = ("Uid", "evt_time", "gender", "total_price")


def decode_messages(df: DataFrame, value: str = "msg_value", only: Sequence[str] = ()) -> DataFrame:
    """Add ``rec`` = struct<status, fields> decoded from the JSON text, with all
    fields or ``only`` some."""
    return J.decode_frame(df, value, "rec", only)


def first_failure(rec: Column | str = "rec", required=REQUIRED_FIELDS) -> Column:
    """The first reason a message is unusable, or NULL when it passes.

    Reasons: ``null_value``, ``malformed_json``, ``not_an_object``, then
    ``missing_<field>`` for each required field absent (a field present with
    JSON null is not missing; names are case-sensitive).
    """
    r = F.col(rec) if isinstance(rec, str) else rec
    reason = F.when(r["status"].isNotNull(), r["status"])
    for name in required:
        reason = reason.when(~J.has_field(r["fields"], name), F.lit(f"missing_{name}"))
    return reason


def records(df: DataFrame, value: str = "msg_value", only: Sequence[str] = ()) -> DataFrame:
    """Messages whose text is a JSON object, with ``fields`` decoded."""
    return (
        decode_messages(df, value, only)
        .where(F.col("rec.status").isNull())
        .withColumn("fields", F.col("rec.fields"))
        .drop("rec")
    )


def text_of(name: str, fields: str = "fields") -> Column:
    return J.as_text(J.field(F.col(fields), name))


def long_of(name: str, fields: str = "fields") -> Column:
    return J.as_long(J.field(F.col(fields), name))


def event_ms_of(name: str = "evt_time", fields: str = "fields") -> Column:
    return J.as_event_millis(J.field(F.col(fields), name))


TYPED_COLUMNS = (
    "topic",
    "partition_id",
    "msg_offset",
    "arrival",
    "msg_key",
    "msg_value",
    "uid",
    "gender",
    "price",
    "evt_ms",
    "label",
    "page",
)


#: The field that each typed column is read from.
FIELD_OF = {"uid": "Uid", "gender": "gender", "price": "total_price", "evt_ms": "evt_time", "label": "t", "page": "intag"}


def typed(df: DataFrame, columns=None, dedupe: bool = True) -> DataFrame:
    """One typed row per decodable record (redelivered copies dropped).

    Columns: partition_id, msg_offset, arrival, uid, gender, price, evt_ms,
    label, page, plus topic, msg_key and msg_value; a missing field reads
    NULL.  Pass ``columns`` to keep only those (with the message identity),
    so the de-duplicating shuffle moves no more than the query needs.
    """
    read = [name for column, name in FIELD_OF.items() if columns is None or column in columns]
    recs = records(df, only=read).withColumn("fmap", J.field_map("fields"))

    def get(name):
        return J.lookup("fmap", FIELD_OF[name])

    exprs = {
        "topic": F.col("topic"),
        "partition_id": F.col("partition_id"),
        "msg_offset": F.col("msg_offset"),
        "arrival": F.col("broker_time"),
        "msg_key": F.col("msg_key"),
        "msg_value": F.col("msg_value"),
        "uid": J.as_text(get("uid")),
        "gender": J.as_text(get("gender")),
        "price": J.as_long(get("price")),
        "evt_ms": J.as_event_millis(get("evt_ms")),
        "label": J.as_text(get("label")),
        "page": J.as_text(get("page")),
    }
    wanted = list(TYPED_COLUMNS) if columns is None else ["topic", "partition_id", "msg_offset"] + [
        c for c in columns if c not in ("topic", "partition_id", "msg_offset")
    ]
    out = J.materialize(recs.select(*[exprs[c].alias(c) for c in wanted]))
    return unique_messages(out) if dedupe else out


def keyed(df: DataFrame, columns=None, dedupe: bool = True) -> DataFrame:
    """Typed records that carry a ``Uid``, keyed by its text (column ``uid``)."""
    cols = None if columns is None else list(dict.fromkeys(["uid", *columns]))
    return typed(df, cols, dedupe).where(F.col("uid").isNotNull())
