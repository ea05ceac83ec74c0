"""Decoder edge cases on small hand-built records (made up for the test)."""

from __future__ import annotations

import json

import brute
import pytest
from pyspark.sql import functions as F

from clickflow.functions import json as J

# Made-up click texts covering junk, repeats and odd values.
TEXTS = [
    '{"a":"1","b":2,"a":"last"}',
    '{"a":1} junk',
    '{"a":1}]',
    '{"a":1},{"b":2}',
    "{'a':'1'}",
    '{"a":NaN}',
    '[1]',
    '5',
    'null',
    '',
    '  {"a" : 1 }  ',
    '{\n  "z": {"y": 1, "x": [2, {"q": 1, "p": 2}]},\n  "e": "\\u00e9\\n"\n}',
    '{"n":9223372036854775808,"d":12345.6,"t":true,"f":false,"x":null,"o":{},"l":[]}',
    '{"p":" 42000 ","q":"+7000","r":"-1.9","s":"95e3","u":"1,000","v":"abc"}',
    None,
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, msg_value string")
    out = J.decode_frame(df).select("i", "rec.status", "rec.fields").collect()
    return {r.i: r for r in out}


def test_status(decoded):
    for i, text in enumerate(TEXTS):
        want = brute.decode(text)[0]
        assert decoded[i].status == want, text


def test_fields_order_and_last_value(decoded):
    for i, text in enumerate(TEXTS):
        status, fields = brute.decode(text)
        if status:
            continue
        got = decoded[i].fields
        assert [f.field for f in got] == [k for k, _ in fields]
        assert [f.kind for f in got] == [brute.kind(v) for _, v in fields]


def test_nested_text_keeps_order(spark):
    df = spark.createDataFrame([(TEXTS[11],)], "msg_value string")
    row = J.decode_frame(df).select(J.encode("rec.fields").alias("j")).first()
    parsed = json.loads(row.j, object_pairs_hook=brute.Obj)
    assert [k for k, _ in dict(parsed)["z"]] == ["y", "x"]
    assert row.j == '{"z":{"y":1,"x":[2,{"q":1,"p":2}]},"e":"é\\n"}'


def test_lenient_longs(spark):
    df = spark.createDataFrame([(TEXTS[13],), (TEXTS[12],)], "msg_value string")
    fm = J.field_map("rec.fields")
    rows = J.decode_frame(df).select(
        *[J.as_long(J.lookup(fm, k)).alias(k) for k in "pqrsuvndtfxol"]
    ).collect()
    assert [rows[0][k] for k in "pqrsuv"] == [42000, 7000, -1, 95000, 0, 0]
    assert [rows[1][k] for k in "ndtfxol"] == [0, 12345, 1, 0, 0, 0, 0]


def test_reading_some_fields_gives_the_same_as_reading_all(spark):
    texts = [*TEXTS, '{"a":tru,"n":1}', '{"x":tru,"a":1}', '{"a":null}', '{"A":1}', '{"a":{"k":1},"n":[2]}', '{"x":{"k":1,"k":2},"n":3']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, msg_value string")

    def read(only):
        found = J.decode_frame(df, only=only).withColumn("fmap", J.field_map("rec.fields"))
        return sorted(found.select("i", "rec.status", *[f(J.lookup("fmap", k)) for k in "an" for f in (J.as_text, J.as_long)]).collect())

    assert [list(r) for r in read(["a", "n"])] == [list(r) for r in read([])]
    assert {f.field for r in J.decode_frame(df, only=["n"]).collect() for f in r.rec.fields or []} == {"n"}
