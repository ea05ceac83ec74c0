"""Column builders for schemaless JSON click records.

A click record arrives as raw JSON text.  Nothing declares its schema: fields
are looked up by name, their JSON kind travels with them, and repeated keys,
odd kinds and junk must all be handled the way the routing and exit jobs read
them.  Everything here builds Spark ``Column`` expressions, so decoding stays
inside the JVM and runs as a narrow, per-row projection on every executor.

The decoded form of a message is a struct column::

    status  string   NULL when the text is a JSON object, else one of
                     'null_value', 'malformed_json', 'not_an_object'
    fields  array<struct<pos int, field string, kind string,
                         value variant, raw string>>

``fields`` lists the distinct top-level keys in order of first appearance,
each with the kind and value of its *last* occurrence.  ``raw`` holds the
compact JSON text of object and array values, whose key order a variant would
not keep; it is NULL for scalars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strict JSON: no single quotes, no NaN/Infinity (comments, unquoted names and
# raw control characters are already rejected by Spark's defaults).
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

# JSON kinds, named as the lower-case node types of the envelope schema.
KINDS = ("string", "number", "boolean", "null", "object", "array")

FIELD_TYPE = (
    "array<struct<pos:int,field:string,kind:string,value:variant,raw:string>>"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nothing_after_root(text: Column) -> Column:
    """True when nothing but white space follows the root JSON value.

    Spark's JSON reader stops after the first root value and ignores what
    follows.  Wrapping the text as ``[text,0]`` turns trailing junk into a
    syntax error or an extra element.  Only text containing ``]`` can close
    the wrapper early, so the check runs only for it.
    """
    return (F.instr(text, "]") == 0) | (
        F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))), F.lit(-1)) == 2
    )


def decode_frame(df: DataFrame, value: str = "msg_value", out: str = "rec", only: Sequence[str] = ()) -> DataFrame:
    """Add column ``out`` = struct<status, fields> decoded from JSON text.

    With names in ``only``, ``fields`` holds just these of the object's fields,
    without ``raw``.  The text is checked as a whole all the same, but reading a
    few fields takes a fraction of the time.

    Decoding runs as a short chain of projections, each computing one
    intermediate column.  Higher-order functions (``transform``, ``filter``)
    are evaluated row by row without common-subexpression elimination, so
    referring to a parsed value inside them would parse the text again; as
    columns, every intermediate is computed once.  Filters on ``status`` are
    pushed down to the first steps, so junk skips the field work.

    Spark's variant parser refuses objects that repeat a key, at any depth,
    unless the session allows them; this sets the session to do so.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.col(value)
    wrapped = F.concat(F.lit("["), v, F.lit("]"))
    shape = f"struct<{','.join(f'`{name}`:variant' for name in only)}>" if only else "map<string,variant>"
    parsed = df.withColumn("_j_parsed", F.from_json(wrapped, f"array<{shape}>", STRICT_JSON))
    p = F.col("_j_parsed")
    is_object = v.isNotNull() & (F.size(p) == 1) & p.getItem(0).isNotNull() & _nothing_after_root(v)
    is_json = (F.size(F.from_json(wrapped, "array<variant>", STRICT_JSON)) == 1) & _nothing_after_root(v)
    status = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(is_object, F.lit(None).cast("string"))
        .when(F.coalesce(is_json, F.lit(False)), F.lit("not_an_object"))
        .otherwise(F.lit("malformed_json"))
    )
    step = parsed.withColumn("_j_status", status).withColumn(
        "_j_obj", F.when(F.col("_j_status").isNull(), p.getItem(0))
    ).drop("_j_parsed")
    if only:
        some = F.when(F.col("_j_obj").isNotNull(), F.array_compact(F.array(*[_entry("_j_obj", name, n + 1) for n, name in enumerate(only)])))
        return materialize(step.withColumn(out, F.struct(F.col("_j_status").alias("status"), some.alias("fields"))).drop("_j_status", "_j_obj"))
    step = step.withColumn(
        "_j_plain",
        F.transform(
            F.map_entries("_j_obj"),
            lambda e, i: F.struct(
                (i + 1).alias("pos"),
                e["key"].alias("field"),
                _kind_of_schema(F.schema_of_variant(e["value"])).alias("kind"),
                e["value"].alias("value"),
                F.lit(None).cast("string").alias("raw"),
            ),
        ),
    ).drop("_j_obj")
    # Compact text of every value, in source order, parsed only when a value
    # is an object or array (a variant would not keep their key order).
    plain = F.col("_j_plain")
    texts = F.map_values(F.from_json(v, "map<string,string>", STRICT_JSON))
    with_text = F.zip_with(plain, texts, lambda x, text: x.withField("raw", F.when(_is_nested(x["kind"]), text)))
    step = step.withColumn(
        "_j_all", F.when(F.exists(plain, lambda x: _is_nested(x["kind"])), with_text).otherwise(plain)
    ).drop("_j_plain")
    # A repeated key keeps its first position and its last value.
    every = F.col("_j_all")
    names = every["field"]
    firsts = F.filter(every, lambda x: F.array_position(names, x["field"]) == x["pos"])
    deduped = F.transform(
        firsts,
        lambda x, n: F.try_element_at(F.filter(every, lambda y: y["field"] == x["field"]), F.lit(-1)).withField("pos", n + 1),
    )
    fields = F.when(F.size(F.array_distinct(names)) == F.size(names), every).otherwise(deduped)
    decoded = step.withColumn(out, F.struct(F.col("_j_status").alias("status"), fields.alias("fields")))
    return materialize(decoded.drop("_j_status", "_j_all"))


def _entry(obj: str, name: str, pos: int) -> Column:
    """One field of a struct of variants as a decoded field, NULL if absent."""
    value = F.col(obj)[name]
    kind = _kind_of_schema(F.schema_of_variant(value))
    entry = F.struct(F.lit(pos).alias("pos"), F.lit(name).alias("field"), kind.alias("kind"), value.alias("value"), F.lit(None).cast("string").alias("raw"))
    return F.when(value.isNotNull(), entry)


def materialize(df: DataFrame) -> DataFrame:
    """Make every column of ``df`` an opaque input to what follows.

    The optimizer pushes filters below projections by substituting their
    expressions.  For expensive expressions built from higher-order
    functions (evaluated row by row, without common-subexpression
    elimination) that would repeat the work once per reference.  Passing the
    rows through a one-in, one-out generator stops the substitution: filters
    above it read the computed columns.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))


def _is_nested(kind: Column) -> Column:
    return kind.isin("object", "array")


def _kind_of_schema(sv: Column) -> Column:
    """JSON kind from a variant schema; every numeric schema is 'number'."""
    kinds = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    known = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])
    return F.coalesce(F.try_element_at(known, F.substring_index(sv, "<", 1)), F.lit("number"))


def field_map(fields) -> Column:
    """Decoded fields as a map from name to entry, for cheap lookups."""
    f = _col(fields)
    return F.map_from_arrays(F.transform(f, lambda x: x["field"]), f)


def lookup(fmap, name: str) -> Column:
    """The entry of field ``name`` from a :func:`field_map`, or NULL."""
    return F.try_element_at(_col(fmap), F.lit(name))


def field(fields, name: str) -> Column:
    """The entry of top-level field ``name`` (case-sensitive), or NULL if absent."""
    return F.try_element_at(F.filter(_col(fields), lambda f: f["field"] == F.lit(name)), F.lit(1))


def has_field(fields, name: str) -> Column:
    return F.exists(_col(fields), lambda f: f["field"] == F.lit(name))


def value_json(entry: Column) -> Column:
    """Compact JSON text of a field value."""
    return F.when(entry["kind"].isin("object", "array"), entry["raw"]).otherwise(F.to_json(entry["value"]))


def as_text(entry: Column) -> Column:
    """A field value read as text: strings as they are, numbers as digits,
    booleans as words, JSON null as the four letters ``null`` and objects or
    arrays as the empty string.  NULL when the field is absent."""
    k = entry["kind"]
    return (
        F.when(k == "string", F.variant_get(entry["value"], "$", "string"))
        .when(k.isin("number", "boolean"), F.to_json(entry["value"]))
        .when(k == "null", F.lit("null"))
        .when(k.isin("object", "array"), F.lit(""))
    )


_LONG_MAX = 9223372036854775807.0


def lenient_long_of_text(text: Column) -> Column:
    """Read text as a 64-bit integer the lenient way.

    Blanks (and control characters) around the text are ignored.  Integer
    text becomes its value; decimal text with an optional sign, fraction or
    exponent is truncated toward zero.  Anything else, and any value outside
    the 64-bit range, is 0.
    """
    t = F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    digits = F.regexp_replace(t, r"^\+", "")
    is_int = t.rlike(r"^[+-]?[0-9]+$")
    is_dec = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    dbl = digits.try_cast("double")
    return (
        F.when(is_int, F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint")))
        .when(is_dec & (F.abs(dbl) < F.lit(_LONG_MAX)), dbl.cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
    )


def as_long(entry: Column) -> Column:
    """A field value read as a 64-bit integer, leniently: numbers and numeric
    text truncated toward zero, ``true`` as 1, all else 0.  NULL if absent."""
    k = entry["kind"]
    return (
        F.when(k == "string", lenient_long_of_text(F.variant_get(entry["value"], "$", "string")))
        .when(k == "number", lenient_long_of_text(F.to_json(entry["value"])))
        .when(k == "boolean", F.when(F.variant_get(entry["value"], "$", "boolean"), 1).otherwise(0).cast("bigint"))
        .when(k.isNotNull(), F.lit(0).cast("bigint"))
    )


EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"


def event_millis_of_text(text: Column) -> Column:
    """Epoch milliseconds of ``yyyy-MM-dd HH:mm:ss.SSS`` read as UTC, or 0.

    The shape must match exactly (space separator, three fraction digits) and
    form a real calendar time; anything else reads as 0.
    """
    parsed = F.unix_millis(
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSX"))
    )
    return F.when(text.rlike(EVENT_TIME_SHAPE), F.coalesce(parsed, F.lit(0).cast("bigint"))).otherwise(
        F.lit(0).cast("bigint")
    )


def as_event_millis(entry: Column) -> Column:
    """Event time of a field in epoch ms (0 when unparseable), NULL if absent."""
    return F.when(entry.isNotNull(), event_millis_of_text(F.coalesce(as_text(entry), F.lit(""))))


def json_string(text: Column) -> Column:
    """``text`` as a quoted, escaped JSON string literal; NULL for NULL."""
    arr = F.to_json(F.array(text))
    return F.when(text.isNotNull(), F.substring(arr, F.lit(2), F.length(arr) - 2))


def encode(fields) -> Column:
    """Compact JSON object text of decoded fields, in their order."""
    f = _col(fields)
    parts = F.transform(f, lambda x: F.concat(json_string(x["field"]), F.lit(":"), value_json(x)))
    # Objects and arrays are written from their text, which keeps their key order.
    whole = F.to_json(F.map_from_arrays(f["field"], f["value"]))
    return F.when(F.exists(f, lambda x: x["raw"].isNotNull()), F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))).otherwise(whole)


#: The name of the schema that envelopes carry.
SCHEMA_NAME = "log_data"


def schema_json(fields, name: str = SCHEMA_NAME) -> Column:
    """The envelope schema object describing each top-level field and kind."""
    descriptors = F.transform(
        _col(fields), lambda f: F.struct(f["kind"].alias("type"), F.lit(True).alias("optional"), f["field"].alias("field"))
    )
    return F.concat(
        F.lit('{"type":"struct","fields":'),
        F.to_json(descriptors),
        F.lit(',"optional":false,"name":'),
        json_string(F.lit(name)),
        F.lit("}"),
    )


def envelope(fields, name: str = SCHEMA_NAME) -> Column:
    """Wrap decoded fields as ``{"schema": ..., "payload": ...}`` JSON text."""
    return F.concat(F.lit('{"schema":'), schema_json(fields, name), F.lit(',"payload":'), encode(fields), F.lit("}"))


def text_frame(df: DataFrame, value: str = "msg_value", out: str = "texts") -> DataFrame:
    """Add ``out``: the fields, by name, of a compact JSON object that holds only
    text, under distinct ASCII names without commas.  NULL for any other text.

    Most click records are such objects.  They are written back as they stand, so
    they need none of the steps of :func:`decode_frame`.
    """
    v, found, listed = F.col(value), F.col(out), F.col("_t_names")
    names = F.map_keys(found)
    # Numbers and nested values would be written back as text, between quotes.
    only_text = (F.to_json(found) == v) & (F.instr(v, '":null') == 0) & (F.size(names) > 0)
    distinct = F.size(F.array_distinct(names)) == F.size(names)
    simple = (F.octet_length(listed) == F.length(listed)) & (F.length(listed) - F.length(F.replace(listed, F.lit(","))) == F.size(names) - 1)
    parsed = df.withColumn(out, F.from_json(v, "map<string,string>", STRICT_JSON)).withColumn("_t_names", F.to_json(names))
    return materialize(parsed.withColumn(out, F.when(only_text & distinct & simple, found)).drop("_t_names"))


def text_schema(texts) -> Column:
    """The envelope schema of an object from :func:`text_frame`."""
    names = F.to_json(F.map_keys(_col(texts)))
    start = '{"type":"string","optional":true,"field":'
    # The only commas are those between names.
    fields = F.replace(F.substring(names, F.lit(2), F.length(names) - 2), F.lit(","), F.lit("}," + start))
    return F.concat(F.lit('{"type":"struct","fields":[' + start), fields, F.lit(f'}}],"optional":false,"name":"{SCHEMA_NAME}"}}'))


def wrap_frame(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add ``envelope``, each JSON object's text in its envelope (NULL for other
    text), and what it was made from: ``texts`` of :func:`text_frame`, or else
    ``rec`` of :func:`decode_frame`."""
    known = text_frame(df, value, "texts")
    rest = known.withColumn("_w_rest", F.when(F.col("texts").isNull(), F.col(value)))
    both = decode_frame(rest, "_w_rest", "rec").drop("_w_rest")
    plain = F.concat(F.lit('{"schema":'), text_schema("texts"), F.lit(',"payload":'), F.col(value), F.lit("}"))
    return materialize(both.withColumn("envelope", F.when(F.col("texts").isNotNull(), plain).otherwise(envelope("rec.fields"))))
