"""Brute-force Python versions of the record semantics, used as test oracles.

They read the Parquet tables with pyarrow and decode every message with the
standard ``json`` module, one row at a time, so they share no code with the
Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq


class Obj(list):
    """A JSON object as its list of (key, value) pairs, in source order."""


def _no_constants(name):
    raise ValueError(name)


def load_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def unique(rows, keys=("topic", "partition_id", "msg_offset")):
    seen = {}
    for r in rows:
        seen.setdefault(tuple(r[k] for k in keys), r)
    return list(seen.values())


def decode(text):
    """(status, fields) with fields = [(field, value)] deduplicated:
    first position, last value."""
    if text is None:
        return "null_value", None
    try:
        root = json.loads(text, object_pairs_hook=Obj, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return "malformed_json", None
    if not isinstance(root, Obj):
        return "not_an_object", None
    order, last = [], {}
    for k, v in root:
        if k not in last:
            order.append(k)
        last[k] = v
    return None, [(k, last[k]) for k in order]


def kind(v) -> str:
    if isinstance(v, Obj):
        return "object"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "number"


def plain(v):
    """Convert a decoded value to plain Python (objects as ordered pair lists)."""
    if isinstance(v, Obj):
        return [("__obj__",)] + [(k, plain(x)) for k, x in v]
    if isinstance(v, list):
        return [plain(x) for x in v]
    if isinstance(v, float) and v == int(v) and abs(v) < 2**63:
        return int(v)
    return v


def parse_plain(text):
    return plain(json.loads(text, object_pairs_hook=Obj))


def text_of(v) -> str:
    k = kind(v)
    if k == "string":
        return v
    if k == "boolean":
        return "true" if v else "false"
    if k == "null":
        return "null"
    if k in ("object", "array"):
        return ""
    if isinstance(v, int):
        return str(v)
    return repr(v)


_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def long_of_text(s: str) -> int:
    t = s.strip("".join(chr(c) for c in range(0, 33)))
    if _INT.fullmatch(t):
        n = int(t)
        return n if LONG_MIN <= n <= LONG_MAX else 0
    if _DEC.fullmatch(t):
        try:
            d = Decimal(t)
        except InvalidOperation:
            return 0
        if abs(float(d)) >= 2**63:
            return 0
        return int(float(t)) if not math.isinf(float(t)) else 0
    return 0


def long_of(v) -> int:
    k = kind(v)
    if k == "string":
        return long_of_text(v)
    if k == "boolean":
        return 1 if v else 0
    if k == "number":
        if isinstance(v, int):
            return v if LONG_MIN <= v <= LONG_MAX else 0
        return int(v) if abs(v) < 2**63 else 0
    return 0


_EVT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")


def event_ms_of(v) -> int:
    t = text_of(v)
    if not _EVT.fullmatch(t):
        return 0
    try:
        d = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return 0
    return int(d.timestamp() * 1000 + 0.5) if d.microsecond else int(d.timestamp()) * 1000


def ms(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return round(ts.timestamp() * 1000)


REQUIRED = ("Uid", "evt_time", "gender", "total_price")


def first_failure(text):
    status, fields = decode(text)
    if status:
        return status
    names = {k for k, _ in fields}
    for n in REQUIRED:
        if n not in names:
            return "missing_" + n
    return None


def typed(rows):
    """Typed records as dicts, one per unique decodable message."""
    out = []
    for r in unique(rows):
        status, fields = decode(r["msg_value"])
        if status:
            continue
        f = dict(fields)
        out.append(
            dict(
                partition_id=r["partition_id"],
                msg_offset=r["msg_offset"],
                arrival=r["broker_time"],
                arr_ms=ms(r["broker_time"]),
                msg_key=r["msg_key"],
                uid=text_of(f["Uid"]) if "Uid" in f else None,
                gender=text_of(f["gender"]) if "gender" in f else None,
                price=long_of(f["total_price"]) if "total_price" in f else None,
                evt_ms=event_ms_of(f["evt_time"]) if "evt_time" in f else None,
                label=text_of(f["t"]) if "t" in f else None,
                page=text_of(f["intag"]) if "intag" in f else None,
                fields=fields,
            )
        )
    return out


def detect_exits(typed_rows, timeout_s=100, period_ms=50000):
    """Exit replay by walking each user's records in arrival order."""
    by_uid = {}
    for r in typed_rows:
        if r["uid"] is None or r["evt_ms"] is None:
            continue
        by_uid.setdefault(r["uid"], []).append(r)
    exits = []
    for uid, rs in by_uid.items():
        rs.sort(key=lambda r: (r["arr_ms"], r["partition_id"], r["msg_offset"]))
        for i, r in enumerate(rs):
            due = max(r["arr_ms"], r["evt_ms"] + (timeout_s + 1) * 1000)
            sweep = -(-due // period_ms) * period_ms
            nxt = rs[i + 1]["arr_ms"] if i + 1 < len(rs) else None
            if nxt is None or nxt > sweep:
                exits.append(dict(r, exit_ms=sweep))
    return exits
