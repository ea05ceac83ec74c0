"""Erasing users from topics.

A message names a user when its key or its text, as written, holds the user's id
with no further digit on either side.  That finds ids in any field, as text or
number, inside envelopes and in text that isn't valid JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.sources import topics as T
from clickflow.sources.broker import MESSAGE_ID


def messages_naming(messages: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Identities of the messages that name one of ``ids`` (texts of ASCII digits).

    Only numbers as long as some id are taken from the text and matched, so the
    text itself is never shuffled, also with millions of ids.
    """
    wrong = [i for i in ids if not (i.isascii() and i.isdigit())]
    if wrong:
        raise ValueError(f"user ids are texts of digits, not {wrong[0]!r}")
    if not ids:
        return messages.select(*MESSAGE_ID).limit(0)
    listed = messages.sparkSession.createDataFrame([(i,) for i in sorted(set(ids))], "number string")
    lengths = f"{min(map(len, ids))},{max(map(len, ids))}"
    whole_number = F.lit(f"(?<![0-9])[0-9]{{{lengths}}}(?![0-9])")
    numbers = [F.coalesce(F.regexp_extract_all(c, whole_number, F.lit(0)), F.array().cast("array<string>")) for c in ("msg_key", "msg_value")]
    named = messages.select(*MESSAGE_ID, F.explode(F.array_union(*numbers)).alias("number"))
    return named.join(listed, "number", "left_semi").select(*MESSAGE_ID).distinct()


#: About how many messages a task sorts when topics are written anew.
TASK_ROWS = 250_000


def write_without(messages: DataFrame, erased: DataFrame, root: str) -> None:
    """Write every topic anew under ``root`` without the ``erased`` messages.
    The others keep their partition, offset, time, key and text."""
    tasks = max(messages.count() // TASK_ROWS + 1, messages.sparkSession.sparkContext.defaultParallelism)
    T.write_topics(messages.repartition(tasks, *MESSAGE_ID).join(erased, MESSAGE_ID, "left_anti"), root)
