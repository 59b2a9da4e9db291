"""Parsing of a video's list of actively labelled behaviours.

The list is JSON text such as ``["mouse1,mouse2,approach", "mouse1,self,rear"]``.
Only a strict JSON array of strings is accepted: Spark's JSON reader is
lenient (it turns numbers into text), so the text is first checked against
a grammar of a string array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive repeats keep the matcher from recursing once per character or entry.
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_STRICT_ARRAY = rf"^\s*+\[\s*+(?:{_JSON_STRING}\s*+(?:,\s*+{_JSON_STRING}\s*+)*+)?\]\s*+$"

# agent , target , action -- white space around each field ignored.
_ENTRY = r"^\s*(?:mouse)?([0-9]+)\s*,\s*(?:(?:mouse)?([0-9]+)|(self))\s*,\s*([^,]*?)\s*$"


def parse_behaviours(text: Column) -> Column:
    """array<string> of a strict JSON string array, else NULL."""
    ok = text.rlike(_STRICT_ARRAY)
    return F.when(ok, F.from_json(text, "array<string>", {"allowSingleQuotes": "false"}))


def allowed_keys(videos: DataFrame, text_col: str = "behaviors_labeled") -> DataFrame:
    """Distinct (video_id, agent_id, target_id, action) allowed per video.

    Entries that are not ``agent,target,action`` with numeric animals (an
    optional 'mouse' prefix) or 'self' as target are ignored; an unparseable
    list allows nothing.
    """
    entries = videos.select(
        "video_id", F.explode(parse_behaviours(F.col(text_col))).alias("entry")
    )
    agent = F.regexp_extract("entry", _ENTRY, 1)
    target = F.regexp_extract("entry", _ENTRY, 2)
    is_self = F.regexp_extract("entry", _ENTRY, 3) == "self"
    action = F.regexp_extract("entry", _ENTRY, 4)
    matched = F.col("entry").rlike(_ENTRY)
    agent_id = agent.try_cast("int")
    return (
        entries.where(matched)
        .select(
            "video_id",
            agent_id.alias("agent_id"),
            F.when(is_self, agent_id).otherwise(target.try_cast("int")).alias("target_id"),
            action.alias("action"),
        )
        .where(F.col("agent_id").isNotNull() & F.col("target_id").isNotNull())
        .distinct()
    )
