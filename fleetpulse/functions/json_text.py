"""Text of JSON members.

Spark's JSON reader returns a number member read as a string in a
re-serialised form (``3.30`` becomes ``3.3``, ``1e2`` becomes ``100.0``, ``1e400``
becomes ``"Infinity"``), also inside objects and arrays.  Telemetry keeps a
member's own text, so where the two can differ it is cut from the raw payload.

Most payloads hold no object or array inside, and a pattern finds the member.  In
the others, a look-alike deeper down must not be taken for it: there the text is
split at its structural characters and the depth counted.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

# Strings, structural characters, white space, and numbers or words, in a text
# without escaped characters.
_TOKENS = r'("[^"]*+"|[{}\[\],:]|\s++|[^\s"{}\[\],:]++)'


def top_level_members(payload: Column) -> Column:
    """The members of a JSON object as written, ``"key":value``, without the white
    space between tokens."""
    # Escaped characters are blanked at their length, so that positions stay.
    tokens = F.regexp_extract_all(F.regexp_replace(payload, r"(?s)\\.", "__"), F.lit(_TOKENS), F.lit(1))

    def state(at: Column, depth: Column, text: Column, members: Column) -> Column:
        return F.struct(at.alias("at"), depth.alias("depth"), text.alias("text"), members.alias("members"))

    def step(before: Column, token: Column) -> Column:
        depth = before["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        ends = (depth == 0) | (depth == 1) & (token == ",")
        begins = (before["depth"] == 0) | ends
        own = F.when(token.rlike(r"^\s"), "").otherwise(payload.substr(before["at"], F.length(token)))
        return state(before["at"] + F.length(token), depth,
                     F.when(begins, "").otherwise(F.concat(before["text"], own)),
                     F.when(ends, F.array_append(before["members"], before["text"])).otherwise(before["members"]))

    return F.aggregate(tokens, state(F.lit(1), F.lit(0), F.lit(""), F.array().cast("array<string>")), step,
                       lambda last: last["members"])


def raw_value(payload: Column, key: str) -> Column:
    """The text of the last member ``key`` of a JSON object as written; of a string
    possibly only the opening quote.  Empty or null if there is none."""
    name = f'"{key}":'
    found = F.filter(top_level_members(payload), lambda m: m.startswith(name))
    nested = F.substring(F.try_element_at(found, F.lit(-1)), len(name) + 1, 2 ** 31 - 1)
    flat = F.regexp_extract(payload, r'(?s).*"' + re.escape(key) + r'"\s*:\s*("|[^\s,}]+)', 1)
    return F.when(payload.rlike(r"(?s)\{.*[{\[]"), nested).otherwise(flat)


def holds_string(payload: Column, key: str) -> Column:
    """Whether the payload holds member ``key`` as a quoted string."""
    return F.coalesce(raw_value(payload, key).startswith('"'), F.lit(False))


def member_text(payload: Column, key: str, parsed: Column) -> Column:
    """A string member's value, or the JSON text of any other; ``parsed`` is the
    string Spark made of it."""
    raw = raw_value(payload, key)
    # Nested so that the payload is only searched behind the cheap test.
    return F.when(may_be_reformatted(parsed),
                  F.when((raw != "") & ~raw.startswith('"'), raw).otherwise(parsed)).otherwise(parsed)


def may_be_reformatted(parsed: Column) -> Column:
    """Whether Spark's text for a value could differ from its own.

    Integers come back digit for digit, so only the double form (``3.3``,
    ``100.0``, ``1.0E-7``), infinity and ``0`` (which ``-0`` becomes) need the raw
    payload, alone or inside an object or array."""
    return (parsed.rlike(r'^(-?[0-9]+\.[0-9]+(E-?[0-9]+)?|"-?Infinity")$') | (parsed == "0")
            | parsed.rlike(r'(?s)^[{\[].*([0-9]\.[0-9]|Infinity|[:,\[]0[,}\]])'))
