"""Decoding raw JSON telemetry messages.

A payload is accepted when it is one JSON object whose ``devId`` (exact
case) holds a non-empty string or a number and whose ``t`` holds an integer:
a JSON integer, or a string of an optional sign and ASCII digits, within
signed 64 bits.  The members devId, sId, metric, v and unit become dev_id,
sensor_id, metric, v and unit: strings unchanged, other values as their JSON
text, absent or null as null.  Everything else is a reject with the first
reason that applies: ``not_json``, ``no_device`` or ``bad_time``.

The payload is parsed once with an explicit schema (never inferred).
Accepted rows and rejects come from the same parsed frame, so a job that
needs both should persist it (or run inside ``foreachBatch``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetpulse.functions.integers import strict_long
from fleetpulse.functions.json_text import holds_string, member_text
from fleetpulse.schemas import PAYLOAD

# Jackson options that make Spark's JSON reader strict about syntax.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

MESSAGE_FIELDS = ["arrival_seq", "dev_id", "sensor_id", "metric", "v", "unit", "t"]
REJECT_FIELDS = ["arrival_seq", "payload", "reason"]

NOT_JSON = "not_json"
NO_DEVICE = "no_device"
BAD_TIME = "bad_time"


def _looks_like_one_object(payload: Column) -> Column:
    # from_json stops after the first value, so check the outer braces too, and
    # where another brace closes earlier, that the text holds a single value.
    single = ((F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1)
              & F.json_object_keys(F.concat(F.lit('{"p":'), payload, F.lit("}"))).isNotNull())
    return (payload.rlike(r"^\s*\{") & payload.rlike(r"\}\s*\z")
            & F.when(payload.rlike(r"(?s)\}.*\}"), single).otherwise(F.lit(True)))


def decode_messages(raw: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the six telemetry fields and ``reason`` (null when accepted).

    All input columns are kept, so callers can carry arrival_seq, offsets or
    receive times along.

    Every member is read as text.  ``t`` is accepted when that text is an
    optional sign and digits within 64 bits: a JSON integer prints as its
    digits while a float prints with a point or exponent (``1000.0``), and
    booleans, objects and arrays print as other text, so the one pattern
    accepts exactly JSON integers and digit strings.  ``devId`` is rejected
    when empty or null, and when it prints as ``true``, ``false``, an object
    or an array unless the payload holds it as a quoted string."""
    payload = F.col(payload_col)
    parsed = raw.withColumn("_j", F.from_json(payload, PAYLOAD, JSON_OPTIONS))
    j = F.col("_j")
    dev_text = member_text(payload, "devId", j["devId"])
    t_value = strict_long(j["t"])
    is_object = (j.isNotNull() & j["_corrupt_record"].isNull()
                 & _looks_like_one_object(payload))
    has_device = (dev_text.isNotNull() & (dev_text != "")
                  & F.when(_prints_like_non_scalar(dev_text), holds_string(payload, "devId"))
                  .otherwise(F.lit(True)))
    reason = (F.when(~F.coalesce(is_object, F.lit(False)), F.lit(NOT_JSON))
              .when(~F.coalesce(has_device, F.lit(False)), F.lit(NO_DEVICE))
              .when(t_value.isNull(), F.lit(BAD_TIME)))
    decoded = (parsed
               .withColumn("dev_id", dev_text)
               .withColumn("sensor_id", member_text(payload, "sId", j["sId"]))
               .withColumn("metric", member_text(payload, "metric", j["metric"]))
               .withColumn("v", member_text(payload, "v", j["v"]))
               .withColumn("unit", member_text(payload, "unit", j["unit"]))
               .withColumn("t", t_value)
               .withColumn("reason", reason)
               .drop("_j"))
    return parse_once(decoded)


def _prints_like_non_scalar(text: Column) -> Column:
    """Text Spark gives a boolean, object or array member."""
    return text.isin("true", "false") | text.startswith("{") | text.startswith("[")


def parse_once(df: DataFrame) -> DataFrame:
    """Fence the decoded columns behind a one-row generator.

    Catalyst pushes filters below projections by substituting the projected
    expressions, which would copy ``from_json`` into every later predicate
    and parse each payload again.  A filter cannot move below a generator
    whose output it reads, so the payload is parsed exactly once."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def accepted_messages(raw: DataFrame, extra_cols: list[str] | None = None) -> DataFrame:
    """Accepted telemetry rows: arrival_seq and the six fields (plus any
    ``extra_cols`` of the raw input)."""
    decoded = decode_messages(raw)
    cols = MESSAGE_FIELDS + list(extra_cols or [])
    return decoded.where(F.col("reason").isNull()).select(*cols)


def rejected_messages(raw: DataFrame) -> DataFrame:
    """Messages that cannot be used: arrival_seq, the payload unchanged and
    the reason."""
    decoded = decode_messages(raw)
    return decoded.where(F.col("reason").isNotNull()).select(*REJECT_FIELDS)
