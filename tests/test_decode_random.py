"""Randomized payloads against a plain-Python statement of the decoding rules."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings, strategies as st

from fleetpulse.sources.messages import decode_messages

KEYS = ["devId", "sId", "metric", "v", "unit", "t"]

# JSON literals for member values (made up for the test): text as written,
# and what Spark's text of the value is when it is not a string.
NUMBER_LITERALS = ["2", "-7", "0", "-0", "2.0", "3.30", "1e2", "1E+2", "-1.50", "12345678901234567890",
                   "1772409600000", "9223372036854775807", "9223372036854775808", "0.001"]
STRINGS = ["alive", "Alive", "alive ", "2", " 2", "02", "", "dev-1", "°C", "1772409600000", "+12",
           "-5", "1e3", "12.0", "true", "{x}", "a,b"]
OTHERS = ["true", "false", "null", '{"a":1}', "[1,2]", '{"v":3.30,"x":{"devId":"q","t":[{"v":1e2}]}}',
          '[[{"devId":-0}],"\\"v\\":1.0"]']

value_literal = st.one_of(
    st.sampled_from(NUMBER_LITERALS),
    st.sampled_from(STRINGS).map(json.dumps),
    st.sampled_from(OTHERS),
)
member = st.tuples(st.sampled_from(KEYS + ["fw", "devid"]), value_literal)
payload_members = st.lists(member, min_size=0, max_size=7, unique_by=lambda m: m[0])


def _build(members) -> str:
    return "{" + ",".join(f'"{k}":{v}' for k, v in members) + "}"


def _text(literal: str):
    """The decoded text of a member literal: strings unquoted, numbers as
    written, null as None, anything else as its JSON text."""
    if literal == "null":
        return None
    if literal.startswith('"'):
        return json.loads(literal)
    return literal


def _expected(members):
    d = dict(members)
    dev = d.get("devId")
    if dev is None or dev == "null" or dev in ("true", "false") or dev[0] in "{[" or dev == '""':
        return "no_device", None
    t = d.get("t")
    t_text = None if t is None or t == "null" else _text(t)
    if t is not None and t.startswith('"') is False and t not in ("null", "true", "false") \
            and t[0] not in "{[" and not re.fullmatch(r"-?[0-9]+", t):
        t_text = None
    ok = t_text is not None and re.fullmatch(r"[+-]?[0-9]+", t_text) and -(1 << 63) <= int(t_text) < (1 << 63)
    if not ok:
        return "bad_time", None
    fields = tuple(None if d.get(k) is None else _text(d[k]) for k in ["devId", "sId", "metric", "v", "unit"])
    return None, fields + (int(t_text),)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload_members, min_size=20, max_size=60))
def test_random_payloads(spark, payloads):
    rows = [(i, _build(m)) for i, m in enumerate(payloads)]
    got = {r["arrival_seq"]: r for r in
           decode_messages(spark.createDataFrame(rows, "arrival_seq bigint, payload string")).collect()}
    for i, members in enumerate(payloads):
        reason, fields = _expected(members)
        row = got[i]
        assert row["reason"] == reason, (rows[i][1], row["reason"], reason)
        if fields is not None:
            decoded = tuple(row[c] for c in ["dev_id", "sensor_id", "metric", "v", "unit", "t"])
            assert decoded == fields, rows[i][1]
