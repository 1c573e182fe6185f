"""Decoding raw JSON payloads and comma-separated late lines."""

from __future__ import annotations

import pytest

from fleetpulse.plans import ingest
from fleetpulse.sources.late_lines import decode_lines
from fleetpulse.sources.messages import decode_messages
from tests.compare import assert_same_rows, duck

# Payloads made up for the test, with the expected reason (None = accepted)
# and, when accepted, the decoded fields.
PAYLOADS = [
    ('{"devId":"a","v":2,"t":1000}', None, ("a", None, None, "2", None, 1000)),
    ('{"devId":"a","v":2.0,"t":"1000"}', None, ("a", None, None, "2.0", None, 1000)),
    ('{"devId":"a","v":3.30,"t":5}', None, ("a", None, None, "3.30", None, 5)),
    ('{"devId":"a","v":1e2,"t":5}', None, ("a", None, None, "1e2", None, 5)),
    ('{"devId":12,"t":5}', None, ("12", None, None, None, None, 5)),
    ('{"devId":"Dev ","metric":"alive ","t":"+7"}', None, ("Dev ", None, "alive ", None, None, 7)),
    ('{"t":-5,"unit":"°C","devId":"b","fw":"2.2","sId":{"x":1}}', None,
     ("b", '{"x":1}', None, None, "°C", -5)),
    ('  {"devId":"a","t":"-0"}  ', None, ("a", None, None, None, None, 0)),
    ('{"devid":"a","t":1000}', "no_device", None),
    ('{"devId":"","t":1000}', "no_device", None),
    ('{"devId":null,"t":1000}', "no_device", None),
    ('{"devId":true,"t":1000}', "no_device", None),
    ('{"devId":{"a":1},"t":1000}', "no_device", None),
    ('{"devId":"a"}', "bad_time", None),
    ('{"devId":"a","t":null}', "bad_time", None),
    ('{"devId":"a","t":"1e3"}', "bad_time", None),
    ('{"devId":"a","t":" 12"}', "bad_time", None),
    ('{"devId":"a","t":"12.0"}', "bad_time", None),
    ('{"devId":"a","t":1.0}', "bad_time", None),
    ('{"devId":"a","t":1e3}', "bad_time", None),
    ('{"devId":"a","t":""}', "bad_time", None),
    ('{"devId":"a","t":12345678901234567890}', "bad_time", None),
    ('{"devId":"a","t":"99999999999999999999"}', "bad_time", None),
    ("oops", "not_json", None),
    ("", "not_json", None),
    ("null", "not_json", None),
    ('[{"devId":"a","t":1}]', "not_json", None),
    ('{"devId":"a","t":1', "not_json", None),
    ('{"devId":"a","t":1} trailing', "not_json", None),
    ("{'devId':'a','t':1}", "not_json", None),
    (None, "not_json", None),
    ("{}", "no_device", None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    raw = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(PAYLOADS)],
                                "arrival_seq bigint, payload string")
    rows = decode_messages(raw).collect()
    return {r["arrival_seq"]: r for r in rows}


@pytest.mark.parametrize("index", range(len(PAYLOADS)))
def test_payload(decoded, index):
    payload, reason, fields = PAYLOADS[index]
    row = decoded[index]
    assert row["reason"] == reason, payload
    if fields is not None:
        got = tuple(row[c] for c in ["dev_id", "sensor_id", "metric", "v", "unit", "t"])
        assert got == fields, payload


# Late lines made up for the test: (line, reason, fields)
LINES = [
    ("a,b,c,2,,5,x", None, ("a", "b", "c", "2", "", 5)),
    ("d,s,alive,,state,-12", None, ("d", "s", "alive", "", "state", -12)),
    ("d,s,alive,2,state,+12", None, ("d", "s", "alive", "2", "state", 12)),
    ("a,b", "too_short", None),
    ("", "too_short", None),
    (",s,alive,2,state,5", "no_device", None),
    ("a,s,alive,2,state,1.5", "bad_time", None),
    ("a,s,alive,2,state, 5", "bad_time", None),
    ("a,s,alive,2,state,", "bad_time", None),
    ("devId,sId,metric,v,unit,t", "bad_time", None),
    ("a,s,alive,2,state,1e3", "bad_time", None),
]


def test_late_lines(spark):
    df = spark.createDataFrame([("f", i + 1, line) for i, (line, _, _) in enumerate(LINES)],
                               "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in decode_lines(df).collect()}
    for i, (line, reason, fields) in enumerate(LINES):
        row = got[i + 1]
        assert row["reason"] == reason, line
        if fields is not None:
            assert tuple(row[c] for c in ["dev_id", "sensor_id", "metric", "v", "unit", "t"]) == fields


@pytest.mark.parametrize("name,sql", [
    ("ingest_json_messages", ingest.ACCEPTED_MESSAGES_SQL),
    ("ingest_json_rejects", ingest.REJECTED_MESSAGES_SQL),
    ("ingest_late_lines", ingest.ACCEPTED_LINES_SQL),
    ("ingest_late_line_rejects", ingest.REJECTED_LINES_SQL),
    ("rejects_by_reason", ingest.REJECTS_BY_REASON_SQL),
    ("message_redelivery_dedup", ingest.FIRST_ARRIVALS_SQL),
    ("late_lines_dedup", ingest.LATE_LINES_DEDUP_SQL),
    ("filter_heartbeats", ingest.HEARTBEATS_SQL),
    ("filter_faults", ingest.FAULT_HEARTBEATS_SQL),
    ("sliding_windows", ingest.SLIDING_WINDOWS_SQL),
])
def test_against_duckdb(spark, odd_dir, name, sql):
    assert_same_rows(getattr(ingest, name)(spark, odd_dir), duck(odd_dir), sql)


def test_accepted_and_rejected_cover_every_message(spark, odd_dir):
    total = spark.read.parquet(f"{odd_dir}/device_messages.parquet").count()
    accepted = ingest.ingest_json_messages(spark, odd_dir)
    rejected = ingest.ingest_json_rejects(spark, odd_dir)
    assert accepted.count() + rejected.count() == total
    both = accepted.select("arrival_seq").intersect(rejected.select("arrival_seq"))
    assert both.count() == 0


def test_redelivery_dedup_keeps_fleet_health(spark, odd_dir):
    from fleetpulse.operators.dedup import first_arrivals
    from fleetpulse.operators.windows import fleet_stats
    from fleetpulse.plans import inputs
    msgs = inputs.messages(spark, odd_dir)
    a = fleet_stats(msgs).exceptAll(fleet_stats(first_arrivals(msgs)))
    assert a.count() == 0


def test_negative_zero_keeps_its_literal(spark):
    # made-up payloads
    raw = spark.createDataFrame([(1, '{"devId":"a","v":-0,"t":1}'), (2, '{"devId":"a","v":"0","t":1}'),
                                 (3, '{"devId":"a","v":-1.50,"t":1}'), (4, '{"devId":"a","v":1E+2,"t":1}')],
                                "arrival_seq bigint, payload string")
    got = {r["arrival_seq"]: r["v"] for r in decode_messages(raw).collect()}
    assert got == {1: "-0", 2: "0", 3: "-1.50", 4: "1E+2"}


def test_odd_payloads_are_judged_as_one_object(spark):
    from fleetpulse.sources.messages import decode_messages
    # made-up payloads: text after the object, line breaks in numbers, look-alikes in nested objects
    cases = [('{"devId":"a","t":1}{"devId":"b","t":2}', "not_json", None),
             ('{"devId":"a","t":1} x}', "not_json", None),
             ('{"devId":"a","t":"123\\n"}', "bad_time", None),
             ('{"fw":{"v":3.30},"v":"3.3","devId":"a","t":1}', None, "3.3"),
             ('{"fw":{"devId":"q"},"devId":true,"t":1}', "no_device", None),
             ('{"fw":{"v":3.30,"x":{"a":1}},"v":"3.3","devId":"a","t":1}', None, "3.3"),
             ('{"fw":{"devId":"q","x":{}},"devId":true,"t":1}', "no_device", None),
             ('{"v":1e400,"devId":"a","t":1}', None, "1e400"),
             ('{"v":"\\"Infinity\\"","devId":"a","t":1}', None, '"Infinity"'),
             ('{ "v" : {"x" : [1.10, {"v": -0, "s": "a b\\" ]"}]}, "devId":"a","t":1}', None,
              '{"x":[1.10,{"v":-0,"s":"a b\\" ]"}]}'),
             ('{"fw":[[["]"]],{"v":1.0}],"v":2.50,"devId":"a","t":1}', None, "2.50"),
             ('{"v":1.0,"v":2.50,"devId":"a","t":1}', None, "2.50"),
             ('{"devId":"' + "\\n" * 20000 + '","fw":{},"v":2.50,"t":1}', None, "2.50")]
    rows = decode_messages(spark.createDataFrame(
        [(i, c[0]) for i, c in enumerate(cases)], "arrival_seq bigint, payload string")).orderBy("arrival_seq").collect()
    assert [r.reason for r in rows] == [c[1] for c in cases]
    assert all(r.v == c[2] for r, c in zip(rows, cases) if c[1] is None)
