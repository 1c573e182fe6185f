"""A twelve-message stream with hand-worked answers (all rows made up for
the tests): 3-minute windows every minute, 10-second delay."""

from __future__ import annotations

import json

# arrival_seq, dev_id, sensor_id, metric, v, unit, t, missed_windows (None: not a heartbeat)
GOLDEN = [
    (1, "d1", "s1", "alive", "1", "state", 600000, 0),
    (2, "d2", "s1", "alive", "2", "state", 610000, 0),
    (3, "d1", "s2", "alive", "1", "state", 605000, 0),
    (4, "d3", "s1", "temp", "2", "C", 620000, None),
    (5, "d1", "s1", "alive", "2", "state", 660000, 0),
    (6, "d4", "s1", "alive", None, "state", 665000, 0),
    (7, "d3", "s1", "temp", "21", "C", 800000, None),
    (8, "d5", "s1", "alive", "2", "state", 700000, 2),
    (9, "d1", "s1", "alive", "1", "state", 601000, 3),
    (10, "d6", "s1", "alive", "2", "state", 602000, 3),
    (11, "d6", "s2", "alive", "1", "state", 602000, 3),
    (12, "d2", "s1", "alive", "1", "state", 1200000, 0),
]

# window_start -> (online, faulty) for: on time only, additive repair with
# rows 9-11, exact repair with rows 9-11, and the batch answer.
ON_TIME = {480000: (2, 1), 540000: (3, 2), 600000: (3, 2), 660000: (3, 2),
           1080000: (1, 0), 1140000: (1, 0), 1200000: (1, 0)}
ADDITIVE_9_11 = {480000: (4, 2), 540000: (5, 3), 600000: (5, 3), 660000: (3, 2),
                 1080000: (1, 0), 1140000: (1, 0), 1200000: (1, 0)}
EXACT_9_11 = {480000: (3, 2), 540000: (4, 3), 600000: (4, 3), 660000: (3, 2),
              1080000: (1, 0), 1140000: (1, 0), 1200000: (1, 0)}
BATCH = {480000: (3, 2), 540000: (5, 4), 600000: (5, 4), 660000: (3, 2),
         1080000: (1, 0), 1140000: (1, 0), 1200000: (1, 0)}

TELEMETRY_DDL = ("arrival_seq bigint, dev_id string, sensor_id string, metric string, v string, "
                 "unit string, t bigint")


def golden_messages(spark, rows=GOLDEN):
    return spark.createDataFrame([r[:7] for r in rows], TELEMETRY_DDL)


def golden_payload(row) -> str:
    seq, dev, sid, metric, v, unit, t = row[:7]
    return json.dumps({"devId": dev, "sId": sid, "metric": metric, "v": v, "unit": unit, "t": str(t)})


def golden_late_lines(spark, seqs=(9, 10, 11)):
    rows = [r for r in GOLDEN if r[0] in seqs]
    lines = [("late-a.csv", i + 1, ",".join(["" if x is None else str(x) for x in r[1:7]]))
             for i, r in enumerate(rows)]
    return spark.createDataFrame(lines, "file_name string, line_no int, line string")


def counts_by_window(df) -> dict[int, tuple[int, int]]:
    return {r["window_start"]: (r["online_count"], r["fault_count"]) for r in df.collect()}
