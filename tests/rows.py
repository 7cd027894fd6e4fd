"""Small reading tables built by the tests (made-up values, not real telemetry)."""

from datetime import datetime

from sluice.schemas import RAW_READINGS_SCHEMA

LANDED = datetime(2026, 3, 2, 6, 0, 0)

# (line_no, site_id, time text, level, flow, pressure, status): one landed file, in line order.
EDGE_LINES = [
    (1, "A", "2026-03-01 00:00:00", "1.2", "30", "2.5", "AUTO"),
    (2, "A", "2026-03-01 00:15:00", "1.6", "30", "2.5", "AUTO"),
    (3, "A", "2026-03-01 00:30:00", "2.2", "30", "2.5", " on "),
    (4, "A", "2026-03-01 00:45:00", "-1", "30", "2.5", "ON"),
    (5, "A", "2026-03-01 00:45:00", "1.0", "30", "2.5", "OFF"),
    (6, "A", "2026-03-01 01:00:00", "1.1", "30", "-1", "AUTO"),
    (7, "A", "2026-03-01 04:45:00", "2.0", "0", "0", "ON"),
    (8, "A", "2026-03-01 04:45:00", "3.0", "30", "2.5", "ON"),
    (9, None, "2026-03-01 00:00:00", "1.0", "30", "2.5", "ON"),
    (10, None, "2026-03-01 00:00:00", "1.0", "30", "2.5", "ON"),
    (11, "B", "bad", "1.0", "bad", "2.5", None),
    (12, "B", "2026-03-01 00:00:00", "NaN", "30", "2.5", "ON"),
    (13, "B", "2026-03-01 00:15:00.1", "2.5", "30", "2.5", "ON"),
    (14, "B", "2026-03-01 00:15:00.9", "3.0", "30", "2.5", "OFF"),
]


def raw_lines(spark, lines=EDGE_LINES, source_file="landing/edge.csv", landed=LANDED):
    rows = [(source_file, n, landed, site, ts, lvl, flow, pres, status, "test")
            for n, site, ts, lvl, flow, pres, status in lines]
    return spark.createDataFrame(rows, RAW_READINGS_SCHEMA)
