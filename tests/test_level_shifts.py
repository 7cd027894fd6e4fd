"""Lasting level shifts against a loop over each site's readings, on levels made up for the test."""

import random
from datetime import datetime, timedelta
from decimal import Decimal as D
from statistics import median

from sluice.operators.shifts import lasting_level_shifts
from sluice.session import new_run_dir


def shifts_in_order(readings, allowance=D("0.2"), threshold=D(1)):
    normal = D(median(level for _, level in readings))
    total, shifts, current = D(0), [], []
    for time, level in [*readings, (None, D("-1e9"))]:
        total = max(D(0), total + level - normal - allowance)
        if total > 0:
            current.append((time, total))
        elif current:
            peak = max(s for _, s in current)
            if peak > threshold:
                end = next(k for k, (_, s) in enumerate(current) if s == peak)
                found = next(t for t, s in current if s > threshold)
                shifts.append((current[0][0], found, current[end][0], float(normal), float(peak), end + 1))
            current = []
    return shifts


def test_shifts_match_a_loop_over_the_readings(spark):
    draw, start, rows, want = random.Random(4), datetime(2026, 1, 1, 20), [], {}
    for site in "ABCDEFGH":
        level, readings = D("1.5"), []
        for k in range(draw.choice([1, 2, 300, 301])):
            level = max(D(0), level + D(draw.randint(-300, 310)) / 1000)
            readings.append((start + timedelta(minutes=37 * k), level))
        rows += [(site, t, float(v)) for t, v in readings]
        want[site] = shifts_in_order(readings)
    rows += [("A", start - timedelta(days=1), float("inf"))]
    for raised in (0, 1):
        clean = spark.createDataFrame([(s, t, v + raised) for s, t, v in rows],
                                      "site_id string, timestamp timestamp_ntz, level_m double").repartition(4)
        got = {s: [] for s in want}
        for r in lasting_level_shifts(spark, clean, new_run_dir(spark, "test_shifts")).orderBy("shift_start").collect():
            got[r.site_id].append((*r[1:4], round(r.normal_level_m - raised, 6), *r[5:]))
        assert got == want and sum(map(len, want.values())) > 5
