"""Silence alerts against a loop over each site's landings; the readings are made up for the test."""

import random
from datetime import datetime, timedelta

from sluice.schemas import RAW_READINGS_SCHEMA
from sluice.session import new_run_dir
from sluice.streaming.silence import run_silence_stream, silence_alerts

START, HOUR = datetime(2026, 2, 1), timedelta(hours=1)


def alerts_in_order(landings, last_landing, allowed=6 * HOUR):
    alerts, latest = set(), None
    for landed, read in sorted(landings):
        if landed - allowed <= read <= landed:
            if latest and landed > latest + allowed:
                alerts.add((latest, latest + allowed, landed))
            latest = max(read, latest or read)
    if latest and latest + allowed < last_landing:
        alerts.add((latest, latest + allowed, None))
    return alerts


def test_alerts_open_close_and_survive_restarts(spark):
    draw, root = random.Random(6), new_run_dir(spark, "test_silence")
    landings = {site: [] for site in ("A", "B", "C", "quiet", "busy")}
    for hour in range(60):
        for site in landings:
            if site == "busy" or draw.random() < (0.15 if hour < 20 or site != "quiet" else 0):
                landed = START + hour * HOUR
                landings[site] += [(landed, landed - timedelta(minutes=draw.choice([-5, 0, 30, 360, 361, 3000])))
                                   for _ in range(draw.randint(1, 3))]
    landings["busy"].append((START + 59 * HOUR, START + 59 * HOUR))
    rows = [("f", k, landed, site, str(read), "1", "1", "1", "ON", "test")
            for site, own in landings.items() for k, (landed, read) in enumerate(own)]
    rows += [("f", 0, START + 59 * HOUR, None, "2026-02-01 00:00:00", "1", "1", "1", "ON", "test")]
    for part, (lo, hi) in enumerate([(0, 25), (25, 45), (45, 60)]):
        own = [r for r in rows if lo * HOUR <= r[2] - START < hi * HOUR]
        spark.createDataFrame(own * 2, RAW_READINGS_SCHEMA).write.parquet(f"{root}/landing/part{part}")
        run_silence_stream(spark, f"{root}/landing/*", root)
    run_silence_stream(spark, f"{root}/landing/*", root)          # nothing new
    got = silence_alerts(spark, root).collect()
    want = {(site, *a) for site, own in landings.items() for a in alerts_in_order(own, START + 59 * HOUR)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want and any(a[3] is None for a in want)
