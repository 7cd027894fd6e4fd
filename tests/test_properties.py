"""Properties checked against brute-force versions on generated lines."""

from datetime import datetime, timedelta

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sluice.operators.episodes import rapid_rise_episodes
from sluice.operators.features import forward_fill
from sluice.operators.silver import build_silver
from tests.rows import raw_lines

line = st.tuples(st.sampled_from(["A", "B", "WT1", None]),
                 st.integers(min_value=0, max_value=4000),
                 st.sampled_from(["0.5", "1.0", "1.6", "2.2", "2.9", "-1", "x", None]),
                 st.sampled_from(["ON", "OFF", "AUTO", " on ", None]))

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _lines(items):
    out = []
    for i, (site, minute, level, status) in enumerate(items, start=1):
        ts = pd.Timestamp("2026-01-01") + pd.Timedelta(minutes=minute)
        out.append((i, site, ts.strftime("%Y-%m-%d %H:%M:%S"), level, "30", "2.5", status))
    return out


@SETTINGS
@given(st.lists(line, min_size=1, max_size=40), st.sampled_from([60, 7200, 86_400]))
def test_previous_reading_matches_brute_force(spark, items, bucket):
    silver = build_silver(raw_lines(spark, _lines(items)), bucket_seconds=bucket).toPandas()
    for site, group in silver.groupby("site_id"):
        g = group.sort_values("timestamp")
        assert list(g["previous_timestamp"].iloc[1:]) == list(g["timestamp"].iloc[:-1])
        assert pd.isna(g["previous_timestamp"].iloc[0])
        assert list(g["previous_level_m"].iloc[1:]) == list(g["level_m"].iloc[:-1])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 9000),
                          st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=40,
                unique_by=lambda t: (t[0], t[1])), st.sampled_from([300, 3600, 86_400]))
def test_forward_fill_matches_brute_force(spark, rows, bucket):
    data = [(s, datetime(2026, 1, 1) + timedelta(minutes=m), v) for s, m, v in rows]
    df = spark.createDataFrame(data, "site_id string, timestamp timestamp_ntz, v int")
    got = {(r.site_id, r.timestamp): r.filled
           for r in forward_fill(df, "v", "filled", bucket_seconds=bucket).collect()}
    want = {}
    for site in {d[0] for d in data}:
        last = None
        for s, t, v in sorted(d for d in data if d[0] == site):
            last = v if v is not None else last
            want[(s, t)] = last
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 3000), st.booleans()),
                min_size=1, max_size=40, unique_by=lambda t: (t[0], t[1])))
def test_episodes_match_runs(spark, rows):
    data, before = [], {}
    for s, m, f in sorted(rows):
        time = datetime(2026, 1, 1) + timedelta(minutes=m)
        data.append((s, time, 1.0, 0.5 if f else 0.0, f, False, "ON", 30.0, 0.1, False, before.get(s)))
        before[s] = time
    schema = ("site_id string, timestamp timestamp_ntz, level_m double, level_change_m double, "
              "rapid_rise_flag boolean, possible_pump_failure_flag boolean, pump_status string, "
              "flow_lps double, level_rate_m_per_min double, high_level_flag boolean, "
              "previous_timestamp timestamp_ntz")
    eps = rapid_rise_episodes(spark.createDataFrame(data, schema), bucket_seconds=3600)
    got = sorted((r.site_id, r.episode_start, r.readings) for r in eps.collect())
    want = []
    for site in {d[0] for d in data}:
        run_start, n = None, 0
        for d in sorted(x for x in data if x[0] == site):
            if d[4]:
                run_start, n = (run_start or d[1]), n + 1
            elif run_start is not None:
                want.append((site, run_start, n))
                run_start, n = None, 0
        if run_start is not None:
            want.append((site, run_start, n))
    assert got == sorted(want)
