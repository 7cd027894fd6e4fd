"""Landed CSV files: each line keeps its file and 1-based line number (made-up lines)."""

from sluice.sources.readings import read_scada_csv, typed_readings

HEADER = "site_id,timestamp,level_m,flow_lps,pressure_bar,pump_status,source_system\n"


def test_lines_keep_file_and_position(spark, tmp_path):
    first = tmp_path / "a.csv"
    second = tmp_path / "b.csv"
    first.write_text(HEADER + "PS1,2026-01-01 00:00:00,1.2,30,2.5,ON,historian\n"
                     "PS1,2026-01-01 00:15:00,1.3,30,2.5,AUTO,historian\n"
                     "ps1 ,bad,n/a,,2.5, on ,historian\n")
    second.write_text(HEADER + "SR2,2026-01-01T00:00:00,inf,1e2,0,OFF,rtu_poll\n")
    lines = read_scada_csv(spark, str(tmp_path))
    got = sorted((r.source_file.rsplit("/", 1)[-1], r.line_no, r.site_id, r.pump_status)
                 for r in lines.collect())
    assert got == [("a.csv", 1, "PS1", "ON"), ("a.csv", 2, "PS1", "AUTO"),
                   ("a.csv", 3, "ps1 ", " on "), ("b.csv", 1, "SR2", "OFF")]
    typed = {(r.line_no, r.site_id): r for r in typed_readings(lines).collect()}
    assert typed[(3, "ps1 ")].timestamp is None and typed[(3, "ps1 ")].level_m is None
    assert typed[(1, "SR2")].level_m == float("inf") and typed[(1, "SR2")].flow_lps == 100.0
