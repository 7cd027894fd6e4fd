"""sluice: Spark-native analytics for water-network telemetry.

Raw SCADA reading lines and monitoring-station API responses are typed,
checked against named quality rules, cleaned, deduplicated and enriched with
previous-reading features, then flagged for rapid level rises and possible pump
failures.  Reports, hourly risk scores and a gold star schema are built from
the cleaned (silver) layer.  Every operator is a DataFrame -> DataFrame
function, so Catalyst plans, prunes and pushes down the whole job.

Layout:
  sluice.functions  column expressions (parsing, keys, time arithmetic)
  sluice.sources    reads and writes (Parquet, CSV, layers, JSON payloads, HTML)
  sluice.operators  DataFrame operators (quality, cleaning, features, reports...)
  sluice.plans      named jobs over a data folder, one function per query
  sluice.streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
