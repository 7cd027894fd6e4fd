"""The check of written silver, and ages in whole seconds."""

from pyspark.sql import functions as F
from sluice.plans.silver import silver_readings, sites_with_broken_chains
from tests.conftest import data_dir


def test_lost_and_repeated_rows_are_noticed(spark):
    silver = silver_readings(spark, data_dir("sf0.001")).select("site_id", "timestamp", "previous_timestamp").cache()
    site = silver.groupBy("site_id").count().orderBy(F.desc("count")).first()["site_id"]
    own = silver.filter(F.col("site_id") == site).orderBy("timestamp")
    assert sites_with_broken_chains(silver).isEmpty()
    first, middle, last = own.limit(1), own.offset(3).limit(7), own.orderBy(F.desc("timestamp")).limit(1)
    for rows in (first, middle, last, own):
        assert [r[0] for r in sites_with_broken_chains(silver.union(rows)).collect()] == [site]
    for rows in (first, middle):
        assert [r[0] for r in sites_with_broken_chains(silver.exceptAll(rows)).collect()] == [site]
