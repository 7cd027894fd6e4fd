"""How many stations a site is compared with, on positions made up for the test."""

from pyspark.sql import functions as F

from sluice.operators.station_links import CELL_EDGES, _cells


def test_the_first_search_cells_hold_few_stations_of_a_dense_town(spark):
    town = spark.range(2500).select((51 + F.floor(F.col("id") / 50) * 0.008).alias("latitude"),
                                    (F.col("id") % 50 * 0.012).alias("longitude"))
    cells = town.withColumns(_cells(CELL_EDGES[0])).groupBy("_x", "_y", "_z").count()
    assert cells.agg(F.max("count")).first()[0] <= 10
