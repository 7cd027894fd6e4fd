"""Monitoring stations beside the network's own sites: links, level comparison, description history."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.features import with_previous
from sluice.operators.joins import time_range_join
from sluice.operators.stations import FETCH_ORDER

EARTH_KM = 6371.0

# Edge lengths of the search cells, in earth radii: about 1.6, 6, 25, 190 and 1600 km, then the whole earth.
# The smallest keep a site from meeting very many stations where these stand close together.
CELL_EDGES = (0.00025, 0.001, 0.004, 0.03, 0.25, 2.0)

DESCRIPTION = ["station_name", "latitude", "longitude", "river_name", "catchment_name", "town"]


def has_position(lat: Column, lon: Column) -> Column:
    """Both coordinates present and in range (NaN ranks above every number, so it is out of range)."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in kilometres."""
    a = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cells(edge: float) -> dict[str, Column]:
    """Cell of a position on the unit sphere, in a cubic grid."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return {f"_{name}": F.floor(value / edge) for name, value in axes.items()}


def link_stations(sites: DataFrame, stations: DataFrame) -> DataFrame:
    """Each site's station: the one it refers to, or else the nearest one.

    Distances that agree to a millimetre are equal, and go to the first station id.  The search widens:
    a site looks at the stations in the cells around its own, and only sites with none that near go on
    to larger cells.  So no site meets all stations unless every station is very far away.
    """
    known = stations.select("station_id", "latitude", "longitude")
    there = known.select(F.col("station_id").alias("_id"), F.col("latitude").alias("_lat"),
                         F.col("longitude").alias("_lon"))
    here = F.col("latitude"), F.col("longitude")
    other = F.col("_lat"), F.col("_lon")
    distance = F.when(has_position(*here) & has_position(*other), great_circle_km(*here, *other))
    found = F.struct(F.round(distance, 6).alias("rank"), F.col("_id").alias("station_id"), distance.alias("km"))
    state = (sites.select("site_id", "latitude", "longitude", "station_reference")
             .join(there, F.col("station_reference") == F.col("_id"), "left")
             .select("site_id", *here, F.col("_id").isNotNull().alias("_referred"),
                     F.when(F.col("_id").isNotNull(), found).alias("_best"),
                     (F.col("_id").isNull() & has_position(*here)).alias("_open")))
    # Of the stations at one position, only the first station id can be the nearest.
    placed = there.filter(has_position(*other)).groupBy("_lat", "_lon").agg(F.min("_id").alias("_id"))
    for edge in CELL_EDGES:
        looking = state.withColumns(_cells(edge))
        for axis in ("_x", "_y", "_z"):
            around = F.when(F.col("_open"), F.sequence(F.col(axis) - 1, F.col(axis) + 1))
            looking = looking.withColumn(axis, F.explode_outer(around))
        targets = (placed.withColumnsRenamed({"_lat": "latitude", "_lon": "longitude"})
                         .withColumns(_cells(edge))
                         .withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"}))
        near = (looking.join(targets, ["_x", "_y", "_z"], "left")
                .groupBy("site_id")
                .agg(*[F.any_value(c).alias(c) for c in ("latitude", "longitude", "_referred", "_open")],
                     F.coalesce(F.min(F.when(F.col("_id").isNotNull(), found)),
                                F.any_value("_best")).alias("_best")))
        # Every station within one edge length was looked at, so a nearest one within it is final.
        reach = 2 * EARTH_KM * math.asin(edge / 2)
        state = near.withColumn("_open", F.col("_open") & F.coalesce(F.col("_best.km") > reach, F.lit(True)))
    link = F.when(F.col("_referred"), "reference").when(F.col("_best").isNotNull(), "nearest").otherwise("none")
    return state.select("site_id", F.col("_best.station_id").alias("station_id"), link.alias("link"),
                        F.col("_best.km").alias("distance_km"))


def station_site_levels(links: DataFrame, items: DataFrame, clean: DataFrame,
                        max_age_minutes: float = 60.0) -> DataFrame:
    """Each level reported by a linked station beside the site's last own reading, if recent enough."""
    levels = (items.dropna(subset=["station_id", "latest_reading", "latest_reading_time"])
              .groupBy("station_id", F.col("latest_reading_time").alias("reading_time"))
              .agg(F.max_by("latest_reading", F.struct(*FETCH_ORDER)).alias("station_level")))
    wanted = links.join(levels, "station_id").select("site_id", "station_id", "reading_time", "station_level")
    own = clean.select("site_id", F.struct("timestamp", "level_m").alias("_own"))
    oldest = F.col("reading_time") - F.expr(f"INTERVAL {round(max_age_minutes * 60)} SECONDS")
    pairs = time_range_join(wanted, own, ["site_id"], oldest, F.col("reading_time"),
                            F.col("_own.timestamp").cast("timestamp"), how="left")
    # One row per interval and time bucket that it touches: the latest reading of all is taken.
    return (pairs.groupBy(wanted["site_id"], "station_id", "reading_time", "station_level")
            .agg(F.max_by("_own", "_own.timestamp").alias("_own"))
            .select("site_id", "station_id", "reading_time", "station_level",
                    F.col("_own.timestamp").alias("site_timestamp"), F.col("_own.level_m").alias("site_level_m"),
                    (F.col("station_level") - F.col("_own.level_m")).alias("level_difference")))


def station_dimension_history(items: DataFrame) -> DataFrame:
    """Versions of each station's description with the time each was valid (nulls equal nulls).

    Only items whose description differs from the item before are numbered, so the last window sorts
    a station's few versions and not everything ever fetched about it.
    """
    fetched = (items.filter(F.col("station_id").isNotNull()).groupBy("station_id", "fetched_at")
               .agg(F.max_by(F.struct(*DESCRIPTION), F.struct("payload_id", "position")).alias("_now")))
    changed = (with_previous(fetched, "station_id", "fetched_at", ("_now",))
               .filter(F.col("previous_fetched_at").isNull() | ~F.col("_now").eqNullSafe(F.col("previous__now"))))
    order = Window.partitionBy("station_id").orderBy("fetched_at")
    until = F.lead("fetched_at").over(order)
    return changed.select("station_id", F.row_number().over(order).alias("version"), "_now.*",
                          F.col("fetched_at").alias("valid_from"), until.alias("valid_to"),
                          until.isNull().alias("is_current"))
