"""POI layer of a web map: how many POIs each tile shows, and where."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut
from ..sources.tables import load
from .poi import Poi, poi_for

DEEPEST_ZOOM = 18
# The square web map ends at this latitude.
MAX_LATITUDE = 85.0511


def classes_above(catalog: DataFrame) -> DataFrame:
    """(class, above): every class with itself and all classes that its parent lists lead to, also around cycles.

    Each pass doubles the length of the paths followed.
    """
    known = catalog.select(F.col("name").alias("above"))
    own = catalog.select(F.col("name").alias("class"), F.col("name").alias("above"))
    up = catalog.select(F.col("name").alias("class"), F.explode("parent").alias("above")).join(known, "above", "left_semi")
    paths, size = cut(own.unionByName(up).distinct()), -1
    while (found := paths.count()) > size:
        size = found
        further = paths.withColumnRenamed("above", "via").join(paths.select(F.col("class").alias("via"), "above"), "via")
        paths = cut(further.select("class", "above").distinct())
    return paths


def _tile(share: Column) -> Column:
    """Number of the deepest tile at ``share`` of the map's width or height."""
    side = 1 << DEEPEST_ZOOM
    return F.least(F.greatest(F.floor(share * side), F.lit(0)), F.lit(side - 1)).cast("int")


def poi_tiles(poi: Poi, catalog: DataFrame) -> DataFrame:
    """(zoom, tx, ty, class, n_pois, lon, lat, osm_key) for every tile and class with a POI.

    A POI counts for its own class and for all classes above it, once for each.
    ``lon`` and ``lat`` are the mean position; ``osm_key`` names a POI that is
    alone.  POIs are summed up in the deepest tiles first, and the other zoom
    levels are made from these sums.
    """
    classes = poi.poi_classes.join(classes_above(catalog), "class").select("osm_key", F.col("above").alias("class")).distinct()
    places = classes.join(poi.positions.where("cx is not null and cy is not null"), "osm_key")
    lat = F.radians(F.least(F.greatest("cy", F.lit(-MAX_LATITUDE)), F.lit(MAX_LATITUDE)))
    deepest = cut(places.groupBy(
        "class", _tile((F.col("cx") + 180) / 360).alias("x"), _tile((1 - F.asinh(F.tan(lat)) / math.pi) / 2).alias("y")).agg(
        F.count("*").alias("n"), F.sum("cx").alias("sx"), F.sum("cy").alias("sy"), F.min("osm_key").alias("key")))
    zooms = deepest.select("*", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST_ZOOM))).alias("zoom"))
    up = f"int(pow(2, {DEEPEST_ZOOM} - zoom))"
    tiles = zooms.groupBy("zoom", F.expr(f"int(x div {up})").alias("tx"), F.expr(f"int(y div {up})").alias("ty"), "class").agg(
        F.sum("n").alias("n_pois"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.min("key").alias("key"))
    return tiles.select("zoom", "tx", "ty", "class", "n_pois", (F.col("sx") / F.col("n_pois")).alias("lon"),
                        (F.col("sy") / F.col("n_pois")).alias("lat"), F.when(F.col("n_pois") == 1, F.col("key")).alias("osm_key"))


def poi_map_tiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many POIs of each class every map tile shows at every zoom level, and where."""
    return poi_tiles(poi_for(spark, data_dir), load(spark, data_dir).catalog)
