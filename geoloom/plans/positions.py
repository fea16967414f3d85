"""Geometry, centre point and extent of every gazetteer row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..sources.tables import RINGS
from .addresses import house_rings
from .areas import valid_area

# Distances of a street's vertices from its centre that differ by less count as equal.
SAME_DISTANCE = 1e-12
POSITION_COLUMNS = ["lon", "lat", "xmin", "ymin", "xmax", "ymax", "geometry"]


def street_point(lines: str) -> Column:
    """The vertex on a street that stands for it: struct(x, y).

    Of the vertices inside a merged line (all of a closed one), or else of the
    ends, the one nearest to the centroid of all lines; then smallest x and y.
    """
    ls = F.col(lines)
    inner = F.flatten(F.transform(ls, lambda p: F.when(p[0] == F.element_at(p, -1), p).otherwise(F.slice(p, 2, F.size(p) - 2))))
    vertices = F.when(F.size(inner) > 0, inner).otherwise(F.flatten(ls))
    return F.struct(vertices.alias("vertices"), G.lines_centroid(ls).alias("c"))


def nearest_to_centre(found: str) -> Column:
    """struct(x, y) from the result of ``street_point``, held in a column so that its parts are worked out once."""
    f = F.col(found)

    def distance(p: Column) -> Column:
        return F.sqrt(F.pow(p["x"] - f["c"]["x"], 2) + F.pow(p["y"] - f["c"]["y"], 2))

    near = F.transform(f["vertices"], lambda p: F.struct(distance(p).alias("d"), p["x"].alias("x"), p["y"].alias("y")))
    least = F.array_min(near)["d"]
    return F.array_min(F.transform(F.filter(near, lambda p: p["d"] <= least + SAME_DISTANCE), lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))))


def positions(gazetteer) -> DataFrame:
    """addr_type_id, row_key, lon, lat, xmin, ymin, xmax, ymax, geometry of every gazetteer row.

    ``geometry`` is an array of lines: the rings of an area, the merged lines of
    a street, the line of an unclosed way, or one line of one point.  A
    settlement's matched place node gives its point; else an area's centroid
    does.  An area whose rings aren't valid has the centroid of its lines.  Rows
    without geometry or place node have NULLs.
    """
    up, houses = gazetteer.h.upper_rows, gazetteer.ad.houses
    places = gazetteer.h.a.places.select(F.col("id").alias("node_id"), F.col("x").alias("px"), F.col("y").alias("py"))
    point = F.array(F.array(F.struct("x", "y")))
    upper = up.join(places, "node_id", "left").select(
        "addr_type_id", "row_key", "px", "py", F.when(F.col("x").isNotNull(), point).otherwise(F.col("rings")).alias("geometry"),
        (F.col("rings").isNotNull() & F.col("valid")).alias("is_area"))
    no_place = [F.lit(None).cast("double").alias(c) for c in ("px", "py")]
    own = houses.withColumn("_rings", house_rings()).select(
        "addr_type_id", F.col("house_key").alias("row_key"), *no_place,
        F.when(F.col("x").isNotNull(), point).when(F.col("_rings").isNotNull(), F.col("_rings")).when(
            F.size("pts") > 0, F.array("pts")).cast(RINGS).alias("geometry"),
        F.coalesce(F.when(F.col("_rings").isNotNull(), valid_area("_rings")), F.lit(False)).alias("is_area"))
    shapes = upper.unionByName(own).withColumn("centre", F.when(
        F.col("is_area"), G.area_centroid("geometry")).otherwise(G.lines_centroid("geometry")))
    streets = gazetteer.streets_merged.select(
        F.lit(30).alias("addr_type_id"), F.col("street_key").alias("row_key"), *no_place, F.col("lines").alias("geometry"),
        F.lit(False).alias("is_area"), street_point("lines").alias("_found"))
    streets = streets.withColumn("centre", nearest_to_centre("_found")).drop("_found")
    rows = shapes.unionByName(streets).withColumn("box", F.when(F.col("geometry").isNotNull(), G.rings_bbox("geometry")))
    return rows.select("addr_type_id", "row_key", F.coalesce("px", "centre.x").alias("lon"), F.coalesce("py", "centre.y").alias("lat"),
                       "box.xmin", "box.ymin", "box.xmax", "box.ymax", "geometry")
