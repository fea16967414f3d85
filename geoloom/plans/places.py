"""Houses that were mapped several times, merged into one address per place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import EARTH_RADIUS, great_circle
from ..operators.merge_lines import linked_groups
from ..session import cut
from .gazetteer import Gazetteer, gazetteer_for
from .hierarchy import CHAIN
from .street_names import plain

# Houses with the same address are one place if they lie at most so many metres apart.
SAME_PLACE = 100.0


def close_pairs(spots: DataFrame, metres: float) -> DataFrame:
    """(a, b): keys of spots (address, spot, lon, lat) of one address that lie at most ``metres`` apart.

    The sphere is cut into cubes with sides of twice that distance.  A spot is
    joined with those in the cubes, at most eight, that its surroundings reach into.
    """
    lon, lat = F.radians("lon"), F.radians("lat")
    # A little more than the distance, for rounding.
    reach = metres * 1.001 / EARTH_RADIUS
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    shared = spots.groupBy("address").agg(F.count("*").alias("n")).where("n > 1").select("address")
    at = cut(spots.join(shared, "address", "left_semi").select("*", *[a.alias(f"u{i}") for i, a in enumerate(axes)]))
    own, near = at, at.select("address", F.col("spot").alias("b"), F.col("lon").alias("lon_b"), F.col("lat").alias("lat_b"), "u0", "u1", "u2")
    for i in range(3):
        own = own.withColumn(f"c{i}", F.floor(F.col(f"u{i}") / (2 * reach)))
        sides = F.array_distinct(F.array(*[F.floor((F.col(f"u{i}") + d) / (2 * reach)) for d in (-reach, reach)]))
        near = near.withColumn(f"c{i}", F.explode(sides))
    pairs = own.join(near.drop("u0", "u1", "u2"), ["address", "c0", "c1", "c2"]).where("spot < b")
    return pairs.where(great_circle(F.col("lon"), F.col("lat"), F.col("lon_b"), F.col("lat_b")) <= metres).select(F.col("spot").alias("a"), "b")


def merged_addresses(gazetteer: Gazetteer) -> DataFrame:
    """One row per place: address_key, house_keys, street, housenumber, postcode, full_name, lon, lat, n_places.

    Houses have the same address if their settlement chain, street and number
    are equal but for case, 'ё' and blanks.  Those within ``SAME_PLACE`` metres
    of each other, directly or through others, are one place, described by its
    smallest key.  ``n_places`` counts the places that share the address.
    """
    at = gazetteer.positions.where("lon is not null and lat is not null").select("addr_type_id", "row_key", "lon", "lat")
    address = F.to_json(F.struct(*CHAIN, plain(F.col("street")).alias("street"), plain(F.col("housenumber")).alias("number")))
    houses = cut(gazetteer.named.where("addr_type_id in (35, 40) and housenumber is not null").join(at, ["addr_type_id", "row_key"]).select(
        "row_key", "street", "housenumber", "postcode", "full_name", "lon", "lat", address.alias("address")))
    spots = cut(houses.groupBy("address", "lon", "lat").agg(F.min("row_key").alias("spot")))
    labels = linked_groups(close_pairs(spots, SAME_PLACE)).toDF("spot", "label")
    placed = spots.join(labels, "spot", "left").select("address", "lon", "lat", F.coalesce("label", "spot").alias("place"))
    shown = F.struct("row_key", "street", "housenumber", "full_name", "lon", "lat")
    places = cut(houses.join(placed, ["address", "lon", "lat"]).groupBy("address", "place").agg(
        F.array_sort(F.collect_list("row_key")).alias("house_keys"), F.min_by(shown, "row_key").alias("r"),
        F.min_by("postcode", F.when(F.col("postcode").isNotNull(), F.col("row_key"))).alias("postcode")))
    counts = places.groupBy("address").agg(F.count("*").alias("n_places"))
    return places.join(counts, "address").select(
        F.col("place").alias("address_key"), "house_keys", "r.street", "r.housenumber", "postcode", "r.full_name", "r.lon", "r.lat", "n_places")


def merged_addresses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses that were mapped several times, as node, building or member of a street group, as one address per place."""
    return merged_addresses(gazetteer_for(spark, data_dir))
