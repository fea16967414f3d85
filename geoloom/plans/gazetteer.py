"""Gazetteer assembly: streets, links, names, search text and publication.

The gazetteer holds one row per country, region, district, city, village,
merged street and house, each with its chain of level keys and level names,
a display full name and a normalised search text (index name).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..operators.merge_lines import merge_lines
from ..operators.spatial_join import covering, parent_frame, point_child
from ..session import checkpoint_dir, cut, joinable
from ..sources.entities import StoredSnapshot
from ..sources.tables import load
from .addresses import Addresses
from .areas import LEVEL_NAMES, Areas
from .hierarchy import CHAIN, LEVEL_COL, Hierarchy, _type_name, one_row_per_area
from .positions import positions

# Columns of the published gazetteer.
GAZETTEER_COLUMNS = ["row_key", "addr_type_id", "addr_type", "osm_ids", "name", "postcode", "country", "region",
                     "district", "city", "village", "street", "housenumber", "country_id", "region_id",
                     "district_id", "city_id", "village_id", "street_id", "full_name", "index_name"]
GROUP_COLS = ["country_id", "region_id", "district_id", "city_id", "village_id", "street", "postcode"]
NAME_COLS = {"country_id": "country", "region_id": "region", "district_id": "district",
             "city_id": "city", "village_id": "village"}
# Cities whose rows get a full name even without region or country.
FEDERAL_CITIES = ["Санкт-Петербург", "Москва"]
# Street ordinal normalisation: '1-я Садовая' -> '1-Садовая' (then '-' -> 'ъ').
ORDINAL_PATTERN = r"([^4-9]?\d)([ -]|й|ой|ый|я|ая)+"


def work_path(spark, name: str) -> str:
    """Folder for a published table under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/geoloom/{name}"


def like_city(value: str, city: str = "city") -> Column:
    """``value LIKE city`` with the city text as pattern ('%' and '_' act as wildcards).

    A backslash in the city is escaped first so that it matches itself; a NULL
    city never matches.
    """
    pat = f"replace({city}, '\\\\', '\\\\\\\\')"
    return F.coalesce(F.expr(f"{value} LIKE {pat}"), F.lit(False))


def _part(v: Column) -> Column:
    return F.when(v.isNull() | (v == ""), F.lit(""))


def full_name_expr() -> Column:
    """Display full name from addr_type and the level name columns."""
    own = F.col("addr_type")

    def lvl(col: str, text: Column | None = None, blank_like_city: bool = False) -> Column:
        v = F.col(col)
        shown = v if text is None else text
        suffix = F.when(own == col, F.lit("")).otherwise(F.lit(", "))
        out = _part(v).otherwise(F.concat(shown, suffix))
        if blank_like_city:
            out = F.when((own != col) & like_city(col), F.lit("")).otherwise(out)
        return out

    pc = _part(F.col("postcode")).otherwise(F.concat(F.col("postcode"), F.lit(", ")))
    name = F.concat(pc, lvl("country", blank_like_city=True), lvl("region", blank_like_city=True),
                    lvl("district"), lvl("city", F.concat(F.lit("город "), F.col("city"))),
                    lvl("village"), lvl("street"), _part(F.col("housenumber")).otherwise(F.col("housenumber")))
    return F.when(name_filter(), name)


def name_filter() -> Column:
    """Rows that get a full name and index name."""
    return F.coalesce((F.col("region") != "") | (F.col("country") != "")
                      | F.col("city").isin(FEDERAL_CITIES), F.lit(False))


def index_name_expr() -> Column:
    """Normalised search text from the level name columns."""
    def part(v: Column) -> Column:
        return _part(v).otherwise(F.concat(v, F.lit(", ")))

    hn = F.col("housenumber")
    for word in ["строение", "корпус", "литер"]:
        hn = F.replace(hn, F.lit(word + " "), F.lit(word + "_"))
    street = F.regexp_replace(F.col("street"), ORDINAL_PATTERN, "$1-")
    city = F.when(F.col("city").isNull() | (F.col("city") == ""), F.lit("")).otherwise(
        F.concat(F.lit("город "), F.col("city"), F.lit(", ")))
    region = F.when(like_city("region"), F.lit("")).otherwise(part(F.col("region")))
    text = F.concat(part(F.col("postcode")), part(hn), part(street), part(F.col("village")), city,
                    part(F.col("district")), region, part(F.col("country")))
    return F.when(name_filter(), F.replace(text, F.lit("-"), F.lit("ъ")))


def street_group() -> Column:
    """Key of the street that a row of GROUP_COLS belongs to."""
    return F.sha2(F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("\u0000")) for c in GROUP_COLS]), 256)


class Gazetteer:
    """Street, naming and publication jobs over one snapshot."""

    def __init__(self, hierarchy: Hierarchy):
        self.h = hierarchy
        self.ad = hierarchy.ad
        self.spark = hierarchy.s.spark

    @cached_property
    def segments(self) -> DataFrame:
        """Street segments with valid lines and their settlement chain."""
        seg = self.ad.street_segments.filter(G.distinct_points("points") >= 2)
        return seg.join(self.h.segment_chains, "osm_key", "left")

    @cached_property
    def streets_merged(self) -> DataFrame:
        """One row per settlement chain, street text and postcode, with the street's merged lines."""
        return self.h.shared("streets_merged", self._build_streets)

    def _build_streets(self) -> DataFrame:
        return self._merge(self.segments.withColumn("group_id", street_group()).withColumnRenamed("osm_key", "seg"))

    def _merge(self, segs: DataFrame) -> DataFrame:
        """Streets from the segments ``seg`` of each ``group_id``."""
        agg = segs.groupBy("group_id", *GROUP_COLS).agg(
            F.array_sort(F.collect_list("seg")).alias("osm_ids"),
            F.count(F.lit(1)).cast("int").alias("n_segments"),
            F.sum(G.line_length("points")).alias("length"))
        parts = merge_lines(segs).groupBy("group_id").agg(F.array_sort(F.collect_list("points")).alias("lines"))
        return agg.join(parts, "group_id").select(
            *GROUP_COLS, "osm_ids", F.col("osm_ids")[0].alias("street_key"), "n_segments",
            F.size("lines").alias("n_parts"), "length", "lines")

    @cached_property
    def street_centroids(self) -> DataFrame:
        seg = self.ad.street_segments
        c = G.line_centroid("points")
        out = seg.select("osm_key", "points", c["x"].alias("cx"), c["y"].alias("cy"))
        v = G.nearest_vertex("points", "cx", "cy")
        return out.select("osm_key", "cx", "cy", v["x"].alias("px"), v["y"].alias("py"))

    @cached_property
    def houses(self) -> DataFrame:
        """House rows with chains."""
        return self.ad.houses.drop("pts", "rings").join(self.h.house_chains, "house_key", "left")

    @cached_property
    def street_links(self) -> DataFrame:
        h = self.houses.select("house_key", "street", *CHAIN)
        # One row per street text and chain: a common street has a row for each of its postcodes.
        s = self.streets_merged.groupBy(*[F.col(c).alias("s_" + c) for c in CHAIN + ["street"]]).agg(
            F.min("street_key").alias("street_key"), F.count("street_key").alias("n"))
        cond = [h["street"] == s["s_street"]] + [h[c].eqNullSafe(s["s_" + c]) for c in CHAIN]
        m = h.join(s, cond, "left")
        return m.groupBy("house_key").agg(
            F.min("street_key").alias("street_key"), F.coalesce(F.sum("n"), F.lit(0)).cast("int").alias("n_matches"))

    @cached_property
    def upper(self) -> DataFrame:
        """Rows of countries to villages with their level keys."""
        up = self.h.upper_rows
        ch = self.h.admin_chains
        node_key = F.concat(F.lit("n"), F.col("node_id").cast("string"))
        return up.select("row_key", "addr_type_id", "addr_type", "osm_key", "node_id", "name", "postcode").join(
            ch.drop("addr_type_id"), "row_key").select(
            "row_key", "addr_type_id", "addr_type",
            F.filter(F.array("osm_key", node_key), lambda k: k.isNotNull()).alias("osm_ids"), "name", "postcode",
            F.lit(None).cast("string").alias("street"), F.lit(None).cast("string").alias("housenumber"),
            *CHAIN, F.lit(None).cast("string").alias("street_id"))

    def _with_level_names(self, rows: DataFrame) -> DataFrame:
        # Most rows share one country and have no village: a shuffle on such a key would bring them all to one task.
        names = joinable(self.h.upper_rows.select("row_key", "addr_type_id", "name"))
        for level, key in LEVEL_COL.items():
            own = names.filter(F.col("addr_type_id") == level)
            rows = rows.join(own.select(F.col("row_key").alias(key), F.col("name").alias(NAME_COLS[key])), key, "left")
        return rows

    @cached_property
    def rows(self) -> DataFrame:
        """All gazetteer rows with level keys and names (before naming)."""
        return self.h.shared("gazetteer_rows", self._build_rows)

    def _build_rows(self) -> DataFrame:
        st = self.streets_merged.select(
            F.col("street_key").alias("row_key"), F.lit(30).alias("addr_type_id"),
            F.lit("street").alias("addr_type"), "osm_ids", F.col("street").alias("name"), "postcode", "street",
            F.lit(None).cast("string").alias("housenumber"), *CHAIN, F.col("street_key").alias("street_id"))
        hs = self.houses.join(self.street_links.select("house_key", "street_key"), "house_key", "left").select(
            F.col("house_key").alias("row_key"), "addr_type_id", F.lit("housenumber").alias("addr_type"),
            "osm_ids", F.col("housenumber").alias("name"), "postcode", "street", "housenumber", *CHAIN,
            F.col("street_key").alias("street_id"))
        return self._with_level_names(self.upper.unionByName(st).unionByName(hs))

    @cached_property
    def named(self) -> DataFrame:
        r = self.rows
        return r.withColumn("full_name", full_name_expr()).withColumn("index_name", index_name_expr())

    @cached_property
    def self_level_ids(self) -> DataFrame:
        up = self.h.upper_rows.select("row_key", "addr_type_id", "name")
        st = self.streets_merged.select(F.col("street_key").alias("row_key"), F.lit(30).alias("addr_type_id"),
                                        F.col("street").alias("name"))
        u = up.unionByName(st)
        return u.select("row_key", "addr_type_id", _type_name(F.col("addr_type_id")).alias("level"),
                        F.col("row_key").alias("level_id"), F.col("name").alias("level_name"))

    @cached_property
    def upper_levels(self) -> DataFrame:
        """Countries to villages with their full names; no street or house is read for them."""
        return cut(self._with_level_names(self.upper).withColumn("full_name", full_name_expr()).select(
            "row_key", "addr_type_id", "full_name", "country_id", "region_id", "district_id", "city_id"))

    def publish_upper_levels(self, path: str) -> DataFrame:
        """Overwrite the upper-level table at ``path`` and read it back."""
        self.upper_levels.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, path: str) -> DataFrame:
        """Overwrite the gazetteer at ``path`` (partitioned by address type) and its upper extract.

        Rows are published with their geometry, centre point and extent.
        """
        g = self.named.join(self.positions, ["addr_type_id", "row_key"], "left")
        g.write.mode("overwrite").partitionBy("addr_type_id").parquet(f"{path}/search_addr")
        self.publish_upper_levels(f"{path}/search_addr_upper")
        return self.spark.read.parquet(f"{path}/search_addr")

    @cached_property
    def positions(self) -> DataFrame:
        """Geometry, centre point and extent of every row (see ``positions.positions``)."""
        return self.h.shared("positions", lambda: positions(self))

    @cached_property
    def type_counts(self) -> DataFrame:
        g = self.named
        return g.groupBy("addr_type_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count("full_name").alias("n_named")).select(
            "addr_type_id", _type_name(F.col("addr_type_id")).alias("addr_type"), "n_rows", "n_named")

    def reverse_geocode(self, requests: DataFrame) -> DataFrame:
        up = one_row_per_area(self.h.upper_rows).select(
            "row_key", "addr_type_id", "name", "rings", "area").join(
            self.upper_levels.select("row_key", "full_name"), "row_key", "left")
        par = parent_frame(up, F.col("row_key"), F.col("rings")).select(
            "pa_key", "pa_rings", "pa_xmin", "pa_ymin", "pa_xmax", "pa_ymax",
            F.col("addr_type_id").alias("pa_level"), F.col("area").alias("pa_area"),
            F.col("name").alias("pa_name"), F.col("full_name").alias("pa_full"))
        req = point_child(requests.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
            "request_id", "x", "y"))
        pairs = covering(req, par, kind="point")
        best = pairs.groupBy("request_id", "pa_level").agg(F.min_by(
            F.struct("pa_key", "pa_name", "pa_full"), F.struct("pa_area", "pa_key")).alias("b"))
        return best.select("request_id", F.col("pa_level").alias("addr_type_id"),
                           _type_name(F.col("pa_level")).alias("addr_type"), F.col("b.pa_key").alias("id"),
                           F.col("b.pa_name").alias("name"), F.col("b.pa_full").alias("full_name"))


def gazetteer_for(spark, data_dir, stored_boundaries: bool = False, countries: bool = True) -> Gazetteer:
    """Gazetteer jobs over the tables of ``data_dir`` (see ``Areas`` for the two switches)."""
    return Gazetteer(Hierarchy(Addresses(Areas(StoredSnapshot(load(spark, data_dir)), stored_boundaries, countries))))


def streets_merged_query(spark, data_dir):
    """One merged street per settlement chain, street text and postcode."""
    return gazetteer_for(spark, data_dir).streets_merged.drop("lines")


def street_centroids_query(spark, data_dir):
    """Centre point and representative vertex of every street segment."""
    return gazetteer_for(spark, data_dir).street_centroids


def street_links_query(spark, data_dir):
    """Street key of every house: same street text and same settlement chain."""
    return gazetteer_for(spark, data_dir).street_links


def self_level_ids_query(spark, data_dir):
    """Own level id and level name of every upper-level and street row."""
    return gazetteer_for(spark, data_dir).self_level_ids


def full_names_query(spark, data_dir):
    """Display full name of every gazetteer row."""
    return gazetteer_for(spark, data_dir).named.select("row_key", "full_name")


def index_names_query(spark, data_dir):
    """Normalised search text of every gazetteer row."""
    return gazetteer_for(spark, data_dir).named.select("row_key", "index_name")


def gazetteer_upper_levels_query(spark, data_dir):
    """Upper-level extract (levels below streets), written in place of the old one."""
    g = gazetteer_for(spark, data_dir)
    return g.publish_upper_levels(work_path(spark, "search_addr_upper"))


def gazetteer_type_counts_query(spark, data_dir):
    """Rows and named rows per address type."""
    return gazetteer_for(spark, data_dir).type_counts


def reverse_geocode_query(spark, data_dir):
    """Covering country, region, district, city and village of every requested point."""
    g = gazetteer_for(spark, data_dir)
    return g.reverse_geocode(load(spark, data_dir).search_requests)


def gazetteer_positions_query(spark, data_dir):
    """Centre point and extent of every row of the published gazetteer, which holds its geometry as well."""
    g = gazetteer_for(spark, data_dir).publish(work_path(spark, "gazetteer_positions"))
    return g.select(F.col("addr_type_id").cast("int").alias("addr_type_id"), "row_key", "lon", "lat", "xmin", "ymin", "xmax", "ymax")


def build_gazetteer_query(spark, data_dir):
    """Full address build, published to the shared folder."""
    g = gazetteer_for(spark, data_dir)
    return g.publish(work_path(spark, "gazetteer")).withColumn("addr_type_id", F.col("addr_type_id").cast("int")).select(*GAZETTEER_COLUMNS)


def regional_gazetteer_query(spark, data_dir):
    """Address build for an extract of one region: no country level, regions reloaded from the boundary cache."""
    g = gazetteer_for(spark, data_dir, stored_boundaries=True, countries=False)
    return g.named.select("addr_type_id", "row_key", "region_id", "district_id", "city_id", "village_id", "full_name")
