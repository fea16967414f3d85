"""Hierarchy: place every row in the country-region-district-city-village chain.

All candidate (child, parent) pairs come from one area-cover join per child
geometry kind; per child and parent level the smallest covering area wins
(ties: smallest row key).  The ordered steps of the chain are then plain
column expressions over the winners, resolved level by level so that each
parent's chain is final before its children copy it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut
from ..operators.spatial_join import covering, line_child, parent_frame, point_child
from ..sources.entities import StoredSnapshot
from ..sources.tables import load
from .addresses import Addresses
from .areas import LEVEL_NAMES, Areas, row_key, valid_area

UPPER = [5, 10, 15, 20, 25]
LEVEL_COL = {5: "country_id", 10: "region_id", 15: "district_id", 20: "city_id", 25: "village_id"}
CHAIN = ["country_id", "region_id", "district_id", "city_id", "village_id"]

_NO_RINGS = "array<array<struct<x:double,y:double>>>"


def _resolve(df: DataFrame, steps: list[int]) -> DataFrame:
    """Apply ordered steps; ``df`` has, per step level l, p{l} (winning parent key)
    and p{l}_<chain col> (that parent's chain).  Adds the five chain columns."""
    cur: dict[int, Column] = {lvl: F.lit(None).cast("string") for lvl in UPPER}
    for pl in steps:
        pk = F.col(f"p{pl}")
        cond = cur[pl].isNull() & pk.isNotNull()
        new = dict(cur)
        new[pl] = F.when(cond, pk).otherwise(cur[pl])
        for hl in [lvl for lvl in UPPER if lvl < pl]:
            new[hl] = F.when(cond, F.col(f"p{pl}_{LEVEL_COL[hl]}")).otherwise(cur[hl])
        cur = new
    for lvl in UPPER:
        df = df.withColumn(LEVEL_COL[lvl], cur[lvl])
    return df


def one_row_per_area(rows: DataFrame) -> DataFrame:
    """Of the upper rows with a valid area, the one with the smallest key for each area.

    A settlement has a row for each place node in it.  These share one area, and
    the smallest key wins where areas are equally large, so the others never do.
    """
    areas = rows.filter(F.col("rings").isNotNull() & F.col("valid"))
    first = areas.groupBy("addr_type_id", "osm_key", "member_role").agg(F.min("row_key").alias("row_key"))
    return areas.join(F.broadcast(first.select("row_key")), "row_key", "left_semi")


class Hierarchy:
    """Hierarchy jobs over one snapshot."""

    def __init__(self, addresses: Addresses):
        self.ad = addresses
        self.a = addresses.a
        self.s = addresses.s

    @cached_property
    def upper_rows(self) -> DataFrame:
        """Countries, regions, districts, cities and villages with keys and geometry.

        Columns: row_key, addr_type_id, addr_type, osm_key, member_role,
        node_id, name, postcode, x, y (node rows), rings (area rows), area,
        valid (area rows: valid area; node rows: true).
        """
        return self.shared("upper_rows", self._build_upper_rows)

    def shared(self, name: str, build) -> DataFrame:
        """A table kept with the snapshot."""
        return self.s.stored(name + self.a.variant, build)

    def _build_upper_rows(self) -> DataFrame:
        a = self.a
        nul_d = F.lit(None).cast("double")

        def area_rows(df, lvl, has_role, has_node):
            role = F.col("member_role") if has_role else F.lit(None).cast("string")
            node = F.col("node_id") if has_node else F.lit(None).cast("long")
            return df.select(
                row_key(lvl, F.col("osm_key"), role, node).alias("row_key"),
                F.lit(lvl).alias("addr_type_id"), "osm_key", role.alias("member_role"),
                node.alias("node_id"), "name", "postcode", nul_d.alias("x"), nul_d.alias("y"),
                F.col("rings"), G_area(F.col("rings")).alias("area"), F.col("valid"))

        def node_rows(df, lvl):
            return df.select(
                row_key(lvl, F.col("osm_key")).alias("row_key"), F.lit(lvl).alias("addr_type_id"),
                "osm_key", F.lit(None).cast("string").alias("member_role"), F.lit(None).cast("long").alias("node_id"),
                "name", "postcode", "x", "y", F.lit(None).cast(_NO_RINGS).alias("rings"),
                F.lit(None).cast("double").alias("area"), F.lit(True).alias("valid"))

        parts = [
            area_rows(a.countries_full, 5, False, False),
            area_rows(a.regions_full, 10, True, False),
            area_rows(a.districts_full, 15, True, False),
            area_rows(a.cities_from_relations, 20, True, True),
            area_rows(a.cities_from_ways, 20, False, True),
            node_rows(a.cities_from_nodes, 20),
            area_rows(a.villages_from_relations, 25, True, True),
            area_rows(a.villages_from_ways, 25, False, True),
            node_rows(a.villages_from_nodes, 25),
        ]
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        return u.withColumn("addr_type", _type_name(F.col("addr_type_id")))

    def _parents(self, rows: DataFrame) -> DataFrame:
        return parent_frame(one_row_per_area(rows), F.col("row_key"), F.col("rings")).select(
            "pa_key", "pa_rings", "pa_xmin", "pa_ymin", "pa_xmax", "pa_ymax",
            F.col("addr_type_id").alias("pa_level"), F.col("area").alias("pa_area"))

    @staticmethod
    def _winners(pairs: DataFrame, child_key: str, levels: list[int]) -> DataFrame:
        """Per child: p{l} = key of the smallest covering parent of level l."""
        best = pairs.groupBy(child_key, "pa_level").agg(
            F.min_by("pa_key", F.struct("pa_area", "pa_key")).alias("pk"))
        return best.groupBy(child_key).agg(
            *[F.max(F.when(F.col("pa_level") == lvl, F.col("pk"))).alias(f"p{lvl}") for lvl in levels])

    def _cover_pairs(self, children: DataFrame, parents: DataFrame, key: str,
                     point_filter: Column, line: Column | None = None, only: Column | None = None) -> DataFrame:
        """Cover pairs for children given as points (x, y), areas (``rings``) or else as a ``line`` (``only``: see ``covering``)."""
        pt = point_child(children.filter(point_filter).select(key, "x", "y", "_lvl_child"))
        is_area = F.coalesce(F.size("rings") > 0, F.lit(False))
        lines = F.when(is_area, F.col("rings"))
        if line is not None:
            lines = lines.when(line.isNotNull(), F.array(line))
        ln = line_child(children.filter(~point_filter).select(
            key, lines.alias("_lines"), is_area.alias("_area"), "_lvl_child").filter(F.col("_lines").isNotNull()),
            "_lines", "_area").drop("_lines", "_area")
        p1 = covering(pt, parents, kind="point", only=only).select(key, "_lvl_child", "pa_key", "pa_level", "pa_area")
        p2 = covering(ln, parents, kind="line", only=only).select(key, "_lvl_child", "pa_key", "pa_level", "pa_area")
        return p1.unionByName(p2)

    @cached_property
    def admin_chains(self) -> DataFrame:
        """row_key, addr_type_id and the five chain columns of every upper row."""
        return self.shared("admin_chains", self._build_admin_chains)

    def _build_admin_chains(self) -> DataFrame:
        rows = self.upper_rows
        parents = self._parents(rows.filter(F.col("addr_type_id") < 25))
        kids = rows.filter((F.col("addr_type_id") >= 10) & F.col("valid")
                           & (F.col("member_role").isNull() | (F.col("member_role") == "outer")))
        kids = kids.withColumn("_lvl_child", F.col("addr_type_id"))
        pairs = self._cover_pairs(kids, parents, "row_key", F.col("rings").isNull(),
                                  only=F.col("pa_level") < F.col("_lvl_child"))
        win = cut(self._winners(pairs, "row_key", [5, 10, 15, 20]))

        base = rows.select("row_key", "addr_type_id")
        chains = base.filter(F.col("addr_type_id") == 5).select("row_key", "addr_type_id")
        for lvl in CHAIN:
            chains = chains.withColumn(lvl, F.lit(None).cast("string"))
        chains = chains.withColumn("country_id", F.col("row_key"))
        done = chains
        for lvl in [10, 15, 20, 25]:
            level_rows = base.filter(F.col("addr_type_id") == lvl).join(win, "row_key", "left")
            for pl in [p for p in UPPER if p < lvl]:
                pc = done.filter(F.col("addr_type_id") == pl).select(
                    F.col("row_key").alias(f"p{pl}"),
                    *[F.col(LEVEL_COL[h]).alias(f"p{pl}_{LEVEL_COL[h]}") for h in UPPER if h < pl])
                level_rows = level_rows.join(pc, f"p{pl}", "left")
            steps = [p for p in reversed(UPPER) if p < lvl]
            level_rows = _resolve(level_rows, steps).withColumn(LEVEL_COL[lvl], F.col("row_key"))
            level_rows = cut(level_rows.select("row_key", "addr_type_id", *CHAIN))
            done = done.unionByName(level_rows)
        return done

    def settlement_parents(self) -> tuple[DataFrame, DataFrame]:
        """Villages and cities with a valid area, and their chains keyed by p25/p20."""
        rows = self.upper_rows.filter(F.col("addr_type_id").isin(20, 25) & F.col("rings").isNotNull()
                                      & F.col("valid"))
        parents = self._parents(rows)
        ch = self.admin_chains
        pc = {}
        for pl in (25, 20):
            pc[pl] = ch.filter(F.col("addr_type_id") == pl).select(
                F.col("row_key").alias(f"p{pl}"),
                *[F.col(LEVEL_COL[h]).alias(f"p{pl}_{LEVEL_COL[h]}") for h in UPPER if h < pl])
        return parents, pc

    def _settlement_chain(self, children: DataFrame, key: str, point_filter: Column, line: Column) -> DataFrame:
        parents, pc = self.settlement_parents()
        kids = children.withColumn("_lvl_child", F.lit(99))
        pairs = self._cover_pairs(kids, parents, key, point_filter, line)
        win = self._winners(pairs, key, [25, 20])
        out = children.select(key).join(win, key, "left")
        out = out.join(pc[25], "p25", "left").join(pc[20], "p20", "left")
        return _resolve(out, [25, 20]).select(key, "village_id", "city_id", "district_id", "region_id", "country_id")

    @cached_property
    def house_chains(self) -> DataFrame:
        h = self.ad.houses
        return self.shared("house_chains", lambda: self._settlement_chain(
            h.select("house_key", "x", "y", "pts", "rings"), "house_key", F.col("x").isNotNull(), F.col("pts")))

    @cached_property
    def segment_chains(self) -> DataFrame:
        seg = self.ad.street_segments.select("osm_key", F.lit(None).cast("double").alias("x"),
                                             F.lit(None).cast("double").alias("y"), "points",
                                             F.lit(None).cast(_NO_RINGS).alias("rings"))
        return self.shared("segment_chains", lambda: self._settlement_chain(seg, "osm_key", F.lit(False), F.col("points")))

    # -- skewed point-in-area jobs -----------------------------------------
    def _settlement_areas(self, cities: bool, villages: bool) -> DataFrame:
        a = self.a
        parts = []
        if cities:
            parts += [(a.cities_from_relations.filter(F.col("member_role") == "outer"), 20),
                      (a.cities_from_ways, 20)]
        if villages:
            parts += [(a.villages_from_relations.filter(F.col("member_role") == "outer"), 25),
                      (a.villages_from_ways, 25)]
        u = None
        for df, lvl in parts:
            d = df.filter(F.col("rings").isNotNull()).select(
                "osm_key", F.lit(lvl).alias("addr_type_id"), "name", "rings", "area")
            u = d if u is None else u.unionByName(d)
        return u.dropDuplicates(["osm_key"])

    def _house_points(self) -> DataFrame:
        from ..functions import tags as TG
        n = self.s.nodes.filter(TG.tag_has("addr:housenumber"))
        return n.select(F.col("id").alias("node_id"), "x", "y", F.col("tags")["addr:street"].alias("addr_street"))

    @cached_property
    def city_cover_all(self) -> DataFrame:
        cities = self._settlement_areas(True, False)
        par = parent_frame(cities, F.col("osm_key"), F.col("rings")).select(
            "pa_key", "pa_rings", "pa_xmin", "pa_ymin", "pa_xmax", "pa_ymax",
            F.col("name").alias("pa_name"), F.col("area").alias("pa_area"))
        pairs = covering(point_child(self._house_points()), par, kind="point")
        best = pairs.groupBy("node_id").agg(
            F.min_by(F.struct("pa_key", "pa_name"), F.struct("pa_area", "pa_key")).alias("c"),
            F.count(F.lit(1)).cast("int").alias("n_cities"))
        return best.select(F.concat(F.lit("n"), F.col("node_id").cast("string")).alias("house_key"),
                           F.col("c.pa_key").alias("city_key"), F.col("c.pa_name").alias("city_name"), "n_cities")

    @cached_property
    def settlement_house_counts(self) -> DataFrame:
        areas = self._settlement_areas(True, True)
        par = parent_frame(areas, F.col("osm_key"), F.col("rings")).select(
            "pa_key", "pa_rings", "pa_xmin", "pa_ymin", "pa_xmax", "pa_ymax")
        pairs = covering(point_child(self._house_points()), par, kind="point")
        counts = pairs.groupBy("pa_key").agg(F.count(F.lit(1)).alias("n_houses"),
                                             F.countDistinct("addr_street").alias("n_streets"))
        return areas.select("osm_key", "addr_type_id", "name").join(
            counts.withColumnRenamed("pa_key", "osm_key"), "osm_key", "left").select(
            "osm_key", "addr_type_id", "name", F.coalesce("n_houses", F.lit(0)).alias("n_houses"),
            F.coalesce("n_streets", F.lit(0)).alias("n_streets"))


def G_area(rings: Column) -> Column:
    from ..functions.geometry import area
    return area(rings)


def _type_name(type_id: Column) -> Column:
    expr = None
    for k, v in LEVEL_NAMES.items():
        expr = F.when(type_id == k, v) if expr is None else expr.when(type_id == k, v)
    return expr.otherwise(F.lit("housenumber"))


def hierarchy_for(spark, data_dir) -> Hierarchy:
    return Hierarchy(Addresses(Areas(StoredSnapshot(load(spark, data_dir)))))


def admin_hierarchy_query(spark, data_dir):
    """Country-region-district-city chain of every region, district, city and village row."""
    return hierarchy_for(spark, data_dir).admin_chains.filter(F.col("addr_type_id") >= 10).select(
        "row_key", "addr_type_id", "country_id", "region_id", "district_id", "city_id")


def house_hierarchy_query(spark, data_dir):
    """Settlement chain of every house from the village or city covering it."""
    return hierarchy_for(spark, data_dir).house_chains


def street_segment_hierarchy_query(spark, data_dir):
    """Settlement chain of every street segment from the village or city covering its line."""
    return hierarchy_for(spark, data_dir).segment_chains


def city_cover_all_query(spark, data_dir):
    """Every house node inside a city area, assigned to the smallest covering city."""
    return hierarchy_for(spark, data_dir).city_cover_all


def settlement_house_counts_query(spark, data_dir):
    """House nodes and distinct streets per settlement area."""
    return hierarchy_for(spark, data_dir).settlement_house_counts
