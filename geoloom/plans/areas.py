"""Area extraction: administrative areas and settlements.

Countries (5), regions (10), districts (15), cities (20) and villages (25) are
taken from relations (member ways stitched into rings), from closed ways and
from place nodes.  Settlement areas are linked to the place nodes they cover
with the area-cover join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import tags as TG
from ..operators.assemble import assemble_rings, closed_line_ring
from ..operators.spatial_join import covering, parent_frame, point_child
from ..session import cut
from ..sources.entities import Snapshot, StoredSnapshot, osm_key
from ..sources.tables import load

LEVEL_NAMES = {5: "country", 10: "region", 15: "district", 20: "city", 25: "village", 30: "street"}


def row_key(type_id, key, role=None, node_id=None):
    """Gazetteer key of an extracted row: 'type_id|osm_key|role|node_id' (NULL parts as '')."""
    return F.concat_ws("|", F.lit(str(type_id)) if isinstance(type_id, int) else type_id.cast("string"),
                       key,
                       F.coalesce(role, F.lit("")) if role is not None else F.lit(""),
                       F.coalesce(node_id.cast("string"), F.lit("")) if node_id is not None else F.lit(""))


def valid_area(rings) -> F.Column:
    """Valid area: at least one ring, every ring of 4+ points, non-zero area, no self crossing."""
    r = F.col(rings) if isinstance(rings, str) else rings
    ok = F.forall(r, lambda ring: (F.size(ring) >= 4) & (G.ring_signed_area(ring) != 0)
                  & ~G.ring_self_crossing(ring))
    return F.coalesce((F.size(r) > 0) & ok, F.lit(False))


class Areas:
    """Area jobs over one snapshot; intermediate frames are built once."""

    def __init__(self, snap: Snapshot, stored_boundaries: bool = False, countries: bool = True):
        """``stored_boundaries``: take countries and regions from the boundary cache instead of deriving them.

        ``countries=False`` leaves the country level out, as an extract of one
        region needs.
        """
        self.s = snap
        self.stored_boundaries = stored_boundaries
        self.with_countries = countries

    @property
    def variant(self) -> str:
        """Ending of the names under which tables that depend on the boundaries' origin are stored."""
        return ("_stored_boundaries" if self.stored_boundaries else "") + ("" if self.with_countries else "_no_countries")

    def _reloaded(self, type_id: int) -> DataFrame:
        """Country (5) or region (10) rows of the boundary cache, in the shape of the area rows.

        A region's outer and inner rings are one area there, so it has one row, with the role 'outer'.
        """
        role = F.lit("outer" if type_id == 10 else None).cast("string")
        return self.boundary_cache.filter(F.col("addr_type_id") == type_id).select(
            "osm_key", "name", role.alias("member_role"), F.lit(None).cast("long").alias("node_id"),
            F.lit(None).cast("string").alias("postcode"), "area",
            F.exists("rings", lambda r: G.ring_signed_area(r) < 0).alias("has_inner"), "rings", "valid")

    # -- relation rings -------------------------------------------------
    def member_ways(self, relations: DataFrame, roles: list[str] | None) -> DataFrame:
        """Member ways (type 'W') of ``relations`` with their lines (NULL if none)."""
        m = self.s.members.filter(F.col("member_type") == "W")
        if roles is not None:
            m = m.filter(F.col("member_role").isin(roles))
        m = m.join(relations.select(F.col("id").alias("relation_id")), "relation_id", "left_semi")
        w = self.s.ways_with_lines.select(F.col("id").alias("member_id"), "points")
        return m.join(w, "member_id", "left").select("relation_id", "member_role", "points")

    @cached_property
    def all_rings(self) -> DataFrame:
        """Rings of every relation per member role, assembled once for all area jobs."""
        return self.s.stored("rings", lambda: assemble_rings(self.member_ways(self.s.relations, None), ["relation_id", "member_role"]))

    def rings_by_role(self, relations: DataFrame, roles: list[str] | None) -> DataFrame:
        """relation_id, member_role, n_ways, n_rings, rings, valid per relation and role."""
        r = self.all_rings.join(relations.select(F.col("id").alias("relation_id")), "relation_id", "left_semi")
        return r if roles is None else r.filter(F.col("member_role").isin(roles))

    def rings_together(self, relations: DataFrame, roles: list[str]) -> DataFrame:
        """relation_id, n_ways, n_rings, rings with the ``roles`` stitched together."""
        return cut(assemble_rings(self.member_ways(relations, roles).drop("member_role"), ["relation_id"]))

    # -- queries --------------------------------------------------------
    @cached_property
    def relation_areas(self) -> DataFrame:
        r = self.rings_by_role(self.s.relations, None)
        b = G.rings_bbox("rings")
        return r.select(
            "relation_id", F.col("member_role").alias("role"), "n_ways", "n_rings",
            G.area("rings").alias("area"), b["xmin"].alias("xmin"), b["ymin"].alias("ymin"),
            b["xmax"].alias("xmax"), b["ymax"].alias("ymax"))

    def admin_relations(self, level: str) -> DataFrame:
        return self.s.relations.filter(TG.is_admin(level))

    @cached_property
    def countries_full(self) -> DataFrame:
        """Country rows with their rings (outer with inner holes)."""
        rows = self._reloaded(5) if self.stored_boundaries else self._derived_countries()
        return rows if self.with_countries else rows.filter(F.lit(False))

    def _derived_countries(self) -> DataFrame:
        rels = self.admin_relations("2")
        outer = self.rings_by_role(rels, ["outer"]).filter(F.col("rings").isNotNull()).select(
            "relation_id", F.col("rings").alias("outer"), "valid")
        inner = self.rings_by_role(rels, ["inner"]).filter(F.col("rings").isNotNull()).select(
            "relation_id", F.col("rings").alias("inner"))
        j = outer.join(inner, "relation_id", "left").join(
            rels.select(F.col("id").alias("relation_id"), "tags"), "relation_id")
        # Inner rings that lie outside the outer area cut nothing out of it.
        j = j.withColumn("holes", F.filter("inner", lambda r: G.covers_line(F.col("outer"), r)))
        rings = F.when(F.col("inner").isNull(), F.col("outer")).otherwise(
            F.concat(F.col("outer"), F.transform("holes", lambda r: F.reverse(r))))
        a = F.when(F.col("inner").isNull(), G.area("outer")).otherwise(G.area("outer") - G.area("holes"))
        return j.select(
            osm_key("r", "relation_id").alias("osm_key"), TG.short_name().alias("name"),
            F.lit(None).cast("string").alias("member_role"), F.lit(None).cast("long").alias("node_id"),
            F.col("tags")["addr:postcode"].alias("postcode"),
            a.alias("area"), F.col("inner").isNotNull().alias("has_inner"), rings.alias("rings"), "valid")

    @cached_property
    def countries(self) -> DataFrame:
        return self.countries_full.select("osm_key", "name", "area", "has_inner")

    def level_by_role(self, level: str) -> DataFrame:
        rels = self.admin_relations(level)
        r = self.rings_by_role(rels, ["outer", "inner"])
        return r.join(rels.select(F.col("id").alias("relation_id"), "tags"), "relation_id").select(
            osm_key("r", "relation_id").alias("osm_key"), "member_role", TG.short_name().alias("name"),
            F.lit(None).cast("long").alias("node_id"), F.col("tags")["addr:postcode"].alias("postcode"),
            G.area("rings").alias("area"), "rings", "valid")

    @cached_property
    def regions_full(self) -> DataFrame:
        return self._reloaded(10) if self.stored_boundaries else self.level_by_role("4")

    @cached_property
    def districts_full(self) -> DataFrame:
        return self.level_by_role("6")

    @cached_property
    def boundary_cache(self) -> DataFrame:
        """Country and region rows, stored with the snapshot on first use."""
        return self.s.stored("boundary_cache", self._build_boundary_cache)

    def _build_boundary_cache(self) -> DataFrame:
        rels = self.s.relations.filter(TG.is_admin("2") | TG.is_admin("4"))
        r = self.rings_together(rels, ["outer", "inner"]).filter(F.col("rings").isNotNull())
        j = r.join(rels.select(F.col("id").alias("relation_id"), "tags"), "relation_id")
        country = TG.tag_eq("admin_level", "2")
        return j.select(
            F.when(country, "country").otherwise("region").alias("addr_type"),
            F.when(country, 5).otherwise(10).alias("addr_type_id"),
            osm_key("r", "relation_id").alias("osm_key"), TG.short_name().alias("name"),
            F.when(country, TG.short_name()).alias("full_name"),
            G.area("rings").alias("area"), "n_rings", "rings", "valid")

    @cached_property
    def area_holes(self) -> DataFrame:
        with_inner = self.s.members.filter((F.col("member_type") == "W") & (F.col("member_role") == "inner"))
        rels = self.s.relations.join(with_inner.select(F.col("relation_id").alias("id")).distinct(), "id", "left_semi")
        by_role = self.rings_by_role(rels, ["outer", "inner"])
        outer = by_role.filter((F.col("member_role") == "outer") & F.col("rings").isNotNull()).select(
            "relation_id", F.col("rings").alias("outer"))
        inner = by_role.filter(F.col("member_role") == "inner").select(
            "relation_id", F.coalesce(F.col("rings"), F.array().cast(
                "array<array<struct<x:double,y:double>>>")).alias("inner"))
        j = outer.join(inner, "relation_id", "left").withColumn(
            "inner", F.coalesce("inner", F.array().cast("array<array<struct<x:double,y:double>>>")))
        outer_area = G.area("outer")
        inside_each = F.transform("inner", lambda r: G.covers_line(F.col("outer"), r))
        net = outer_area + F.aggregate(
            F.arrays_zip(F.col("inner").alias("r"), inside_each.alias("inside")), F.lit(0.0),
            lambda acc, z: acc + F.when(z["inside"], -G.ring_signed_area(z["r"])).otherwise(
                G.ring_signed_area(z["r"])))
        return j.select("relation_id", outer_area.alias("outer_area"), net.alias("net_area"),
                        F.size("inner").alias("n_inner"),
                        F.forall(inside_each, lambda v: v).alias("inside"))

    # -- settlements ----------------------------------------------------
    @cached_property
    def places(self) -> DataFrame:
        """Nodes with a place tag; kept, since they are few among all nodes and read for each kind of settlement."""
        return cut(self.s.nodes.filter(TG.tag_has("place")).select("id", "tags", "x", "y"))

    def place_nodes(self, places: list[str]) -> DataFrame:
        n = self.places.filter(TG.tag_in("place", places))
        return n.select(F.col("id").alias("node_id"), F.col("x"), F.col("y"),
                        TG.full_name_tag().alias("node_name"),
                        F.col("tags")["addr:postcode"].alias("node_postcode"))

    def _link_nodes(self, areas: DataFrame, places: list[str], same_name: bool,
                    keys: list[str]) -> DataFrame:
        """Left-join settlement ``areas`` (with ``rings``, ``name``) to covered place nodes."""
        # Kept, since areas are few among all ways, and read here more than once.
        areas = cut(areas)
        par = parent_frame(areas.filter(F.col("rings").isNotNull()),
                           F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]),
                           F.col("rings")).select(
            *[F.col(k).alias("pa_" + k) for k in keys], "pa_key", "pa_rings",
            "pa_xmin", "pa_ymin", "pa_xmax", "pa_ymax", F.col("name").alias("pa_name"))
        kids = point_child(self.place_nodes(places))
        on = [("node_name", "pa_name")] if same_name else []
        pairs = covering(kids, par, kind="point", on=on).select(
            *[F.col("pa_" + k).alias(k) for k in keys], "node_id", "node_postcode")
        cond = [areas[k].eqNullSafe(pairs[k]) for k in keys]
        j = areas.join(pairs, cond, "left")
        for k in keys:
            j = j.drop(pairs[k])
        return j

    def settlement_relations(self, places: list[str], same_name: bool) -> DataFrame:
        rels = self.s.relations.filter(TG.tag_in("place", places))
        r = self.rings_by_role(rels, ["outer", "inner"])
        areas = r.join(rels.select(F.col("id").alias("relation_id"), "tags"), "relation_id").select(
            osm_key("r", "relation_id").alias("osm_key"), "member_role",
            TG.full_name_tag().alias("name"), F.col("tags")["addr:postcode"].alias("rel_postcode"),
            G.area("rings").alias("area"), "rings", "valid")
        j = self._link_nodes(areas, places, same_name, ["osm_key", "member_role"])
        return j.withColumn("postcode", F.coalesce("rel_postcode", "node_postcode")).drop(
            "rel_postcode", "node_postcode")

    def settlement_ways(self, places: list[str]) -> DataFrame:
        w = self.s.ways_with_lines.filter(
            TG.tag_in("place", places) & F.col("points").isNotNull() & TG.way_nameable())
        areas = w.select(
            osm_key("w", "id").alias("osm_key"), TG.full_name_tag().alias("name"),
            F.col("tags")["addr:postcode"].alias("way_postcode"),
            closed_line_ring("points").alias("rings"))
        areas = areas.withColumn("area", G.area("rings")).withColumn("valid", valid_area("rings"))
        j = self._link_nodes(areas, places, True, ["osm_key"])
        return j.withColumn("postcode", F.coalesce("way_postcode", "node_postcode")).drop(
            "way_postcode", "node_postcode")

    def settlement_nodes(self, places: list[str], linked: list[DataFrame]) -> DataFrame:
        n = self.places.filter(TG.tag_in("place", places) & TG.full_name_tag().isNotNull())
        used = linked[0].select("node_id")
        for d in linked[1:]:
            used = used.unionByName(d.select("node_id"))
        used = used.filter(F.col("node_id").isNotNull())
        return n.join(used, n["id"] == used["node_id"], "left_anti").select(
            osm_key("n", "id").alias("osm_key"), TG.full_name_tag().alias("name"),
            F.col("tags")["addr:postcode"].alias("postcode"), "x", "y", F.col("id").alias("node_id"))

    @cached_property
    def cities_from_relations(self) -> DataFrame:
        return self.settlement_relations(TG.CITY_PLACES, same_name=False)

    @cached_property
    def cities_from_ways(self) -> DataFrame:
        return self.settlement_ways(TG.CITY_PLACES)

    @cached_property
    def cities_from_nodes(self) -> DataFrame:
        return self.settlement_nodes(TG.CITY_PLACES, [self.cities_from_relations, self.cities_from_ways])

    @cached_property
    def villages_from_relations(self) -> DataFrame:
        return self.settlement_relations(TG.VILLAGE_PLACES, same_name=True)

    @cached_property
    def villages_from_ways(self) -> DataFrame:
        return self.settlement_ways(TG.VILLAGE_PLACES)

    @cached_property
    def villages_from_nodes(self) -> DataFrame:
        return self.settlement_nodes(TG.VILLAGE_PLACES, [self.villages_from_relations, self.villages_from_ways])

    # -- ring validity ----------------------------------------------------
    @cached_property
    def ring_validity(self) -> DataFrame:
        lines = self.s.lines.join(self.s.ways.select(F.col("id").alias("way_id")), "way_id", "left_semi")
        cand = lines.filter(F.col("first_node") == F.col("last_node"))
        p = F.col("points")
        reason = (F.when(F.size(p) < 4, "too_short")
                  .when(G.ring_signed_area(p) == 0, "zero_area")
                  .when(G.ring_self_crossing(p), "self_crossing"))
        return cand.select("way_id", F.size(p).alias("n_points"), reason.alias("reason")).select(
            "way_id", "n_points", F.col("reason").isNull().alias("valid"), "reason")


def areas_for(spark: SparkSession, data_dir: str) -> Areas:
    return Areas(StoredSnapshot(load(spark, data_dir)))


def relation_areas_query(spark, data_dir):
    """Rings per relation and member role with their even-odd area and box."""
    return areas_for(spark, data_dir).relation_areas


def ring_validity_query(spark, data_dir):
    """Validity of every closed way ring (first and last node equal)."""
    return areas_for(spark, data_dir).ring_validity


def boundary_cache_query(spark, data_dir):
    """Country and region rows stored once for reuse by full builds."""
    return areas_for(spark, data_dir).boundary_cache.drop("rings", "valid")


def countries_query(spark, data_dir):
    """Country areas, inner rings cut out."""
    return areas_for(spark, data_dir).countries


def regions_query(spark, data_dir):
    """Region areas per member role."""
    return areas_for(spark, data_dir).regions_full.select("osm_key", "member_role", "name", "area")


def districts_query(spark, data_dir):
    """District areas per member role."""
    return areas_for(spark, data_dir).districts_full.select("osm_key", "member_role", "name", "area")


def area_holes_query(spark, data_dir):
    """Relations with inner rings: area before and after the cut."""
    return areas_for(spark, data_dir).area_holes


def cities_from_relations_query(spark, data_dir):
    """Town and city relations linked to the place nodes they cover."""
    return areas_for(spark, data_dir).cities_from_relations.select(
        "osm_key", "member_role", "name", "node_id", "postcode")


def cities_from_ways_query(spark, data_dir):
    """Town and city closed ways linked to covered place nodes of the same name."""
    return areas_for(spark, data_dir).cities_from_ways.select("osm_key", "name", "node_id", "postcode")


def cities_from_nodes_query(spark, data_dir):
    """Town and city place nodes not linked by any city area."""
    return areas_for(spark, data_dir).cities_from_nodes.select("osm_key", "name", "postcode", "x", "y")


def villages_from_relations_query(spark, data_dir):
    """Village, hamlet and allotment relations linked to covered place nodes of the same name."""
    return areas_for(spark, data_dir).villages_from_relations.select(
        "osm_key", "member_role", "name", "node_id", "postcode")


def villages_from_ways_query(spark, data_dir):
    """Village, hamlet and allotment closed ways linked to covered place nodes of the same name."""
    return areas_for(spark, data_dir).villages_from_ways.select("osm_key", "name", "node_id", "postcode")


def villages_from_nodes_query(spark, data_dir):
    """Village, hamlet and allotment place nodes not linked by any village area."""
    return areas_for(spark, data_dir).villages_from_nodes.select("osm_key", "name", "postcode", "x", "y")
