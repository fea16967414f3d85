"""House and street extraction.

Houses come from street-group relations (associatedStreet / street) that
list their member houses, and from building relations, ways and nodes with a
house number that no group lists.  Streets come from named highway ways.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import tags as TG
from ..operators.assemble import assemble_rings
from ..session import joinable
from ..sources.entities import StoredSnapshot, osm_key
from ..sources.tables import load
from .areas import Areas

HOUSE_ROLES = ["house", "housenumber"]
GROUP_TYPES = ["associatedStreet", "street"]


def house_rings() -> Column:
    """The area of a house row: its rings, or its line if that closes; NULL for others."""
    p = F.col("pts")
    closed = (F.size(p) >= 4) & (p[0] == F.element_at(p, -1))
    return F.coalesce("rings", F.when(closed, F.array(G.orient_ccw(p))))


class Addresses:
    """House and street jobs over one snapshot."""

    def __init__(self, areas: Areas):
        self.a = areas
        self.s = areas.s

    @cached_property
    def relation_outer_rings(self) -> DataFrame:
        """relation_id, rings of 'outer' member ways, for relations with at least one such way with a line."""
        r = self.a.all_rings.filter((F.col("member_role") == "outer") & (F.col("n_ways") > 0))
        return r.select("relation_id", "rings")

    def _listed(self, member_type: str) -> DataFrame:
        """Ids listed as a house of member_type by any relation."""
        return self.s.members.filter((F.col("member_type") == member_type)
                                     & F.col("member_role").isin(HOUSE_ROLES)).select(
            F.col("member_id").alias("id")).distinct()

    @staticmethod
    def _house_cols(tags: str = "tags"):
        text = TG.house_text(tags)
        return [text.alias("housenumber"), F.col(tags)["addr:postcode"].alias("postcode"),
                TG.house_type(text).alias("addr_type_id")]

    @cached_property
    def associated_street_houses(self) -> DataFrame:
        """One row per (group relation, listed member house) with geometry columns."""
        groups = self.s.relations.filter(TG.tag_in("type", GROUP_TYPES)).select(
            F.col("id").alias("relation_id"), F.col("tags").alias("gtags"))
        mem = joinable(self.s.members.filter(F.col("member_role").isin(HOUSE_ROLES)).join(groups, "relation_id").select(
            "relation_id", "member_type", "member_id", F.coalesce(F.col("gtags")["name:ru"], F.col("gtags")["name"]).alias("gname")))
        nodes = self.s.nodes.select(F.lit("N").alias("member_type"), F.col("id").alias("member_id"),
                                    "tags", "x", "y",
                                    F.lit(None).cast("array<struct<x:double,y:double>>").alias("points"),
                                    F.lit(None).cast("array<array<struct<x:double,y:double>>>").alias("rings"))
        ways = self.s.ways_with_lines.filter(F.col("points").isNotNull()).select(
            F.lit("W").alias("member_type"), F.col("id").alias("member_id"), "tags",
            F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"), "points",
            F.lit(None).cast("array<array<struct<x:double,y:double>>>").alias("rings"))
        rels = self.s.relations.join(self.relation_outer_rings.withColumnRenamed("relation_id", "id"), "id").select(
            F.lit("R").alias("member_type"), F.col("id").alias("member_id"), "tags",
            F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"),
            F.lit(None).cast("array<struct<x:double,y:double>>").alias("points"), "rings")
        ents = nodes.unionByName(ways).unionByName(rels)
        j = mem.join(ents, ["member_type", "member_id"])
        prefix = F.lower(F.col("member_type"))
        return j.select(
            osm_key("r", "relation_id").alias("group_key"),
            F.concat(prefix, F.col("member_id").cast("string")).alias("house_key"),
            F.coalesce("gname", F.col("tags")["addr:street"]).alias("street"),
            *self._house_cols(), "x", "y", "points", "rings").dropDuplicates(["group_key", "house_key"])

    @cached_property
    def house_relations(self) -> DataFrame:
        rels = self.s.relations.filter(TG.tag_has("addr:housenumber"))
        rels = rels.join(self._listed("R"), "id", "left_anti")
        rels = rels.join(self.relation_outer_rings.withColumnRenamed("relation_id", "id"), "id")
        return rels.select(osm_key("r", "id").alias("osm_key"), F.col("tags")["addr:street"].alias("street"),
                           *self._house_cols(), "rings")

    @cached_property
    def house_ways(self) -> DataFrame:
        w = self.s.ways_with_lines.filter(TG.tag_has("addr:housenumber") & F.col("points").isNotNull())
        w = w.join(self._listed("W"), "id", "left_anti")
        p = F.col("points")
        return w.select(osm_key("w", "id").alias("osm_key"), F.col("tags")["addr:street"].alias("street"),
                        *self._house_cols()[:2], (p[0] == F.element_at(p, -1)).alias("closed"),
                        self._house_cols()[2], "points")

    @cached_property
    def house_nodes(self) -> DataFrame:
        n = self.s.nodes.filter(TG.tag_has("addr:housenumber"))
        n = n.join(self._listed("N"), "id", "left_anti")
        cols = self._house_cols()
        return n.select(osm_key("n", "id").alias("osm_key"), F.col("tags")["addr:street"].alias("street"),
                        cols[0], cols[1], "x", "y", cols[2])

    @cached_property
    def houses(self) -> DataFrame:
        """All house rows with one geometry form: house_key, source, osm_key, osm_ids
        (entities the row is built from), street, housenumber, postcode,
        addr_type_id, x, y (nodes), pts (all points of line or area), rings."""
        return self.s.stored("houses" + self.a.variant, self._build_houses)

    def _build_houses(self) -> DataFrame:
        empty_pts = F.lit(None).cast("array<struct<x:double,y:double>>")
        empty_rings = F.lit(None).cast("array<array<struct<x:double,y:double>>>")
        nul = F.lit(None).cast("double")
        grp = self.associated_street_houses.select(
            F.concat_ws("|", "group_key", "house_key").alias("house_key"), F.lit("group").alias("source"),
            F.col("house_key").alias("osm_key"), F.array("house_key", "group_key").alias("osm_ids"), "street", "housenumber", "postcode", "addr_type_id", "x", "y",
            F.coalesce(F.col("points"), F.flatten("rings")).alias("pts"), "rings")
        rel = self.house_relations.select(
            F.col("osm_key").alias("house_key"), F.lit("relation").alias("source"), "osm_key",
            F.array("osm_key").alias("osm_ids"), "street",
            "housenumber", "postcode", "addr_type_id", nul.alias("x"), nul.alias("y"),
            F.flatten("rings").alias("pts"), "rings")
        way = self.house_ways.select(
            F.col("osm_key").alias("house_key"), F.lit("way").alias("source"), "osm_key",
            F.array("osm_key").alias("osm_ids"), "street",
            "housenumber", "postcode", "addr_type_id", nul.alias("x"), nul.alias("y"),
            F.col("points").alias("pts"),
            F.when(F.col("closed") & (F.size("points") >= 4), F.array(G.orient_ccw("points"))).otherwise(
                empty_rings).alias("rings"))
        node = self.house_nodes.select(
            F.col("osm_key").alias("house_key"), F.lit("node").alias("source"), "osm_key",
            F.array("osm_key").alias("osm_ids"), "street",
            "housenumber", "postcode", "addr_type_id", "x", "y", empty_pts.alias("pts"),
            empty_rings.alias("rings"))
        return grp.unionByName(rel).unionByName(way).unionByName(node)

    @cached_property
    def street_segments(self) -> DataFrame:
        w = self.s.ways_with_lines.filter(TG.tag_has("highway") & TG.tag_has("name") & F.col("points").isNotNull())
        t = F.col("tags")
        has_ru = TG.tag_has("name:ru")
        street = F.when(has_ru, t["name:ru"]).otherwise(t["name"])
        alt = F.when(has_ru & F.coalesce(t["name:ru"] != t["name"], F.lit(False)), t["name"])
        return w.select(osm_key("w", "id").alias("osm_key"), street.alias("street"), alt.alias("street_name"),
                        t["addr:postcode"].alias("postcode"), F.col("n_points"), "points")

    @cached_property
    def house_number_texts(self) -> DataFrame:
        ents = [self.s.nodes.select("tags"), self.s.ways.select("tags"), self.s.relations.select("tags")]
        u = ents[0].unionByName(ents[1]).unionByName(ents[2]).filter(TG.tag_has("addr:housenumber"))
        text = TG.house_text()
        g = u.select(F.col("tags")["addr:housenumber"].alias("raw_number"),
                     F.col("tags")["addr:letter"].alias("letter"), text.alias("housenumber"))
        return g.groupBy("raw_number", "letter").agg(
            F.min("housenumber").alias("housenumber"), F.count(F.lit(1)).alias("n")).select(
            "raw_number", "letter", "housenumber", TG.house_type(F.col("housenumber")).alias("addr_type_id"), "n")


def addresses_for(spark, data_dir) -> Addresses:
    return Addresses(Areas(StoredSnapshot(load(spark, data_dir))))


def associated_street_houses_query(spark, data_dir):
    """Houses listed by street-group relations, named by the group's street."""
    return addresses_for(spark, data_dir).associated_street_houses.select(
        "group_key", "house_key", "street", "housenumber", "postcode", "addr_type_id")


def house_relations_query(spark, data_dir):
    """Addresses of building relations no street group lists."""
    return addresses_for(spark, data_dir).house_relations.drop("rings")


def house_ways_query(spark, data_dir):
    """Addresses of building ways no street group lists."""
    return addresses_for(spark, data_dir).house_ways.drop("points")


def house_nodes_query(spark, data_dir):
    """Addresses of house-number nodes no street group lists."""
    return addresses_for(spark, data_dir).house_nodes


def street_segments_query(spark, data_dir):
    """Named street ways as segments with street name, alternative name and postcode."""
    return addresses_for(spark, data_dir).street_segments.drop("points")


def house_number_texts_query(spark, data_dir):
    """Display text and address type of every raw house number and letter, with counts."""
    return addresses_for(spark, data_dir).house_number_texts


# Reference SQL (DuckDB, tables as views) stating what the queries above return.
_LATEST = """
ln AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM nodes) WHERE rn = 1),
lw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM ways) WHERE rn = 1),
lr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM relations) WHERE rn = 1),
wn AS (SELECT DISTINCT way_id, node_id, seq FROM way_nodes),
pts AS (SELECT wn.way_id, wn.seq, ln.x, ln.y FROM wn JOIN ln ON ln.id = wn.node_id),
line AS (SELECT way_id, count(*) AS n_points,
                arg_min(x, seq) AS x0, arg_min(y, seq) AS y0, arg_max(x, seq) AS x1, arg_max(y, seq) AS y1
         FROM pts GROUP BY way_id),
listed AS (SELECT DISTINCT member_type, member_id FROM relation_members WHERE member_role IN ('house', 'housenumber'))
"""

_HOUSE_TEXT = """'дом ' || replace(replace(tags['addr:housenumber'], ' к', ' корпус '), ' с', ' строение ')
    || CASE WHEN map_contains(tags, 'addr:letter') THEN ' литер ' || tags['addr:letter'] ELSE '' END"""

_HOUSE_TYPE = """CASE WHEN coalesce(h LIKE '%орпу%' OR h LIKE '%троени%' OR h LIKE '%ите%', false) THEN 40 ELSE 35 END"""

HOUSE_NODES_SQL = f"""
WITH {_LATEST}
SELECT osm_key, street, h AS housenumber, postcode, x, y, {_HOUSE_TYPE} AS addr_type_id
FROM (SELECT 'n' || CAST(id AS VARCHAR) AS osm_key, tags['addr:street'] AS street, {_HOUSE_TEXT} AS h,
             tags['addr:postcode'] AS postcode, x, y
      FROM ln WHERE map_contains(tags, 'addr:housenumber')
        AND id NOT IN (SELECT member_id FROM listed WHERE member_type = 'N')) t
"""

HOUSE_WAYS_SQL = f"""
WITH {_LATEST}
SELECT osm_key, street, h AS housenumber, postcode, closed, {_HOUSE_TYPE} AS addr_type_id
FROM (SELECT 'w' || CAST(lw.id AS VARCHAR) AS osm_key, tags['addr:street'] AS street, {_HOUSE_TEXT} AS h,
             tags['addr:postcode'] AS postcode, (x0 = x1 AND y0 = y1) AS closed
      FROM lw JOIN line ON line.way_id = lw.id
      WHERE map_contains(tags, 'addr:housenumber') AND n_points >= 2
        AND lw.id NOT IN (SELECT member_id FROM listed WHERE member_type = 'W')) t
"""

STREET_SEGMENTS_SQL = f"""
WITH {_LATEST}
SELECT 'w' || CAST(lw.id AS VARCHAR) AS osm_key,
       CASE WHEN map_contains(tags, 'name:ru') THEN tags['name:ru'] ELSE tags['name'] END AS street,
       CASE WHEN map_contains(tags, 'name:ru') AND coalesce(tags['name:ru'] <> tags['name'], false)
            THEN tags['name'] END AS street_name,
       tags['addr:postcode'] AS postcode, CAST(n_points AS INTEGER) AS n_points
FROM lw JOIN line ON line.way_id = lw.id
WHERE map_contains(tags, 'highway') AND map_contains(tags, 'name') AND n_points >= 2
"""

HOUSE_NUMBER_TEXTS_SQL = f"""
WITH {_LATEST},
e AS (SELECT tags FROM ln UNION ALL SELECT tags FROM lw UNION ALL SELECT tags FROM lr),
t AS (SELECT tags['addr:housenumber'] AS raw_number, tags['addr:letter'] AS letter, {_HOUSE_TEXT} AS h
      FROM e WHERE map_contains(tags, 'addr:housenumber'))
SELECT raw_number, letter, min(h) AS housenumber,
       CASE WHEN coalesce(min(h) LIKE '%орпу%' OR min(h) LIKE '%троени%' OR min(h) LIKE '%ите%', false)
            THEN 40 ELSE 35 END AS addr_type_id, count(*) AS n
FROM t GROUP BY raw_number, letter
"""
