"""POI build: classify entities by the catalog, describe and place them.

Classification is one map-side pass: the catalog (a configuration
table) is read once and folded into
a single array expression that lists the classes whose tag tests hold and
whose excluded pairs do not.  No shuffle is needed to classify; the entity
tables are scanned once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import tags as TG
from ..operators.assemble import assemble_rings
from ..operators.spatial_join import covering, parent_frame, point_child
from ..session import cut, joinable
from ..sources.entities import Snapshot, StoredSnapshot, osm_key
from ..sources.tables import load
from .addresses import house_rings
from .catalog import LANGUAGES, catalog_exclusions, with_order
from .hierarchy import one_row_per_area

# Member roles whose ways outline a POI relation.
POI_ROLES = ["", "outer"]
KIND = {"n": "node", "w": "way", "r": "relation"}


class CatalogConfig:
    """The catalog and dictionary read once as configuration."""

    def __init__(self, catalog: DataFrame, dictionary: DataFrame, languages: list[str] = LANGUAGES):
        rows = with_order(catalog).orderBy("pos").collect()
        self.classes = [(r["name"], dict(r["tags"] or {}), {k: v.asDict() for k, v in (r["moretags"] or {}).items()})
                        for r in rows]
        excl: dict[str, list[tuple[str, str]]] = {}
        for r in catalog_exclusions(catalog).collect():
            excl.setdefault(r["class"], []).append((r["k"], r["v"]))
        self.exclusions = excl
        self.languages = languages
        self.dict = {r["language"]: r.asDict(recursive=True)
                     for r in dictionary.filter(F.col("language").isin(languages)).collect()}

    def class_condition(self, name: str, tests: dict[str, str]) -> Column:
        cond = F.lit(True)
        for k, v in tests.items():
            cond = cond & (TG.tag_has(k) if v == "*" else TG.tag_eq(k, v))
        for k, v in self.exclusions.get(name, []):
            cond = cond & ~TG.tag_eq(k, v)
        return cond

    def classes_expr(self) -> Column:
        """Array of the classes an entity's tags belong to."""
        items = [F.when(self.class_condition(n, t), F.lit(n)) for n, t, _ in self.classes if t]
        if not items:
            return F.array().cast("array<string>")
        return F.filter(F.array(*items), lambda c: c.isNotNull())

    def attrs_expr(self) -> Column:
        """Raw extra attributes of the row's class (NULL for a class without any)."""
        out = None
        for n, _, more in self.classes:
            if not more:
                continue
            entries = F.array(*[F.struct(F.lit(mt).alias("k"), F.col("tags")[mt].alias("v")) for mt in more])
            m = F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull()))
            out = F.when(F.col("class") == n, m) if out is None else out.when(F.col("class") == n, m)
        return F.lit(None).cast("map<string,string>") if out is None else out

    def attr_texts_expr(self, lang: str) -> Column:
        """Labelled, translated extra attributes of the row's class in ``lang``."""
        d = self.dict.get(lang, {})
        labels = {k: (v or {}).get("name") for k, v in (d.get("moretags") or {}).items()}
        values = d.get("class") or {}
        null_text = d.get("null_text")
        out = None
        for n, _, more in self.classes:
            if not more:
                continue
            entries = []
            for mt, spec in more.items():
                raw = F.col("tags")[spec.get("tag")] if spec.get("tag") else F.lit(None).cast("string")
                if spec.get("type") == "translate":
                    listed = values.get(spec.get("class")) or {}
                    tr = (F.create_map(*[F.lit(x) for kv in listed.items() for x in kv])[raw]
                          if listed else F.lit(None).cast("string"))
                    val = F.coalesce(tr, F.when(F.col("tags")[mt].isNull(), F.lit(null_text)), raw)
                else:
                    val = raw
                entries.append(F.struct(F.lit(labels.get(mt) or mt).alias("k"), val.alias("v")))
            m = F.map_from_entries(F.array(*entries))
            out = F.when(F.col("class") == n, m) if out is None else out.when(F.col("class") == n, m)
        return F.lit(None).cast("map<string,string>") if out is None else out

    def class_text_expr(self, lang: str) -> Column:
        names = {k: (v or {}).get("name") for k, v in (self.dict.get(lang, {}).get("catalog") or {}).items()}
        listed = {k: v for k, v in names.items() if v is not None}
        if not listed:
            return F.lit(None).cast("string")
        return F.create_map(*[F.lit(x) for kv in listed.items() for x in kv])[F.col("class")]


class Poi:
    """POI jobs over one snapshot and catalog."""

    def __init__(self, snap: Snapshot, config: CatalogConfig, scope: DataFrame | None = None):
        """``scope`` (a column ``osm_key``) limits the entities classified, for updates."""
        self.s = snap
        self.cfg = config
        self.scope = scope

    @cached_property
    def poi_relation_rings(self) -> DataFrame:
        """Rings of relations from member ways with a line and role '', 'outer' or NULL."""
        m = self.s.members.filter((F.col("member_type") == "W")
                                  & (F.col("member_role").isNull() | F.col("member_role").isin(POI_ROLES)))
        w = self.s.ways_with_lines.filter(F.col("n_points") > 1).select(F.col("id").alias("member_id"), "points")
        lines = m.join(w, "member_id").select("relation_id", "points")
        return cut(assemble_rings(lines, ["relation_id"]).select("relation_id", "rings"))

    @cached_property
    def entities(self) -> DataFrame:
        """Candidate entities: osm_key, kind, tags, point or line or rings."""
        nul_d = F.lit(None).cast("double")
        no_pts = F.lit(None).cast("array<struct<x:double,y:double>>")
        no_rings = F.lit(None).cast("array<array<struct<x:double,y:double>>>")
        n = self.s.nodes.select(osm_key("n").alias("osm_key"), F.lit("node").alias("kind"), "tags", "x", "y",
                                no_pts.alias("points"), no_rings.alias("rings"))
        w = self.s.ways_with_lines.filter(F.col("n_points") > 1).select(
            osm_key("w").alias("osm_key"), F.lit("way").alias("kind"), "tags", nul_d.alias("x"), nul_d.alias("y"),
            "points", no_rings.alias("rings"))
        r = self.s.relations.join(self.poi_relation_rings.withColumnRenamed("relation_id", "id"), "id").select(
            osm_key("r").alias("osm_key"), F.lit("relation").alias("kind"), "tags", nul_d.alias("x"),
            nul_d.alias("y"), no_pts.alias("points"), "rings")
        out = n.unionByName(w).unionByName(r)
        if self.scope is not None:
            out = out.join(self.scope.select("osm_key"), "osm_key", "left_semi")
        return out

    @cached_property
    def classified(self) -> DataFrame:
        """One row per (entity, class) with the entity's tags and geometry; ``first`` is true for one row of each entity."""
        e = self.entities.withColumn("_classes", self.cfg.classes_expr())
        # Kept, since positions, contacts, attributes and addresses all start from these few rows.
        rows = e.filter(F.size("_classes") > 0).select("*", F.posexplode("_classes").alias("_nr", "class"))
        return cut(rows.withColumn("first", F.col("_nr") == 0).drop("_classes", "_nr"))

    @cached_property
    def poi_classes(self) -> DataFrame:
        return self.classified.select("osm_key", "class", "kind")

    @cached_property
    def positions(self) -> DataFrame:
        """osm_key, cx, cy of every classified entity; kept, since addresses read them many times."""
        e = self.classified.filter("first")
        lc = G.line_centroid("points")
        ac = G.area_centroid("rings")
        cx = F.when(F.col("kind") == "node", F.col("x")).when(F.col("kind") == "way", lc["x"]).otherwise(ac["x"])
        cy = F.when(F.col("kind") == "node", F.col("y")).when(F.col("kind") == "way", lc["y"]).otherwise(ac["y"])
        return cut(e.select("osm_key", cx.alias("cx"), cy.alias("cy")))

    @cached_property
    def contacts(self) -> DataFrame:
        e = self.classified.filter("first")
        t = F.col("tags")
        cols = [F.coalesce(t["name:ru"], t["name"]).alias("name_ru")]
        cols += [t[k].alias(k) for k in ["opening_hours", "operator", "brand", "wikipedia", "description"]]
        cols += [F.coalesce(t["contact:" + k], t[k]).alias(k) for k in ["phone", "fax", "website", "email"]]
        cols += [t["addr:street"].alias("addr_street"), t["addr:housenumber"].alias("addr_house")]
        return e.select("osm_key", *cols)

    @cached_property
    def attributes(self) -> DataFrame:
        return self.classified.select("osm_key", "class", self.cfg.attrs_expr().alias("attrs"))

    @cached_property
    def attribute_texts(self) -> DataFrame:
        parts = [self.classified.select("osm_key", "class", F.lit(lang).alias("lang"),
                                        self.cfg.attr_texts_expr(lang).alias("attrs"))
                 for lang in self.cfg.languages]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def class_counts(self) -> DataFrame:
        named = TG.tag_has("name") | TG.tag_has("name:ru")
        return self.classified.groupBy("class", "kind").agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(named, 1)).alias("n_named"))

    def regions(self, regions: DataFrame) -> DataFrame:
        """Region covering each POI point (regions: osm_key, member_role, name, rings, area, valid)."""
        r = regions.filter(F.col("rings").isNotNull() & F.col("valid"))
        par = parent_frame(r, F.concat_ws("|", "osm_key", "member_role"), F.col("rings")).select(
            "pa_key", "pa_rings", "pa_xmin", "pa_ymin", "pa_xmax", "pa_ymax",
            F.col("osm_key").alias("region_key"), F.col("member_role").alias("region_role"),
            F.col("name").alias("region_name"), F.col("area").alias("pa_area"))
        pts = point_child(self.positions.filter(F.col("cx").isNotNull()).select("osm_key", "cx", "cy"), "cx", "cy")
        pairs = covering(pts, par, kind="point")
        best = pairs.groupBy("osm_key").agg(F.min_by(
            F.struct("region_key", "region_role", "region_name"),
            F.struct("pa_area", "region_key", "region_role")).alias("b"))
        return self.positions.filter(F.col("cx").isNotNull()).select("osm_key").join(best, "osm_key", "left").select(
            "osm_key", F.col("b.region_key").alias("region_key"), F.col("b.region_role").alias("region_role"),
            F.col("b.region_name").alias("region_name"))


def config_for(t) -> CatalogConfig:
    return CatalogConfig(t.catalog, t.dictionary)


def poi_for(spark: SparkSession, data_dir: str) -> Poi:
    t = load(spark, data_dir)
    return Poi(StoredSnapshot(t), config_for(t))


def poi_classes_query(spark, data_dir):
    """POI classes of every node, way and relation."""
    return poi_for(spark, data_dir).poi_classes


def poi_positions_query(spark, data_dir):
    """Representative point of every classified entity."""
    return poi_for(spark, data_dir).positions


def poi_contacts_query(spark, data_dir):
    """Names, contacts and own address of every classified entity."""
    return poi_for(spark, data_dir).contacts


def poi_attributes_query(spark, data_dir):
    """Raw extra attributes of every (entity, class)."""
    return poi_for(spark, data_dir).attributes


def poi_attribute_texts_query(spark, data_dir):
    """Translated extra attributes of every (entity, class) per language."""
    return poi_for(spark, data_dir).attribute_texts


def poi_class_counts_query(spark, data_dir):
    """Classified entities per class and kind."""
    return poi_for(spark, data_dir).class_counts


def poi_regions_query(spark, data_dir):
    """Region covering every POI point."""
    from .areas import Areas
    p = poi_for(spark, data_dir)
    return p.regions(Areas(p.s).regions_full)


# Priority of address candidates for a POI: a house first, then village, city, region.
ADDRESS_RANK = {"house": 1, "village": 2, "city": 3, "region": 4}


def poi_address(poi: Poi, gazetteer) -> DataFrame:
    """Best gazetteer address of every POI.

    Region and city come from area cover (the city must lie in the POI's
    region).  A POI without a house number of its own takes a house of the same
    region and city that covers it; a house mapped as a node covers its own
    position only.  Else it takes the covering village of its region, else the
    city, else the region.  Houses, villages and cities without a full name are
    passed over.  All candidates are ranked in one union and the best is taken
    per POI with one aggregation.
    """
    named = gazetteer.named
    up = one_row_per_area(gazetteer.h.upper_rows)
    pos = poi.positions.filter(F.col("cx").isNotNull())
    pts = point_child(pos.select("osm_key", "cx", "cy"), "cx", "cy")

    def cover(parents: DataFrame, **how) -> DataFrame:
        par = parent_frame(parents, F.col("row_key"), F.col("rings")).select(
            "pa_key", "pa_rings", "pa_xmin", "pa_ymin", "pa_xmax", "pa_ymax",
            F.col("addr_type_id").alias("pa_level"), F.col("area").alias("pa_area"))
        return covering(pts, par, kind="point", **how).select("osm_key", "pa_key", "pa_level", "pa_area")

    chains = named.select(F.col("row_key").alias("pa_key"), F.col("addr_type_id").alias("pa_type"), "region_id", "city_id",
                          F.col("full_name").isNotNull().alias("is_named"))
    admin = cover(up.filter(F.col("addr_type_id").isin(10, 20, 25))).join(chains.filter("pa_type < 30"), "pa_key", "left")
    smallest = F.min_by("pa_key", F.struct("pa_area", "pa_key"))
    region = admin.filter(F.col("pa_level") == 10).groupBy("osm_key").agg(smallest.alias("poi_region"))
    own = cut(admin.join(region, "osm_key").filter(F.col("region_id") == F.col("poi_region")))
    city = own.filter("pa_level = 20").groupBy("osm_key").agg(smallest.alias("poi_city"))
    settlements = own.filter("pa_level > 10 and is_named").groupBy("osm_key", "pa_level").agg(smallest.alias("key")).select(
        "osm_key", "key", F.when(F.col("pa_level") == 25, 2).otherwise(3).alias("rank"))

    houses = gazetteer.ad.houses
    areas = houses.withColumn("rings", house_rings()).filter(F.size("rings") > 0).select(
        F.col("house_key").alias("row_key"), "addr_type_id", "rings", G.area("rings").alias("area"))
    points = houses.filter(F.col("x").isNotNull()).select(
        F.col("house_key").alias("pa_key"), F.col("addr_type_id").alias("pa_level"), F.lit(0.0).alias("pa_area"), "x", "y")
    at = points.join(pos, (F.col("x") == F.col("cx")) & (F.col("y") == F.col("cy"))).select("osm_key", "pa_key", "pa_level", "pa_area")
    own_house = poi.contacts.filter(F.col("addr_house").isNotNull()).select("osm_key")
    found = cover(areas, cells_per_axis=2).unionByName(at).join(own_house, "osm_key", "left_anti").join(chains.filter("pa_type > 30 and is_named"), "pa_key")
    house = found.join(region.join(city, "osm_key"), "osm_key").filter(
        (F.col("region_id") == F.col("poi_region")) & (F.col("city_id") == F.col("poi_city")))
    house = house.groupBy("osm_key").agg(smallest.alias("key"))

    cands = (house.select("osm_key", "key", F.lit(1).alias("rank")).unionByName(settlements)
             .unionByName(region.select("osm_key", F.col("poi_region").alias("key"), F.lit(4).alias("rank"))))
    win = cut(cands.groupBy("osm_key").agg(F.min_by("key", "rank").alias("addr_in_id"), F.min("rank").alias("rank")))
    kind = F.element_at(F.array(*[F.lit(k) for k in ADDRESS_RANK]), F.col("rank"))
    is_house = F.col("rank") == ADDRESS_RANK["house"]
    rows = named.select(F.col("row_key").alias("addr_in_id"), "addr_type_id", "full_name", "index_name", "country", "region",
                        "district", "city", "village", "street", "housenumber", "region_id", "district_id", "city_id")
    # A street and a house can share a key.  Only rows that a POI lies in are named and moved.
    rows = rows.filter("addr_type_id <> 30").join(joinable(win.select("addr_in_id").distinct()), "addr_in_id", "left_semi")
    out = pos.select("osm_key").join(win, "osm_key", "left").join(rows, "addr_in_id", "left")
    return out.select("osm_key", "addr_in_id", F.when(F.col("addr_in_id").isNotNull(), kind).alias("addr_in_type"), "addr_type_id",
                      F.when(is_house, F.col("addr_in_id")).alias("addr_house_id"),
                      F.col("region_id").alias("addr_region_id"), F.col("district_id").alias("addr_district_id"),
                      F.col("city_id").alias("addr_city_id"), F.col("country").alias("addr_country"),
                      F.col("region").alias("addr_region"), F.col("district").alias("addr_district"),
                      F.col("city").alias("addr_city"), F.col("village").alias("addr_village"),
                      F.col("full_name").alias("addr_full_name"), F.col("index_name").alias("addr_index_name"),
                      F.when(is_house, F.col("street")).alias("house_street"), F.when(is_house, F.col("housenumber")).alias("house_number"))


def index_text() -> Column:
    """Search text of a POI row: name and class text, then the address's search text.

    The name alone is used when it already contains the class text
    (case-insensitive LIKE, so '%' and '_' in the class text act as
    wildcards).  Rows without class text, or whose address has no search text or
    region name, get none.
    """
    contains = F.coalesce(F.expr("lower(name_ru) LIKE concat('%', lower(replace(class_ru, '\\\\', '\\\\\\\\')), '%')"), F.lit(False))
    head = F.when(contains, F.col("name_ru")).otherwise(
        F.concat(F.col("class_ru"), F.lit(" , "), F.coalesce(F.col("name_ru"), F.lit(""))))
    known = F.col("class_ru").isNotNull() & F.col("addr_region").isNotNull()
    return F.when(known, F.concat(head, F.lit(" , "), F.col("addr_index_name")))


def poi_index_name(poi: Poi, address: DataFrame, lang: str = "ru") -> DataFrame:
    """Search text of every (POI, class) (see ``index_text``)."""
    rows = poi.classified.select("osm_key", "class", F.coalesce(F.col("tags")["name:" + lang],
                                                                F.col("tags")["name"]).alias("name_ru"))
    rows = rows.withColumn("class_ru", poi.cfg.class_text_expr(lang))
    j = rows.join(address.select("osm_key", "addr_region", "addr_index_name"), "osm_key", "left")
    return j.select("osm_key", "class", "name_ru", "class_ru", index_text().alias("index_name"))


def address_levels(poi: Poi, address: DataFrame) -> DataFrame:
    """(addr_kind, n_pois): POI rows per kind of address, 'none' included, also kinds without any."""
    kinds = poi.s.spark.createDataFrame([(k,) for k in [*ADDRESS_RANK, "none"]], "addr_kind string")
    found = poi.poi_classes.join(address.select("osm_key", "addr_in_type"), "osm_key", "left")
    counts = found.groupBy(F.coalesce("addr_in_type", F.lit("none")).alias("addr_kind")).agg(F.count("*").alias("n"))
    return kinds.join(counts, "addr_kind", "left").select("addr_kind", F.coalesce("n", F.lit(0)).alias("n_pois"))


def build_poi(poi: Poi, gazetteer, lang: str = "ru") -> DataFrame:
    """Full POI table: one row per (entity, class) with texts, contacts and address."""
    return with_address(poi_rows(poi, lang), cut(poi_address(poi, gazetteer)))


def poi_rows(poi: Poi, lang: str = "ru") -> DataFrame:
    """POI rows with texts, contacts and positions, still without an address."""
    texts = poi.attribute_texts.filter(F.col("lang") == lang).select("osm_key", "class", F.col("attrs").alias(f"tags_{lang}"))
    base = poi.classified.select("osm_key", "class", "kind", "tags", poi.cfg.class_text_expr(lang).alias(f"class_{lang}"))
    return (base.join(poi.contacts.drop("addr_street", "addr_house"), "osm_key", "left")
            .join(texts, ["osm_key", "class"], "left").join(poi.attributes, ["osm_key", "class"], "left")
            .join(poi.positions, "osm_key", "left"))


def with_address(rows: DataFrame, address: DataFrame) -> DataFrame:
    """POI rows with their address: street and number of the matched house, or else the POI's own."""
    j = rows.join(address, "osm_key", "left")
    own = F.col("addr_house_id").isNull()
    return j.select(
        "*", F.when(own, F.col("tags")["addr:street"]).otherwise(F.col("house_street")).alias("addr_street"),
        F.when(own, F.col("tags")["addr:housenumber"]).otherwise(F.col("house_number")).alias("addr_house"),
        index_text().alias("index_name")).select(*POI_COLUMNS)


# Column list of the published POI table.
POI_COLUMNS = ["osm_key", "class", "kind", "tags", "attrs", "opening_hours", "operator", "brand", "phone", "fax",
               "website", "email", "wikipedia", "description", "name_ru", "class_ru", "tags_ru", "addr_street",
               "addr_house", "addr_village", "addr_city", "addr_district", "addr_region", "addr_country",
               "addr_full_name", "addr_region_id", "addr_district_id", "addr_city_id", "addr_in_id",
               "addr_in_type", "addr_type_id", "addr_house_id", "index_name", "cx", "cy"]


def publish_poi(table: DataFrame, path: str) -> DataFrame:
    """Write the POI table to a staging folder, then publish the fixed column list.

    Readers of ``path`` keep seeing the previous table until the staged one is
    complete; the published table is written from the staged copy.
    """
    spark = table.sparkSession
    staging = path.rstrip("/") + "_staging"
    table.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).select(*POI_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def poi_deletions(poi: Poi, t) -> DataFrame:
    """POI rows an incremental update must delete: rows of changed entities."""
    from .changes import changed_keys
    keys = changed_keys(t, "poi")
    deleted = (t.deleted_entries.select(F.concat("type", F.col("osm_id").cast("string")).alias("osm_key"))
               .unionByName(t.changes.filter(F.col("op") == "delete").select(
                   F.concat(F.substring("type", 1, 1), F.col("id").cast("string")).alias("osm_key")))).distinct()
    rows = poi.poi_classes.join(keys.select("osm_key"), "osm_key", "left_semi")
    return rows.join(deleted.withColumn("_d", F.lit(1)), "osm_key", "left").select(
        "osm_key", "class", F.when(F.col("_d").isNotNull(), "deleted").otherwise("changed").alias("reason"))


def _gazetteer(p: Poi):
    from .addresses import Addresses
    from .areas import Areas
    from .gazetteer import Gazetteer
    from .hierarchy import Hierarchy
    return Gazetteer(Hierarchy(Addresses(Areas(p.s))))


def poi_address_query(spark, data_dir):
    """Best gazetteer address (house, village, city or region) of every POI."""
    p = poi_for(spark, data_dir)
    return poi_address(p, _gazetteer(p))


def poi_address_levels_query(spark, data_dir):
    """How many POIs were attached to a house, village, city or region, or to nothing."""
    p = poi_for(spark, data_dir)
    return address_levels(p, poi_address(p, _gazetteer(p)))


def poi_index_name_query(spark, data_dir):
    """Search text of every POI row from its name, class text and address."""
    p = poi_for(spark, data_dir)
    return poi_index_name(p, poi_address(p, _gazetteer(p))).select("osm_key", "class", "index_name")


def build_poi_query(spark, data_dir):
    """Full POI build published through a staging table."""
    from .gazetteer import work_path
    p = poi_for(spark, data_dir)
    return publish_poi(build_poi(p, _gazetteer(p)), work_path(spark, "poi"))


def poi_deletions_query(spark, data_dir):
    """POI rows to delete before an incremental POI update."""
    t = load(spark, data_dir)
    return poi_deletions(Poi(StoredSnapshot(t), config_for(t)), t)
