"""Snapshot merging, change feeds, build state and reference checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.entities import Snapshot, StoredSnapshot, latest, latest_entities
from ..sources.tables import load

TYPE_LETTER = {"node": "n", "way": "w", "relation": "r"}
# Jobs that keep a build state.
JOBS = ["addr", "poi"]
WATERMARK_FORMAT = "yyyy-MM-dd HH:mm:ss"


def op_rank(op: Column) -> Column:
    """Order of change operations at equal version and time: delete > modify > create."""
    return F.when(op == "delete", 3).when(op == "modify", 2).when(op == "create", 1).otherwise(0)


def change_order() -> Column:
    """Which change of an entity is the last: highest version, latest tstamp, then op rank."""
    return F.struct(F.col("version"), F.col("tstamp"), op_rank(F.col("op")))


def tag_count(tags: Column) -> Column:
    return F.when(tags.isNull(), F.lit(None)).otherwise(F.size(tags)).cast("int")


def merge_changes(changes: DataFrame) -> DataFrame:
    """Last change per (type, id) over all feeds and days; copies count once."""
    return latest(changes, ("type", "id"), change_order())


def latest_changes(changes: DataFrame) -> DataFrame:
    m = merge_changes(changes)
    return m.select("type", "id", "op", "version", "tstamp", tag_count(F.col("tags")).alias("n_tags"), "x", "y",
                    F.when(F.col("nd").isNull(), None).otherwise(F.size("nd")).cast("int").alias("n_nd"),
                    F.when(F.col("members").isNull(), None).otherwise(F.size("members")).cast("int").alias("n_members"))


def entity_rows(snap: Snapshot) -> DataFrame:
    """Latest version of nodes, ways and relations as one frame with an entity type."""
    nul = F.lit(None).cast("double")
    place = {"n": (F.col("x"), F.col("y"))}
    parts = [df.select(F.lit(t).alias("type"), "id", "version", "tstamp", "changeset_id", "tags",
                       *(c.alias(n) for c, n in zip(place.get(t, (nul, nul)), ("x", "y"), strict=True)))
             for t, df in (("n", snap.nodes), ("w", snap.ways), ("r", snap.relations))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def latest_entity_versions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entities of the merged snapshot, which is stored on first use (one row per entity at its latest version)."""
    e = entity_rows(StoredSnapshot(load(spark, data_dir)))
    return e.select("type", "id", "version", "tstamp", "changeset_id",
                    F.coalesce(F.size("tags"), F.lit(0)).cast("int").alias("n_tags"), "x", "y")


def way_geometry_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line of every way of way_nodes from node positions (latest node versions), as stored for all jobs."""
    return StoredSnapshot(load(spark, data_dir)).lines.select("way_id", "points", "n_points", "n_missing", "closed")


def latest_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last change per entity over all daily area feeds."""
    return latest_changes(load(spark, data_dir).changes)


def applied_state(t) -> DataFrame:
    """Entities after the merged feed: feed rows replace snapshot rows, deletes remove them."""
    snap = entity_rows(Snapshot(t)).select(
        F.when(F.col("type") == "n", "node").when(F.col("type") == "w", "way").otherwise("relation").alias("type"),
        "id", "version", "tstamp")
    feed = merge_changes(t.changes).select("type", "id", "op", F.col("version").alias("f_version"),
                                           F.col("tstamp").alias("f_tstamp"))
    j = snap.join(feed, ["type", "id"], "full_outer")
    j = j.filter(F.col("op").isNull() | (F.col("op") != "delete"))
    from_feed = F.col("op").isNotNull()
    return j.select("type", "id",
                    F.when(from_feed, F.col("f_version")).otherwise(F.col("version")).alias("version"),
                    F.when(from_feed, F.col("f_tstamp")).otherwise(F.col("tstamp")).alias("tstamp"),
                    F.when(from_feed, F.lit("feed")).otherwise(F.lit("snapshot")).alias("origin"))


def apply_change_feed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state after the change feed and list its entities with their origin.

    The new nodes, ways, relations, way_nodes, relation_members and
    deleted_entries are written as a version of the state folder; a rerun
    finds every change applied and reads that version back.
    """
    from .state import EntityState, state_path, state_summary
    t = load(spark, data_dir)
    state = EntityState(spark, data_dir, state_path(spark, data_dir)).apply(t.changes)
    return state_summary(state, state.changes)


def build_watermark(t) -> DataFrame:
    """Upper bounds of the edit and deletion windows of a finished full build."""
    maxima = [t.nodes.agg(F.max("tstamp").alias("m")), t.ways.agg(F.max("tstamp").alias("m")),
              t.ways.agg(F.max("updated_at").alias("m")), t.relations.agg(F.max("tstamp").alias("m")),
              t.relations.agg(F.max("updated_at").alias("m"))]
    u = maxima[0]
    for m in maxima[1:]:
        u = u.unionByName(m)
    nupd = u.agg(F.max("m")).scalar()
    ndel = t.deleted_entries.agg(F.max("deleted_at")).scalar()
    names = t.spark.createDataFrame([(job,) for job in JOBS], "name string")
    return names.select("name", F.date_format(nupd, WATERMARK_FORMAT).alias("nupd"),
                        F.date_format(F.coalesce(ndel, F.current_timestamp()), WATERMARK_FORMAT).alias("ndel"))


def build_watermark_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build state after a full build, one row per job, written in place of the old one."""
    from .state import state_path
    return save_watermark(build_watermark(load(spark, data_dir)), state_path(spark, data_dir, "build_state"))


def save_watermark(state: DataFrame, path: str) -> DataFrame:
    """Overwrite the build-state table at ``path`` and read it back."""
    state.write.mode("overwrite").parquet(path)
    return state.sparkSession.read.parquet(path)


def watermark_windows(build_state: DataFrame, changes: DataFrame) -> DataFrame:
    """Each job's update windows: old bounds from the build state, new ones from the feed."""
    ts = F.col("tstamp")
    nupd_new = changes.agg(F.max(ts)).scalar()
    del_new = changes.agg(F.max(F.when(F.col("op") == "delete", ts))).scalar()
    bs = build_state.filter(F.col("nupd").isNotNull())
    return bs.select(
        "name", F.to_timestamp("nupd", WATERMARK_FORMAT).alias("lupd"), nupd_new.alias("nupd"),
        F.to_timestamp("ndel", WATERMARK_FORMAT).alias("ldel"), F.coalesce(del_new, nupd_new).alias("ndel"))


def load_watermark_windows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update windows of every job from the saved build state and the change feed."""
    t = load(spark, data_dir)
    return watermark_windows(t.build_state, t.changes)


def changed_keys(t, job: str) -> DataFrame:
    """Entity keys an incremental update of ``job`` must reprocess (osm_key, type, id, deleted)."""
    st = t.build_state.filter(F.col("name") == job)
    lupd = st.select(F.max(F.to_timestamp("nupd", WATERMARK_FORMAT))).scalar()
    ldel = st.select(F.max(F.to_timestamp("ndel", WATERMARK_FORMAT))).scalar()
    since = F.coalesce(F.col("tstamp") >= lupd, F.lit(False)) | F.coalesce(F.col("updated_at") >= lupd, F.lit(False))
    de = t.deleted_entries.filter(F.coalesce(F.col("deleted_at") >= ldel, F.lit(False))).select(
        F.col("type"), F.col("osm_id").alias("id"), F.lit(True).alias("deleted"))
    times = ["id", "version", "tstamp"]
    n = latest_entities(t.nodes.select(*times, F.col("tags").isNotNull().alias("tagged"))).filter(
        F.col("tagged") & F.coalesce(F.col("tstamp") >= lupd, F.lit(False)))
    w = latest_entities(t.ways.select(*times, "updated_at")).filter(since)
    r = latest_entities(t.relations.select(*times, "updated_at")).filter(since)
    letter = F.when(F.col("type") == "node", "n").when(F.col("type") == "way", "w").when(
        F.col("type") == "relation", "r")
    ch = t.changes.select(letter.alias("type"), "id", (F.col("op") == "delete").alias("deleted")).filter(
        F.col("type").isNotNull())
    u = (de.unionByName(n.select(F.lit("n").alias("type"), "id", F.lit(False).alias("deleted")))
         .unionByName(w.select(F.lit("w").alias("type"), "id", F.lit(False).alias("deleted")))
         .unionByName(r.select(F.lit("r").alias("type"), "id", F.lit(False).alias("deleted")))
         .unionByName(ch))
    g = u.groupBy("type", "id").agg(F.max(F.col("deleted").cast("int")).cast("boolean").alias("deleted"))
    return g.select(F.concat("type", F.col("id").cast("string")).alias("osm_key"), "type", "id", "deleted")


def changed_entity_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity keys an incremental gazetteer update must reprocess."""
    return changed_keys(load(spark, data_dir), "addr").drop("deleted")


def feed_days(build_state: DataFrame, changes: DataFrame) -> DataFrame:
    """Calendar days of the feed an update must read, with rows and feeds per day."""
    end = changes.agg(F.max("feed_day")).scalar()
    start = build_state.filter(F.col("name") == "addr").select(
        F.date_add(F.to_date(F.to_timestamp("nupd", WATERMARK_FORMAT)), 1).alias("d0"))
    days = start.filter(end >= F.col("d0")).select(
        F.explode(F.sequence("d0", end, F.expr("interval 1 day"))).alias("day"))
    per_day = changes.groupBy(F.col("feed_day").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("feed").alias("n_feeds"))
    return days.join(per_day, "day", "left").select(
        "day", F.date_format("day", "yyMMdd").alias("file_tag"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_feeds", F.lit(0)).alias("n_feeds"))


def feed_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed days from the day after the last build to the last day present."""
    t = load(spark, data_dir)
    return feed_days(t.build_state, t.changes)


def upsert_settings(settings: DataFrame, updates: DataFrame) -> DataFrame:
    """Key-value upsert: keys of ``updates`` replace or add, other keys stay."""
    keep = settings.join(updates.select("key"), "key", "left_anti")
    return keep.unionByName(updates.select("key", "value"))


def build_date_rows(build_state: DataFrame) -> DataFrame:
    return build_state.filter(F.col("nupd").isNotNull()).select(
        F.concat(F.lit("last_build_"), F.col("name")).alias("key"), F.col("nupd").alias("value"))


def write_settings(spark: SparkSession, build_state: DataFrame, path: str) -> DataFrame:
    """Upsert the build dates into the settings table at ``path``, writing a new version.

    The table is read, merged and written as a new version; readers never see
    a half-written table and a rerun gives the same result.
    """
    from ..sources.store import VersionedTable
    table = VersionedTable(spark, path)
    cur = table.current()
    old = table.read() if cur is not None else spark.createDataFrame([], "key string, value string")
    new = upsert_settings(old, build_date_rows(build_state))
    return table.commit(0 if cur is None else cur[0] + 1, new)


def build_date_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dates of both jobs upserted into the key-value settings table, written as a new version."""
    from .state import state_path
    t = load(spark, data_dir)
    return write_settings(spark, t.build_state, state_path(spark, data_dir, "settings"))


def dangling_references(t) -> DataFrame:
    """Way nodes and relation members whose target entity is absent."""
    nodes = t.nodes.select(F.col("id").alias("member_id")).distinct()
    wn = t.way_nodes.dropDuplicates(["way_id", "seq"])
    d1 = wn.join(nodes.withColumnRenamed("member_id", "node_id"), "node_id", "left_anti").select(
        F.lit("way_nodes").alias("source"), F.col("way_id").alias("parent_id"), "seq",
        F.lit("N").alias("member_type"), F.col("node_id").alias("member_id"))
    targets = (nodes.select(F.lit("N").alias("member_type"), "member_id")
               .unionByName(t.ways.select(F.lit("W").alias("member_type"), F.col("id").alias("member_id")).distinct())
               .unionByName(t.relations.select(F.lit("R").alias("member_type"), F.col("id").alias("member_id")).distinct()))
    rm = t.relation_members.dropDuplicates(["relation_id", "seq"])
    d2 = rm.join(targets, ["member_type", "member_id"], "left_anti").select(
        F.lit("relation_members").alias("source"), F.col("relation_id").alias("parent_id"), "seq",
        "member_type", "member_id")
    return d1.unionByName(d2)


def dangling_references_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """References from way_nodes and relation_members to absent entities, written to a quarantine table.

    Later jobs skip such references by construction: way lines leave out
    absent nodes and member joins are inner joins.
    """
    from .state import state_path
    path = state_path(spark, data_dir, "quarantine")
    dangling_references(load(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views) stating what the queries above return.
LATEST_CHANGES_SQL = """
SELECT type, id, op, version, tstamp,
       CAST(CASE WHEN tags IS NULL THEN NULL ELSE cardinality(tags) END AS INTEGER) AS n_tags, x, y,
       CAST(CASE WHEN nd IS NULL THEN NULL ELSE len(nd) END AS INTEGER) AS n_nd,
       CAST(CASE WHEN members IS NULL THEN NULL ELSE len(members) END AS INTEGER) AS n_members
FROM (SELECT *, row_number() OVER (PARTITION BY type, id ORDER BY version DESC, tstamp DESC,
             CASE op WHEN 'delete' THEN 3 WHEN 'modify' THEN 2 WHEN 'create' THEN 1 ELSE 0 END DESC) AS rn
      FROM changes) t
WHERE rn = 1
"""

LATEST_ENTITY_VERSIONS_SQL = """
WITH e AS (
  SELECT 'n' AS type, id, version, tstamp, changeset_id, tags, x, y FROM nodes
  UNION ALL SELECT 'w', id, version, tstamp, changeset_id, tags, NULL, NULL FROM ways
  UNION ALL SELECT 'r', id, version, tstamp, changeset_id, tags, NULL, NULL FROM relations)
SELECT type, id, version, tstamp, changeset_id, CAST(coalesce(cardinality(tags), 0) AS INTEGER) AS n_tags, x, y
FROM (SELECT *, row_number() OVER (PARTITION BY type, id ORDER BY version DESC) AS rn FROM e) t
WHERE rn = 1
"""

FEED_DAYS_SQL = """
WITH b AS (SELECT CAST(CAST(strptime(nupd, '%Y-%m-%d %H:%M:%S') AS DATE) + 1 AS TIMESTAMP) AS d0
           FROM build_state WHERE name = 'addr'),
     e AS (SELECT CAST(max(feed_day) AS TIMESTAMP) AS d1 FROM changes),
     days AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM b, e WHERE d1 >= d0),
     per AS (SELECT feed_day, count(*) AS n_rows, count(DISTINCT feed) AS n_feeds FROM changes GROUP BY feed_day)
SELECT day, strftime(day, '%y%m%d') AS file_tag, coalesce(n_rows, 0) AS n_rows, coalesce(n_feeds, 0) AS n_feeds
FROM days LEFT JOIN per ON per.feed_day = days.day
"""

BUILD_WATERMARK_SQL = """
WITH m AS (SELECT greatest((SELECT max(tstamp) FROM nodes), (SELECT max(tstamp) FROM ways),
                           (SELECT max(updated_at) FROM ways), (SELECT max(tstamp) FROM relations),
                           (SELECT max(updated_at) FROM relations)) AS nupd,
                  (SELECT max(deleted_at) FROM deleted_entries) AS ndel)
SELECT name, strftime(nupd, '%Y-%m-%d %H:%M:%S') AS nupd, strftime(ndel, '%Y-%m-%d %H:%M:%S') AS ndel
FROM (VALUES ('addr'), ('poi')) AS j(name), m
"""

LOAD_WATERMARK_WINDOWS_SQL = """
SELECT name, strptime(nupd, '%Y-%m-%d %H:%M:%S') AS lupd, (SELECT max(tstamp) FROM changes) AS nupd,
       CASE WHEN ndel IS NULL THEN NULL ELSE strptime(ndel, '%Y-%m-%d %H:%M:%S') END AS ldel,
       coalesce((SELECT max(tstamp) FROM changes WHERE op = 'delete'), (SELECT max(tstamp) FROM changes)) AS ndel
FROM build_state WHERE nupd IS NOT NULL
"""

CHANGED_ENTITY_KEYS_SQL = """
WITH st AS (SELECT strptime(nupd, '%Y-%m-%d %H:%M:%S') AS lupd,
                   CASE WHEN ndel IS NULL THEN NULL ELSE strptime(ndel, '%Y-%m-%d %H:%M:%S') END AS ldel
            FROM build_state WHERE name = 'addr'),
ln AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM nodes) WHERE rn = 1),
lw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM ways) WHERE rn = 1),
lr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM relations) WHERE rn = 1),
k AS (
  SELECT d.type, d.osm_id AS id FROM deleted_entries d, st WHERE d.deleted_at >= st.ldel
  UNION SELECT 'n', id FROM ln, st WHERE tags IS NOT NULL AND tstamp >= st.lupd
  UNION SELECT 'w', id FROM lw, st WHERE tstamp >= st.lupd OR updated_at >= st.lupd
  UNION SELECT 'r', id FROM lr, st WHERE tstamp >= st.lupd OR updated_at >= st.lupd
  UNION SELECT CASE type WHEN 'node' THEN 'n' WHEN 'way' THEN 'w' WHEN 'relation' THEN 'r' END, id
        FROM changes WHERE type IN ('node', 'way', 'relation'))
SELECT type || CAST(id AS VARCHAR) AS osm_key, type, id FROM k
"""

DANGLING_REFERENCES_SQL = """
WITH wn AS (SELECT DISTINCT way_id, node_id, seq FROM way_nodes),
     rm AS (SELECT DISTINCT relation_id, member_id, member_type, seq FROM relation_members)
SELECT 'way_nodes' AS source, way_id AS parent_id, seq, 'N' AS member_type, node_id AS member_id
FROM wn WHERE node_id NOT IN (SELECT id FROM nodes)
UNION ALL
SELECT 'relation_members', relation_id, seq, member_type, member_id FROM rm
WHERE NOT ((member_type = 'N' AND member_id IN (SELECT id FROM nodes))
        OR (member_type = 'W' AND member_id IN (SELECT id FROM ways))
        OR (member_type = 'R' AND member_id IN (SELECT id FROM relations)))
"""

BUILD_DATE_UPSERT_SQL = """
SELECT 'last_build_' || name AS key, nupd AS value FROM build_state WHERE nupd IS NOT NULL
"""

APPLY_CHANGE_FEED_SQL = """
WITH snap AS (
  SELECT type, id, version, tstamp FROM (
    SELECT 'node' AS type, id, version, tstamp,
           row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM nodes
    UNION ALL SELECT 'way', id, version, tstamp, row_number() OVER (PARTITION BY id ORDER BY version DESC) FROM ways
    UNION ALL SELECT 'relation', id, version, tstamp,
           row_number() OVER (PARTITION BY id ORDER BY version DESC) FROM relations) s
  WHERE rn = 1),
feed AS (
  SELECT type, id, op, version, tstamp FROM (
    SELECT *, row_number() OVER (PARTITION BY type, id ORDER BY version DESC, tstamp DESC,
           CASE op WHEN 'delete' THEN 3 WHEN 'modify' THEN 2 WHEN 'create' THEN 1 ELSE 0 END DESC) AS rn
    FROM changes) c
  WHERE rn = 1)
SELECT coalesce(f.type, s.type) AS type, coalesce(f.id, s.id) AS id,
       CASE WHEN f.op IS NOT NULL THEN f.version ELSE s.version END AS version,
       CASE WHEN f.op IS NOT NULL THEN f.tstamp ELSE s.tstamp END AS tstamp,
       CASE WHEN f.op IS NOT NULL THEN 'feed' ELSE 'snapshot' END AS origin
FROM snap s FULL OUTER JOIN feed f ON s.type = f.type AND s.id = f.id
WHERE f.op IS NULL OR f.op <> 'delete'
"""
