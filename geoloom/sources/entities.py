"""Current state of the entity tables: latest versions and way lines.

The snapshot merges overlapping extracts, so an entity can appear several
times: as exact copies and as older versions.  ``latest`` keeps one row per id
at its highest version with a single hash aggregation (partial aggregation
happens map-side, so copies never cross the network twice).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, cut, joinable
from .store import exists, fingerprint, read_text, write_new_text
from .tables import Tables


def latest(df: DataFrame, keys: tuple[str, ...] = ("id",), order: Column | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` (default: version)."""
    order = F.col("version") if order is None else order
    others = [c for c in df.columns]
    return (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*others), order).alias("_r"))
              .select("_r.*"))


def latest_entities(df: DataFrame) -> DataFrame:
    """``latest`` for a large table: rows whose id occurs only once are taken as they are, without a shuffle or sort."""
    repeated = joinable(df.groupBy("id").count().filter("count > 1").select(F.col("id").alias("_id")))
    same = F.col("id").eqNullSafe(F.col("_id"))
    # A row without a version gives NULLs, as in ``latest``.
    row = F.when(F.col("version").isNotNull(), F.struct(*df.columns)).alias("_r")
    once = df.join(repeated, same, "left_anti").select(row).select("_r.*")
    return once.unionByName(latest(df.join(repeated, same, "left_semi")))


def distinct_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop copies: rows equal in ``keys`` are promised to be equal."""
    return df.dropDuplicates(keys)


def osm_key(prefix: str, id_col: str | Column = "id") -> Column:
    """Entity key: type letter followed by the decimal id ('n12', 'w5', 'r7')."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat(F.lit(prefix), c.cast("string"))


def build_way_lines(way_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Line of every way in ``way_nodes`` from the positions of its nodes.

    Columns: way_id, points (array<struct<x,y>> in seq order, absent nodes
    skipped), n_points, n_missing, first_node, last_node (node ids of the
    first and last way_nodes rows, absent nodes included), closed.
    One shuffle joins references with positions on node_id; a second groups
    by way_id.  A way has a bounded number of nodes, so groups stay small.
    """
    pos = nodes.select(F.col("id").alias("node_id"), "x", "y")
    refs = way_nodes.select("way_id", "node_id", "seq")
    joined = refs.join(pos, "node_id", "left")
    grouped = joined.groupBy("way_id").agg(
        F.array_sort(F.collect_set(F.struct("seq", "node_id", "x", "y"))).alias("_refs"))
    present = F.filter("_refs", lambda r: r["x"].isNotNull())
    lines = grouped.select(
        "way_id",
        F.transform(present, lambda r: F.struct(r["x"].alias("x"), r["y"].alias("y"))).alias("points"),
        F.size(F.filter("_refs", lambda r: r["x"].isNull())).alias("n_missing"),
        F.col("_refs")[0]["node_id"].alias("first_node"),
        F.element_at("_refs", -1)["node_id"].alias("last_node"),
    )
    n = F.size("points")
    return lines.select(
        "way_id", "points", n.alias("n_points"), "n_missing", "first_node", "last_node",
        ((n >= 4) & (F.col("points")[0] == F.element_at("points", -1))).alias("closed"),
    )


def with_lines(ways: DataFrame, lines: DataFrame) -> DataFrame:
    """Ways with the columns points, n_points, first_node and last_node of their line; ways under 2 points get NULL points."""
    w = ways.join(lines.select(F.col("way_id").alias("id"), "points", "n_points", "first_node", "last_node"), "id", "left")
    ok = F.coalesce(F.col("n_points"), F.lit(0)) >= 2
    return w.withColumn("points", F.when(ok, F.col("points"))).withColumn("n_points", F.when(ok, F.col("n_points")))


class Snapshot:
    """Latest versions of all entities of one data folder, built once per job."""

    def __init__(self, tables: Tables):
        self.t = tables
        self.spark = tables.spark

    @cached_property
    def nodes(self) -> DataFrame:
        return latest(self.t.nodes)

    @cached_property
    def ways(self) -> DataFrame:
        return latest(self.t.ways)

    @cached_property
    def relations(self) -> DataFrame:
        return latest(self.t.relations)

    @cached_property
    def members(self) -> DataFrame:
        return distinct_rows(self.t.relation_members, ["relation_id", "seq"])

    @cached_property
    def way_nodes(self) -> DataFrame:
        return self.t.way_nodes

    @cached_property
    def lines(self) -> DataFrame:
        """Way lines (see build_way_lines) of all way_nodes."""
        return build_way_lines(self.way_nodes, self.nodes)

    @cached_property
    def ways_with_lines(self) -> DataFrame:
        """Latest ways with their line; ways under 2 points get NULL points."""
        return cut(with_lines(self.ways, self.lines))

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table that several jobs share; here it is made once for this object."""
        return cut(build())

    def member_lines(self, roles: list[str] | None = None) -> DataFrame:
        """Member ways of relations with their lines.

        Columns: relation_id, member_role, way_id, points.  Only members of
        type 'W' whose way has a line (at least 2 points); ``roles`` limits the
        roles (None: all, NULL included).
        """
        m = self.members.filter(F.col("member_type") == "W")
        if roles is not None:
            m = m.filter(F.col("member_role").isin(roles))
        w = self.ways_with_lines.filter(F.col("points").isNotNull()).select(
            F.col("id").alias("member_id"), "points")
        return m.join(w, "member_id").select(
            "relation_id", "member_role", F.col("member_id").alias("way_id"), "points")


class StoredSnapshot(Snapshot):
    """The snapshot of one data folder, merged once and read by every job after that.

    Latest versions, way lines and relation rings lie in the shared work
    folder, under a name made from the state of the source tables.  A table
    that was replaced gives another name, so nothing old is ever read.
    """

    def __init__(self, tables: Tables):
        super().__init__(tables)
        sources = [f"{tables.root.rstrip('/')}/{name}.parquet" for name in ("nodes", "ways", "way_nodes", "relations", "relation_members")]
        self.folder = f"{checkpoint_dir(self.spark).rstrip('/')}/geoloom/snapshots/{fingerprint(self.spark, sources)}"

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table ``name``, made by ``build`` on first use; its pointer is written last."""
        pointer = f"{self.folder}/{name}.path"
        target = read_text(self.spark, pointer)
        if target is None:
            target = f"{self.folder}/{name}-{uuid.uuid4().hex}"
            build().write.parquet(target)
            if not exists(self.spark, pointer):
                write_new_text(self.spark, pointer, target)
        return self.spark.read.parquet(target)

    @cached_property
    def nodes(self) -> DataFrame:
        return self.stored("nodes", lambda: latest_entities(self.t.nodes))

    @cached_property
    def relations(self) -> DataFrame:
        return self.stored("relations", lambda: latest(self.t.relations))

    @cached_property
    def members(self) -> DataFrame:
        return self.stored("members", lambda: distinct_rows(self.t.relation_members, ["relation_id", "seq"]))

    @cached_property
    def ways(self) -> DataFrame:
        return self.ways_with_lines.drop("points", "n_points", "first_node", "last_node")

    @cached_property
    def lines(self) -> DataFrame:
        return self.stored("lines", lambda: build_way_lines(self.way_nodes, self.nodes))

    @cached_property
    def ways_with_lines(self) -> DataFrame:
        return self.stored("ways", lambda: with_lines(latest_entities(self.t.ways), self.lines))


class ScopedSnapshot(Snapshot):
    """A snapshot cut down to what the entities named in ``scope`` need.

    ``scope`` has a column ``osm_key`` ('n12', 'w5', 'r7').  Nodes and
    relations are those of the scope; ways are those of the scope plus the
    member ways of scoped relations; lines are built only for these ways,
    from all node positions.  Jobs over it touch a small part of the tables
    when the scope is a day's changes.
    """

    def __init__(self, tables: Tables, scope: DataFrame):
        super().__init__(tables)
        self.scope = scope.select("osm_key").distinct()

    def _ids(self, letter: str, name: str = "id") -> DataFrame:
        k = F.col("osm_key")
        return self.scope.filter(F.substring(k, 1, 1) == letter).select(
            F.substring(k, 2, 30).cast("long").alias(name))

    @cached_property
    def nodes(self) -> DataFrame:
        return latest(self.t.nodes.join(self._ids("n"), "id", "left_semi")).filter("id is not null")

    @cached_property
    def relations(self) -> DataFrame:
        return latest(self.t.relations.join(self._ids("r"), "id", "left_semi")).filter("id is not null")

    @cached_property
    def members(self) -> DataFrame:
        m = distinct_rows(self.t.relation_members, ["relation_id", "seq"])
        return m.join(self._ids("r", "relation_id"), "relation_id", "left_semi")

    @cached_property
    def ways(self) -> DataFrame:
        ids = self._ids("w").unionByName(
            self.members.filter(F.col("member_type") == "W").select(F.col("member_id").alias("id")))
        return latest(self.t.ways.join(ids, "id", "left_semi")).filter("id is not null")

    @cached_property
    def way_nodes(self) -> DataFrame:
        return self.t.way_nodes.join(self.ways.select(F.col("id").alias("way_id")), "way_id", "left_semi")

    @cached_property
    def lines(self) -> DataFrame:
        used = self.way_nodes.select(F.col("node_id").alias("id"))
        return build_way_lines(self.way_nodes, latest(self.t.nodes.select("id", "version", "x", "y").join(used, "id", "left_semi")))
