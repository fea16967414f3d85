"""Area-cover join: pair every child geometry with each parent area covering it.

Covering implies that the child's bounding box lies inside the parent's.  So
each parent is cut into the cells of a square grid over its bounding box, at a
grid level chosen per parent so that it spans at most 8 x 8 cells; each child
takes, for every level in use, the one cell holding the lower-left corner of
its bounding box.  An equi-join on (level, cell) then yields every candidate
pair exactly once (no duplicates, so no ``distinct``), followed by a bounding
box test and the exact cover test.

Physical plan:

* Point children: every cell carries only the ring edges that can decide
  for a point inside it (edges meeting the cell's horizontal band and
  reaching its left side: a ray cast to +x crosses nothing else), so the
  exact test scans a fraction of the ring and no row carries a whole large
  ring.  The summed size of these edge lists is measured before the join;
  below ``broadcast_bytes`` the cell table is broadcast and children never
  shuffle.
* Line children need whole rings: when the parents' vertices are small
  (measured the same way) the rings are broadcast once per parent;
  otherwise cells carry their rings and both sides shuffle on (level, cell).
* A big parent spreads its children over up to 64 cells, and AQE's
  skew-join split handles cells that are still hot.
* Parents with very many edges are cut into flat bands of a few edges each, so
  a point test costs the same however long the boundary is.  A shape in such a
  parent is decided by one vertex, unless the boundary comes near its box;
  then its vertices, edges and the boundary's corners are compared by cell.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import covers_point_edges, covers_shape, edges_near, ring_edges, segments_cross
from ..session import cut

# Grid levels: cell side is 2**level degrees, clamped to this range.
MIN_LEVEL = -24
MAX_LEVEL = 9
# A parent spans at most CELLS_PER_AXIS cells along each axis.
CELLS_PER_AXIS = 8
# Parents with more edges than this are cut into bands of about EDGES_PER_BAND edges.
LARGE_PARENT = 512
EDGES_PER_BAND = 16
# Parents whose vertices take fewer bytes than this are broadcast.
BROADCAST_BYTES = 256 * 1024 * 1024
_BYTES_PER_VERTEX = 48
_BYTES_PER_EDGE = 80


def _level(xmin: Column, ymin: Column, xmax: Column, ymax: Column, cells_per_axis: Column | int = CELLS_PER_AXIS) -> Column:
    extent = F.greatest(xmax - xmin, ymax - ymin)
    lvl = F.ceil(F.log2(extent / (cells_per_axis - 1)))
    return F.when(extent > 0, F.least(F.greatest(lvl, F.lit(MIN_LEVEL)), F.lit(MAX_LEVEL))).otherwise(
        F.lit(MIN_LEVEL)).cast("int")


def _cell(v: Column, lvl: Column) -> Column:
    return F.floor(v / F.pow(F.lit(2.0), lvl)).cast("long")


def covering(child: DataFrame, parent: DataFrame, *, kind: str = "point",
             on: list[tuple[str, str]] | tuple = (), only: Column | None = None,
             broadcast_bytes: int = BROADCAST_BYTES, cells_per_axis: int = CELLS_PER_AXIS) -> DataFrame:
    """Pairs (child row, parent row) where the parent's area covers the child.

    child columns: ``c_xmin, c_ymin, c_xmax, c_ymax`` and, for
    ``kind='point'``, ``px, py``; for ``kind='line'`` the child's lines
    ``c_lines`` and ``c_area`` (are they the rings of an area?).
    parent columns: ``pa_key`` (unique), ``pa_rings`` and
    ``pa_xmin, pa_ymin, pa_xmax, pa_ymax``.  Other columns of both sides are
    kept; their names must differ.  ``on`` adds equality keys
    (child column, parent column) that must also hold (NULL never equal), and
    ``only`` a condition on other columns of the pair, tested before any geometry.
    ``cells_per_axis`` (2 or more) says how finely parents are cut: very many small
    parents with few children each, such as buildings, need fewer rows with 2.
    Covered includes the boundary.
    """
    if kind not in ("point", "line"):
        raise ValueError(f"unknown child kind {kind!r}")
    # Bands are cut from the usual cells.
    per_axis = F.when(F.size(F.flatten("pa_rings")) > LARGE_PARENT, CELLS_PER_AXIS).otherwise(cells_per_axis)
    parent = parent.withColumn("_lvl", _level(F.col("pa_xmin"), F.col("pa_ymin"), F.col("pa_xmax"), F.col("pa_ymax"), per_axis))
    parent = parent.withColumn("_n", F.size(F.flatten("pa_rings"))).persist(StorageLevel.MEMORY_AND_DISK)
    has_large = (parent.agg(F.max("_n")).first()[0] or 0) > LARGE_PARENT
    if kind == "point":
        return _covering_points(child, parent, has_large, on, broadcast_bytes, only=only)
    if not has_large:
        return _covering_shapes(child, parent, on, only, broadcast_bytes)
    small = _covering_shapes(child, parent.filter(F.col("_n") <= LARGE_PARENT), on, only, broadcast_bytes)
    large = _covering_near_shapes(child, parent.filter(F.col("_n") > LARGE_PARENT), on, only)
    return small.unionByName(large)


def _between(low: Column, high: Column, lvl: Column) -> Column:
    """All cells of a level from the one of ``low`` to the one of ``high``."""
    return F.sequence(_cell(low, lvl), _cell(high, lvl))


def _box_cells(rows: DataFrame, side: str, lvl: str) -> DataFrame:
    """A row for each cell (_cx, _cy) of level ``lvl`` that the box of ``side`` ('pa' or 'c') meets."""
    x, y = ((F.col(f"{side}_{axis}min"), F.col(f"{side}_{axis}max")) for axis in "xy")
    rows = rows.select("*", F.explode(_between(*x, F.col(lvl))).alias("_cx"))
    return rows.select("*", F.explode(_between(*y, F.col(lvl))).alias("_cy"))


def _in_box() -> Column:
    return ((F.col("pa_xmin") <= F.col("c_xmin")) & (F.col("c_xmax") <= F.col("pa_xmax"))
            & (F.col("pa_ymin") <= F.col("c_ymin")) & (F.col("c_ymax") <= F.col("pa_ymax")))


def _same_cell(child: DataFrame, cells: DataFrame, levels: list, on, small: bool, only: Column | None = None) -> DataFrame:
    """Children joined with the parents' ``cells`` of the given (x, y) levels, where the boxes nest."""
    used = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in levels]).cast("array<struct<x:int,y:int>>")
    kids = child.select("*", F.explode(used).alias("_l"))
    kids = kids.select("*", F.col("_l.x").alias("_lx"), F.col("_l.y").alias("_ly"), _cell(F.col("c_xmin"), F.col("_l.x")).alias("_cx"),
                       _cell(F.col("c_ymin"), F.col("_l.y")).alias("_cy")).drop("_l")
    place = ["_lx", "_ly", "_cx", "_cy"]
    cond = [kids[c] == cells[c] for c in place] + [kids[a] == cells[b] for a, b in on]
    pairs = kids.join(F.broadcast(cells) if small else cells, cond).filter(_in_box() if only is None else only & _in_box())
    for c in place:
        pairs = pairs.drop(cells[c])
    return pairs.drop(*place)


def _bands(parent: DataFrame) -> DataFrame:
    """Parents cut into wide, flat cells, each with the edges that can decide for a point inside it."""
    thinner = F.ceil(F.log2(F.col("_n") / (CELLS_PER_AXIS * EDGES_PER_BAND))).cast("int")
    large = parent.withColumn("_lx", F.col("_lvl") + 3).withColumn("_ly", F.col("_lvl") - thinner)
    e = F.col("_e")
    edges = large.select("pa_key", "pa_xmin", "_lx", "_ly", F.explode(ring_edges("pa_rings")).alias("_e"))
    edges = edges.select("*", F.explode(_between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]), F.col("_ly"))).alias("_cy"))
    edges = edges.select("*", F.explode(_between(F.col("pa_xmin"), F.greatest(e["ax"], e["bx"]), F.col("_lx"))).alias("_cx"))
    bands = edges.groupBy("pa_key", "_cx", "_cy").agg(F.collect_list("_e").alias("_edges"))
    return bands.join(large.drop("pa_rings"), "pa_key")


def _covering_points(child: DataFrame, parent: DataFrame, has_large: bool, on, broadcast_bytes: int,
                     inside: bool = False, only: Column | None = None) -> DataFrame:
    """``covering`` for points; with ``inside`` points on the boundary don't count."""
    # Each cell carries only the edges that can decide for a point inside it.
    small = parent.filter(F.col("_n") <= LARGE_PARENT).select(
        "*", F.col("_lvl").alias("_lx"), F.col("_lvl").alias("_ly"), ring_edges("pa_rings").alias("_all_edges")).drop("pa_rings")
    s = F.pow(F.lit(2.0), F.col("_lvl"))
    cells = _box_cells(small, "pa", "_lvl").withColumn("_edges", edges_near(
        F.col("_all_edges"), F.col("_cx") * s, F.col("_cy") * s, (F.col("_cy") + 1) * s)).drop("_all_edges")
    if has_large:
        cells = cells.unionByName(_bands(parent.filter(F.col("_n") > LARGE_PARENT)))
    cells = cells.drop("_lvl", "_n").persist(StorageLevel.MEMORY_AND_DISK)
    stats = cells.agg(F.collect_set(F.struct("_lx", "_ly")).alias("levels"), F.sum(F.size("_edges")).alias("n")).first()
    small_cells = (stats["n"] or 0) * _BYTES_PER_EDGE < broadcast_bytes
    pairs = _same_cell(child, cells, sorted(stats["levels"]), on, small_cells, only)
    return pairs.filter(covers_point_edges(F.col("_edges"), F.col("px"), F.col("py"), inside)).drop("_edges")


def _levels(parent: DataFrame) -> DataFrame:
    """Parents by the cells of their own level."""
    return _box_cells(parent.withColumn("_lx", F.col("_lvl")).withColumn("_ly", F.col("_lvl")), "pa", "_lvl").drop("_lvl", "_n")


def _covering_shapes(child: DataFrame, parent: DataFrame, on, only: Column | None, broadcast_bytes: int) -> DataFrame:
    """``covering`` for lines and areas, each compared with whole rings."""
    stats = parent.agg(F.collect_set("_lvl").alias("levels"), F.sum("_n").alias("n")).first()
    # Rings are broadcast once per parent when small, else carried by the cells
    # (a key join here would put all children of a hot parent in one task).
    small = (stats["n"] or 0) * _BYTES_PER_VERTEX < broadcast_bytes
    cells = _levels(parent.drop("pa_rings") if small else parent)
    # Each test is long and the rows are few: a table in one file would be one task.
    child = child.repartition(int(child.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pairs = _same_cell(child, cells, [(v, v) for v in sorted(stats["levels"])], on, small, only)
    if small:
        geo = parent.select(F.col("pa_key").alias("_gk"), F.col("pa_rings"))
        pairs = pairs.join(F.broadcast(geo), F.col("pa_key") == F.col("_gk")).drop("_gk")
    return pairs.filter(covers_shape(F.col("pa_rings"), F.col("c_lines"), F.col("c_area"), (
        F.col("c_xmin"), F.col("c_ymin"), F.col("c_xmax"), F.col("c_ymax"))))


def _covering_near_shapes(child: DataFrame, parent: DataFrame, on, only: Column | None) -> DataFrame:
    """``covering`` for lines and areas in parents of very many edges.

    The same tests as in ``covers_shape``, as joins: a parent's edges are dealt
    into about as many square cells as it has edges.  A shape none of whose
    cells holds an edge lies on one side, so its first vertex decides.
    """
    pair = ["_child", "_of"]
    kids = cut(child.withColumn("_child", F.monotonically_increasing_id()))
    levels = [(r[0], r[0]) for r in parent.select("_lvl").distinct().collect()]
    fine = (F.col("_lvl") - F.ceil(F.log2(F.sqrt("_n") / CELLS_PER_AXIS))).cast("int")
    boxes = parent.withColumn("_fine", fine).withColumn("_of", F.col("pa_key"))
    nested = cut(_same_cell(kids.drop("c_lines"), _levels(boxes.drop("pa_rings")), levels, on, False, only).select(
        *pair, "_fine", "c_area", "c_xmin", "c_ymin", "c_xmax", "c_ymax"))

    def by_cell(edges: DataFrame) -> DataFrame:
        """Edges ``e`` by the cells that their boxes meet."""
        e = F.col("e")
        out = edges.select("*", F.explode(_between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]), F.col("_fine"))).alias("_cx"))
        return out.select("*", F.explode(_between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]), F.col("_fine"))).alias("_cy"))

    border = by_cell(boxes.select("_of", "_fine", F.explode(ring_edges("pa_rings")).alias("e"))).select(
        "_of", "_cx", "_cy", F.col("e").alias("pe")).persist(StorageLevel.MEMORY_AND_DISK)
    met = _box_cells(nested, "c", "_fine").join(border, ["_of", "_cx", "_cy"])
    near = cut(met.select(*pair, "_fine").distinct())

    # Vertices and the middles of edges must be covered.
    lines = kids.select("_child", "c_lines")
    middles = F.transform(ring_edges("c_lines"), lambda e: F.struct(
        ((e["ax"] + e["bx"]) / 2.0).alias("x"), ((e["ay"] + e["by"]) / 2.0).alias("y")))
    tests = near.join(lines, "_child").select(*pair, F.concat(F.flatten("c_lines"), middles).alias("pts")).unionByName(
        nested.join(near, pair, "left_anti").join(lines, "_child").select(*pair, F.slice(F.col("c_lines")[0], 1, 1).alias("pts")))
    points = tests.select(*pair, F.size("pts").alias("_wanted"), F.explode("pts").alias("p")).select(*pair, "_wanted", "p.x", "p.y")
    inside = _covering_points(point_child(points).drop("x", "y"), parent, True, [("_of", "pa_key")], BROADCAST_BYTES)
    covered = inside.groupBy(*pair).agg(F.count("*").alias("n"), F.max("_wanted").alias("_wanted")).filter("n = _wanted").select(*pair)

    # No edge of the shape may cross the boundary.
    own = by_cell(near.join(lines, "_child").select(*pair, "_fine", F.explode(ring_edges("c_lines")).alias("e")))
    crossing = own.join(border, ["_of", "_cx", "_cy"]).filter(segments_cross("e", "pe")).select(*pair)

    # No corner of the boundary may lie inside an area.
    corner = ((F.col("pe.ax") > F.col("c_xmin")) & (F.col("pe.ax") < F.col("c_xmax"))
              & (F.col("pe.ay") > F.col("c_ymin")) & (F.col("pe.ay") < F.col("c_ymax")))
    corners = met.filter(F.col("c_area") & corner).select(*pair, F.col("pe.ax").alias("x"), F.col("pe.ay").alias("y")).distinct()
    areas = parent_frame(kids.join(near.select("_child").distinct(), "_child", "left_semi").filter("c_area").select(
        "_child", "c_lines"), F.col("_child"), F.col("c_lines")).drop("_child", "c_lines")
    areas = areas.withColumn("_lvl", _level(F.col("pa_xmin"), F.col("pa_ymin"), F.col("pa_xmax"), F.col("pa_ymax"))).withColumn(
        "_n", F.size(F.flatten("pa_rings"))).persist(StorageLevel.MEMORY_AND_DISK)
    over = _covering_points(point_child(corners).drop("x", "y"), areas, True, [("_child", "pa_key")], BROADCAST_BYTES, inside=True)

    good = covered.join(crossing.unionByName(over.select(*pair)).distinct(), pair, "left_anti")
    return kids.join(good, "_child").join(parent.drop("_lvl", "_n"), F.col("_of") == F.col("pa_key")).drop(*pair)


def pick_smallest(pairs: DataFrame, child_key: str, parent_cols: list[str],
                  order: list[str]) -> DataFrame:
    """Per child, the parent with the smallest ``order`` tuple (e.g. area, key)."""
    return pairs.groupBy(child_key).agg(
        F.min_by(F.struct(*parent_cols), F.struct(*order)).alias("_p"),
        F.count(F.lit(1)).alias("n_candidates"),
    ).select(child_key, "_p.*", "n_candidates")


def point_child(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Add the child columns of a point (px, py and its degenerate box)."""
    return df.select("*", F.col(x).alias("px"), F.col(y).alias("py"), F.col(x).alias("c_xmin"),
                     F.col(y).alias("c_ymin"), F.col(x).alias("c_xmax"), F.col(y).alias("c_ymax"))


def line_child(df: DataFrame, lines: str, is_area: str) -> DataFrame:
    """Add the child columns of a shape given as an array of lines (the rings of an area)."""
    xs = F.transform(F.flatten(lines), lambda p: p["x"])
    ys = F.transform(F.flatten(lines), lambda p: p["y"])
    return df.select("*", F.col(lines).alias("c_lines"), F.col(is_area).alias("c_area"),
                     F.array_min(xs).alias("c_xmin"), F.array_min(ys).alias("c_ymin"),
                     F.array_max(xs).alias("c_xmax"), F.array_max(ys).alias("c_ymax"))


def parent_frame(df: DataFrame, key: Column, rings: Column) -> DataFrame:
    """Add the parent columns (pa_key, pa_rings, box) of an area."""
    xs = F.transform(F.flatten(rings), lambda p: p["x"])
    ys = F.transform(F.flatten(rings), lambda p: p["y"])
    return df.select("*", key.alias("pa_key"), rings.alias("pa_rings"), F.array_min(xs).alias("pa_xmin"),
                     F.array_min(ys).alias("pa_ymin"), F.array_max(xs).alias("pa_xmax"),
                     F.array_max(ys).alias("pa_ymax"))


def cell_side(level: int) -> float:
    """Side of a grid cell of ``level`` in degrees."""
    return math.pow(2.0, level)
