"""Geometry expressions and the area-cover join on hand-made shapes."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.functions import geometry as G
from geoloom.operators import assemble, spatial_join
from geoloom.operators.assemble import assemble_rings, stitch
from geoloom.operators.spatial_join import covering, line_child, parent_frame, point_child

PT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(PT))


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


SQUARE = ring((0, 0), (4, 0), (4, 4), (0, 4))
HOLE = list(reversed(ring((1, 1), (3, 1), (3, 3), (1, 3))))
# An L shape: concave corner at (2, 2).
ELL = ring((0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4))


def _areas(spark):
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("rings", RINGS)])
    return spark.createDataFrame([("square", [SQUARE]), ("holed", [SQUARE, HOLE]), ("ell", [ELL]),
                                  ("multi", [SQUARE, ring((10, 10), (12, 10), (12, 12), (10, 12))])], schema)


POINTS = [(2.0, 2.0), (0.0, 0.0), (4.0, 2.0), (3.0, 3.0), (3.0, 3.5), (1.0, 1.0), (11.0, 11.0), (5.0, 5.0),
          (2.0, 0.0), (2.0, 4.0), (0.5, 3.5)]

EXPECTED = {
    "square": {(2, 2), (0, 0), (4, 2), (3, 3), (3, 3.5), (1, 1), (2, 0), (2, 4), (0.5, 3.5)},
    # the hole's boundary counts as covered, its inside does not
    "holed": {(0, 0), (4, 2), (3, 3), (3, 3.5), (1, 1), (2, 0), (2, 4), (0.5, 3.5)},
    "ell": {(2, 2), (0, 0), (4, 2), (1, 1), (2, 0), (2, 4), (0.5, 3.5)},
    "multi": {(2, 2), (0, 0), (4, 2), (3, 3), (3, 3.5), (1, 1), (11, 11), (2, 0), (2, 4), (0.5, 3.5)},
}


def test_area_and_holes(spark):
    got = {r["key"]: r["a"] for r in _areas(spark).select("key", G.area("rings").alias("a")).collect()}
    assert got == pytest.approx({"square": 16.0, "holed": 12.0, "ell": 12.0, "multi": 20.0})


def test_covers_point_goldens(spark):
    pts = spark.createDataFrame(POINTS, "px double, py double")
    j = _areas(spark).crossJoin(pts).filter(G.covers_point(F.col("rings"), F.col("px"), F.col("py")))
    got = {}
    for r in j.collect():
        got.setdefault(r["key"], set()).add((r["px"], r["py"]))
    assert got == {k: {(float(x), float(y)) for x, y in v} for k, v in EXPECTED.items()}


def test_cover_join_equals_brute_force(spark):
    rnd = random.Random(7)
    parents = []
    for i in range(40):
        x, y = rnd.uniform(0, 50), rnd.uniform(0, 50)
        w, h = rnd.choice([0.5, 3, 12, 40]), rnd.choice([0.5, 3, 12, 40])
        parents.append((f"p{i}", [ring((x, y), (x + w, y), (x + w / 2, y + h))]))
    pts = [(i, rnd.uniform(0, 90), rnd.uniform(0, 90)) for i in range(600)]
    # vertices and edge midpoints of some parents: boundary cases
    for i, (_, rs) in enumerate(parents[:10]):
        a, b = rs[0][0], rs[0][1]
        pts.append((1000 + i, a["x"], a["y"]))
        pts.append((2000 + i, (a["x"] + b["x"]) / 2, (a["y"] + b["y"]) / 2))
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("rings", RINGS)])
    par_df = spark.createDataFrame(parents, schema)
    kids = point_child(spark.createDataFrame(pts, "pid long, x double, y double"))
    par = parent_frame(par_df, F.col("key"), F.col("rings")).drop("key", "rings")
    brute = {(r["pid"], r["pa_key"]) for r in kids.crossJoin(par).filter(
        G.covers_point(F.col("pa_rings"), F.col("px"), F.col("py"))).select("pid", "pa_key").collect()}
    for limit in (1 << 30, 0):
        got = [(r["pid"], r["pa_key"]) for r in covering(kids, par, kind="point", broadcast_bytes=limit)
               .select("pid", "pa_key").collect()]
        assert len(got) == len(set(got)), "a pair came out twice"
        assert set(got) == brute
    assert len(brute) > 50


def _lines(spark, pieces):
    schema = T.StructType([T.StructField("rel", T.StringType()), T.StructField("points", T.ArrayType(PT))])
    return spark.createDataFrame(pieces, schema)


def _pts(*xy):
    return [{"x": float(x), "y": float(y)} for x, y in xy]


def test_ring_assembly_any_order_and_direction(spark):
    # the square cut in three pieces, shuffled and partly reversed; a second relation never closes
    pieces = [("a", _pts((4, 4), (4, 0))), ("a", _pts((0, 0), (0, 4), (4, 4))), ("a", _pts((0, 0), (4, 0))),
              ("b", _pts((0, 0), (1, 0))), ("b", _pts((1, 0), (1, 1)))]
    out = assemble_rings(_lines(spark, pieces), ["rel"]).select("rel", G.area("rings").alias("a"),
                                                                 F.size("rings").alias("n"))
    got = {r["rel"]: (r["a"], r["n"]) for r in out.collect()}
    assert got["a"] == (pytest.approx(16.0), 1)
    assert "b" not in got or got["b"][0] in (None, 0.0) or got["b"][1] == 0


def test_ring_assembly_with_hole(spark):
    pieces = [("h", SQUARE), ("h", list(reversed(HOLE)))]
    out = assemble_rings(_lines(spark, pieces), ["rel"]).select(G.area("rings").alias("a")).first()
    assert out["a"] == pytest.approx(12.0)


def test_covers_line_inside_near_edge_and_crossing(spark):
    lines = [("inside", _pts((1, 1), (2, 1.5), (1.5, 3))), ("on_edge", _pts((0, 1), (0, 3))),
             ("leaves", _pts((1, 1), (5, 1))), ("outside", _pts((5, 5), (6, 6))),
             ("through_notch", _pts((1, 3), (3, 3))), ("in_arm", _pts((0.5, 0.5), (3.5, 1.5))),
             ("around_hole", _pts((0.5, 0.5), (3.5, 0.5), (3.5, 3.5)))]
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("line", T.ArrayType(PT))])
    ls = spark.createDataFrame(lines, schema)
    j = _areas(spark).crossJoin(ls).filter(G.covers_line(F.col("rings"), F.col("line")))
    got = {(r["key"], r["name"]) for r in j.collect()}
    want = {("square", n) for n in ("inside", "on_edge", "through_notch", "in_arm", "around_hole")}
    want |= {("multi", n) for n in ("inside", "on_edge", "through_notch", "in_arm", "around_hole")}
    want |= {("ell", n) for n in ("inside", "on_edge", "in_arm")}
    want |= {("holed", n) for n in ("on_edge", "through_notch", "around_hole")}
    assert got == want


def test_covers_line_fast_path_agrees_with_full_test(spark):
    rnd = random.Random(11)
    lines = []
    for i in range(300):
        x, y = rnd.uniform(-1, 13), rnd.uniform(-1, 13)
        pts = [(x, y)]
        for _ in range(rnd.randint(1, 4)):
            x, y = x + rnd.uniform(-1.5, 1.5), y + rnd.uniform(-1.5, 1.5)
            pts.append((x, y))
        lines.append((i, _pts(*pts)))
    lines.append((900, _pts((1, 1), (1, 3))))     # on the hole's edge
    lines.append((901, _pts((2, 2), (2.5, 2.5))))  # inside the hole
    ls = spark.createDataFrame(lines, "i long, line array<struct<x:double,y:double>>")
    j = _areas(spark).crossJoin(ls).select(
        "key", "i", G.covers_line(F.col("rings"), F.col("line")).alias("fast"),
        G.covers_line_full(F.col("rings"), F.col("line")).alias("full"))
    rows = j.collect()
    assert all(r["fast"] == r["full"] for r in rows)
    assert sum(r["fast"] for r in rows) > 20


def test_cover_join_stars_with_holes_equals_brute_force(spark):
    import math
    rnd = random.Random(3)
    parents = []
    for i in range(12):
        cx, cy, r0 = rnd.uniform(0, 30), rnd.uniform(0, 30), rnd.uniform(2, 15)
        n = rnd.randint(12, 40)
        star = [(cx + r0 * (0.4 + 0.6 * rnd.random()) * math.cos(2 * math.pi * k / n),
                 cy + r0 * (0.4 + 0.6 * rnd.random()) * math.sin(2 * math.pi * k / n)) for k in range(n)]
        rings = [ring(*star)]
        if i % 3 == 0:
            h = r0 * 0.2
            rings.append(list(reversed(ring((cx - h, cy - h), (cx + h, cy - h), (cx + h, cy + h), (cx - h, cy + h)))))
        parents.append((f"s{i}", rings))
    pts = [(i, rnd.uniform(-5, 50), rnd.uniform(-5, 50)) for i in range(1500)]
    k = 10000
    for _, rs in parents:
        for rg in rs:
            for a, b in zip(rg[:-1], rg[1:]):
                pts.append((k, a["x"], a["y"]))
                pts.append((k + 1, (a["x"] + b["x"]) / 2, (a["y"] + b["y"]) / 2))
                k += 2
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("rings", RINGS)])
    par = parent_frame(spark.createDataFrame(parents, schema), F.col("key"), F.col("rings")).drop("key", "rings")
    kids = point_child(spark.createDataFrame(pts, "pid long, x double, y double"))
    brute = {(r["pid"], r["pa_key"]) for r in kids.crossJoin(par).filter(
        G.covers_point(F.col("pa_rings"), F.col("px"), F.col("py"))).select("pid", "pa_key").collect()}
    for limit in (1 << 30, 0):
        got = [(r["pid"], r["pa_key"]) for r in covering(kids, par, kind="point", broadcast_bytes=limit)
               .select("pid", "pa_key").collect()]
        assert len(got) == len(set(got))
        assert set(got) == brute
    assert len(brute) > 300


@pytest.mark.parametrize("lines, areas", [
    # A square in two pieces with a side line at one of its joints.
    ([[(0, 0), (2, 0), (2, 2)], [(2, 2), (0, 2), (0, 0)], [(2, 2), (5, 5)]], [4]),
    # Two squares that touch at a point.
    ([[(0, 0), (2, 0), (2, 2)], [(2, 2), (0, 2), (0, 0)], [(2, 2), (5, 2), (5, 5)], [(5, 5), (2, 5), (2, 2)]], [4, 9]),
    # Two squares joined by a line.
    ([[(0, 0), (2, 0), (2, 2)], [(2, 2), (0, 2), (0, 0)], [(2, 2), (4, 4)],
      [(4, 4), (5, 4), (5, 5)], [(5, 5), (4, 5), (4, 4)]], [1, 4]),
    ([[(0, 0), (2, 0)], [(2, 0), (2, 2)]], []),
])
def test_rings_dont_depend_on_line_order(lines, areas):
    for order in itertools.permutations(lines):
        for flip in (1, -1):
            rings = stitch([np.array(ln[::flip], float) for ln in order])
            assert sorted(abs(np.sum(r[:-1, 0] * r[1:, 1] - r[1:, 0] * r[:-1, 1])) / 2 for r in rings) == areas


def test_areas_are_covered_ring_by_ring(spark):
    u_shape = ring((0, 0), (6, 0), (6, 6), (4, 6), (4, 2), (2, 2), (2, 6), (0, 6))
    parents = spark.createDataFrame([("u", [u_shape]), ("holed", [SQUARE, HOLE])],
                                    T.StructType([T.StructField("key", T.StringType()), T.StructField("rings", RINGS)]))
    box = lambda a, b, c, d: ring((a, b), (c, b), (c, d), (a, d))
    children = [("both_arms", [box(0.5, 5, 1, 5.5), box(5, 5, 5.5, 5.5)], True),
                ("over_hole", [box(0.5, 0.5, 3.5, 3.5)], True),
                ("same_hole", [SQUARE, HOLE], True),
                ("line_around_hole", [box(0.5, 0.5, 3.5, 3.5)], False)]
    kids = spark.createDataFrame(children, T.StructType([
        T.StructField("name", T.StringType()), T.StructField("lines", RINGS), T.StructField("area", T.BooleanType())]))
    pairs = covering(line_child(kids, "lines", "area"), parent_frame(parents, F.col("key"), F.col("rings")).drop("rings", "key"),
                     kind="line")
    got = {(r["pa_key"], r["name"]) for r in pairs.select("pa_key", "name").collect()}
    assert got == {("u", "both_arms"), ("holed", "same_hole"), ("holed", "line_around_hole")}


def test_a_long_boundary_is_compared_with_itself_in_few_steps(monkeypatch):
    compared = []
    touch = assemble._segments_touch

    def counted(a, b, c, d):
        compared.append(len(a))
        return touch(a, b, c, d)

    monkeypatch.setattr(assemble, "_segments_touch", counted)
    turn = np.linspace(0, 2 * np.pi, 20_000, endpoint=False)
    far = 1 + 1e-5 * np.random.default_rng(5).normal(size=len(turn)).cumsum()
    border = np.c_[np.cos(turn) * far, np.sin(turn) * far]
    assert assemble.ring_is_simple(np.vstack([border, border[:1]]))
    assert sum(compared) < 20 * len(border)
    border[[100, 15_000]] = border[[15_000, 100]]
    assert not assemble.ring_is_simple(np.vstack([border, border[:1]]))


def _shapes(seed: int, n: int, size: int) -> list:
    """Boxes with steps in their sides on a small grid, some with a hole, so that many borders touch."""
    rnd = random.Random(seed)
    out = []
    for k in range(n):
        x, y, w, h = rnd.randrange(12), rnd.randrange(12), rnd.randrange(2, size), rnd.randrange(2, size)
        rings = [ring((x, y), (x + w / 2, y), (x + w / 2, y + 0.5), (x + w, y + 0.5), (x + w, y + h), (x, y + h))]
        if w > 3 and h > 3 and k % 2:
            rings.append(list(reversed(ring((x + 1, y + 1), (x + 2, y + 1), (x + 2, y + 2), (x + 1, y + 2)))))
        out.append((k, rings))
    return out


@pytest.mark.parametrize("large", [0, 7])
def test_parents_cut_into_bands_cover_the_same(spark, monkeypatch, large):
    areas = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("rings", RINGS)])
    par = parent_frame(spark.createDataFrame(_shapes(1, 40, 9), areas), F.col("key"), F.col("rings")).drop("rings", "key")
    open_lines = [(100 + k, [r[0][:3]]) for k, r in _shapes(3, 40, 5)]
    kids = spark.createDataFrame(_shapes(2, 60, 5) + open_lines, areas).withColumn("area", F.col("key") < 100)
    shapes = line_child(kids.withColumnRenamed("rings", "lines"), "lines", "area").drop("lines", "area")
    grid = point_child(spark.range(40 * 40).select("id", (F.col("id") % 40 / 2.0).alias("x"), (F.floor(F.col("id") / 40) / 2.0).alias("y")))

    def found():
        return (sorted(tuple(r) for r in covering(shapes, par, kind="line").select("key", "pa_key").collect()),
                sorted(tuple(r) for r in covering(grid, par, kind="point").select("id", "pa_key").collect()))

    whole = found()
    monkeypatch.setattr(spatial_join, "LARGE_PARENT", large)
    assert len(whole[0]) > 100 and found() == whole


def test_centroids_take_each_sum_once(spark):
    square = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]
    df = spark.createDataFrame([([square], square)], "rings array<array<struct<x:double,y:double>>>, line array<struct<x:double,y:double>>")
    out = df.select(G.area_centroid("rings").alias("a"), G.line_centroid("line").alias("l"))
    assert [tuple(v) for v in out.first()] == [(1, 1), (1, 1)]
    # One for the rings, one for the edges of each; one for the line, two for the mean of a line without length.
    assert out._jdf.queryExecution().analyzed().toString().split("\n")[0].count("aggregate(") == 5
