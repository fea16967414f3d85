"""Planar geometry as native Spark expressions.

Geometry values are plain Spark types:

* point: two DOUBLE columns x, y;
* line: ARRAY<STRUCT<x DOUBLE, y DOUBLE>>;
* area: ARRAY of closed rings (each a line whose last point equals its
  first).  Rings are oriented by the assembler so that outer rings run
  counter-clockwise and holes clockwise; the even-odd area is then the sum of
  signed ring areas.

Every function returns a Column built from higher-order functions
(``aggregate``, ``exists``, ``forall``, ``transform``), so the work stays in the
JVM and Catalyst sees the whole plan.  Tests are exact on the stored doubles:
no epsilon is used, points on an edge or vertex count as covered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _edges(line: Column):
    """Indices 0..n-2 of the edges of a line (empty for under 2 points)."""
    return F.when(F.size(line) >= 2, F.sequence(F.lit(0), F.size(line) - 2)).otherwise(
        F.array().cast("array<int>"))


def _cross(r: Column, i: Column, origin: Column) -> Column:
    """Cross product of the ends of edge i, seen from ``origin``."""
    ax, ay = r[i]["x"] - origin["x"], r[i]["y"] - origin["y"]
    bx, by = r[i + 1]["x"] - origin["x"], r[i + 1]["y"] - origin["y"]
    return ax * by - bx * ay


def ring_signed_area(ring) -> Column:
    """Shoelace area of one ring: positive when counter-clockwise.

    Coordinates are taken from the ring's first point, so that small areas
    far from the origin keep their digits.
    """
    r = _c(ring)
    s = F.aggregate(_edges(r), F.lit(0.0), lambda acc, i: acc + _cross(r, i, r[0]))
    return F.when(F.size(r) >= 3, s / 2.0).otherwise(F.lit(0.0))


def orient_ccw(ring) -> Column:
    """The ring turned counter-clockwise (outer orientation)."""
    r = _c(ring)
    return F.when(ring_signed_area(r) < 0, F.reverse(r)).otherwise(r)


def area(rings) -> Column:
    """Even-odd area of oriented rings (sum of signed areas); NULL for NULL."""
    rs = _c(rings)
    return F.aggregate(rs, F.lit(0.0), lambda acc, r: acc + ring_signed_area(r))


def line_length(line) -> Column:
    """Planar length of a line."""
    ln = _c(line)
    return F.aggregate(_edges(ln), F.lit(0.0), lambda acc, i: acc + F.sqrt(
        F.pow(ln[i + 1]["x"] - ln[i]["x"], 2) + F.pow(ln[i + 1]["y"] - ln[i]["y"], 2)))


def line_centroid(line) -> Column:
    """Length-weighted centroid of a line as struct(x, y).

    Sum over edges of edge length times edge midpoint, divided by the total
    length; a line of zero length gives the mean of its points.
    """
    ln = _c(line)

    def seg_len(i):
        return F.sqrt(F.pow(ln[i + 1]["x"] - ln[i]["x"], 2) + F.pow(ln[i + 1]["y"] - ln[i]["y"], 2))

    acc0 = F.struct(F.lit(0.0).alias("l"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))
    weighted = F.aggregate(_edges(ln), acc0, lambda a, i: F.struct(
        (a["l"] + seg_len(i)).alias("l"),
        (a["sx"] + seg_len(i) * (ln[i]["x"] + ln[i + 1]["x"]) / 2.0).alias("sx"),
        (a["sy"] + seg_len(i) * (ln[i]["y"] + ln[i + 1]["y"]) / 2.0).alias("sy")),
        lambda s: F.when(s["l"] > 0, F.struct((s["sx"] / s["l"]).alias("x"), (s["sy"] / s["l"]).alias("y"))))
    n = F.size(ln)
    mean_x = F.aggregate(ln, F.lit(0.0), lambda a, p: a + p["x"]) / n
    mean_y = F.aggregate(ln, F.lit(0.0), lambda a, p: a + p["y"]) / n
    return F.when(n == 0, F.lit(None)).otherwise(F.coalesce(weighted, F.struct(mean_x.alias("x"), mean_y.alias("y"))))


def lines_centroid(lines) -> Column:
    """Length-weighted centroid of several lines as struct(x, y); lines of no length give the mean of their points."""
    ls = _c(lines)
    points = F.flatten(ls)

    def step(a, e):
        size = F.sqrt(F.pow(e["bx"] - e["ax"], 2) + F.pow(e["by"] - e["ay"], 2))
        return F.struct((a["l"] + size).alias("l"), (a["sx"] + size * (e["ax"] + e["bx"]) / 2.0).alias("sx"),
                        (a["sy"] + size * (e["ay"] + e["by"]) / 2.0).alias("sy"))

    def add(a, p):
        return F.struct((a["l"] + 1.0).alias("l"), (a["sx"] + p["x"]).alias("sx"), (a["sy"] + p["y"]).alias("sy"))

    zero = F.struct(F.lit(0.0).alias("l"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))

    def mean(s):
        return F.when(s["l"] > 0, F.struct((s["sx"] / s["l"]).alias("x"), (s["sy"] / s["l"]).alias("y")))

    return F.coalesce(F.aggregate(ring_edges(ls), zero, step, mean), F.aggregate(points, zero, add, mean))


def area_centroid(rings) -> Column:
    """Area-weighted centroid of oriented rings as struct(x, y); NULL if area is 0."""
    rs = _c(rings)
    origin = rs[0][0]
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))

    # Each sum is taken once: an expression that is named twice inside a lambda is also worked out twice.
    def add_ring(total, r):
        def step(a, i):
            cross = _cross(r, i, origin)
            return F.struct((a["a"] + cross).alias("a"),
                            (a["cx"] + (r[i]["x"] + r[i + 1]["x"] - 2 * origin["x"]) * cross).alias("cx"),
                            (a["cy"] + (r[i]["y"] + r[i + 1]["y"] - 2 * origin["y"]) * cross).alias("cy"))
        return F.aggregate(_edges(r), zero, step, lambda t: F.struct(*[(total[k] + t[k]).alias(k) for k in ("a", "cx", "cy")]))

    def centre(total):
        return F.when(total["a"] != 0, F.struct((origin["x"] + total["cx"] / (3.0 * total["a"])).alias("x"),
                                                (origin["y"] + total["cy"] / (3.0 * total["a"])).alias("y")))

    return F.aggregate(rs, zero, add_ring, centre)


def nearest_vertex(line, px, py) -> Column:
    """Vertex of ``line`` nearest to (px, py); ties go to the earlier vertex."""
    ln, x, y = _c(line), _c(px), _c(py)
    idx = F.sequence(F.lit(0), F.size(ln) - 1)
    best = F.array_min(F.transform(idx, lambda i: F.struct(
        (F.pow(ln[i]["x"] - x, 2) + F.pow(ln[i]["y"] - y, 2)).alias("d"), i.alias("i"))))
    return F.when(F.size(ln) > 0, ln[best["i"]])


def bbox(points) -> Column:
    """struct(xmin, ymin, xmax, ymax) of an array of points."""
    p = _c(points)
    xs = F.transform(p, lambda q: q["x"])
    ys = F.transform(p, lambda q: q["y"])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))


def rings_bbox(rings) -> Column:
    """Bounding box of all points of all rings."""
    return bbox(F.flatten(_c(rings)))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    """Cross product (b - a) x (c - a): > 0 when c is left of a->b."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _between(a, b, v) -> Column:
    return (v >= F.least(a, b)) & (v <= F.greatest(a, b))


def _on_segment(ax, ay, bx, by, px, py) -> Column:
    return (_orient(ax, ay, bx, by, px, py) == 0) & _between(ax, bx, px) & _between(ay, by, py)


def covers_point(rings, px, py) -> Column:
    """Area covers point: inside by the even-odd rule, or on a ring edge."""
    rs, x, y = _c(rings), _c(px), _c(py)

    def on_ring(r):
        return F.exists(_edges(r), lambda i: _on_segment(r[i]["x"], r[i]["y"], r[i + 1]["x"], r[i + 1]["y"], x, y))

    def crossings(r):
        def cross(i):
            ax, ay, bx, by = r[i]["x"], r[i]["y"], r[i + 1]["x"], r[i + 1]["y"]
            straddle = (ay > y) != (by > y)
            o = _orient(ax, ay, bx, by, x, y)
            return F.when(straddle & ((o > 0) == (by > ay)), 1).otherwise(0)
        return F.aggregate(_edges(r), F.lit(0), lambda acc, i: acc + cross(i))

    total = F.aggregate(rs, F.lit(0), lambda acc, r: acc + crossings(r))
    return F.coalesce(F.exists(rs, on_ring) | (total % 2 == 1), F.lit(False))


def ring_edges(rings) -> Column:
    """All edges of all rings as an array of struct(ax, ay, bx, by)."""
    def of_ring(r):
        return F.transform(_edges(r), lambda i: F.struct(
            r[i]["x"].alias("ax"), r[i]["y"].alias("ay"), r[i + 1]["x"].alias("bx"), r[i + 1]["y"].alias("by")))
    return F.flatten(F.transform(_c(rings), of_ring))


def edges_near(edges, xmin, ymin, ymax) -> Column:
    """Edges whose y-range meets [ymin, ymax] and that reach x >= xmin.

    For a point inside that band and right of ``xmin``, these are all the
    edges a ray cast to +x can cross and all edges the point can lie on, so
    ``covers_point_edges`` over them equals ``covers_point`` over all rings.
    """
    return F.filter(_c(edges), lambda e: (F.greatest(e["ay"], e["by"]) >= ymin)
                    & (F.least(e["ay"], e["by"]) <= ymax) & (F.greatest(e["ax"], e["bx"]) >= xmin))


def covers_point_edges(edges, px, py, inside: bool = False) -> Column:
    """``covers_point`` over an edge list (see ``ring_edges`` and ``edges_near``); ``inside`` leaves the edges out."""
    es, x, y = _c(edges), _c(px), _c(py)

    def on_edge(e):
        return _on_segment(e["ax"], e["ay"], e["bx"], e["by"], x, y)

    def cross(e):
        straddle = (e["ay"] > y) != (e["by"] > y)
        o = _orient(e["ax"], e["ay"], e["bx"], e["by"], x, y)
        return F.when(straddle & ((o > 0) == (e["by"] > e["ay"])), 1).otherwise(0)

    total = F.aggregate(es, F.lit(0), lambda acc, e: acc + cross(e))
    odd = total % 2 == 1
    return F.coalesce(~F.exists(es, on_edge) & odd if inside else F.exists(es, on_edge) | odd, F.lit(False))


def _segments_cross_properly(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    o1 = _orient(ax, ay, bx, by, cx, cy)
    o2 = _orient(ax, ay, bx, by, dx, dy)
    o3 = _orient(cx, cy, dx, dy, ax, ay)
    o4 = _orient(cx, cy, dx, dy, bx, by)
    return (((o1 > 0) & (o2 < 0)) | ((o1 < 0) & (o2 > 0))) & (((o3 > 0) & (o4 < 0)) | ((o3 < 0) & (o4 > 0)))


def segments_cross(e, f) -> Column:
    """Edges e and f (struct(ax, ay, bx, by)) cross at a point inside both."""
    return _segments_cross_properly(*[_c(s)[k] for s in (e, f) for k in ("ax", "ay", "bx", "by")])


def segments_touch(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """Closed segments a-b and c-d share at least one point."""
    return (_segments_cross_properly(ax, ay, bx, by, cx, cy, dx, dy)
            | _on_segment(ax, ay, bx, by, cx, cy) | _on_segment(ax, ay, bx, by, dx, dy)
            | _on_segment(cx, cy, dx, dy, ax, ay) | _on_segment(cx, cy, dx, dy, bx, by))


def _reaches_box(rings, box: tuple) -> Column:
    """Some ring edge may touch the box (xmin, ymin, xmax, ymax)."""
    xmin, ymin, xmax, ymax = (_c(v) for v in box)

    def touches_box(r):
        return F.exists(_edges(r), lambda j: (
            (F.greatest(r[j]["x"], r[j + 1]["x"]) >= xmin) & (F.least(r[j]["x"], r[j + 1]["x"]) <= xmax)
            & (F.greatest(r[j]["y"], r[j + 1]["y"]) >= ymin) & (F.least(r[j]["y"], r[j + 1]["y"]) <= ymax)))

    return F.exists(rings, touches_box)


def covers_line(rings, line, box: tuple | None = None) -> Column:
    """Area covers a line (or the points of another area).

    Every vertex and every edge midpoint is covered, and no line edge crosses
    a ring edge properly (so no edge leaves the area between two covered
    points).

    Fast path: when no ring edge touches the line's bounding box, the box
    holds no boundary point, so the whole line lies on one side and the
    first vertex decides.  Only lines near a boundary pay for the
    vertex-by-edge tests.  ``box`` gives the line's (xmin, ymin, xmax, ymax)
    as columns computed once per row; without it the box is computed here.
    """
    rs, ln = _c(rings), _c(line)
    if box is None:
        b = bbox(ln)
        box = (b["xmin"], b["ymin"], b["xmax"], b["ymax"])
    near = _reaches_box(rs, box)
    first = covers_point(rs, ln[0]["x"], ln[0]["y"])
    return F.coalesce(F.when(near, covers_line_full(rs, ln)).otherwise(first), F.lit(False))


def covers_shape(rings, lines, is_area, box: tuple) -> Column:
    """Area covers a shape of one or more lines; each line is tested on its own.

    With ``is_area`` the lines are the rings of an area.  Such a shape isn't
    covered when a corner of the covering area's rings lies inside it, since
    it then reaches over a hole or a gap.  ``box`` is the box of all lines;
    as in ``covers_line``, one vertex decides when no ring edge touches it.
    """
    rs, ls = _c(rings), _c(lines)
    xmin, ymin, xmax, ymax = (_c(v) for v in box)

    def inside_shape(p):
        in_box = (p["x"] > xmin) & (p["x"] < xmax) & (p["y"] > ymin) & (p["y"] < ymax)
        on_edge = F.exists(ls, lambda r: F.exists(_edges(r), lambda i: _on_segment(
            r[i]["x"], r[i]["y"], r[i + 1]["x"], r[i + 1]["y"], p["x"], p["y"])))
        return in_box & covers_point(ls, p["x"], p["y"]) & ~on_edge

    reaches_over = _c(is_area) & F.exists(rs, lambda r: F.exists(r, inside_shape))
    full = F.forall(ls, lambda ln: covers_line_full(rs, ln)) & ~reaches_over
    first = covers_point(rs, ls[0][0]["x"], ls[0][0]["y"])
    return F.coalesce(F.when(_reaches_box(rs, box), full).otherwise(first), F.lit(False))


def covers_line_full(rings, line) -> Column:
    """The vertex, midpoint and crossing tests of ``covers_line`` without its fast path."""
    rs, ln = _c(rings), _c(line)
    verts = F.forall(ln, lambda p: covers_point(rs, p["x"], p["y"]))
    mids = F.forall(_edges(ln), lambda i: covers_point(
        rs, (ln[i]["x"] + ln[i + 1]["x"]) / 2.0, (ln[i]["y"] + ln[i + 1]["y"]) / 2.0))

    def crosses_any(i):
        ax, ay, bx, by = ln[i]["x"], ln[i]["y"], ln[i + 1]["x"], ln[i + 1]["y"]
        return F.exists(rs, lambda r: F.exists(_edges(r), lambda j: _segments_cross_properly(
            ax, ay, bx, by, r[j]["x"], r[j]["y"], r[j + 1]["x"], r[j + 1]["y"])))

    no_cross = ~F.exists(_edges(ln), crosses_any)
    return F.coalesce(verts & mids & no_cross, F.lit(False))


def ring_self_crossing(ring) -> Column:
    """Two non-adjacent edges of a closed ring share a point other than its closing point."""
    r = _c(ring)
    n_edges = F.size(r) - 1
    p0 = r[0]

    def pair(i, j):
        ax, ay, bx, by = r[i]["x"], r[i]["y"], r[i + 1]["x"], r[i + 1]["y"]
        cx, cy, dx, dy = r[j]["x"], r[j]["y"], r[j + 1]["x"], r[j + 1]["y"]
        touch = segments_touch(ax, ay, bx, by, cx, cy, dx, dy)
        # A contact only at the closing point does not count.
        only_closing = (~_segments_cross_properly(ax, ay, bx, by, cx, cy, dx, dy)) & (
            ((r[i] == p0) | (r[i + 1] == p0)) & ((r[j] == p0) | (r[j + 1] == p0))) & (
            (_orient(ax, ay, bx, by, cx, cy) != 0) | (_orient(ax, ay, bx, by, dx, dy) != 0))
        return touch & ~only_closing

    def row(i):
        js = F.when(n_edges - 1 >= i + 2, F.sequence(i + 2, n_edges - 1)).otherwise(F.array().cast("array<int>"))
        return F.exists(js, lambda j: F.when((i == 0) & (j == n_edges - 1), F.lit(False)).otherwise(pair(i, j)))

    idx = F.when(n_edges >= 3, F.sequence(F.lit(0), n_edges - 1)).otherwise(F.array().cast("array<int>"))
    return F.exists(idx, row)


def distinct_points(line) -> Column:
    """Number of distinct points of a line."""
    return F.size(F.array_distinct(_c(line)))


# Metres.
EARTH_RADIUS = 6371000.0


def half_chord(x1, y1, x2, y2) -> Column:
    """Half the straight line between two places (degrees) through a sphere of radius 1."""
    lat1, lat2 = F.radians(y1), F.radians(y2)
    a = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(F.radians(x2 - x1) / 2), 2)
    return F.when(a > 1, F.lit(1.0)).otherwise(F.sqrt(a))


def great_circle(x1, y1, x2, y2) -> Column:
    """Metres between two places given in degrees of longitude and latitude."""
    return 2 * EARTH_RADIUS * F.asin(half_chord(x1, y1, x2, y2))
