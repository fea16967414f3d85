"""Ring assembly: stitch a bag of lines into closed, oriented rings.

Lines are joined at equal end points, in any order and direction; chains
that never close are dropped.  Rings are then nested (a ring inside an odd
number of other rings is a hole) and oriented: outer rings counter-clockwise,
holes clockwise, so that the even-odd area is the sum of signed areas.

The lines of one area (a relation and role), the unit the geometry belongs to,
are collected in one row, and many rows go to Python at once; the stitching itself
needs a graph walk that the DataFrame API cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from ..sources.tables import RINGS


def _as_xy(points) -> np.ndarray:
    if points is None:
        return np.zeros((0, 2))
    return np.array([(p["x"], p["y"]) for p in points], dtype=float).reshape(-1, 2)


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[:1]).T  # from the first point, so that small areas keep their digits
    return float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]) / 2.0)


def _point_state(ring: np.ndarray, px: float, py: float) -> int:
    """1 inside, 0 outside, -1 on the boundary of ``ring``."""
    ax, ay = ring[:-1, 0], ring[:-1, 1]
    bx, by = ring[1:, 0], ring[1:, 1]
    orient = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    on = (orient == 0) & (px >= np.minimum(ax, bx)) & (px <= np.maximum(ax, bx)) \
        & (py >= np.minimum(ay, by)) & (py <= np.maximum(ay, by))
    if on.any():
        return -1
    straddle = (ay > py) != (by > py)
    cross = straddle & ((orient > 0) == (by > ay))
    return int(np.count_nonzero(cross) % 2)


def _contains(outer: np.ndarray, inner: np.ndarray, tie: bool) -> bool:
    for px, py in inner[:-1]:
        s = _point_state(outer, px, py)
        if s >= 0:
            return s == 1
    return tie


def stitch(lines: list[np.ndarray]) -> list[np.ndarray]:
    """Closed rings from lines joined at equal end points; the order of the lines doesn't matter.

    A walk along the lines cuts off a ring as soon as it returns to a point it
    has passed, so rings that touch stay apart.  Where it can't go on, it steps
    back over its last line, so side lines and open ends are left out.
    """
    lines = [ln for ln in lines if len(ln) >= 2]
    rings = [ln for ln in lines if len(ln) >= 4 and tuple(ln[0]) == tuple(ln[-1])]
    pieces = [ln if tuple(ln[0]) < tuple(ln[-1]) else ln[::-1] for ln in lines if tuple(ln[0]) != tuple(ln[-1])]
    pieces.sort(key=lambda ln: ln.tolist())
    ends: dict[tuple, list[int]] = {}
    for i in reversed(range(len(pieces))):
        for end in (pieces[i][0], pieces[i][-1]):
            ends.setdefault(tuple(end), []).append(i)
    used = [False] * len(pieces)

    def next_piece(point: tuple) -> int | None:
        waiting = ends[point]
        while waiting and used[waiting[-1]]:
            waiting.pop()
        return waiting.pop() if waiting else None

    for first in range(len(pieces)):
        points, trail = [tuple(pieces[first][0])], []
        passed = {points[0]: 0}
        while True:
            i = next_piece(points[-1])
            if i is None:
                if not trail:
                    break
                trail.pop()
                del passed[points.pop()]
                continue
            used[i] = True
            line = pieces[i] if tuple(pieces[i][0]) == points[-1] else pieces[i][::-1]
            trail.append(line)
            end = tuple(line[-1])
            if end not in passed:
                passed[end] = len(points)
                points.append(end)
                continue
            back = passed[end]
            ring = np.concatenate([trail[back], *(ln[1:] for ln in trail[back + 1:])])
            if len(ring) >= 4:
                rings.append(ring)
            for point in points[back + 1:]:
                del passed[point]
            del points[back + 1:], trail[back:]
    return rings


def orient_rings(rings: list[np.ndarray]) -> list[np.ndarray]:
    """Orient rings by nesting depth: even depth counter-clockwise, odd clockwise."""
    out = []
    for i, r in enumerate(rings):
        depth = sum(1 for j, o in enumerate(rings) if j != i and _contains(o, r, tie=j < i))
        a = _signed_area(r)
        want_ccw = depth % 2 == 0
        if (a < 0 and want_ccw) or (a > 0 and not want_ccw):
            r = r[::-1]
        out.append(r)
    return out


def _segments_touch(a, b, c, d) -> np.ndarray:
    """Closed segments a-b (arrays of shape (k, 2)) touch segments c-d (of the same shape, or one of shape (2,))."""
    def orient(p, q, r):
        return (q[..., 0] - p[..., 0]) * (r[..., 1] - p[..., 1]) - (q[..., 1] - p[..., 1]) * (r[..., 0] - p[..., 0])

    def on(p, q, r, o):
        return (o == 0) & (r[..., 0] >= np.minimum(p[..., 0], q[..., 0])) & (r[..., 0] <= np.maximum(p[..., 0], q[..., 0])) \
            & (r[..., 1] >= np.minimum(p[..., 1], q[..., 1])) & (r[..., 1] <= np.maximum(p[..., 1], q[..., 1]))
    o1, o2 = orient(a, b, c), orient(a, b, d)
    o3, o4 = orient(c, d, a), orient(c, d, b)
    proper = (np.sign(o1) * np.sign(o2) < 0) & (np.sign(o3) * np.sign(o4) < 0)
    return proper | on(a, b, c, o1) | on(a, b, d, o2) | on(c, d, a, o3) | on(c, d, b, o4)


# Pairs of edge runs that are compared at once.
_RUN_PAIRS = 1 << 18


def ring_is_simple(ring: np.ndarray) -> bool:
    """No two non-adjacent edges of the closed ring share a point.

    Runs of successive edges are halved again and again, and only runs whose
    boxes meet are looked into, so a long boundary costs little more than its
    length.
    """
    m = len(ring) - 1
    a, b = ring[:-1], ring[1:]
    runs = [(np.minimum(a, b), np.maximum(a, b))]
    while len(runs[-1][0]) > 1:
        low, high = runs[-1]
        pairs = np.arange(0, len(low), 2)
        runs.append((np.minimum.reduceat(low, pairs), np.maximum.reduceat(high, pairs)))
    waiting = [(len(runs) - 1, np.zeros(1, dtype=int), np.zeros(1, dtype=int))]
    while waiting:
        depth, i, j = waiting.pop()
        if depth == 0:
            apart = (j - i >= 2) & ~((i == 0) & (j == m - 1))
            i, j = i[apart], j[apart]
            if _segments_touch(a[i], b[i], a[j], b[j]).any():
                return False
            continue
        low, high = runs[depth - 1]
        i, j = (2 * i[:, None] + [0, 0, 1, 1]).ravel(), (2 * j[:, None] + [0, 1, 0, 1]).ravel()
        known = (i <= j) & (j < len(low))
        i, j = i[known], j[known]
        meet = ((low[i] <= high[j]) & (low[j] <= high[i])).all(axis=1)
        i, j = i[meet], j[meet]
        waiting += [(depth - 1, i[k:k + _RUN_PAIRS], j[k:k + _RUN_PAIRS]) for k in range(0, len(i), _RUN_PAIRS)]
    return True


def area_is_valid(rings: list[np.ndarray]) -> bool:
    """At least one ring; each of 4+ points, non-zero area and without self crossing."""
    return bool(rings) and all(len(r) >= 4 and _signed_area(r) != 0 and ring_is_simple(r) for r in rings)


RING_FIELDS = [
    T.StructField("n_ways", T.IntegerType()),
    T.StructField("n_rings", T.IntegerType()),
    T.StructField("rings", RINGS),
    T.StructField("valid", T.BooleanType()),
]


def assemble_rings(lines: DataFrame, keys: list[str], points: str = "points") -> DataFrame:
    """Rings per group of ``keys`` from the lines in column ``points``.

    Returns ``keys`` + n_ways (lines with at least 2 points), n_rings,
    rings (oriented; NULL when no ring closes) and valid (see
    ``area_is_valid``).  NULL keys form their own group.
    """
    ship_package(lines.sparkSession)
    schema = T.StructType([lines.schema[k] for k in keys] + RING_FIELDS)
    groups = lines.groupBy(*keys).agg(F.collect_list(points).alias("_lines"))
    return groups.mapInArrow(_ring_rows, schema)


def _ring_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rings of each row's ``_lines``, the last column; the columns before it are kept."""
    for batch in batches:
        lines = batch.column(batch.num_columns - 1)
        parts = lines.values
        xy = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in parts.values.flatten()])
        row_ends, line_ends = lines.offsets.to_numpy(), parts.offsets.to_numpy()
        n_ways, found, valid = [], [], []
        for first, last in zip(row_ends[:-1], row_ends[1:]):
            arrs = [xy[line_ends[k]:line_ends[k + 1]] for k in range(first, last)]
            arrs = [a for a in arrs if len(a) >= 2]
            rings = orient_rings(stitch(arrs))
            n_ways.append(len(arrs))
            found.append(rings)
            valid.append(area_is_valid(rings))
        n_rings = [len(rings) for rings in found]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(n_ways, pa.int32()), pa.array(n_rings, pa.int32()), _ring_column(found), pa.array(valid, pa.bool_())],
            names=[*batch.schema.names[:-1], *(f.name for f in RING_FIELDS)])


def _ring_column(areas: list[list[np.ndarray]]) -> pa.Array:
    """Areas (lists of rings) as a column; an area without rings is NULL."""
    rings = [r for area in areas for r in area]
    xy = np.concatenate([np.zeros((0, 2)), *rings])
    points = pa.StructArray.from_arrays([pa.array(xy[:, 0]), pa.array(xy[:, 1])], names=["x", "y"])
    ends = np.cumsum([0, *map(len, rings)])
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *map(len, areas)]), pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), points),
        mask=pa.array([not area for area in areas], pa.bool_()))


def closed_line_ring(points: str = "points"):
    """Rings of a single way: its line as one counter-clockwise ring if it closes, else NULL."""
    from ..functions.geometry import orient_ccw
    p = F.col(points)
    closed = (F.size(p) >= 4) & (p[0] == F.element_at(p, -1))
    return F.when(closed, F.array(orient_ccw(p)))
