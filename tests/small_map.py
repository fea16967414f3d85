"""A small made-up map, written as the tables that jobs read."""

from __future__ import annotations

import datetime as dt
import os

from geoloom.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def write_map(spark, folder, points, lines, relations, requests=()):
    """``points``: id to (x, y, tags); ``lines``: way id to (positions, tags); ``relations``: id to (tags, members (type, id, role))."""
    at, nodes, refs = {}, [(i, 1, 1, T0, 1, tags, float(x), float(y)) for i, (x, y, tags) in points.items()], []
    for way, (line, _) in lines.items():
        for seq, p in enumerate(line):
            if p not in at:
                at[p] = 1000 + len(at)
                nodes.append((at[p], 1, 1, T0, 1, {}, float(p[0]), float(p[1])))
            refs.append((way, at[p], seq))
    tables = {
        "nodes": nodes, "ways": [(i, 1, 1, T0, 1, T0, tags) for i, (_, tags) in lines.items()], "way_nodes": refs,
        "relations": [(i, 1, 1, T0, 1, T0, tags) for i, (tags, _) in relations.items()],
        "relation_members": [(i, ref, kind, role, seq) for i, (_, m) in relations.items() for seq, (kind, ref, role) in enumerate(m)],
        "search_requests": [(i, *r) for i, r in enumerate(requests)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def town_parts():
    """Points, lines and relations of a country with a hole, a region, a city with two streets and three houses, and a village."""
    street = {"highway": "residential", "name": "Садовая"}
    lines = {
        1: (box(0, 0, 10, 10), {}), 2: (box(8, 8, 9, 9), {}), 5: (box(20, 20, 21, 21), {}), 3: (box(1, 1, 7, 7), {}), 4: (box(2, 2, 6, 6), {}),
        10: ([(2.5, 4), (3, 4), (3.5, 4)], street), 11: ([(4.5, 4), (3.5, 4)], street), 12: ([(4.5, 4), (4.5, 5)], street),
        13: ([(5, 5.5), (5.5, 5.5)], street),
        14: ([(3, 5), (3, 5.5)], {**street, "name": "Круглая"}), 15: ([(3, 5.5), (3.5, 5.5), (3, 5)], {**street, "name": "Круглая"}),
        20: (box(4, 4.2, 4.2, 4.4), {"building": "yes", "addr:street": "Садовая", "addr:housenumber": "7 к2"}),
        21: ([(5, 5), (5.2, 5), (5.2, 5.2)], {"building": "yes", "addr:street": "Лесная", "addr:housenumber": "9"}),
    }
    boundary = {"type": "boundary", "boundary": "administrative"}
    return (
        {50: (3, 3, {"place": "city", "name": "Новый"}), 60: (3.2, 4.1, {"addr:street": "Садовая", "addr:housenumber": "5"}),
         70: (6.5, 6.5, {"place": "village", "name": "Село"})},
        lines,
        {1: ({**boundary, "admin_level": "2", "name": "Страна"}, [("W", 1, "outer"), ("W", 2, "inner"), ("W", 5, "inner")]),
         2: ({**boundary, "admin_level": "4", "name": "Область"}, [("W", 3, "outer")]),
         3: ({"type": "multipolygon", "place": "city", "name": "Новый"}, [("W", 4, "outer")])})


def town_map(spark, folder):
    """The town of ``town_parts`` with three search requests."""
    return write_map(
        spark, folder, *town_parts(),
        [("садовая 5", None, None), (None, 3.0, 5.0), ("новый", None, None)])
