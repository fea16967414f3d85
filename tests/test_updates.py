"""Feed application, dependents reset and the change-file reader on small made-up rows."""

import datetime as dt
import gzip
import os
import tempfile
from types import SimpleNamespace

from pyspark.sql import functions as F
from geoloom.sources.change_files import read_change_files
from geoloom.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def _base(spark):
    nodes = spark.createDataFrame([
        (1, 1, 7, T0, 100, {"name": "a"}, 1.0, 1.0),
        (1, 1, 7, T0, 100, {"name": "a"}, 1.0, 1.0),      # exact copy
        (1, 0, 7, T0, 99, {"name": "old"}, 9.0, 9.0),     # older version
        (2, 1, 7, T0, 100, {}, 2.0, 2.0),
        (3, 1, 7, T0, 100, None, 3.0, 3.0),
    ], SCHEMAS["nodes"])
    ways = spark.createDataFrame([(10, 1, 7, T0, 100, None, {"highway": "x"})], SCHEMAS["ways"])
    rels = spark.createDataFrame([(20, 1, 7, T0, 100, None, {"type": "multipolygon"})], SCHEMAS["relations"])
    wn = spark.createDataFrame([(10, 1, 0), (10, 2, 1), (10, 2, 1)], SCHEMAS["way_nodes"])
    rm = spark.createDataFrame([(20, 10, "W", "outer", 0)], SCHEMAS["relation_members"])
    de = spark.createDataFrame([], SCHEMAS["deleted_entries"])
    return SimpleNamespace(nodes=nodes, ways=ways, relations=rels, way_nodes=wn, relation_members=rm,
                           deleted_entries=de)


def _feed(spark):
    d = dt.date(2026, 1, 2)
    rows = [
        ("f1", d, "modify", "node", 2, 2, 7, 101, T0, {"shop": "y"}, 2.5, 2.5, None, None),
        ("f2", d, "modify", "node", 2, 2, 7, 101, T0, {"shop": "y"}, 2.5, 2.5, None, None),   # same change, other feed
        ("f1", d, "delete", "node", 3, 2, 7, 101, T0, None, None, None, None, None),
        ("f1", d, "delete", "node", 99, 1, 7, 101, T0, None, None, None, None, None),         # absent entity
        ("f1", d, "modify", "way", 10, 2, 7, 101, T0, None, None, None, [2, 1, 4], None),
        ("f1", d, "create", "relation", 21, 1, 7, 101, T0, {"type": "street"}, None, None, None,
         [("way", 10, "street"), ("node", 1, "house")]),
    ]
    return spark.createDataFrame(rows, SCHEMAS["changes"])


def _state_rows(out):
    return {name: sorted(map(tuple, df.select(*[c for c in df.columns if c != "tags"]).collect()))
            for name, df in out.items()}


def _gazetteer(spark):
    cols = ("row_key string, addr_type_id int, osm_ids array<string>, city string, village string, "
            "country_id string, region_id string, district_id string, city_id string, village_id string, "
            "street_id string, full_name string, index_name string")
    rows = [
        ("C", 20, ["r1"], "Town", None, None, None, None, "C", None, None, "город Town", "x"),
        ("V", 25, ["w5", "n6"], "Town", "Vil", None, None, None, "C", "V", None, "Vil", "y"),
        ("S", 30, ["w7"], "Town", None, None, None, None, "C", None, "S", "street", "z"),
        ("H", 35, ["n8"], "Town", None, None, None, None, "C", None, "S", "house", "h"),
        ("H2", 35, ["n9"], None, None, None, None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, cols)


# A made-up change file: two feeds, one day, every operation and entity kind.
CHANGE_XML = """<?xml version="1.0" encoding="UTF-8"?>
<osmChange version="0.6">
<create>
<node id="1" version="1" timestamp="2026-01-02T03:04:05.250000Z" uid="5" changeset="9" lat="55.5" lon="37.25">
<tag k="name" v=" A &amp; B "/><tag k="place" v="city"/></node>
<way id="2" version="3" timestamp="2026-01-02T03:04:05Z" uid="5" changeset="9"><nd ref="1"/><nd ref="3"/></way>
</create>
<modify><relation id="7" version="2" timestamp="2026-01-02T03:04:05Z" uid="5" changeset="9">
<member type="way" ref="2" role="outer"/><tag k="type" v="multipolygon"/></relation>
<node id="8" version="4" timestamp="2026-01-02T03:04:05Z" uid="5" changeset="9" lat="1.0" lon="2.0"/></modify>
<delete><node id="4" version="2" timestamp="2026-01-02T03:04:05Z" uid="5" changeset="9"/></delete>
</osmChange>
"""


def test_read_change_files(spark):
    d = tempfile.mkdtemp(prefix="geoloom-osc-")
    for feed in ("north", "south-east"):
        with gzip.open(os.path.join(d, f"{feed}-260102.osc.gz"), "wt", encoding="utf-8") as fh:
            fh.write(CHANGE_XML)
    df = read_change_files(spark, d)
    assert df.schema.simpleString() == SCHEMAS["changes"].simpleString()
    rows = {(r["feed"], r["op"], r["type"], r["id"]): r for r in df.collect()}
    assert len(rows) == 10
    n1 = rows[("south-east", "create", "node", 1)]
    assert n1["feed_day"] == dt.date(2026, 1, 2) and n1["x"] == 37.25 and n1["y"] == 55.5
    assert n1["tags"] == {"name": " A & B ", "place": "city"}
    assert n1["tstamp"] == dt.datetime(2026, 1, 2, 3, 4, 5, 250000)
    assert rows[("north", "create", "way", 2)]["nd"] == [1, 3]
    rel = rows[("north", "modify", "relation", 7)]
    assert [tuple(m) for m in rel["members"]] == [("way", 2, "outer")]
    assert rows[("north", "modify", "node", 8)]["tags"] == {}
    dele = rows[("north", "delete", "node", 4)]
    assert dele["tags"] is None and dele["x"] is None
    assert df.filter(F.col("op") == "delete").count() == 2
