"""Jobs over a small made-up map, with expected rows written by hand."""

import os
import random
import tempfile

import pytest

from geoloom.operators.merge_lines import chain, linked_groups, merge_lines
from geoloom.plans import areas, gazetteer, hierarchy
from tests.small_map import town_map


@pytest.fixture(scope="module")
def town(spark):
    return town_map(spark, tempfile.mkdtemp(prefix="small-map-"))


@pytest.fixture(scope="module")
def built(spark, town):
    return gazetteer.gazetteer_for(spark, town)


CITY, REGION, COUNTRY, VILLAGE = "20|r3|outer|50", "10|r2|outer|", "5|r1||", "25|n70||"


def test_hole_outside_the_country_cuts_nothing(spark, town):
    r = areas.countries_query(spark, town).first()
    assert (r["osm_key"], r["name"], r["has_inner"]) == ("r1", "Страна", True) and r["area"] == pytest.approx(99)


def test_levels(spark, town):
    got = {r["row_key"]: tuple(r)[2:] for r in hierarchy.admin_hierarchy_query(spark, town).collect()}
    assert got == {REGION: (COUNTRY, REGION, None, None), CITY: (COUNTRY, REGION, None, CITY), VILLAGE: (COUNTRY, REGION, None, None)}


def test_names(built):
    got = {r["row_key"]: (r["full_name"], r["index_name"]) for r in built.named.collect()}
    assert got == {
        COUNTRY: ("Страна", "Страна, "),
        REGION: ("Страна, Область", "Область, Страна, "),
        CITY: ("Страна, Область, город Новый", "город Новый, Область, Страна, "),
        VILLAGE: ("Страна, Область, Село", "Село, Область, Страна, "),
        "w10": ("Страна, Область, город Новый, Садовая", "Садовая, город Новый, Область, Страна, "),
        "w14": ("Страна, Область, город Новый, Круглая", "Круглая, город Новый, Область, Страна, "),
        "n60": ("Страна, Область, город Новый, Садовая, дом 5", "дом 5, Садовая, город Новый, Область, Страна, "),
        "w20": ("Страна, Область, город Новый, Садовая, дом 7 корпус 2", "дом 7 корпус_2, Садовая, город Новый, Область, Страна, "),
        "w21": ("Страна, Область, город Новый, Лесная, дом 9", "дом 9, Лесная, город Новый, Область, Страна, ")}
    assert {r["house_key"]: r["street_key"] for r in built.street_links.collect()} == {"n60": "w10", "w20": "w10", "w21": None}


def test_merged_streets(built):
    got = {r["street_key"]: (r["osm_ids"], r["n_segments"], r["n_parts"], [[tuple(p) for p in ln] for ln in r["lines"]])
           for r in built.streets_merged.collect()}
    assert got == {
        "w10": (["w10", "w11", "w12", "w13"], 4, 2, [[(2.5, 4), (3, 4), (3.5, 4), (4.5, 4), (4.5, 5)], [(5, 5.5), (5.5, 5.5)]]),
        "w14": (["w14", "w15"], 2, 1, [[(3, 5), (3, 5.5), (3.5, 5.5), (3, 5)]])}


def test_positions(spark, town):
    got = {r["row_key"]: tuple(r)[2:] for r in gazetteer.gazetteer_positions_query(spark, town).collect()}
    want = {
        COUNTRY: (491.5 / 99, 491.5 / 99, 0, 0, 10, 10),  # the hole pulls the centre away from it
        REGION: (4, 4, 1, 1, 7, 7), CITY: (3, 3, 2, 2, 6, 6), VILLAGE: (6.5, 6.5, 6.5, 6.5, 6.5, 6.5),
        "w10": (4.5, 4, 2.5, 4, 5.5, 5.5), "w14": (3, 5.5, 3, 5, 3.5, 5.5),
        "n60": (3.2, 4.1, 3.2, 4.1, 3.2, 4.1), "w20": (4.1, 4.3, 4, 4.2, 4.2, 4.4), "w21": (5.15, 5.05, 5, 5, 5.2, 5.2)}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key] == pytest.approx(row), key


def test_reverse_geocoding_reads_no_houses(spark, town):
    g = gazetteer.gazetteer_for(spark, town)
    got = g.reverse_geocode(spark.createDataFrame([(1, 3.0, 5.0), (2, 8.5, 8.5), (3, 0.0, 0.0)], "request_id long, x double, y double"))
    assert sorted((r["request_id"], r["id"], r["full_name"]) for r in got.collect()) == [
        (1, REGION, "Страна, Область"), (1, CITY, "Страна, Область, город Новый"), (1, COUNTRY, "Страна"), (3, COUNTRY, "Страна")]
    assert "houses" not in g.ad.__dict__ and "streets_merged" not in g.__dict__


def test_regional_build_has_no_countries(spark, town):
    region = "10|r2|outer|"
    got = {r["row_key"]: tuple(r)[2:] for r in gazetteer.regional_gazetteer_query(spark, town).collect()}
    assert COUNTRY not in got and len(got) == 8
    assert got[region] == (region, None, None, None, "Область")
    assert got[VILLAGE] == (region, None, None, VILLAGE, "Область, Село")
    assert got["w20"] == (region, None, CITY, None, "Область, город Новый, Садовая, дом 7 корпус 2")


def test_stored_tables_follow_their_sources(spark):
    folder = town_map(spark, tempfile.mkdtemp(prefix="small-map-"))
    first = gazetteer.gazetteer_for(spark, folder).h.s
    assert first.folder == gazetteer.gazetteer_for(spark, folder).h.s.folder
    assert "Aggregate" not in first.nodes._jdf.queryExecution().executedPlan().toString()
    spark.read.parquet(os.path.join(folder, "nodes.parquet")).limit(5).write.mode("append").parquet(os.path.join(folder, "nodes.parquet"))
    assert first.folder != gazetteer.gazetteer_for(spark, folder).h.s.folder


def test_long_lines_are_joined_whatever_their_order(spark):
    draw, n = random.Random(3), 60
    points = [(float(i), float(i * i % 7)) for i in range(n + 1)]
    segments = [[points[i], points[i + 1]][::draw.choice((1, -1))] for i in range(n)]
    names = draw.sample(range(100, 999), n)
    # A side line meets the long one at point 20, so three ends do and the line is cut there.
    rows = [("g", f"w{k}", s) for k, s in zip(names, segments)] + [("g", "w1", [points[20], (20.5, 99.0)]), ("h", "w2", segments[0])]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "group_id string, seg string, points array<struct<x:double,y:double>>")
    got = sorted((r["group_id"], [tuple(p) for p in r["points"]]) for r in merge_lines(df).collect())
    assert got == sorted([("g", points[:21]), ("g", points[20:]), ("g", [points[20], (20.5, 99.0)]), ("h", segments[0])])


def test_linked_groups(spark):
    pairs = [(f"k{i:03d}", f"k{i + 1:03d}") for i in range(90)] + [("x", "y")]
    got = dict(map(tuple, linked_groups(spark.createDataFrame(pairs, "a string, b string")).collect()))
    assert got == {f"k{i:03d}": "k000" for i in range(91)} | {"x": "x", "y": "x"}


def test_closed_chain():
    sides = [[(1, 0), (1, 1)], [(0, 0), (1, 0)], [(0, 0), (0, 1), (1, 1)]]
    assert chain(sides, [{s[0], s[-1]} for s in sides]) == [(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)]
