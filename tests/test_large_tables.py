"""Jobs leave the many rows of large tables where they are and move only the few that have to meet."""

import tempfile
from types import SimpleNamespace

import pytest

from geoloom.operators.merge_lines import merge_lines
from geoloom.operators.spatial_join import covering, parent_frame, point_child
from geoloom.plans import addresses
from geoloom.plans.gazetteer import Gazetteer
from geoloom.plans.hierarchy import CHAIN, one_row_per_area
from geoloom.plans.poi import Poi
from geoloom.sources.entities import Snapshot, latest_entities
from geoloom.sources.tables import load
from tests.small_map import write_map


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class OneCatalog:
    """A catalogue in which a café with a shop belongs to two classes."""

    def classes_expr(self):
        from pyspark.sql import functions as F
        found = F.array(*[F.when(F.col("tags")[k].isNotNull(), F.lit(k)) for k in ("amenity", "shop")])
        return F.filter(found, lambda c: c.isNotNull())


@pytest.fixture(scope="module")
def shops(spark):
    """A made-up map with a café, a street group and its house."""
    house = {"addr:housenumber": "5"}
    return load(spark, write_map(
        spark, tempfile.mkdtemp(prefix="shops-"),
        {1: (1, 2, {"amenity": "cafe", "shop": "bakery", "name": "Булка", "phone": "1"}), 2: (3, 4, {"shop": "toys"}), 3: (5, 6, house)},
        {1: ([(0, 0), (1, 0)], {"highway": "residential", "name": "Садовая"})},
        {1: ({"type": "associatedStreet", "name": "Садовая"}, [("N", 3, "house"), ("W", 1, "street")])}))


def test_only_repeated_entities_are_compared(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 5, "c"), (3, 1, "d"), (3, 1, "d"), (None, 1, "e"), (None, 2, "f")]
    got = latest_entities(spark.createDataFrame(rows, "id long, version int, name string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, 2, "b"), (2, 5, "c"), (3, 1, "d"), (None, 2, "f")], key=str)
    assert "BroadcastHashJoin" in plan(got) and "SortMergeJoin" not in plan(got)


def test_pois_are_described_where_they_are(shops):
    poi = Poi(Snapshot(shops), OneCatalog())
    assert sorted((r["osm_key"], r["cx"], r["cy"]) for r in poi.positions.collect()) == [("n1", 1, 2), ("n2", 3, 4)]
    assert sorted((r["osm_key"], r["phone"]) for r in poi.contacts.collect()) == [("n1", "1"), ("n2", None)]
    assert poi.poi_classes.count() == 3
    assert "Exchange" not in plan(poi.contacts) + plan(poi.positions)


def test_members_of_street_groups_are_looked_up(shops):
    houses = addresses.Addresses(addresses.Areas(Snapshot(shops))).associated_street_houses
    assert [tuple(r)[:4] for r in houses.collect()] == [("r1", "n3", "Садовая", "дом 5")]
    assert "SortMergeJoin [member_type" not in plan(houses)


def test_many_lines_are_merged_at_once(spark):
    segments = [(g, f"{g}-{i}", [(float(i), float(g)), (i + 1.0, float(g))]) for g in range(300) for i in range(3)]
    df = spark.createDataFrame(segments, "group_id int, seg string, points array<struct<x:double,y:double>>")
    merged = merge_lines(df)
    assert {r["group_id"]: [p["x"] for p in r["points"]] for r in merged.collect()} == {g: [0, 1, 2, 3] for g in range(300)}
    assert "FlatMapGroupsInPandas" not in plan(merged)


@pytest.fixture
def no_small_tables(spark):
    """Every table counts as too large to be broadcast without being asked for."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def one_country(spark, **more):
    """A made-up hierarchy of a country and a city."""
    upper = spark.createDataFrame([("c", 5, "Россия"), ("t", 20, "Тверь")], "row_key string, addr_type_id int, name string")
    return SimpleNamespace(ad=None, s=SimpleNamespace(spark=spark), upper_rows=upper, **more)


def test_level_names_are_looked_up_where_the_rows_are(spark, no_small_tables):
    rows = spark.createDataFrame([("a", "c", None, None, "t", None), ("b", "c", None, None, None, None)],
                                 "row_key string, " + ", ".join(f"{c} string" for c in CHAIN))
    named = Gazetteer(one_country(spark))._with_level_names(rows)
    assert sorted((r["row_key"], r["country"], r["city"], r["village"]) for r in named.collect()) == [
        ("a", "Россия", "Тверь", None), ("b", "Россия", None, None)]
    assert "SortMergeJoin" not in plan(named)


def test_gazetteer_rows_and_positions_are_kept_with_the_snapshot(spark):
    kept = []
    gazetteer = Gazetteer(one_country(spark, shared=lambda name, build: kept.append(name)))
    assert (gazetteer.rows, gazetteer.positions, kept) == (None, None, ["gazetteer_rows", "positions"])


def test_a_settlement_with_many_place_nodes_is_one_area(spark):
    ring = [[(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]]
    rows = [(f"20|r1|outer|{n}", 20, "r1", "outer", ring, True) for n in range(30)]
    rows += [("20|w2||", 20, "w2", None, ring, True), ("20|w3||", 20, "w3", None, ring, False), ("20|n4||", 20, "n4", None, None, True)]
    upper = spark.createDataFrame(rows, "row_key string, addr_type_id int, osm_key string, member_role string, "
                                        "rings array<array<struct<x:double,y:double>>>, valid boolean")
    assert sorted(r["row_key"] for r in one_row_per_area(upper).collect()) == ["20|r1|outer|0", "20|w2||"]


def test_place_nodes_are_read_from_all_nodes_once(shops):
    areas = addresses.Areas(Snapshot(shops))
    assert "Scan parquet" not in plan(areas.place_nodes(["city"])) + plan(areas.settlement_nodes(["city"], [areas.places.selectExpr("id as node_id")]))


def test_buildings_can_be_cut_into_few_cells(spark):
    from pyspark.sql import functions as F
    houses = [(i, [[(x, 0.0), (x + 0.7, 0.0), (x + 0.7, 0.7), (x, 0.7), (x, 0.0)]]) for i, x in enumerate(map(float, range(20)))]
    houses = spark.createDataFrame(houses, "id int, shape array<array<struct<x:double,y:double>>>")
    parents = parent_frame(houses, F.col("id"), F.col("shape")).drop("id", "shape")
    spots = point_child(spark.createDataFrame([(i, i / 7, i / 200) for i in range(140)], "spot int, x double, y double"))
    found = [sorted((r["spot"], r["pa_key"]) for r in covering(spots, parents, **how).collect()) for how in ({}, {"cells_per_axis": 2})]
    assert found[0] == found[1] == [(i, int(i / 7)) for i in range(140) if i / 7 - int(i / 7) <= 0.7]
