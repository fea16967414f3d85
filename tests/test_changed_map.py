"""What follows from a change of the map, on a small made-up town."""

import tempfile

import pytest
from geoloom.plans.poi import CatalogConfig
from geoloom.plans.poi_changes import poi_changes
from geoloom.sources.tables import SCHEMAS, load
from tests.small_map import box, town_parts, write_map

HOUSE = {"addr:street": "Садовая", "addr:housenumber": "6"}


def stored(spark, *parts):
    return load(spark, write_map(spark, tempfile.mkdtemp(prefix="changed-map-"), *parts))


def keys(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "osm_key string")


@pytest.fixture(scope="module")
def states(spark):
    """The town, and the town with a smaller city, a new village area, a renamed segment, one house less and one more."""
    before = stored(spark, *town_parts())
    points, lines, relations = town_parts()
    lines[4] = (box(2, 2, 4.9, 6), {})
    lines[12] = (lines[12][0], {**lines[12][1], "name": "Новая"})
    del lines[20]
    lines[30] = (box(6, 6, 6.9, 6.9), {"place": "village", "name": "Село"})
    points[61] = (4.6, 4.1, HOUSE)
    return before, stored(spark, points, lines, relations)


def test_poi_changes(spark):
    cafe, bank = {"amenity": "cafe", "name": "Юг"}, {"amenity": "bank", "name": "Юг"}
    line = [(1, 1), (1, 2), (2, 2)]
    before = stored(spark, {1: (1, 1, cafe), 2: (2, 2, cafe), 3: (3, 3, cafe), 4: (4, 4, cafe), 5: (5, 5, cafe), 6: (6, 6, cafe)},
                    {9: (line, cafe)}, {})
    after = stored(spark, {1: (1, 1, cafe), 2: (2, 2.001, cafe), 3: (3, 3.000001, cafe), 4: (4, 4, {**cafe, "phone": "1"}), 5: (5, 5, bank), 7: (7, 7, cafe)},
                   {9: (line[:2] + [(3, 2)], cafe)}, {})
    config = CatalogConfig(spark.createDataFrame([(k, [], {"amenity": k}, {}) for k in ("cafe", "bank")], SCHEMAS["catalog"]),
                           spark.createDataFrame([], SCHEMAS["dictionary"]))
    got = {(r["osm_key"], r["class"]): tuple(r)[2:] for r in poi_changes(before, after, keys(spark, *[f"n{i}" for i in range(1, 8)], "w9"), config).collect()}
    moved = {k: v[3] for k, v in got.items()}
    assert {k: v[:3] for k, v in got.items()} == {
        ("n2", "cafe"): ("changed", "Юг", "Юг"), ("n4", "cafe"): ("changed", "Юг", "Юг"), ("n5", "cafe"): ("closed", "Юг", None),
        ("n5", "bank"): ("opened", None, "Юг"), ("n6", "cafe"): ("closed", "Юг", None), ("n7", "cafe"): ("opened", None, "Юг"),
        ("w9", "cafe"): ("changed", "Юг", "Юг")}
    assert moved["n2", "cafe"] == pytest.approx(111.19, abs=0.01) and moved["n4", "cafe"] == 0 and moved["n7", "cafe"] is None
