"""POI addresses on a small made-up map, with expected rows written by hand."""

import tempfile

import pytest

from geoloom.plans import gazetteer
from geoloom.plans.poi import CatalogConfig, Poi, address_levels, build_poi, poi_address
from geoloom.sources.tables import SCHEMAS
from tests.small_map import box, write_map

CAFE = {"amenity": "cafe", "name": "Кафе Юг"}


@pytest.fixture(scope="module")
def places(spark):
    boundary = {"type": "boundary", "boundary": "administrative"}
    points = {
        1: (4.1, 4.3, CAFE),                                       # in a house with a name
        2: (3.2, 4.1, {"amenity": "cafe", "name": "Мир"}),          # at the position of a house node
        3: (3.2, 4.1000001, CAFE),                                 # next to it: city
        4: (4.11, 4.31, {**CAFE, "addr:housenumber": "99", "addr:street": "Своя"}),  # has its own number: city
        5: (1.5, 1.5, CAFE), 6: (30, 30, CAFE),                    # region; nothing
        60: (3.2, 4.1, {"addr:street": "Садовая", "addr:housenumber": "5"})}
    lines = {3: (box(1, 1, 7, 7), {}), 4: (box(2, 2, 6, 6), {}),
             20: (box(4, 4.2, 4.2, 4.4), {"addr:street": "Садовая", "addr:housenumber": "7"})}
    relations = {2: ({**boundary, "admin_level": "4", "name": "Область"}, [("W", 3, "outer")]),
                 3: ({"type": "multipolygon", "place": "city", "name": "Новый"}, [("W", 4, "outer")])}
    g = gazetteer.gazetteer_for(spark, write_map(spark, tempfile.mkdtemp(prefix="poi-map-"), points, lines, relations))
    catalog = spark.createDataFrame([("cafe", [], {"amenity": "cafe"}, {})], SCHEMAS["catalog"])
    dictionary = spark.createDataFrame([("ru", {"cafe": ("Кафе",)}, {}, {}, "нет")], SCHEMAS["dictionary"])
    return Poi(g.h.s, CatalogConfig(catalog, dictionary)), g


def test_addresses(places):
    city, region = "город Новый, Область, ", "Область, "
    got = {r["osm_key"]: (r["addr_in_type"], r["addr_in_id"], r["addr_house_id"], r["addr_street"], r["addr_house"], r["index_name"])
           for r in build_poi(*places).collect()}
    assert got == {
        "n1": ("house", "w20", "w20", "Садовая", "дом 7", f"Кафе Юг , дом 7, Садовая, {city}"),
        "n2": ("house", "n60", "n60", "Садовая", "дом 5", f"Кафе , Мир , дом 5, Садовая, {city}"),
        "n3": ("city", "20|r3|outer|", None, None, None, f"Кафе Юг , {city}"),
        "n4": ("city", "20|r3|outer|", None, "Своя", "99", f"Кафе Юг , {city}"),
        "n5": ("region", "10|r2|outer|", None, None, None, f"Кафе Юг , {region}"),
        "n6": (None, None, None, None, None, None)}


def test_address_levels(places):
    got = dict(map(tuple, address_levels(places[0], poi_address(*places)).collect()))
    assert got == {"house": 2, "village": 0, "city": 2, "region": 1, "none": 1}
