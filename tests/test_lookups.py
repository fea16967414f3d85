"""Geocoded texts, merged addresses and map tiles."""

import math
import random
import tempfile
from collections import Counter

import pytest

from geoloom.plans.gazetteer import gazetteer_for
from geoloom.plans.geocode import find_addresses, geocode
from geoloom.plans.places import close_pairs, merged_addresses
from geoloom.plans.poi import CatalogConfig, Poi
from geoloom.plans.tiles import classes_above, poi_tiles
from geoloom.sources.entities import Snapshot
from geoloom.sources.tables import SCHEMAS, load
from tests.small_map import town_parts, write_map
from tests.test_nearby import metres


@pytest.fixture(scope="module")
def town(spark):
    """The small town, with a house that is mapped three times and one far away with the same address."""
    points, lines, relations = town_parts()
    house = {"addr:street": "Лесная", "addr:housenumber": "3"}
    points |= {80: (5.0, 3.0, house), 81: (5.0008, 3.0, {**house, "addr:street": " ЛЕСНАЯ"}), 82: (5.0016, 3.0, {**house, "addr:postcode": "101"}),
               83: (5.1, 3.0, house)}
    return gazetteer_for(spark, write_map(spark, tempfile.mkdtemp(prefix="lookups-"), points, lines, relations))


def test_geocode(spark, town):
    texts = ["5, САДОВАЯ", "новый", "Садовая садовая!", "к2 садовая 7", "марс 5", " .,", None, "область", "новый дом"]
    asked = spark.createDataFrame(list(enumerate(texts)), "request_id long, text string")
    got = {r["request_id"]: r for r in geocode(asked, town).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 7, 8]
    assert {i: (r["addr_type_id"], r["row_key"]) for i, r in got.items() if i not in (2, 8)} == {
        0: (35, "n60"), 1: (20, "20|r3|outer|50"), 3: (40, "w20"), 4: (None, None), 7: (10, "10|r2|outer|")}
    assert got[4]["n_fits"] == 0 and got[0]["n_fits"] == 1 and got[2]["addr_type_id"] == 30
    assert (got[0]["lon"], got[0]["lat"]) == (3.2, 4.1)
    assert got[8]["n_fits"] > 1 and got[8]["addr_type_id"] == 35


def test_find_addresses_equals_brute_force(spark):
    draw = random.Random(3)
    some = lambda least: sorted(set(draw.choices("абвгдежз", k=draw.randint(least, 4))))
    known = [(draw.choice([10, 20]), f"k{i}", " ".join(w), len(w), w) for i in range(80) for w in [some(1)]]
    asked = {tuple(some(1)) for _ in range(60)} | {("я",), ("а", "я")}
    want = {}
    for a in asked:
        fits = [(t, n, k) for t, k, _, n, w in known if set(a) <= set(w)]
        if fits:
            best = min(fits)
            want[a] = (best[0], sum(t == best[0] for t, _, _ in fits), best[2])
    got = find_addresses(spark.createDataFrame([(list(a),) for a in asked], "asked array<string>"), spark.createDataFrame(
        known, "addr_type_id int, row_key string, full_name string, n_words int, words array<string>")).collect()
    assert {tuple(r["asked"]): (r["addr_type_id"], r["n_fits"], r["row_key"]) for r in got} == want


def test_close_pairs_equal_brute_force(spark):
    draw = random.Random(4)
    spots = [(draw.choice("ab"), f"n{i}", lon + draw.uniform(-.003, .003), lat + draw.uniform(-.003, .003))
             for i in range(150) for lon, lat in [draw.choice([(0, 0), (179.999, 60), (37, 55)])]]
    want = {(a[1], b[1]) for a in spots for b in spots if a[0] == b[0] and a[1] < b[1] and metres(a[2:], b[2:]) <= 100}
    got = close_pairs(spark.createDataFrame(spots, "address string, spot string, lon double, lat double"), 100.0).collect()
    assert len(got) == len(want) > 20 and {tuple(r) for r in got} == want


def test_merged_addresses(town):
    got = {r["address_key"]: r for r in merged_addresses(town).collect()}
    assert got["n80"]["house_keys"] == ["n80", "n81", "n82"] and got["n80"]["postcode"] == "101" and got["n80"]["n_places"] == 2
    assert got["n83"]["house_keys"] == ["n83"] and got["n83"]["n_places"] == 2 and got["n60"]["n_places"] == 1
    assert Counter(k for r in got.values() for k in r["house_keys"]).most_common(1)[0][1] == 1


def test_map_tiles(spark):
    catalog = spark.createDataFrame([("food", ["all", "gone"], {}, {}), ("all", [], {}, {}), ("cafe", ["food"], {"amenity": "cafe"}, {}),
                                     ("bar", ["food", "loop"], {"amenity": "bar"}, {}), ("loop", ["bar"], {}, {})], SCHEMAS["catalog"])
    above = {"cafe": {"cafe", "food", "all"}, "bar": {"bar", "food", "all", "loop"}}
    paths = {tuple(r) for r in classes_above(catalog).collect()}
    assert {c: {b for a, b in paths if a == c} for c in above} == above
    draw = random.Random(6)
    spots = {i: (draw.choice([180.0, -180.0, draw.uniform(-180, 180), 30 + draw.random() / 99]), draw.uniform(-89, 89)) for i in range(1, 60)}
    kinds = {i: draw.choice(["cafe", "bar"]) for i in spots}
    folder = write_map(spark, tempfile.mkdtemp(prefix="tiles-"), {i: (*p, {"amenity": kinds[i]}) for i, p in spots.items()}, {}, {})
    poi = Poi(Snapshot(load(spark, folder)), CatalogConfig(catalog, spark.createDataFrame([], SCHEMAS["dictionary"])))
    want = {}
    for i, (x, y) in spots.items():
        lat = math.radians(max(-85.0511, min(85.0511, y)))
        for z in range(19):
            tile = [max(0, min(2**z - 1, math.floor(2**z * v))) for v in ((x + 180) / 360, (1 - math.asinh(math.tan(lat)) / math.pi) / 2)]
            for c in above[kinds[i]]:
                want.setdefault((z, *tile, c), []).append(i)
    got = {(r["zoom"], r["tx"], r["ty"], r["class"]): r for r in poi_tiles(poi, catalog).collect()}
    assert got.keys() == want.keys()
    for k, ids in want.items():
        r = got[k]
        assert (r["n_pois"], r["osm_key"]) == (len(ids), f"n{ids[0]}" if len(ids) == 1 else None)
        assert r["lon"] == pytest.approx(sum(spots[i][0] for i in ids) / len(ids)) and r["lat"] == pytest.approx(sum(spots[i][1] for i in ids) / len(ids))
