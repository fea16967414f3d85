"""Nearest places, similar texts and what is built on them."""

import math
import random
import tempfile

import pytest
from geoloom.operators.similar_texts import similar_texts
from geoloom.plans.gazetteer import gazetteer_for
from geoloom.plans.street_names import unknown_streets
from tests.small_map import box, write_map


def metres(a, b):
    lon, lat = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    h = math.sin(lat / 2) ** 2 + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * math.sin(lon / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        row, last = [i], row
        for j, d in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return row[-1]


def test_similar_texts_equal_brute_force(spark):
    draw = random.Random(8)
    words = [(draw.choice(["a", None]), "".join(draw.choice("абв") for _ in range(draw.randint(0, 9)))) for _ in range(160)]
    words += [("a", None), ("a", words[0][1]), ("a", "😀б"), ("a", "б😀")]
    left, right = words[::2], words[1::2]
    schema = "k string, text string"
    got = sorted(map(repr, map(tuple, similar_texts(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["k"], 2).collect())))
    want = {(k, a, b, edits(a, b)) for k, a in left for m, b in right if k == m and a is not None and b is not None and edits(a, b) <= 2}
    assert got == sorted(map(repr, want)) and len(want) > 100


def test_unknown_streets(spark):
    """A made-up town whose house tags misspell its streets."""
    names = ["улица Королёва", "улица Королева 2-я", "Лесная", "Лесная"]
    streets = {10 + i: ([(2 + i / 10, 3), (2 + i / 10, 4)], {"highway": "residential", "name": n}) for i, n in enumerate(names)}
    streets[13][1]["addr:postcode"] = "101000"
    tags = ["Улица  Карол ева", "улица королева", "улица Королева", "улица Королева", "улица Королева 3-я", "Полевая", "Лесная", "Леснаяя", None]
    points = {i + 1: (3.0, 3 + i / 10, {"addr:housenumber": str(i), **({"addr:street": s} if s else {})}) for i, s in enumerate(tags)}
    points[90] = (50.0, 50.0, {"addr:housenumber": "1", "addr:street": "Леснаяя"})
    folder = write_map(spark, tempfile.mkdtemp(prefix="small-map-"), points, {4: (box(1, 1, 7, 7), {}), **streets},
                       {3: ({"type": "multipolygon", "place": "city", "name": "Новый"}, [("W", 4, "outer")])})
    got = {(r["city_id"], r["street"]): tuple(r)[6:] for r in unknown_streets(gazetteer_for(spark, folder)).collect()}
    town = "20|r3|outer|"
    assert got == {
        (town, "Улица  Карол ева"): (1, "улица Королёва", "w10", 2), (town, "улица королева"): (1, "улица Королёва", "w10", 0),
        (town, "улица Королева"): (2, "улица Королёва", "w10", 0), (town, "улица Королева 3-я"): (1, None, None, None),
        (town, "Полевая"): (1, None, None, None), (town, "Леснаяя"): (1, "Лесная", "w12", 1), (None, "Леснаяя"): (1, None, None, None)}
