"""Text search and small areas, with expected values written by hand."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from geoloom.functions import geometry as G

COLUMNS = "doc_id string, index_name string, addr_type string, addr_type_id int, display_name string, name string, lat double, lon double"


def test_small_area_keeps_its_digits(spark):
    x, y, d = 37.6, 55.7, 0.0002
    ring = [(x, y), (x + d, y), (x + d, y + d), (x, y + d), (x, y)]
    rings = spark.createDataFrame([([ring],)], "rings array<array<struct<x:double,y:double>>>")
    got = rings.select(G.area("rings").alias("a"), G.area_centroid("rings").alias("c"), F.lit(1)).first()
    assert math.isclose(got["a"], d * d, rel_tol=1e-9)
    assert abs(got["c"]["x"] - x - d / 2) < 1e-9 and abs(got["c"]["y"] - y - d / 2) < 1e-9
