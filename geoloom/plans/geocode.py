"""Free-text addresses to the one gazetteer address that each of them names.

An address fits a text if it holds every word of it, in any order.  Texts are
searched level by level, from countries down: a text that names a region is
answered there, and the houses of the region are never looked at.  Within a
level, each set of words looks only at the addresses that hold its rarest word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut
from ..sources.entities import osm_key
from ..sources.tables import load
from .gazetteer import Gazetteer, gazetteer_for

# Address types that are searched together: areas, streets, houses.
STAGES = [(5, 25), (30, 30), (35, 40)]


def words(text: Column) -> Column:
    """Distinct runs of letters and digits, sorted, in lower case and with 'ё' as 'е'."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"([\p{L}\p{Nd}]+)"))
    return F.array_sort(F.array_distinct(F.transform(runs, lambda w: F.translate(F.lower(w), "ё", "е"))))


def searchable_addresses(gazetteer: Gazetteer) -> DataFrame:
    """(addr_type_id, row_key, full_name, n_words, words) of every address with a full name.

    Houses are found by their number as it was mapped, too.
    """
    s = gazetteer.h.s
    number = F.col("tags")["addr:housenumber"].alias("number")
    mapped = [getattr(s, name).select(osm_key(letter).alias("osm_key"), number).where("number is not null")
              for name, letter in (("nodes", "n"), ("ways", "w"), ("relations", "r"))]
    numbers = gazetteer.ad.houses.select(F.col("house_key").alias("row_key"), "addr_type_id", "osm_key").join(
        mapped[0].unionByName(mapped[1]).unionByName(mapped[2]), "osm_key").drop("osm_key")
    named = gazetteer.named.where("full_name is not null").select("addr_type_id", "row_key", "full_name")
    shown = words(F.col("full_name"))
    return named.join(numbers, ["addr_type_id", "row_key"], "left").select(
        F.col("addr_type_id").cast("int").alias("addr_type_id"), "row_key", "full_name", F.size(shown).alias("n_words"),
        F.array_union(shown, words(F.col("number"))).alias("words"))


def find_addresses(asked: DataFrame, addresses: DataFrame) -> DataFrame:
    """(asked, addr_type_id, n_fits, row_key, full_name) for each distinct word set ``asked`` that an address of ``addresses`` fits.

    Only the smallest address type with a fit counts.  Of its addresses, the one
    with the fewest words answers, then the smallest key.
    """
    terms = asked.select("asked", F.explode("asked").alias("word"))
    held = addresses.select("*", F.explode("words").alias("word")).join(terms.select("word").distinct(), "word", "left_semi")
    counts = held.groupBy("addr_type_id", "word").agg(F.count("*").alias("n"))
    rarest = terms.join(counts, "word").groupBy("asked", "addr_type_id").agg(
        F.min(F.struct("n", "word"))["word"].alias("word"), F.count("*").alias("known")).where(F.col("known") == F.size("asked"))
    fits = held.join(rarest, ["addr_type_id", "word"]).where(F.size(F.array_except("asked", "words")) == 0)
    levels = fits.groupBy("asked", "addr_type_id").agg(
        F.count("*").alias("n_fits"), F.min(F.struct("n_words", "row_key", "full_name")).alias("first"))
    best = levels.groupBy("asked").agg(F.min(F.struct("addr_type_id", "n_fits", "first")).alias("b"))
    return best.select("asked", "b.addr_type_id", "b.n_fits", "b.first.row_key", "b.first.full_name")


def geocode(requests: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """(request_id, n_fits, addr_type_id, row_key, full_name, lon, lat) of every request whose ``text`` has a word.

    ``n_fits`` counts the addresses of that type that the text could mean.  It is
    0 for a text that no address fits, and the other columns are null then.
    """
    texts = cut(requests.select("request_id", words(F.col("text")).alias("asked")).where(F.size("asked") > 0))
    addresses, left, found = cut(searchable_addresses(gazetteer)), texts.select("asked").distinct(), None
    for first, last in STAGES:
        here = cut(find_addresses(left, addresses.where(F.col("addr_type_id").between(first, last))))
        found = here if found is None else found.unionByName(here)
        left = left.join(here, "asked", "left_anti")
    at = gazetteer.positions.select("addr_type_id", "row_key", "lon", "lat")
    placed = found.join(at, ["addr_type_id", "row_key"], "left")
    return texts.join(placed, "asked", "left").select(
        "request_id", F.coalesce("n_fits", F.lit(0)).alias("n_fits"), "addr_type_id", "row_key", "full_name", "lon", "lat")


def geocode_addresses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address that each request text names, with its position and how many others it could mean."""
    return geocode(load(spark, data_dir).search_requests, gazetteer_for(spark, data_dir))
