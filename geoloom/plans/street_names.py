"""House addresses whose street isn't on the map, with the street they probably mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.similar_texts import similar_texts
from ..session import cut
from .gazetteer import Gazetteer, gazetteer_for
from .hierarchy import CHAIN

# A suggested street's name differs by at most so many characters.
MAX_EDITS = 2


def plain(text: Column) -> Column:
    """Lower case, 'ё' as 'е', single blanks, none at the ends."""
    return F.trim(F.regexp_replace(F.translate(F.lower(text), "ё", "е"), r"(?U)\s+", " "))


def unknown_streets(gazetteer: Gazetteer) -> DataFrame:
    """One row per settlement chain and street text of houses that link to no street.

    Columns: the chain, street, n_houses, suggestion, suggestion_key, edits.
    Suggested is the street of the same chain with the fewest edits, then the
    smallest key.  Its name has the same digits, since '5-я' is not a misspelt
    '6-я'.
    """
    digits = F.regexp_replace("text", "[^0-9]", "")
    unlinked = gazetteer.street_links.where("street_key is null").select("house_key")
    groups = cut(gazetteer.houses.where("street is not null").join(unlinked, "house_key", "left_semi").groupBy(*CHAIN, "street").agg(
        F.count("*").alias("n_houses")).withColumn("text", plain(F.col("street"))).withColumn("digits", digits))
    streets = gazetteer.streets_merged.select(*CHAIN, "street_key", F.col("street").alias("suggestion"), plain(F.col("street")).alias("text")).withColumn("digits", digits)
    keys = [*CHAIN, "digits"]
    close = similar_texts(groups, streets, keys, MAX_EDITS)

    def same(left: DataFrame, right: DataFrame, columns: list[str]) -> list[Column]:
        return [left[c].eqNullSafe(right[f"_{c}"]) for c in columns]

    named = streets.select(*[F.col(c).alias(f"_{c}") for c in [*keys, "text"]], "street_key", "suggestion")
    best = close.join(named, [*same(close, named, keys), close["similar"] == named["_text"]]).groupBy(*keys, "text").agg(
        F.min(F.struct("edits", "street_key", "suggestion")).alias("best"))
    best = best.select(*[F.col(c).alias(f"_{c}") for c in [*keys, "text"]], "best")
    return groups.join(best, same(groups, best, [*keys, "text"]), "left").select(
        *CHAIN, "street", "n_houses", "best.suggestion", F.col("best.street_key").alias("suggestion_key"), "best.edits")


def unknown_streets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets that house addresses name but their settlement doesn't have, each with the likeliest real one."""
    return unknown_streets(gazetteer_for(spark, data_dir))
