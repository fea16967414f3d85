"""Sharding by weighted rendezvous hashing of stable record keys.

Every record draws one score per shard from a hash of its key and the shard
number, and goes to the shard with the highest score.  Weights scale the
scores, so a shard gets records in proportion to its weight.  A new shard adds
one score and changes no other: records only ever move into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from geoloom.llm.settings import configure_texts

SHARDS = 24
# Records that one task numbers within a shard.
NUMBERED_ROWS = 200_000


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard (0 to len(weights) - 1) of a key; a null key counts as a key of its own."""
    scores = []
    for shard, weight in enumerate(weights):
        draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
        scores.append(F.struct((F.lit(-float(weight)) / F.log((draw + 0.5) / F.lit(2.0**53))).alias("score"),
                               F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"]


def number_in_shards(rows: DataFrame, shard_col: str, order: list[str], slot_col: str = "slot") -> DataFrame:
    """Add gapless numbers from 0 within each shard.

    A shard is numbered in parts, which run in parallel, and the sizes of the
    earlier parts are added: a small table, one row per part.
    """
    parts = max(1, -(-rows.count() // NUMBERED_ROWS))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = dealt.groupBy(shard_col, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    own = Window.partitionBy(shard_col, "_part").orderBy(*order)
    return (dealt.withColumn("_own", F.row_number().over(own) - 1)
            .join(F.broadcast(sizes), [shard_col, "_part"])
            .withColumn(slot_col, F.col("_own") + F.col("_before")).drop("_part", "_own", "_before"))


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  weights: list[float] | None = None) -> DataFrame:
    """(id, size, text_crc32, law, shard, slot, grown_shard) of every document.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text has none.
    ``grown_shard`` is the shard after one more of average weight is added.
    Rows that repeat an id share its shard and get slots of their own.
    """
    weights = weights or [1.0] * SHARDS
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col(id_col), weights).alias("shard"),
        rendezvous_shard(F.col(id_col), [*weights, sum(weights) / len(weights)]).alias("grown_shard"))
    numbered = number_in_shards(placed, "shard", [id_col, "text_crc32"])
    return numbered.select(id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", weights: list[float] | None = None,
                 rows_per_file: int = 1_000_000) -> None:
    """Write the documents as Parquet, one folder per shard, with files of bounded size."""
    shard = rendezvous_shard(F.col(id_col), weights or [1.0] * SHARDS)
    rows = docs.withColumn("shard", shard)
    (rows.repartition("shard", F.pmod(F.xxhash64(id_col), F.lit(16))).write
     .option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path))


def shards_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document among 24 equal shards."""
    configure_texts(spark)
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
