"""A Bloom-style bit table for dropping rows before a shuffle.

The table has a fixed number of bits, stored as one row per 64-bit word that
has a bit set, so its size is bounded however many keys go in and it can be
broadcast.  A full table lets more rows pass; it never drops one that belongs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**24 bits are at most 262,144 rows of two longs (about 10 MB when broadcast).
BITS = 1 << 24


def slot(key: Column, bits: int = BITS, seed: int = 0) -> Column:
    """The bit that a key falls on."""
    return F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(bits - 1))


def bit_table(slots: DataFrame) -> DataFrame:
    """(word, set_bits) from a DataFrame whose only column holds slots."""
    s = F.col(slots.columns[0])
    return (slots.groupBy(F.shiftright(s, 6).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{slots.columns[0]}` & 63 as int))")).alias("set_bits")))


def repeated_slots(slots: DataFrame) -> DataFrame:
    """Slots that at least two rows fall on."""
    name = slots.columns[0]
    return slots.groupBy(name).agg(F.count("*").alias("n")).where("n > 1").select(name)


def with_bit(rows: DataFrame, slot_col: str, table: DataFrame, flag: str) -> DataFrame:
    """Add the boolean ``flag``: is the row's slot set in the table?"""
    t = F.broadcast(table.select(F.col("word").alias("_word"), F.col("set_bits").alias("_set_bits")))
    joined = rows.join(t, F.shiftright(F.col(slot_col), 6) == F.col("_word"), "left")
    hit = F.expr(f"getbit(_set_bits, cast(`{slot_col}` & 63 as int)) = 1")
    return joined.withColumn(flag, F.coalesce(hit, F.lit(False))).drop("_word", "_set_bits")


def mark_members(rows: DataFrame, key: str, wanted: DataFrame, flag: str, bits: int = BITS) -> DataFrame:
    """Add the boolean ``flag``: may the key occur in the only column of ``wanted``?  False is certain."""
    table = bit_table(wanted.select(slot(F.col(wanted.columns[0]), bits).alias("s")))
    return with_bit(rows.withColumn("_slot", slot(F.col(key), bits)), "_slot", table, flag).drop("_slot")


def prune(rows: DataFrame, key: str, wanted: DataFrame, bits: int = BITS) -> DataFrame:
    """Rows whose key may occur in the only column of ``wanted``; an exact join has to follow."""
    return mark_members(rows, key, wanted, "_hit", bits).where("_hit").drop("_hit")


def without(rows: DataFrame, key: str, unwanted: DataFrame) -> DataFrame:
    """Rows whose key isn't in the only column of ``unwanted``; only rows that may be in it shuffle."""
    flag = "_".join([*rows.columns, "hit"])
    marked = mark_members(rows, key, unwanted, flag)
    gone = unwanted.toDF("_gone")
    doubtful = marked.where(F.col(f"`{flag}`"))
    return (marked.where(~F.col(f"`{flag}`")).unionByName(doubtful.join(gone, doubtful[key] == gone["_gone"], "left_anti"))
            .select(*rows.columns))
