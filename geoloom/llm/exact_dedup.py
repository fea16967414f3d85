"""Exact deduplication of texts by two-pass Bloom filtering.

Texts are equal when they are identical without ASCII white space.  The first
pass sets one bit for each hash slot that at least two rows fall on.  The
second pass tests every row against these bits: a row with a clear bit has no
copy and passes straight through, without a shuffle.  Only rows that may be
repeated are grouped by the SHA-256 of their text, which decides exactly.

Everything is built-in Spark SQL functions.  The bit table is bounded (see
``membership``); counts and the row to keep are aggregated before the shuffle,
and the join back to the rows is one that Spark can split for a hot text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.membership import bit_table, repeated_slots, slot, with_bit
from geoloom.llm.settings import configure_texts

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Two slots per text in 2**25 bits: at most 524,288 broadcast rows of two longs.
FILTER_BITS = 1 << 25


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "copies") -> DataFrame:
    """All rows and columns of ``docs`` plus the struct column ``mark``.

    The struct holds keep_id (id of the row that stays: most code points in
    the original text, then smallest id), group_size, kept, and text_sha256 of
    the text without white space.  Null and empty texts are equal to each
    other.  Rows that repeat the id that stays are all marked as kept.  A
    column of ``docs`` that is called like ``mark`` is replaced.
    """
    docs = docs.drop(mark)
    plain = without_space(F.col(text_col))
    slots = [slot(plain, FILTER_BITS, seed).alias(f"_slot{seed}") for seed in (1, 2)]
    repeated = bit_table(repeated_slots(docs.select(F.explode(F.array(*slots)).alias("s"))))

    rows = docs.select("*", *slots, F.sha2(plain, 256).alias("_sha"),
                       F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("_points"))
    for seed in (1, 2):
        rows = with_bit(rows, f"_slot{seed}", repeated, f"_seen{seed}")
    again = F.col("_seen1") & F.col("_seen2")

    def marked(keep: Column, size: Column) -> Column:
        return F.struct(keep.alias("keep_id"), size.alias("group_size"),
                        keep.eqNullSafe(F.col(id_col)).alias("kept"), F.col("_sha").alias("text_sha256")).alias(mark)

    single = rows.where(~again).select(*docs.columns, marked(F.col(id_col), F.lit(1).cast("long")))
    maybe = rows.where(again)
    groups = (maybe.groupBy("_sha")
              .agg(F.min(F.struct((-F.col("_points")).alias("p"), F.col(id_col).alias("id"))).alias("_first"),
                   F.count("*").alias("_size")))
    shared = maybe.join(groups, "_sha").select(*docs.columns, marked(F.col("_first.id"), F.col("_size")))
    return single.unionByName(shared)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with the columns of ``docs``."""
    mark = "_".join([*docs.columns, "copies"])
    return mark_copies(docs, id_col, text_col, mark).where(F.col(f"`{mark}`.kept")).select(*docs.columns)


def exact_copies_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    configure_texts(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "copies.*")


EXACT_COPIES_SQL = r"""
with t as (
  select doc_id, length(coalesce(text, '')) as points,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
  from documents)
select doc_id, first_value(doc_id) over w as keep_id,
       count(*) over (partition by text_sha256) as group_size,
       doc_id = first_value(doc_id) over w as kept, text_sha256
from t window w as (partition by text_sha256 order by points desc, doc_id)
"""
