"""Join of texts that differ by a few edits, without comparing all of them.

A text is cut into one piece more than the edits allowed.  If another text is
within that many edits, at least one piece stands in it unchanged, moved by no
more places than there are edits.  So the join is an equi-join on pieces, and
only texts that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _start(n: Column, i: Column, pieces: int) -> Column:
    return F.floor(i * n / pieces).cast("int")


def _pieces(text: Column, edits: int) -> Column:
    """The pieces of a text as structs (length of the text, number of the piece, piece)."""
    n, pieces = F.char_length(text), edits + 1
    return F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda i: F.struct(
        n.alias("n"), i.alias("i"),
        F.substring(text, _start(n, i, pieces) + 1, _start(n, i + 1, pieces) - _start(n, i, pieces)).alias("piece")))


def _possible_pieces(text: Column, edits: int) -> Column:
    """All pieces by which texts within ``edits`` of this one can be found."""
    m, pieces = F.char_length(text), edits + 1
    shifts = F.sequence(F.lit(-edits), F.lit(edits))

    def at(n: Column, i: Column, shift: Column) -> Column:
        start, size = _start(n, i, pieces) + shift, _start(n, i + 1, pieces) - _start(n, i, pieces)
        return F.when((start >= 0) & (start + size <= m), F.struct(
            n.alias("n"), i.alias("i"), F.substring(text, start + 1, size).alias("piece")))

    lengths = F.sequence(F.greatest(m - edits, F.lit(0)), m + edits)
    every = F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(edits)), lambda i: F.transform(shifts, lambda s: at(n, i, s))))))
    return F.array_distinct(F.filter(every, lambda p: p.isNotNull()))


def similar_texts(asked: DataFrame, known: DataFrame, keys: list[str], edits: int) -> DataFrame:
    """(keys, text, similar, edits): pairs of texts with equal ``keys`` that at most ``edits`` edits set apart.

    Both tables have the columns ``keys`` (nulls are equal to each other) and
    ``text``.  An edit inserts, deletes or replaces one character.  A pair is
    given once; null texts have no partner.
    """
    a = asked.where("text is not null").select(*keys, "text").distinct().select("*", F.explode(_possible_pieces(F.col("text"), edits)).alias("p"))
    k = known.where("text is not null").select(*keys, "text").distinct().select(
        *[F.col(c).alias(f"_{c}") for c in keys], F.col("text").alias("similar"), F.explode(_pieces(F.col("text"), edits)).alias("_p"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    apart = F.levenshtein("text", "similar", edits)
    met = a.join(k, [F.col("p.n") == F.col("_p.n"), F.col("p.i") == F.col("_p.i"), F.col("p.piece") == F.col("_p.piece"), *same])
    return met.select(*keys, "text", "similar", apart.alias("edits")).where("edits >= 0").distinct()
