"""How text filters interact: what each removes, in every order they can be applied in.

* One pass over the bytes of a text measures it.  A table maps each byte to its
  class, and a second one maps the state (in a word or not) and the class to
  what the automaton puts out: the start or end of a word, a capital, a code
  point, a symbol.  The state after a byte depends on that byte alone, so all
  bytes are stepped through at once.
* Distinct words are counted by a hash table that their places in the text go
  into.  A word counts as seen only if its bytes equal those of the entry.
* Copies are found by a digest of the text, of which only the smallest id
  counts as the original.  Partial aggregation keeps that cheap for texts with
  very many copies, and no text leaves its task.
* Which filters a document fails is all that an order needs to know.  So
  documents are counted by failures first, and the orders are worked out on
  those few counts.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from geoloom.llm import textbytes as tb
from geoloom.llm.settings import configure_texts
from geoloom.session import ship_package

FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT, SYMBOLS = 50, 65, 5, b"#$%&*|"
_CHUNK = 1 << 21

# Classes of bytes, and what the automaton puts out in each state (0: between words, 1: in a word).
_SPACE, _CAPITAL, _SYMBOL, _INNER, _OTHER = range(5)
CLASS = np.full(256, _OTHER, np.uint8)
CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
CLASS[65:91] = _CAPITAL
CLASS[list(SYMBOLS)] = _SYMBOL
CLASS[128:192] = _INNER  # second and later bytes of a code point
BEGIN, END, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8, 16
EMIT = np.array([[POINT, BEGIN | CAPITAL | POINT, BEGIN | SYMBOL | POINT, BEGIN, BEGIN | POINT],
                 [END | POINT, CAPITAL | POINT, SYMBOL | POINT, 0, POINT]], np.uint8)


def transduce(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """What the automaton puts out at each byte; every text begins between words."""
    kind = CLASS[data]
    state = np.zeros(len(data) + 1, np.uint8)
    state[1:] = kind != _SPACE
    state[offsets] = 0
    return EMIT.ravel()[state[:-1] * np.uint8(5) + kind]


def _head(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each place as one number."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)[at].copy().view("<u8").ravel()
    return eight & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * np.minimum(size, 8).astype(np.uint64)))


def first_of_kind(data: np.ndarray, start: np.ndarray, size: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words are the first entry of their kind within their text (``owner``)?"""
    new = np.zeros(len(start), bool)
    if not len(start):
        return new
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    head = _head(padded, start, size)
    bits = max(4, int(2 * len(start)).bit_length())
    table = np.full(1 << bits, -1, np.int64)
    spread = head ^ (owner.astype(np.uint64) << np.uint64(40)) ^ (size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for at in range(8, int(size.max()), 8):
        long = np.flatnonzero(size > at)
        spread[long] = tb.mix(spread[long] ^ _head(padded, start[long] + at, size[long] - at))
    slot = (tb.mix(spread) >> np.uint64(64 - bits)).astype(np.int64)
    left = np.arange(len(start))
    while len(left):
        # Free slots take a word each; the others compare themselves with the word there.
        free = left[table[slot[left]] < 0]
        table[slot[free]] = free
        entry = table[slot[left]]
        new[left[entry == left]] = True
        same = (head[entry] == head[left]) & (size[entry] == size[left]) & (owner[entry] == owner[left])
        same &= entry != left
        long = np.flatnonzero(same & (size[left] > 8))
        for at in range(8, int(size[left[long]].max(initial=0)), 8):
            long = long[size[left[long]] > at]
            a, b = left[long], entry[long]
            differ = _head(padded, start[a] + at, size[a] - at) != _head(padded, start[b] + at, size[b] - at)
            same[long[differ]] = False
            long = long[~differ]
        left = left[~same & (entry != left)]
        slot[left] = (slot[left] + 1) & (len(table) - 1)
    return new


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Of each text: words, distinct words, capitals, code points, symbols."""
    out = transduce(data, offsets)

    def count(mark: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(out & mark), offsets))

    start = np.flatnonzero(out & BEGIN)
    # A word ends at a blank or with its text.
    stops = np.flatnonzero(out & END)
    owner = np.searchsorted(offsets, start, side="right") - 1
    size = np.minimum(np.append(stops, len(data))[np.searchsorted(stops, start)], offsets[owner + 1]) - start
    new = first_of_kind(data, start, size, owner)
    return {"words": np.bincount(owner, minlength=len(offsets) - 1), "distinct": np.bincount(owner[new], minlength=len(offsets) - 1),
            "capitals": count(CAPITAL), "points": count(POINT), "symbols": count(SYMBOL)}


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, part, text) to (id, part, digest, fails): one bit for each of the filters that judge a text alone."""
    for batch in batches:
        data, off = tb.utf8(batch.column(2))
        for a, z in tb.runs(off, _CHUNK):
            part, cuts = data[off[a]:off[z]], off[a:z + 1] - off[a]
            m = measure(part, cuts)
            fails = ((m["words"] < MIN_WORDS) * 1 + (100 * m["distinct"] < MIN_DISTINCT_PERCENT * m["words"]) * 2
                     + (100 * m["capitals"] > MAX_CAPITAL_PERCENT * m["points"]) * 4 + (m["symbols"] > 0) * 8)
            view = memoryview(np.ascontiguousarray(part))
            digest = [hashlib.blake2b(view[i:j], digest_size=16).digest() for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, z - a), batch.column(1).slice(a, z - a), pa.array(digest, pa.binary()), pa.array(fails, pa.int32())],
                ["id", "part", "digest", "fails"])


def count_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(part, fails, n, good, toxic): documents by part and by the set of filters they fail (bit 0 is the first filter)."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    judged = rows.mapInArrow(_judge, f"id {kind}, part string, digest binary, fails int")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).cast("int").alias("good"),
        F.coalesce(F.max("toxic") == 1, F.lit(False)).cast("int").alias("toxic"))
    judged = judged.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    # Copies are equal in what they fail, so one group holds few rows however many copies there are.
    groups = judged.groupBy("digest", "part", "fails", "good", "toxic").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    by_id = Window.partitionBy("digest").orderBy("id", "part", "good", "toxic")
    cells = groups.withColumn("original", (F.row_number().over(by_id) == 1).cast("long"))
    both = F.array(F.struct(F.col("fails").alias("fails"), F.col("original").alias("n")),
                   F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - F.col("original")).alias("n")))
    split = cells.select("part", "good", "toxic", F.inline(both))
    return split.groupBy("part", "fails").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                              F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """One row for each part, order of the filters and step, with what the step's filter does there.

    ``kept``, ``removed``: documents after and by this step; ``redundant``: those
    that fail its filter, but were removed before; ``unique_fails``: those that
    fail it alone; ``good_lost``, ``toxic_lost``: removed ones with these labels;
    ``shapley``: what the filter removes, summed over all orders.

    Null texts count as empty, null parts as the part ''.  Of rows that repeat
    both id and text, one counts as the original.  No documents give no rows.
    """
    spark = docs.sparkSession
    orders = []
    for order in map("".join, itertools.permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            orders.append((order, step, bit, before))
            before |= bit
    n_orders = len(orders) // len(FILTERS)
    plan = spark.createDataFrame(orders, "filter_order string, step int, bit int, before int")

    counts = count_failures(docs, labels, id_col, text_col, part_col)
    bits, sets = F.array(*[F.lit(1 << i) for i in range(len(FILTERS))]), F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1))
    steps = (counts.withColumn("bit", F.explode(bits)).withColumn("before", F.explode(sets))
             .where(F.col("before").bitwiseAND(F.col("bit")) == 0))
    failing, gone = F.col("fails").bitwiseAND(F.col("bit")) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0

    def total(condition, value="n"):
        return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("long")

    effects = steps.groupBy("part", "bit", "before").agg(
        total(~failing & ~gone).alias("kept"), total(failing & ~gone).alias("removed"), total(failing & gone).alias("redundant"),
        total(F.col("fails") == F.col("bit")).alias("unique_fails"), total(failing & ~gone, "good").alias("good_lost"),
        total(failing & ~gone, "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        F.coalesce(F.sum(F.when(failing, F.col("n") * F.expr(f"{n_orders} div bit_count(fails)"))), F.lit(0)).cast("long").alias("shapley"))
    return effects.join(F.broadcast(plan), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_audit_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The effect of every filter in every order, for each source of documents."""
    configure_texts(spark)
    return audit_filters(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
