"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold; a component is what links connect.

* Signature: ``CHUNKS * WIDTH`` minimum hashes, cut to 16 bits each.  The
  Hamming distance of two signatures is the number of values that differ.
* Pigeonhole: two signatures that differ in at most ``2 * CHUNKS - 1`` values
  have a chunk in which at most one value differs.  Every chunk is therefore
  indexed once for each value that may be wrong, with that value left out: all
  pairs within the distance meet under at least one key.  At a similarity of
  0.8 a pair misses all keys with a chance of about 1 in 10 million.
* Documents with equal shingle sets are one node from the start, so copies are
  never compared with each other.
* Under each key every node first meets the smallest one.  Whole texts confirm
  each pair.
* Nodes that still share a key with another component are either unlinked or
  joined by a link not seen yet.  They are compared in blocks of bounded size:
  a task counts the shingles that two blocks share and returns only links that
  join components.  So no group is expanded into pairs of rows, yet no link
  that matters is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from geoloom.llm import textbytes as tb
from geoloom.llm.components import connected_components
from geoloom.llm.membership import prune, without
from geoloom.llm.settings import configure_texts
from geoloom.session import cut, ship_package

CHUNKS, WIDTH = 12, 5
_SEEDS = np.random.default_rng(80).integers(0, 2**63, (2, CHUNKS * WIDTH), dtype=np.uint64)
_BATCH_BYTES = 1 << 20
# Nodes and bytes of text in one block, on average, and distinct shingles counted at a time.
BLOCK_ROWS, BLOCK_BYTES = 512, 4 << 20
_COLUMNS = 4096


def signature_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row per non-empty set: the keys of each chunk with each of its values left out."""
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1])).astype(np.int64)
    x = np.concatenate(sets)
    values = np.empty((len(sets), CHUNKS * WIDTH), np.uint64)
    for i, (flip, factor) in enumerate(_SEEDS.T):
        values[:, i] = np.minimum.reduceat((x ^ flip) * (factor | np.uint64(1)), starts)
    values = (tb.mix(values) >> np.uint64(48)).reshape(len(sets), CHUNKS, WIDTH)
    keys = np.empty((len(sets), CHUNKS, WIDTH), np.uint64)
    for out in range(WIDTH):
        packed = np.zeros((len(sets), CHUNKS), np.uint64)
        for j in range(WIDTH):
            if j != out:
                packed = (packed << np.uint64(16)) | values[:, :, j]
        salt = tb.mix(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(WIDTH) + np.uint64(out + 1))
        keys[:, :, out] = tb.mix(packed ^ salt)
    return keys.reshape(len(sets), CHUNKS * WIDTH).view(np.int64)


def _sketch(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, off = tb.utf8(batch.column(1))
            for a, z in tb.runs(off, _BATCH_BYTES):
                sets = tb.shingle_sets(data[off[a]:off[z]], off[a:z + 1] - off[a], k)
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                # Two sums of mixed values identify a set whatever the order.
                ident = np.zeros((len(sets), 2), np.uint64)
                keys, offsets = np.zeros(0, np.int64), np.zeros(len(sets) + 1, np.int32)
                if len(full):
                    some = [sets[i] for i in full]
                    starts = np.cumsum(sizes[full]) - sizes[full]
                    joined = np.concatenate(some)
                    ident[full, 0] = np.add.reduceat(tb.mix(joined ^ np.uint64(11)), starts)
                    ident[full, 1] = np.add.reduceat(tb.mix(joined ^ np.uint64(23)), starts)
                    keys = signature_keys(some).ravel()
                    offsets[1:] = np.cumsum(sizes > 0) * CHUNKS * WIDTH
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, z - a), pa.array(sizes), pa.array(ident[:, 0].view(np.int64)),
                     pa.array(ident[:, 1].view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys))],
                    ["id", "n_shingles", "set_a", "set_b", "keys"])
    return run


def _similar(k: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (da, oa), (db, ob) = tb.utf8(batch.column(2)), tb.utf8(batch.column(3))
            keep = np.zeros(len(batch), bool)
            for a, z in tb.runs(oa + ob, 2 * _BATCH_BYTES):
                left = tb.shingle_sets(da[oa[a]:oa[z]], oa[a:z + 1] - oa[a], k)
                right = tb.shingle_sets(db[ob[a]:ob[z]], ob[a:z + 1] - ob[a], k)
                for i, (x, y) in enumerate(zip(left, right, strict=True), a):
                    both = np.sort(np.concatenate((x, y)))
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep[i] = shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(keep)), batch.column(1).filter(pa.array(keep))], ["a", "b"])
    return run


def confirm_links(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose full shingle sets are similar enough; texts are (id, text)."""
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))
    kind = dict(pairs.dtypes)["a"]
    return both.mapInArrow(_similar(k, percent), f"a {kind}, b {kind}")


def _holds(sets: list[np.ndarray], shingles: np.ndarray) -> np.ndarray:
    """A 0/1 matrix: which set holds which of the sorted shingles?"""
    out = np.zeros((len(sets), len(shingles)), np.float32)
    for row, s in zip(out, sets, strict=True):
        s = s[np.searchsorted(s, shingles[0]):np.searchsorted(s, shingles[-1], side="right")]
        at = np.searchsorted(shingles, s)
        row[at[shingles[at] == s]] = 1
    return out


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each left set shares with each right one."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.int64)
    for at in range(0, len(both), _COLUMNS):
        part = both[at:at + _COLUMNS]
        out += (_holds(left, part) @ _holds(right, part).T).astype(np.int64)
    return out


def _joined(k: int, percent: int):
    """Two blocks of nodes to the pairs of components that links between the blocks join."""
    def run(group: pa.Table) -> pa.Table:
        block, low, high, component = (group[c].to_numpy() for c in ("block", "low", "high", "component"))
        data, off = tb.utf8(group["text"].combine_chunks())
        sets = []
        for a, z in tb.runs(off, _BATCH_BYTES):
            sets += tb.shingle_sets(data[off[a]:off[z]], off[a:z + 1] - off[a], k)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = []
        if len(left) and len(right):
            shared = shared_counts([sets[i] for i in left], [sets[i] for i in right])
            sizes = np.array([len(s) for s in sets])
            total = sizes[left][:, None] + sizes[right][None, :] - shared
            x, y = np.nonzero((shared > 0) & (100 * shared >= percent * total) & (component[left][:, None] != component[right]))
            top = {}

            def root(c: int) -> int:
                while c in top:
                    c = top[c]
                return c

            for a, b in zip(component[left[x]].tolist(), component[right[y]].tolist(), strict=True):
                a, b = sorted((root(a), root(b)))
                if a < b:
                    top[b] = a
                    found.append((b, a))
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})
    return run


def apart(index: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct (node, component, first) of keys in the index whose nodes lie in several components; ``first`` is the smallest node there."""
    label = index.join(groups, "node", "left").select("key", "node", "pivot", F.coalesce("component", "node").alias("component"))
    several = label.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return label.join(several, "key", "left_semi").select("node", "component", F.col("pivot").alias("first")).distinct()


def join_components(rows: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """(a, b): components that a link joins, from the rows of ``apart``.

    Nodes that keys connect form a family.  A family is dealt into blocks, and
    each two blocks meet in one task.
    """
    families = connected_components(rows.select(F.col("node").alias("a"), F.col("first").alias("b")))
    nodes = (families.select("node", F.col("component").alias("family"))
             .join(rows.select("node", "component").distinct(), "node"))
    nodes = cut(nodes.join(texts.withColumnRenamed("id", "node"), "node"))
    blocks = nodes.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES)).cast("int").alias("blocks"))
    dealt = (nodes.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("family", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                     "block", "component", "text"))
    return dealt.groupBy("family", "low", "high").applyInArrow(_joined(k, percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every document.

    ``component_id`` is the smallest id that links reach, the document's own
    included; ``kept`` marks that document.  A text of fewer words than a
    shingle has its whole word sequence as one shingle.  Texts that are null,
    empty or without words have no shingles and are linked with nothing.  Ids
    are integers and should be unique: rows that repeat an id are compared as
    one document each and get the same component if their texts are similar.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketch = cut(texts.mapInArrow(_sketch(shingle_words),
                                  "id long, n_shingles long, set_a long, set_b long, keys array<long>"))
    full = sketch.where("n_shingles > 0")
    # Copies: one node for each distinct shingle set.
    sets = full.groupBy("set_a", "set_b").agg(F.min("id").alias("node"), F.count("*").alias("n"))
    nodes = full.join(sets.where("n > 1").withColumnRenamed("node", "first"), ["set_a", "set_b"], "left")
    copies = nodes.where("first <> id").select("id", "first")

    # Keys under which at least two nodes meet, with the smallest node there.
    keyed = nodes.where("first is null or first = id").select(F.explode("keys").alias("key"), F.col("id").alias("node"))
    under = Window.partitionBy("key").orderBy("node")
    index = cut(keyed.select("key", "node", F.first("node").over(under).alias("pivot"), F.lead("node").over(under).alias("next"))
                .where("pivot < node or next is not null").drop("next"))
    meeting = index.select(F.col("node").alias("id")).distinct()
    near = cut(prune(texts, "id", meeting).join(meeting, "id", "left_semi"))

    pairs = index.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    groups = connected_components(confirm_links(pairs, near, shingle_words, percent))
    merged = connected_components(join_components(cut(apart(index, groups)), near, shingle_words, percent))

    # A copy belongs where the first of its copies does.
    member = groups.select("node", F.col("component").alias("near"))
    last = merged.select(F.col("node").alias("old"), F.col("component").alias("new"))
    return (sketch.select("id", "n_shingles").join(copies, "id", "left")
            .join(member, F.coalesce("first", "id") == F.col("node"), "left")
            .withColumn("near", F.coalesce("near", "first", "id")).join(last, F.col("near") == F.col("old"), "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("new", "near").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, with the columns of ``docs``."""
    gone = near_duplicates(docs, id_col, text_col).where("not kept").select(id_col)
    return without(docs, id_col, cut(gone))


def near_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its near-duplicate component, over four-word shingles."""
    configure_texts(spark)
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4, percent=80)
