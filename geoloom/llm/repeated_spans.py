"""Removal of long byte strings that occur more than once in a corpus.

A suffix array puts equal strings next to each other, but the suffixes of a
whole corpus fit no machine.  This is a blockwise construction: suffixes are
dealt into buckets, and each bucket is sorted on its own.

* Buckets: a suffix goes where the smallest short-gram fingerprint of its
  first ``length`` bytes sends it.  Equal strings have equal minima, so they
  meet in one bucket, and neighbouring suffixes mostly share theirs, so a bucket
  receives short pieces of text rather than single suffixes.  Pieces that a
  task sees several times are sent once.
* Short grams that are very common in a sample of the texts (a line that many
  documents share) are chosen last, so they don't draw a large part of the
  corpus into one bucket.  The sample only steers where suffixes meet.
* Order: in each bucket the suffixes are sorted by their first bytes.  Long ties
  are decided by a difference cover, a set of residues such that any two
  positions have a common small shift that takes both into the cover.  The
  suffixes at cover positions are ranked first, by doubling the depth of the
  comparison, so two suffixes with equal first bytes compare by two ranks, however
  long their common text is.
* Suffixes that agree for ``length`` bytes are then neighbours, and neighbours
  are compared byte by byte.

The memory of a task follows the size of a bucket, not of the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import textbytes as tb
from geoloom.llm.membership import mark_members
from geoloom.llm.settings import configure_texts
from geoloom.session import cut, ship_package

LENGTH = 400
GRAM = 24
# Text bytes for each bucket, before pieces overlap (about threefold).
BUCKET_BYTES = 3 << 19
# Texts sampled to find common short grams, and the share of them that makes a gram common.
SAMPLED_TEXTS, COMMON_SHARE = 2000, 0.01
# Bytes of pieces that a task gathers before it sends them.
HELD_BYTES = 28 << 20
_CHUNK = 1 << 19
_PIECE = 1 << 15


def difference_cover(r: int) -> tuple[int, np.ndarray]:
    """(period, residues): every difference modulo the period is one of two residues (Colbourn and Ling)."""
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.concatenate(([0], np.cumsum(steps)))


PERIOD, COVER = difference_cover(0)
# The smallest shift that takes two residues into the cover.
_SHIFTS = np.array([[next(s for s in range(PERIOD) if (i + s) % PERIOD in COVER and (j + s) % PERIOD in COVER)
                     for j in range(PERIOD)] for i in range(PERIOD)])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by running minima over blocks."""
    n = len(x) - width + 1
    blocks = np.full((-(-len(x) // width), width), np.iinfo(x.dtype).max, x.dtype)
    blocks.ravel()[:len(x)] = x
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def _common_grams(docs: DataFrame, rows: int) -> np.ndarray:
    """A table of 2**20 flags, by the top bits of a gram's fingerprint: is it common in a sample?"""
    sample = docs.select("text").sample(min(1.0, SAMPLED_TEXTS / max(rows, 1)), seed=7).limit(2 * SAMPLED_TEXTS)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, off = tb.utf8(batch.column(0))
            grams = [np.unique(tb.Fingerprints(data[a:z]).windows(GRAM) >> np.uint64(44))
                     for a, z in zip(off[:-1], off[1:], strict=True) if z - a >= GRAM]
            found, n = np.unique(np.concatenate(grams) if grams else np.zeros(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["slot", "n"])

    least = max(4, int(COMMON_SHARE * min(rows, SAMPLED_TEXTS)))
    found = (sample.mapInArrow(distinct, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least).select("slot").toPandas())
    flags = np.zeros(1 << 20, bool)
    flags[found["slot"].to_numpy()] = True
    return flags


def _deal(common: np.ndarray, buckets: int, length: int):
    """Pieces of text for each bucket: distinct pieces, compressed together, and where each occurs."""
    def flush(sent: dict):
        packer = zstandard.ZstdCompressor(level=1)
        for bucket, pieces in sent.items():
            texts = list(pieces)
            yield (bucket, packer.compress(b"".join(texts)), np.array([len(t) for t in texts], np.int32).tobytes(),
                   np.array([len(pieces[t]) // 2 for t in texts], np.int32).tobytes(),
                   np.array([p for t in texts for p in pieces[t]], np.int64).tobytes())

    def table(rows):
        columns = list(zip(*rows, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                          ["bucket", "texts", "sizes", "counts", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, held = defaultdict(lambda: defaultdict(list)), 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, off = tb.utf8(batch.column(1))
            for first, last in tb.runs(off, _CHUNK):
                # A very long text goes through in chunks that overlap by one window.
                for at in range(off[first], max(off[last] - length + 1, off[first]), _CHUNK) if last == first + 1 else (off[first],):
                    end = min(at + _CHUNK + length - 1, off[last]) if last == first + 1 else off[last]
                    if end - at < length:
                        continue
                    part = data[at:end]
                    gram = tb.Fingerprints(part).windows(GRAM)
                    gram = (gram >> np.uint64(1)) | (common[gram >> np.uint64(44)].astype(np.uint64) << np.uint64(63))
                    low = _sliding_min(gram, length - GRAM + 1)
                    for d in range(first, last):
                        a, z = max(off[d], at) - at, min(off[d + 1], end) - at - length + 1
                        if z <= a:
                            continue
                        own = low[a:z]
                        starts = np.concatenate(([0], np.flatnonzero(own[1:] != own[:-1]) + 1, [z - a]))
                        to = (tb.mix(own[starts[:-1]]) % np.uint64(buckets)).tolist()
                        text, shift, name = part[a:z + length - 1].tobytes(), int(a + at - off[d]), int(ids[d])
                        bounds = starts.tolist()
                        for bucket, s, e in zip(to, bounds[:-1], bounds[1:], strict=True):
                            for s in range(s, e, _PIECE):
                                piece = text[s:min(s + _PIECE, e) + length - 1]
                                places = sent[bucket][piece]
                                held += 16 if places else len(piece) + 200
                                places += (name, s + shift)
                    if held > HELD_BYTES:
                        yield table(flush(sent))
                        sent, held = defaultdict(lambda: defaultdict(list)), 0
        if sent:
            yield table(flush(sent))
    return run


def _refine(order: np.ndarray, head: np.ndarray, key: Callable[[np.ndarray], np.ndarray]) -> None:
    """Sort the items of each group by ``key`` (32 bits), in place; ``head`` marks the first item of every group."""
    tied = np.flatnonzero(~(head & np.append(head[1:], True)))
    if len(tied):
        items = order[tied]
        joint = np.cumsum(head[tied]).astype(np.uint64) << np.uint64(32) | key(items).astype(np.uint64)
        by = np.argsort(joint)
        order[tied], joint = items[by], joint[by]
        head[tied[1:]] |= joint[1:] != joint[:-1]


def _by_first_word(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``starts`` in the order of their first 8 bytes, and where each group of equal ones begins."""
    first = words[starts]
    order = np.argsort(first)
    first = first[order]
    return order, np.concatenate((np.ones(min(1, len(first)), bool), first[1:] != first[:-1]))


def _cover_ranks(words: np.ndarray, end: int, length: int) -> np.ndarray:
    """By position before ``end``: the rank of the suffix there among those at cover positions, to a depth of ``length`` or more."""
    cover = (np.arange(-(-end // PERIOD))[:, None] * PERIOD + COVER).ravel()
    order, head = _by_first_word(words, cover)
    for at in (8, 12):
        _refine(order, head, lambda i, at=at: words[cover[i] + at] >> np.uint64(32))
    depth, periods = 16, 1
    rank = np.empty(len(cover), np.int32)
    rank[order] = np.cumsum(head)
    while depth < length and not head.all():
        _refine(order, head, lambda i, ahead=periods * len(COVER): rank[np.minimum(i + ahead, len(rank) - 1)])
        rank[order] = np.cumsum(head)
        depth, periods = depth + periods * PERIOD, 2 * periods
    ranks = np.zeros(cover[-1] + 1, np.int32)
    ranks[cover] = rank
    return ranks


def sort_suffixes(words: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts`` in the order of their suffixes, and which have a long tie with the one before, or a short one at least.

    Groups with equal first bytes are split in three around a suffix of their
    own, all groups at once, where two suffixes compare by their ranks at a
    common shift.
    """
    order, head = _by_first_word(words, starts)
    _refine(order, head, lambda i: words[starts[i] + 8] >> np.uint64(32))
    order = starts[order]
    tie, short = np.zeros(len(order), bool), ~head
    at = np.flatnonzero(~(head & np.append(head[1:], True)))
    while len(at):
        items, first = order[at], np.flatnonzero(head[at])
        sizes = np.diff(np.append(first, len(at)))
        pivots = np.repeat(items[first + sizes // 2], sizes)
        shift = _SHIFTS[items % PERIOD, pivots % PERIOD]
        mine, other = ranks[items + shift], ranks[pivots + shift]
        part = np.repeat(np.arange(0, 3 * len(first), 3), sizes) + (mine >= other) + (mine > other)
        by = np.argsort(part)
        order[at], part = items[by], part[by]
        head[at[1:]] |= part[1:] != part[:-1]
        begins, equal = head[at], part % 3 == 1
        tie[at[equal & ~begins]] = True
        at = at[~equal & ~(begins & np.append(begins[1:], True))]
    return order, tie, short


def suffix_order(data: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The valid positions in the order of their suffixes (to ``length`` bytes at least), and which agree that far with the one before."""
    if length < 16:
        raise ValueError("length must be at least 16")
    # The 8 bytes from each position as one number; the text ends in zeros, beyond what a valid suffix is compared by.
    words = np.concatenate((data, np.zeros(2 * length + 64, np.uint8))).astype(np.uint64)
    for width in (1, 2, 4):
        words[:-width] = words[:-width] << np.uint64(8 * width) | words[width:]
    order, tie, short = sort_suffixes(words, np.flatnonzero(valid), _cover_ranks(words, len(data) + length + 16, length))
    # Neighbours without a long tie may still agree for ``length`` bytes if their first bytes do; unrelated texts mostly differ
    # in the last of them.
    left = np.flatnonzero(short[1:] & ~tie[1:])
    for at in (length - 8, *range(0, length - 8, 8)):
        left = left[words[order[left] + at] == words[order[left + 1] + at]]
    tie[left + 1] = True
    return order, tie


def repeated_starts(data: np.ndarray, valid: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Which valid positions start a string of ``length`` bytes that starts at another position too?

    ``copies`` marks positions whose text stands for several places.
    """
    order, tie = suffix_order(data, valid, length)
    out = valid & copies
    out[order[tie]] = True
    out[order[:-1][tie[1:]]] = True
    return out


def _sort_bucket(length: int):
    def run(group: pa.Table) -> pa.Table:
        """The places of one bucket where repeated strings lie."""
        unpack = zstandard.ZstdDecompressor()
        texts = b"".join(unpack.decompress(x.as_py()) for x in group["texts"])
        data = np.frombuffer(texts, np.uint8)
        sizes, counts, places = (np.frombuffer(b"".join(x.as_py() for x in group[c]), t)
                                 for c, t in (("sizes", np.int32), ("counts", np.int32), ("places", np.int64)))
        ends = np.cumsum(sizes, dtype=np.int64)
        begins = ends - sizes
        step = np.zeros(len(data) + 1, np.int8)
        step[begins] += 1
        step[ends - length + 1] -= 1
        valid = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
        copies = np.repeat(counts > 1, sizes)
        starts = repeated_starts(data, valid, copies, length)
        # Runs of repeated starts, joined where their strings touch.
        edge = np.flatnonzero(starts)
        if len(edge):
            piece = np.searchsorted(ends, edge, side="right")
            new = np.concatenate(([True], (np.diff(edge) > length) | (np.diff(piece) > 0)))
            first = np.flatnonzero(new)
            last = np.concatenate((first[1:] - 1, [len(edge) - 1]))
            owner, a, z = piece[first], edge[first] - begins[piece[first]], edge[last] - begins[piece[last]] + length
            n = counts[owner]
            row = np.repeat(np.arange(len(owner)), n)
            place = (np.cumsum(counts) - counts)[owner][row] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            ids, shift = places[0::2][place], places[1::2][place]
            return pa.table({"id": ids, "a": shift + a[row], "z": shift + z[row]})
        return pa.table({c: pa.array([], pa.int64()) for c in ("id", "a", "z")})
    return run


def find_repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, a, z): byte ranges of the documents (id, text) that repeated strings of ``length`` bytes cover.

    Ranges of one document may overlap; their union is exact.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    buckets = max(8, -(-size["bytes"] // BUCKET_BYTES))
    common = _common_grams(docs, size["rows"])
    dealt = docs.where(F.octet_length("text") >= length).mapInArrow(
        _deal(common, buckets, length), "bucket int, texts binary, sizes binary, counts binary, places binary")
    return dealt.groupBy("bucket").applyInArrow(_sort_bucket(length), "id long, a long, z long")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, spans) to the text's bytes outside the spans."""
    for batch in batches:
        data, off = tb.utf8(batch.column(1))
        n_bytes, removed, runs, kept = np.diff(off), [], [], []
        for i, spans in enumerate(batch.column(2).to_pylist()):
            text = data[off[i]:off[i + 1]]
            if spans:
                step = np.zeros(len(text) + 1, np.int64)
                np.add.at(step, [s["a"] for s in spans], 1)
                np.add.at(step, [s["z"] for s in spans], -1)
                gone = np.cumsum(step[:-1]) > 0
                removed.append(int(gone.sum()))
                runs.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                text = text[~gone]
            else:
                removed.append(0)
                runs.append(0)
            kept.append(text.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_bytes), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): every document without the bytes that repeated strings cover.

    A byte goes if a string of ``length`` bytes covers it that also starts
    anywhere else, in the same document or another.  ``n_spans`` counts the
    removed runs; ``kept`` is binary, since a cut may fall inside a character.
    Null counts as empty.  Ids are unique integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = cut(find_repeated_spans(texts, length))
    by_id = spans.groupBy("id").agg(F.collect_list(F.struct("a", "z")).alias("spans"))
    # Texts without a repeated string pass through; only the others move to meet their spans.
    marked = mark_members(texts, "id", spans.select("id"), "touched")
    changed = (marked.where("touched").join(by_id, "id", "left").select("id", "text", "spans")
               .mapInArrow(_cut_out, "id long, n_bytes long, n_removed long, n_spans long, kept binary"))
    none = F.lit(0).cast("long")
    whole = marked.where("not touched").select(
        "id", F.coalesce(F.octet_length("text"), none).cast("long").alias("n_bytes"), none.alias("n_removed"),
        none.alias("n_spans"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("kept"))
    return changed.union(whole).withColumnRenamed("id", id_col)


def repeated_spans_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document keeps without repeated 400-byte strings, as counts and a digest."""
    configure_texts(spark)
    out = remove_repeated_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
