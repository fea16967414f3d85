"""Benchmark passages inside documents, found by q-gram filtering and banded alignment.

A benchmark item and a place in a document match when at most ``edits`` of the
item's characters (a share of its length) have to be inserted, deleted or
replaced.  By the q-gram lemma such a place still shares at least
``n - q + 1 - q * budget`` of the item's q-grams, all on diagonals (document
position minus item position) that differ by no more than the budget.

* Filter: the q-grams of every text are looked up in the index of the item
  grams.  Hits are counted in diagonal bands twice as wide as the budget that
  overlap by half, so every match falls whole into one band.  Bands below the
  lemma's count can't hold a match and are dropped.
* Verification: the region of each band that is left is aligned with the item,
  within the band only.

Letters are compared in lower case and runs of white space as one space, so
that re-wrapped text still matches.  The index goes to every task, so items
are taken in blocks of bounded size; the documents pass once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import textbytes as tb
from geoloom.llm.membership import without
from geoloom.llm.settings import configure_texts
from geoloom.session import cut, ship_package

Q = 8
EDITS = 0.08
# Characters of benchmark text that one block, and so one broadcast index, may hold.
BLOCK_CHARS = 4_000_000
_CHUNK = 1 << 20


# Letters and digits, and all bytes of characters beyond ASCII.
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True


def plain(column: pa.Array) -> pa.Array:
    """Lower case, white space as single spaces, null as empty."""
    text = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    return pc.replace_substring_regex(text, r"[\s]+", " ")


class Index(NamedTuple):
    """The distinct q-grams of a block of items and where each occurs."""

    items: list[tuple[object, np.ndarray]]
    flags: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    place: np.ndarray


def budget(n: int, q: int, edits: float) -> int:
    """Edits that an item of ``n`` bytes may have; fewer where the lemma would leave nothing to count."""
    return max(0, min(int(edits * n), (n - q) // q if n >= q else 0))


def short_items(items: list[tuple[object, str]], q: int) -> dict[int, dict[int, list[tuple[object, bytes]]]]:
    """Items shorter than a q-gram, by length and fingerprint."""
    out: dict[int, dict[int, list[tuple[object, bytes]]]] = {}
    for (i, _), text in zip(items, plain(pa.array([t for _, t in items], pa.string())).to_pylist(), strict=True):
        data = text.strip().encode()
        if 0 < len(data) < q:
            mark = int(tb.Fingerprints(np.frombuffer(data, np.uint8)).windows(len(data))[0])
            out.setdefault(len(data), {}).setdefault(mark, []).append((i, data))
    return out


def find_short(data: np.ndarray, offsets: np.ndarray, short: dict[int, dict[int, list[tuple[object, bytes]]]]) -> list[tuple[int, object, int, int]]:
    """(text number, item id, start, end) of short items that stand in the texts unchanged and don't cut a word."""
    out, letter = [], np.zeros(len(data) + 1, bool)
    letter[:-1] = _WORD[data]
    for size, wanted in short.items():
        marks = np.array(list(wanted), np.uint64)
        for at in range(0, len(data), _CHUNK):
            start = at + np.flatnonzero(np.isin(tb.Fingerprints(data[at:at + _CHUNK + size - 1]).windows(size), marks))
            text = np.searchsorted(offsets, start, side="right") - 1
            first, last = start == offsets[text], start + size == offsets[text + 1]
            whole = (start + size <= offsets[text + 1]) & (first | ~letter[start - 1] | ~letter[start]) & (
                last | ~letter[start + size - 1] | ~letter[start + size])
            for s, t in zip(start[whole].tolist(), text[whole].tolist(), strict=True):
                found = data[s:s + size].tobytes()
                mark = int(tb.Fingerprints(data[s:s + size]).windows(size)[0])
                begin = s - int(offsets[t])
                out += [(t, i, begin, begin + size) for i, item in wanted[mark] if item == found]
    return out


def build_index(items: list[tuple[object, str]], q: int) -> Index:
    """Items shorter than a q-gram are left to ``find_short``."""
    texts = plain(pa.array([t for _, t in items], pa.string()))
    texts = [(i, np.frombuffer(t.strip().encode(), np.uint8)) for (i, _), t in zip(items, texts.to_pylist(), strict=True)]
    texts = [(i, t) for i, t in texts if len(t) >= q]
    grams = [tb.Fingerprints(t).windows(q) for _, t in texts]
    every = np.concatenate([*grams, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
    place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])
    order = np.argsort(every, kind="stable")
    found, first = np.unique(every[order], return_index=True)
    flags = np.zeros(1 << 22, bool)
    flags[found >> np.uint64(42)] = True
    return Index(texts, flags, found, np.append(first, len(every)), owner[order], place[order])


def edit_distance(item: np.ndarray, region: np.ndarray, low: int, width: int, most: int) -> tuple[int, int, int]:
    """(edits, start, end) of the best place of ``item`` in ``region``.

    Only diagonals ``low`` to ``low + width - 1`` (region minus item position)
    are followed.  Row by row, a running minimum carries the insertions.
    """
    d = np.arange(width)
    cost = np.where((low + d >= 0) & (low + d <= len(region)), 0, most + 1)
    origin = low + d
    for i, c in enumerate(item):
        at = i + low + d  # region position that each diagonal compares with item[i]
        same = np.ones(width, np.int64)
        ok = (at >= 0) & (at < len(region))
        same[ok] = region[at[ok]] != c
        same[~ok] = most + 1
        take = cost + same
        drop = np.append(cost[1:] + 1, most + 1)  # item[i] is missing in the region
        new, start = np.where(drop < take, drop, take), np.where(drop < take, np.append(origin[1:], 0), origin)
        # An extra region character moves one diagonal up and costs one.
        slope = new - d
        best = np.minimum.accumulate(slope)
        source = np.maximum.accumulate(np.where(slope == best, d, 0))
        cost, origin = best + d, start[source]
        if cost.min() > most:
            return most + 1, 0, 0
    k = int(np.argmin(cost))
    return int(cost[k]), int(origin[k]), int(len(item) + low + k)


def matches(data: np.ndarray, index: Index, q: int, edits: float) -> list[tuple[object, int, int, int]]:
    """(item id, start, end, edits) of the items in one text's bytes; one match for each place."""
    out = []
    for at in range(0, max(len(data) - q + 1, 0), _CHUNK):
        # Chunks of a very long text overlap by more than the longest item.
        reach = max(2 * len(t) for _, t in index.items) if index.items else 0
        out += _chunk_matches(data, at, min(len(data), at + _CHUNK + reach), index, q, edits)
    return sorted(set(out), key=lambda m: (m[1], m[2], str(m[0])))


def _chunk_matches(data, at, end, index, q, edits):
    grams = tb.Fingerprints(data[at:end]).windows(q)
    return _band_matches(data, at, np.flatnonzero(index.flags[grams >> np.uint64(42)]), grams, index, q, edits)


def _band_matches(data, at, hit, grams, index, q, edits):
    """Count the hits (positions whose gram may be in the index) by diagonal band and verify full bands."""
    if not len(hit):
        return []
    spot = np.minimum(np.searchsorted(index.grams, grams[hit]), len(index.grams) - 1)
    real = index.grams[spot] == grams[hit]
    hit, spot = hit[real], spot[real]
    n = index.first[spot + 1] - index.first[spot]
    entry = np.repeat(index.first[spot], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    where, owner, place = np.repeat(hit, n) + at, index.owner[entry], index.place[entry]
    out = []
    order = np.argsort(owner, kind="stable")
    bounds = np.flatnonzero(np.diff(owner[order], prepend=-1, append=-1))
    for a, z in zip(bounds[:-1], bounds[1:], strict=True):
        name, item = index.items[owner[order[a]]]
        most = budget(len(item), q, edits)
        need = len(item) - q + 1 - q * most
        if z - a < need:
            continue
        of = order[a:z]
        diagonal, half = where[of] - place[of], most + 1
        band = np.concatenate((diagonal // half, diagonal // half - 1))  # each band covers two halves
        pair = np.unique(np.stack((band, np.tile(place[of], 2))), axis=1)  # an item gram counts once for each band
        bands, votes = np.unique(pair[0], return_counts=True)
        taken = -1
        for b in bands[votes >= need].tolist():
            low = b * half
            begin, stop = max(0, low), min(len(data), low + 2 * half + len(item))
            exact = data[begin:stop].tobytes().find(item.tobytes())
            found, s, e = ((0, exact, exact + len(item)) if exact >= 0
                           else edit_distance(item, data[begin:stop], low - begin, 2 * half, most))
            if found <= most and begin + s >= taken:
                out.append((name, begin + s, begin + e, found))
                taken = begin + e
    return out


def _search(index: Index, short: dict, q: int, edits: float, id_type: pa.DataType):
    shortest = min((len(t) - q + 1 - q * budget(len(t), q, edits) for _, t in index.items), default=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_pylist(), []
            data, off = tb.utf8(plain(batch.column(1)))
            for a, z in tb.runs(off, _CHUNK):
                if short:
                    found += [(ids[a + t], i, s, e, 0) for t, i, s, e in find_short(data[off[a]:off[z]], off[a:z + 1] - off[a], short)]
                if z == a + 1 and off[z] - off[a] > _CHUNK:
                    found += [(ids[a], *m) for m in matches(data[off[a]:off[z]], index, q, edits)]
                    continue
                part, cuts = data[off[a]:off[z]], off[a:z + 1] - off[a]
                grams = tb.Fingerprints(part).windows(q)
                hit = np.flatnonzero(index.flags[grams >> np.uint64(42)])
                limits = np.searchsorted(hit, cuts)
                for i in np.flatnonzero(np.diff(limits) >= shortest).tolist():
                    text = part[cuts[i]:cuts[i + 1]]
                    own = hit[limits[i]:limits[i + 1]] - cuts[i]
                    own = own[own <= len(text) - q]
                    found += [(ids[a + i], *m) for m in
                              _band_matches(text, 0, own, grams[cuts[i]:cuts[i + 1]], index, q, edits)]
            columns = list(zip(*found, strict=True)) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.column(0).type), pa.array(columns[1], id_type), *(pa.array(c, pa.int64()) for c in columns[2:])],
                ["id", "item", "start", "end", "edits"])
    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_id: str = "item_id", item_text: str = "text", q: int = Q, edits: float = EDITS) -> DataFrame:
    """(id, item, start_byte, end_byte, edits): one row for each place in a document where an item occurs.

    Items shorter than a q-gram have to stand there unchanged, as whole words.
    Positions are bytes of the lower-cased text with single spaces.  Null and
    empty texts match nothing; equal items each give their own rows.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where("length(trim(text)) > 0")
    chars = items.agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-2 * chars // BLOCK_CHARS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]
    out = None
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).toPandas()
        rows = list(block.itertuples(index=False, name=None))
        found = texts.mapInArrow(_search(build_index(rows, q), short_items(rows, q), q, edits, pa.int64()), f"id {kind}, item long, start long, end long, edits long")
        out = found if out is None else out.union(found)
    return out.toDF(id_col, item_id, "start_byte", "end_byte", "edits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with the columns of ``docs``."""
    found = find_benchmark_passages(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return without(docs, id_col, cut(found))


def benchmark_passages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark passage in the documents."""
    configure_texts(spark)
    return find_benchmark_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                   spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
