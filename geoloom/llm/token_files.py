"""Files of token ids, compressed by a Re-Pair grammar and readable in any order.

Documents are encoded, put in ascending order of their ids and packed into
shards of consecutive documents.  In each shard, frequent pairs of symbols are
replaced by new symbols, again and again.  A shard stores what is left of the
sequence, the rules, and how many ids each rule stands for.  Running sums of
these lengths say which symbols hold a document, so that one document can be
read without expanding the rest.

A shard is one row of a Parquet table, so the files lie wherever Spark can write.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoloom.llm import textbytes as tb
from geoloom.llm.bpe import gather
from geoloom.llm.settings import configure_texts
from geoloom.session import checkpoint_dir, cut, ship_package

VOCABULARY, END = "word_bpe_49k.json", 2
# Ids in one shard (a longer document has a shard of its own), and uses that make a rule worth its place.
SHARD_IDS, LEAST_USES = 1 << 21, 8
# Distinct words whose ids a task remembers, and bytes of text that it splits at a time.
_REMEMBERED, _CHUNK = 1 << 20, 1 << 22
_SLOTS = (1 << 21) - 1
# A character that stands between words which are encoded together.
_MARK = "\x01"
_BLANK = np.arange(256, dtype=np.uint8)
_BLANK[[9, 10, 13]] = 32
_STOP = np.zeros(256, bool)
_STOP[list(b",.;:!?")] = True


@functools.lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary)


class WordIds:
    """Token ids of words.  Each distinct word goes through the tokenizer once.

    Words end at blanks and at stops after letters.  The tokenizer always begins
    a new piece there, so the ids of a text are those of its words in a row.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = _tokenizer(vocabulary)
        self.model = self.tokenizer.model  # asking for it is slow
        (self.mark,) = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        # Most vocabularies take a word of plain letters as one piece, which needs no splitting.
        self.direct = all(self._piece(w) == self.tokenizer.encode(w, add_special_tokens=False).ids for w in ("a", "its", "zebra", "qwrtzp"))
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {"": 0}
        self.ids, self.used = np.zeros(1 << 16, np.int64), 0
        self.start, self.size = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def _piece(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(word)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words: those of plain letters one by one, others together with a mark of one known id between them."""
        letters, plain, marked = [], [], []
        for w in words:
            bare = w.lstrip(" ")
            (marked if _MARK in w else letters if self.direct and bare.isascii() and bare.isalpha() else plain).append(w)
        words = plain + marked + letters
        flat = np.array(self.tokenizer.encode(f" {_MARK} ".join([*plain, ""]), add_special_tokens=False).ids, np.int64)
        ends = np.flatnonzero(flat == self.mark)
        odd = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in marked] + [self._piece(w.lstrip(" ")) for w in letters]
        size = np.concatenate((np.diff(ends, prepend=-1) - 1, np.fromiter(map(len, odd), np.int64, len(odd))))
        flat = np.concatenate((flat[flat != self.mark], np.array([i for ids in odd for i in ids], np.int64)))
        first = len(self.number)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        while first + len(words) > len(self.size):
            self.start, self.size = (np.concatenate((x, np.zeros_like(x))) for x in (self.start, self.size))
        self.ids[self.used:self.used + len(flat)] = flat
        self.size[first:first + len(words)] = size
        self.start[first:first + len(words)] = self.used + np.cumsum(size) - size
        self.used += len(flat)
        self.number.update(zip(words, range(first, first + len(words)), strict=True))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts in a row, and where each text's ids end."""
        if len(self.number) > _REMEMBERED:
            self.forget()
        # The tokenizer ignores case.  A letter before a combining mark is left to it.
        plain = _BLANK[data]
        plain[:-1] += ((plain[:-1] >= 65) & (plain[:-1] <= 90) & (data[1:] < 128)).astype(np.uint8) << 5
        blank, letter = plain == 32, (plain >= 97) & (plain <= 122)
        first = np.zeros(len(plain) + 1, bool)
        first[1:-1] = (blank[1:] & ~blank[:-1]) | (_STOP[plain[1:]] & letter[:-1])
        first[offsets] = True
        cuts = np.flatnonzero(first)
        words = pa.LargeStringArray.from_buffers(max(0, len(cuts) - 1), pa.py_buffer(cuts), pa.py_buffer(plain)).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.number.get, distinct))
        if new := [w for w, n in zip(distinct, known, strict=True) if n is None]:
            self._learn(new)
            known = [self.number[w] if n is None else n for w, n in zip(distinct, known, strict=True)]
        numbers = np.array(known, np.int64)[words.indices.to_numpy()]
        size = self.size[numbers]
        ends = np.concatenate(([0], np.cumsum(size)))[np.searchsorted(cuts, offsets[1:])]
        return gather(self.ids, self.start[numbers], size), ends


@functools.lru_cache(maxsize=1)
def _known_words(vocabulary: str) -> WordIds:
    """Kept for all tasks of a worker process."""
    return WordIds(vocabulary)


def _encode(vocabulary: str, end: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _known_words(vocabulary)
        for batch in batches:
            data, off = tb.utf8(batch.column(1))
            for a, z in tb.runs(off, _CHUNK):
                ids, ends = words.encode(data[off[a]:off[z]], off[a:z + 1] - off[a])
                with_end = np.insert(ids, ends, end).astype(kind)
                cuts = np.concatenate(([0], ends + np.arange(1, z - a + 1))) * with_end.itemsize
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), z - a, [None, pa.py_buffer(cuts), pa.py_buffer(with_end)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, z - a), packed.cast(pa.binary())], ["id", "ids"])
    return run


class Grammar(NamedTuple):
    """Symbols below ``first`` are ids; symbol ``first + i`` stands for the two symbols of rule i."""

    symbols: np.ndarray
    rules: np.ndarray
    first: int

    def lengths(self) -> np.ndarray:
        """How many ids each rule stands for."""
        out: list[int] = []
        for a, b in self.rules.tolist():
            out.append(sum(1 if x < self.first else out[x - self.first] for x in (a, b)))
        return np.array(out, np.int64)


def _replace_pairs(symbols: np.ndarray, new: int, room: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace the most frequent pairs by symbols from ``new`` on; return the shorter sequence and the rules."""
    nothing = symbols, np.zeros((0, 2), np.int64)
    if len(symbols) < 2 or room <= 0:
        return nothing
    # Counts by hash are never too low, so only pairs of well-filled slots are counted exactly.
    slot = ((symbols[:-1] * 0x9E3779B1 + symbols[1:] * 0x85EBCA77) >> 12) & _SLOTS
    filled = np.bincount(slot, minlength=_SLOTS + 1)
    enough = max(least, int(filled.max()) // 4)
    at = np.flatnonzero((filled >= enough)[slot])
    pairs = symbols[at] << 32 | symbols[at + 1]
    wanted, number, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    often = np.flatnonzero(counts >= enough)
    often = often[np.argsort(-counts[often], kind="stable")][:room]
    rank = np.zeros(len(wanted), np.int64)
    rank[often] = len(often) - np.arange(len(often))
    here = rank[number]
    at, here = at[here > 0], here[here > 0]
    # Of overlapping pairs the most frequent wins; in a row of equal symbols every second one does.
    touch = np.diff(at, prepend=-2, append=-2) == 1
    before = np.where(touch[:-1], np.concatenate(([0], here[:-1])), 0)
    after = np.where(touch[1:], np.concatenate((here[1:], [0])), 0)
    index = np.arange(len(here))
    offset = index - np.maximum.accumulate(np.where(here != before, index, 0))
    taken = (offset % 2 == 0) & ((offset > 0) | (here > before)) & (here >= after)
    uses = np.bincount(here[taken], minlength=len(often) + 1)
    kept = np.flatnonzero(uses >= least)[::-1]
    if not len(kept):
        return nothing
    symbol_of = np.zeros(len(uses), np.int64)
    symbol_of[kept] = new + np.arange(len(kept))
    done = taken & (symbol_of[here] > 0)
    out, stay = symbols.copy(), np.ones(len(symbols), bool)
    out[at[done]], stay[at[done] + 1] = symbol_of[here[done]], False
    pair = wanted[often[len(often) - kept]]
    return out[stay], np.column_stack((pair >> 32, pair & 0xFFFFFFFF))


def compress(ids: np.ndarray, first: int, most: int, least: int = LEAST_USES) -> Grammar:
    """A grammar of the ids, which are below ``first``; its symbols stay below ``most``.

    It is done when a pass over the sequence shortens it by less than a hundredth.
    """
    symbols, rules, new, before = ids.astype(np.int64), [np.zeros((0, 2), np.int64)], first, 2 * len(ids)
    while 100 * (before - len(symbols)) > before:
        before = len(symbols)
        symbols, found = _replace_pairs(symbols, new, most - new, least)
        rules.append(found)
        new += len(found)
    return Grammar(symbols, np.concatenate(rules), first)


class Expander:
    """What each symbol of a shard stands for."""

    def __init__(self, rules: np.ndarray, lengths: np.ndarray, first: int) -> None:
        self.size = np.concatenate((np.ones(first, np.int64), lengths))
        self.start = np.cumsum(self.size) - self.size
        self.ids = np.arange(int(self.size.sum()))
        start, size = self.start.tolist(), self.size.tolist()
        for s, (a, b) in enumerate(rules.tolist(), first):
            at, middle = start[s], start[s] + size[a]
            self.ids[at:middle] = self.ids[start[a]:start[a] + size[a]]
            self.ids[middle:at + size[s]] = self.ids[start[b]:start[b] + size[b]]

    def all(self, symbols: np.ndarray) -> np.ndarray:
        return gather(self.ids, self.start[symbols], self.size[symbols])

    def some(self, symbols: np.ndarray, ends: np.ndarray, a: int, z: int) -> np.ndarray:
        """Ids ``a`` to ``z`` of the shard; ``ends`` are the running sums of the symbols' lengths."""
        low, high = np.searchsorted(ends, a, side="right"), np.searchsorted(ends, z) + 1
        before = int(ends[low - 1]) if low else 0
        return self.all(symbols[low:high])[a - before:z - before]


SHARD = ("part int, part_start long, n_ids long, first_id long, last_id long, first_rule int, doc_ids array<long>, ends array<long>, "
         "symbols binary, rules binary, lengths binary")


def _pack(kind: str, first: int, shard_ids: int):
    """Documents in order to shards."""
    most = np.iinfo(kind).max + 1

    def shard(part: int, start: int, doc_ids: list[pa.Array], parts: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        ids, names, ends = np.concatenate(parts), pa.concat_arrays(doc_ids), np.cumsum(np.concatenate(sizes))
        g = compress(ids, first, most)
        known = pc.min_max(names)
        row = [part, start, len(ids), known["min"].as_py(), known["max"].as_py(), first, names.to_pylist(), ends.tolist(),
               g.symbols.astype(kind).tobytes(), g.rules.astype(kind).tobytes(), g.lengths().astype("<u4").tobytes()]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                 pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], [c.split()[0] for c in SHARD.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, sizes = [], [], []
        for batch in batches:
            data, off = tb.utf8(batch.column(1))
            ids, off = data.view(kind), off // np.dtype(kind).itemsize
            for a, z in tb.runs(off, shard_ids):
                if held and held + off[z] - off[a] > shard_ids:
                    yield shard(part, start, doc_ids, parts, sizes)
                    start, held, doc_ids, parts, sizes = start + held, 0, [], [], []
                doc_ids.append(batch.column(0).slice(a, z - a))
                parts.append(ids[off[a]:off[z]].copy())
                sizes.append(np.diff(off[a:z + 1]))
                held += int(off[z] - off[a])
        if doc_ids:
            yield shard(part, start, doc_ids, parts, sizes)
    return run


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end: int = END, id_col: str = "doc_id", text_col: str = "text",
                      shard_ids: int = SHARD_IDS) -> None:
    """Write the ids of all documents to a new folder, in ascending order of the documents' ids.

    ``vocabulary`` is the text of a tokenizer's JSON file; ``end`` is added after
    every document, so null and empty texts have that id alone.  Ids of documents
    are integers; rows that repeat one are each written, and a null id comes first.
    """
    ship_package(docs.sparkSession)
    first = max(_tokenizer(vocabulary).get_vocab_size(), end + 1)
    kind = "<u2" if first < 1 << 16 else "<u4"
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    encoded = cut(texts.mapInArrow(_encode(vocabulary, end, kind), "id long, ids binary"))
    # The second column deals out rows that repeat an id.
    (encoded.repartitionByRange("id", F.xxhash64("ids")).sortWithinPartitions("id", F.xxhash64("ids"))
     .mapInArrow(_pack(kind, first, shard_ids), SHARD).write.option("compression", "zstd").parquet(path))


def _unpack(starts: dict[int, int], wanted: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            kind = "<u2" if row["first_rule"] < 1 << 16 else "<u4"
            symbols = np.frombuffer(row["symbols"], kind).astype(np.int64)
            rules = np.frombuffer(row["rules"], kind).astype(np.int64).reshape(-1, 2)
            table = Expander(rules, np.frombuffer(row["lengths"], "<u4").astype(np.int64), row["first_rule"])
            names, ends = pa.array(row["doc_ids"], pa.int64()), np.array(row["ends"], np.int64)
            begin = np.concatenate(([0], ends[:-1]))
            if wanted is None:
                ids = table.all(symbols)
            else:
                own = np.flatnonzero(pc.is_in(names, pa.array(wanted, pa.int64())).to_numpy(zero_copy_only=False))
                sums = np.cumsum(table.size[symbols])
                ids = np.concatenate([np.zeros(0, np.int64), *(table.some(symbols, sums, begin[i], ends[i]) for i in own)])
                names, begin, ends = names.take(pa.array(own)), begin[own], ends[own]
            data, cuts = ids.astype("<u4"), np.concatenate(([0], np.cumsum(ends - begin))) * 4
            for a, z in tb.runs(cuts, _CHUNK):
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), z - a, [
                    None, pa.py_buffer(cuts[a:z + 1] - cuts[a]), pa.py_buffer(data[cuts[a] // 4:cuts[z] // 4])])
                yield pa.RecordBatch.from_arrays(
                    [names.slice(a, z - a), pa.array(begin[a:z] + row["part_start"] + starts[row["part"]]), pa.array((ends - begin)[a:z]),
                     packed.cast(pa.binary())], ["id", "start", "n_tokens", "ids"])
    return run


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids) of the documents, or of those in ``doc_ids``, of which only the shards concerned are read.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian 32-bit integers.  Unknown documents give no row.
    """
    ship_package(spark)
    shards = spark.read.parquet(path)
    # One number for each file that was written.
    sizes, starts, before = {r["part"]: r["n"] for r in shards.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}, {}, 0
    for part in sorted(sizes):
        starts[part], before = before, before + sizes[part]
    wanted = None
    if doc_ids is not None:
        wanted = np.array(sorted(doc_ids), np.int64)
        shards = shards.where(F.exists(F.lit(wanted.tolist()) if len(wanted) else F.array().cast("array<long>"),
                                       lambda i: (i >= F.col("first_id")) & (i <= F.col("last_id"))))
    return shards.mapInArrow(_unpack(starts, wanted), "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def token_files_query(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of every document, read the files back and return place, number and checksum of the ids."""
    configure_texts(spark)
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        vocabulary = f.read()
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, vocabulary)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
