"""Byte-level BPE encoding and decoding through one global table of distinct words.

A corpus has far fewer distinct words than words.  So every block of documents
sends each of its distinct pre-tokens once, to the task that the pre-token's
hash names.  That task encodes every distinct pre-token once for the whole
corpus and returns the ids to the blocks.  The block's own word order, kept as
positions into its list of distinct pre-tokens, then puts the ids of each
document back together.  Decoding joins ids with the table of token bytes.

The documents are read twice (words, then word order), so they must come from
stored data, or from a plan that gives the same rows in the same order again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import textbytes as tb
from geoloom.llm.settings import configure_texts
from geoloom.session import ship_package

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text bytes of one block of documents, and of the corpus for each word task.
BLOCK_BYTES, WORD_TASK_BYTES = 6 << 20, 24 << 20
RANKS = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a .tiktoken file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, pa.DictionaryArray]]:
    """Blocks of documents: a name made of their ids and texts, the ids, pre-tokens per document, and all pre-tokens in order."""
    find = regex.compile(SPLIT).findall

    def pack(ids, counts, words):
        ids = pa.concat_arrays(ids)
        counts, coded = np.array(counts, np.int64), pa.chunked_array(words).combine_chunks().dictionary_encode()
        name = hashlib.blake2b(np.ascontiguousarray(ids.to_numpy(zero_copy_only=False)).tobytes(), digest_size=12)
        for part in (counts.tobytes(), coded.indices.to_numpy(zero_copy_only=False).tobytes(), "\n".join(coded.dictionary.to_pylist()).encode()):
            name.update(part)
        return name.hexdigest(), ids, counts, coded

    ids, counts, words, held = [], [], [], 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        at = 0
        while at < len(batch):
            stop = at + max(1, int(np.searchsorted(np.cumsum(sizes[at:]), 1 << 19, side="right")))
            found = [find(t) if t else [] for t in batch.column(1).slice(at, stop - at).to_pylist()]
            ids.append(batch.column(0).slice(at, stop - at))
            counts += [len(f) for f in found]
            words.append(pa.array([w for f in found for w in f], pa.large_string()))
            held += int(sizes[at:stop].sum())
            at = stop
            if held >= BLOCK_BYTES:
                yield pack(ids, counts, words)
                ids, counts, words, held = [], [], [], 0
    if ids:
        yield pack(ids, counts, words)


def _by_task(words: pa.DictionaryArray, tasks: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct pre-tokens, the task of each, and their order by task."""
    distinct = [w.encode() for w in words.dictionary.to_pylist()]
    task = np.fromiter((zlib.crc32(w) % tasks for w in distinct), np.int64, len(distinct))
    return distinct, task, np.argsort(task, kind="stable")


def _send_words(tasks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, _, words in _blocks(batches):
            distinct, task, order = _by_task(words, tasks)
            cuts, rows = np.searchsorted(task[order], np.arange(tasks + 1)), []
            for t in range(tasks):
                own = [distinct[i] for i in order[cuts[t]:cuts[t + 1]]]
                if own:
                    sizes = np.array([len(w) for w in own], np.int32).tobytes()
                    rows.append((t, name, len(own), zstandard.compress(sizes + b"".join(own))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                    zip(*rows, strict=True), (pa.int32(), pa.string(), pa.int32(), pa.binary()), strict=True)],
                    ["task", "block", "n", "words"])
    return run


def _encode_words(ranks: dict[bytes, int]):
    def run(group: pa.Table) -> pa.Table:
        """Encode the distinct pre-tokens of one task; return to each block the ids of those it sent."""
        encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        known: dict[bytes, list[int]] = {}
        out = []
        for n, packed in zip(group["n"].to_pylist(), group["words"].to_pylist(), strict=True):
            raw, ids, at = zstandard.decompress(packed), [], 4 * n
            for size in np.frombuffer(raw, np.int32, n).tolist():
                word = raw[at:at + size]
                at += size
                if (got := known.get(word)) is None:
                    got = known[word] = encode(word.decode())
                ids.append(got)
            sizes = np.fromiter(map(len, ids), np.int32, n)
            out.append(zstandard.compress(sizes.tobytes() + np.array([i for own in ids for i in own], np.int32).tobytes()))
        return pa.table({"task": group["task"], "block": group["block"], "n": group["n"], "ids": pa.array(out, pa.binary())})
    return run


def _send_order(tasks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, ids, counts, words in _blocks(batches):
            _, _, order = _by_task(words, tasks)
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order), dtype=np.int32)
            # Byte planes compress better than whole numbers: the high bytes hardly change.
            planes = rank[words.indices.to_numpy(zero_copy_only=False)].view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([counts.tolist()], pa.list_(pa.int64())),
                 pa.array([zstandard.compress(planes)], pa.binary())], ["block", "doc_ids", "counts", "word_order"])
    return run


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The slices [start, start + size) of ``values`` one after the other."""
    ends = np.cumsum(size)
    step = np.ones(int(ends[-1]) if len(ends) else 0, np.int64)
    some = np.flatnonzero(size)
    if not len(some):
        return values[:0]
    first = (ends - size)[some]
    step[first] = start[some]
    step[first[1:]] -= (start + size)[some][:-1] - 1
    return values[np.cumsum(step)]


def _reassemble(finish):
    def run(blocks: pa.Table, words: pa.Table) -> pa.Table:
        """One block's documents with their ids, which ``finish`` turns into rows.

        Blocks of the same documents and texts come together and need one copy of their words.
        """
        own = dict(zip(words["task"].to_pylist(), zip(words["n"].to_pylist(), words["ids"].to_pylist(), strict=True), strict=True))
        parts = [(t, n, zstandard.decompress(x)) for t, (n, x) in sorted(own.items())]
        size = np.concatenate([np.frombuffer(x, np.int32, n) for _, n, x in parts] or [np.zeros(0, np.int32)])
        ids = np.concatenate([np.frombuffer(x, np.int32, -1, 4 * n) for _, n, x in parts] or [np.zeros(0, np.int32)])
        start = np.cumsum(size) - size
        done = []
        for row in range(len(blocks)):
            order = np.frombuffer(zstandard.decompress(blocks["word_order"][row].as_py()), np.uint8)
            order = np.ascontiguousarray(order.reshape(4, -1).T).view(np.int32).ravel()
            ends = np.concatenate(([0], np.cumsum(size[order])))[np.cumsum(blocks["counts"][row].as_py())]
            done.append(finish(blocks["doc_ids"][row].values, np.concatenate(([0], ends)), gather(ids, start[order], size[order])))
        return pa.concat_tables(done)
    return run


def _id_lists(doc_ids: pa.Array, ends: np.ndarray, values: np.ndarray) -> pa.Table:
    return pa.table({"id": doc_ids, "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))})


def _encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str, text_col: str, finish, shape: str) -> DataFrame:
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = max(8, -(-total // WORD_TASK_BYTES))
    words = (texts.mapInArrow(_send_words(tasks), "task int, block string, n int, words binary")
             .groupBy("task").applyInArrow(_encode_words(ranks), "task int, block string, n int, ids binary"))
    order = texts.mapInArrow(_send_order(tasks), "block string, doc_ids array<long>, counts array<long>, word_order binary")
    return (order.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(_reassemble(finish), shape)
            .withColumnRenamed("id", id_col))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the token ids of every document, as an array of ints.

    Null and empty texts have no ids.  Ids of documents are integers; rows that
    repeat one are encoded each on their own.  ``ranks`` is a vocabulary, whose
    size doesn't depend on the documents.
    """
    return _encode(docs, ranks, id_col, text_col, _id_lists, "id long, ids array<int>")


class TokenBytes:
    """The table that decoding joins ids with: the bytes of every token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size

    def join(self, ids: np.ndarray) -> bytes:
        """The text of some ids."""
        return gather(self.data, self.start[ids], self.size[ids]).tobytes()


def _token_lists(column: pa.Array) -> Iterator[np.ndarray]:
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[a:z] for a, z in zip(offsets[:-1], offsets[1:], strict=True))


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id") -> DataFrame:
    """(id, text): the UTF-8 bytes that the ids of every row stand for; no ids give empty bytes."""
    ship_package(encoded.sparkSession)
    table = TokenBytes(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([table.join(ids) for ids in _token_lists(batch.column(1))], pa.binary())], ["id", "text"])

    kind = dict(encoded.dtypes)[id_col]
    return encoded.select(id_col, "ids").mapInArrow(run, f"id {kind}, text binary").withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids, ids_sha256, decoded_sha256) of every document.

    The digests are of the ids (little-endian, 32 bits each) and of the bytes
    that the ids decode to.
    """
    table = TokenBytes(ranks)

    def digests(doc_ids: pa.Array, ends: np.ndarray, values: np.ndarray) -> pa.Table:
        each = [values[a:z] for a, z in zip(ends[:-1], ends[1:], strict=True)]
        return (_id_lists(doc_ids, ends, values)
                .append_column("n_tokens", pa.array(np.diff(ends)))
                .append_column("ids_sha256", pa.array([hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in each], pa.string()))
                .append_column("decoded_sha256", pa.array([hashlib.sha256(table.join(ids)).hexdigest() for ids in each], pa.string()))
                .select(["id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"]))

    return _encode(docs, ranks, id_col, text_col, digests,
                   "id long, n_tokens long, ids array<int>, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip_query(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests; ``tokenizers`` defaults to TOKENIZER_DIR."""
    configure_texts(spark)
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
    return round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks).drop("ids")
