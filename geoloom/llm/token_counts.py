"""Token counts by greedy longest match, in time linear in the text.

A word is cut into vocabulary pieces from the left, each as long as possible.
The vocabulary is a trie.  Every node has a failure link: the node to go on
from when the next symbol has no edge, and the number of pieces that are
complete by then.  So each symbol is read once, no piece is built, and nothing
is tried again.

The last letter of a word is a symbol of its own, since pieces that end a word
are distinct from equal pieces within one.  Words repeat a lot, so a task
counts each word once while its table of words has room.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.settings import configure_texts
from geoloom.session import ship_package

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Words whose count a task remembers, and the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 64


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_pieces(path: str, word_end: str = WORD_END) -> list[tuple[int, ...]]:
    """The pieces of a tokenizer file as symbols: a byte, or 256 more for the last byte of a word."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    letters, out = _byte_letters(), []
    for piece in vocabulary:
        ends = piece.endswith(word_end) and piece != word_end
        text = piece[:-len(word_end)] if ends else piece
        if text and all(c in letters for c in text):
            symbols = [letters[c] for c in text]
            out.append((*symbols[:-1], symbols[-1] + 256 * ends))
    return out


class Automaton:
    """The trie of a vocabulary with failure links and popped piece counts."""

    SYMBOLS = 512

    def __init__(self, pieces: list[tuple[int, ...]]) -> None:
        self.edges: dict[int, int] = {}
        ends, size = set(), 1
        for piece in pieces:
            node = 0
            for symbol in piece:
                key = node * self.SYMBOLS + symbol
                if key not in self.edges:
                    self.edges[key] = size
                    size += 1
                node = self.edges[key]
            ends.add(node)
        below: dict[int, list[tuple[int, int]]] = {}
        for key, child in self.edges.items():
            below.setdefault(key // self.SYMBOLS, []).append((key % self.SYMBOLS, child))
        # Where to go on after the longest pieces of the node's string, and how many those are; -1: no such cut.
        self.link, self.popped = [-1] * size, [0] * size
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for symbol, node in below.get(parent, ()):
                if node in ends:
                    self.link[node], self.popped[node] = 0, 1
                else:
                    at, pieces_done = self.link[parent], self.popped[parent]
                    while at >= 0 and at * self.SYMBOLS + symbol not in self.edges:
                        pieces_done += self.popped[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[node], self.popped[node] = self.edges[at * self.SYMBOLS + symbol], pieces_done
                waiting.append(node)

    def count(self, word: bytes) -> int:
        """Pieces of a word; a word that the vocabulary can't spell is one unknown piece."""
        edges, link, popped, node, n = self.edges, self.link, self.popped, 0, 0
        last = len(word) - 1
        for i, symbol in enumerate(word):
            if i == last:
                symbol += 256
            while (to := edges.get(node * 512 + symbol)) is None:
                n += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = to
        while node > 0:
            n += popped[node]
            node = link[node]
        return n if node == 0 else 1


def count_tokens(docs: DataFrame, pieces: list[tuple[int, ...]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_tokens) of every document; null and empty texts have none.

    Texts are normalised (NFC) and lower-cased.  A word is a run of letters, a
    single digit, or a run of other characters.
    """
    ship_package(docs.sparkSession)
    automaton, kind = docs.sparkSession.sparkContext.broadcast(Automaton(pieces)), dict(docs.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, count, known = regex.compile(SPLIT).findall, automaton.value.count, {}
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words, total = find(unicodedata.normalize("NFC", text.as_py() or "").lower()), 0
                for word in words:
                    n = known.get(word)
                    if n is None:
                        n = count(word.encode())
                        if len(known) < REMEMBERED and len(word) <= REMEMBERED_LENGTH:
                            known[word] = n
                    total += n
                n_words.append(len(words))
                n_tokens.append(total)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                                             ["id", "n_words", "n_tokens"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)


def token_counts_query(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Word-piece counts of every document; ``tokenizers`` defaults to TOKENIZER_DIR."""
    configure_texts(spark)
    pieces = read_pieces(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), pieces)
