"""Dense statistics of texts, computed for a whole batch at once from UTF-8 bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from geoloom.llm import textbytes as tb


class Terms(NamedTuple):
    """The words of a batch: runs of ASCII letters, digits and non-ASCII characters, in lower case."""

    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray  # text of each word
    prints: tb.Fingerprints
    counts: np.ndarray  # words of each text


def terms(data: np.ndarray, offsets: np.ndarray) -> Terms:
    """Split a batch into words; punctuation and symbols end a word."""
    low = tb.fold_case(data)
    wordlike = ((low >= 97) & (low <= 122)) | (low >= 128) | ((low >= 48) & (low <= 57))
    start, end, counts = tb.words(np.where(wordlike, low, np.uint8(32)), offsets)
    return Terms(start, end, np.repeat(np.arange(len(counts)), counts), tb.Fingerprints(low), counts)


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a value per byte over each text."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(np.float64)


def by_owner(values: np.ndarray, t: Terms) -> np.ndarray:
    """Sum of a value per word over each text."""
    return np.bincount(t.owner, values, len(t.counts))


STATISTICS = ("log_bytes", "log_words", "word_length", "upper", "digits", "symbols", "stops", "commas", "shouts", "bars",
              "spaces", "non_ascii", "distinct_words", "repeated_neighbours", "lines", "long_words")


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS for each text; an empty text has zeros."""
    n = np.diff(offsets).astype(np.float64)
    each, t = np.maximum(n, 1), terms(data, offsets)
    words = np.maximum(t.counts, 1)
    hashes = t.prints.spans(t.start, t.end)
    length = t.end - t.start
    space = (data == 32) | ((data >= 9) & (data <= 13))
    letter = ((data >= 97) & (data <= 122)) | ((data >= 65) & (data <= 90)) | (data >= 128)
    digit = (data >= 48) & (data <= 57)
    kinds = [(data >= 65) & (data <= 90), digit, ~(space | letter | digit), data == 46, data == 44, data == 33, data == 124,
             space, data >= 128]
    shares = [per_text(k, offsets) / each for k in kinds]
    # Distinct words: first of its equals after sorting by text and word.
    order = np.lexsort((hashes, t.owner))
    h, o = hashes[order], t.owner[order]
    fresh = np.ones(len(h))
    fresh[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    same = np.zeros(len(hashes))
    same[1:] = (hashes[1:] == hashes[:-1]) & (t.owner[1:] == t.owner[:-1])
    return np.column_stack([
        np.log1p(n), np.log1p(t.counts), by_owner(length, t) / words, *shares, np.bincount(o, fresh, len(words)) / words,
        by_owner(same, t) / words, per_text(data == 10, offsets) / each, by_owner(length > 15, t) / words])
