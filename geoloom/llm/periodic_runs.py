"""Periodic runs of words: stretches that repeat themselves with some period.

A run is a maximal stretch of words in which words q apart are equal, q is the
smallest such distance, and the stretch is at least two periods long.  All runs
are found, in time that hardly grows with the period:

* Smallest periods are tried one by one.
* For longer ones, positions are selected at dyadic scales t = 2, 4, 8, ...: a
  position belongs to the synchronising set of scale t if the smallest hash of
  the t-word windows that begin in [i, i + t] is that of i or of i + t.  The next
  2t words alone decide this, so equal contexts are selected alike.  In a run of
  period q (3t <= q < 6t) a selected position recurs q words later, so pairs of
  equal contexts propose its period.
* Windows with a period of at most t / 3 don't count, or they would all be
  selected.  The runs that cause them are known from smaller scales.  Where two
  such runs of the same period meet, they can form runs of longer periods, whose
  periods their phases give.
* Each proposed period is checked word by word in the text it comes from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import textbytes as tb
from geoloom.llm.settings import configure_texts
from geoloom.session import ship_package

MIN_WORDS = 12
_CHUNK = 1 << 20
_SMALL = 5  # periods that are tried one by one
_STEP = np.uint64(0x9E3779B97F4A7C15)


def stretches(x: np.ndarray, q: int) -> np.ndarray:
    """Rows (start, end, q): maximal stretches of at least two periods in which words q apart are equal."""
    if len(x) < 2 * q:
        return np.zeros((0, 3), np.int64)
    same = np.zeros(len(x) - q + 2, np.int8)
    same[1:-1] = x[q:] == x[:-q]
    edge = np.flatnonzero(same[1:] != same[:-1])
    start, end = edge[::2], edge[1::2] + q
    long = end - start >= 2 * q
    return np.column_stack((start[long], end[long], np.full(long.sum(), q)))


def smallest(runs: np.ndarray) -> np.ndarray:
    """Of stretches with the same start and end, the one with the smallest period; in order."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` consecutive ones."""
    out, have = x, 1
    while have < width:
        step = min(have, width - have)
        out, have = np.minimum(out[:-step], out[step:]), have + step
    return out


def synchronising_set(windows: np.ndarray, t: int, periodic: np.ndarray) -> np.ndarray:
    """Selected positions, from the hashes of all t-word windows and a mark for windows of small periods."""
    value = np.where(periodic, np.uint64(2**64 - 1), windows)
    if len(value) <= t:
        return np.zeros(0, np.int64)
    least = _sliding_minimum(value, t + 1)
    return np.flatnonzero((least != np.uint64(2**64 - 1)) & ((value[:len(least)] == least) | (value[t:] == least)))


def _covered(n: int, runs: np.ndarray, t: int) -> np.ndarray:
    """Marks the t-word windows that lie in a run with a period of at most t / 3."""
    some = runs[(3 * runs[:, 2] <= t) & (runs[:, 1] - runs[:, 0] >= t)]
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, some[:, 0], 1)
    np.add.at(change, some[:, 1] - t + 1, -1)
    return np.cumsum(change)[:n] > 0


def _proposals(x: np.ndarray, windows: np.ndarray, t: int, runs: np.ndarray) -> np.ndarray:
    """Rows (position, period): equal contexts of selected positions that are 3t to 6t apart."""
    at = synchronising_set(windows, t, _covered(len(windows), runs, t))
    at = at[at + t < len(windows)]
    context = windows[at] * _STEP + tb.mix(windows[at + t])
    order = np.lexsort((at, context))
    at, context = at[order], context[order]
    out, ahead, left = [np.zeros((0, 2), np.int64)], 1, np.arange(len(at))
    while len(left := left[left + ahead < len(at)]):
        # Contexts closer than t / 3 would be periodic, so few lie within 6t.
        far = at[left + ahead] - at[left]
        near = (context[left + ahead] == context[left]) & (far < 6 * t)
        found = left[near & (far >= 3 * t)]
        out.append(np.column_stack((at[found], at[found + ahead] - at[found])))
        left, ahead = left[near], ahead + 1
    return np.concatenate(out)


def _meeting(x: np.ndarray, runs: np.ndarray, t: int) -> np.ndarray:
    """Rows (position, period): periods of 3t to 6t that two touching runs of one smaller period can form."""
    out = []
    some = runs[9 * runs[:, 2] <= 6 * t]
    some = some[np.lexsort((some[:, 0], some[:, 2]))]
    touch = np.flatnonzero((some[1:, 2] == some[:-1, 2]) & (some[1:, 0] <= some[:-1, 1]))
    for (a, middle, p), (b, end, _) in zip(some[touch].tolist(), some[touch + 1].tolist(), strict=True):
        if max(middle - a, end - b) < 3 * t:
            continue
        # The second run repeats the first one's words at one shift modulo p.
        begin, low = x[b:b + p], max(p - (middle - b), 1)
        for q in range(low, low + p):
            if b - q >= a and np.array_equal(x[b - q:b - q + p], begin):
                first = q + -(-max(0, 3 * t - q) // p) * p
                periods = np.arange(first, min(6 * t, max(middle - a, end - b) + 1), p)
                out.append(np.column_stack((np.full(len(periods), b), periods)))
                break
    return np.concatenate(out) if out else np.zeros((0, 2), np.int64)


class _Hashes:
    """Hashes of all windows of 1, 2, 4, ... words, each made from the one before."""

    def __init__(self, x: np.ndarray) -> None:
        self.t, self.windows = 1, tb.mix(x)

    def double(self) -> np.ndarray:
        left, right = self.windows[:-self.t], self.windows[self.t:]
        self.t, self.windows = 2 * self.t, tb.mix(left * _STEP + right)
        return self.windows


def find_runs(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs of at least two periods, within the texts that ``bounds`` ends.

    ``x`` holds one number per word, the words of all texts in a row.
    """
    # Between texts stands a word that occurs nowhere else.
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    y = np.zeros(len(x) + texts, np.uint64)
    y[np.arange(len(x)) + owner] = x
    walls = bounds[1:] + np.arange(texts)
    y[walls] = tb.mix(np.arange(texts, dtype=np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
    runs = smallest(np.concatenate([stretches(y, q) for q in range(1, _SMALL + 1)]))
    longest, hashes = int(np.diff(bounds).max(initial=0)), _Hashes(y)
    while 6 * hashes.t <= longest:
        windows, t = hashes.double(), hashes.t
        found = np.concatenate((_proposals(y, windows, t, runs), _meeting(y, runs, t)))
        text = np.searchsorted(walls, found[:, 0])
        tried = np.unique(np.column_stack((text, found[:, 1])), axis=0)
        new = []
        for i, q in tried.tolist():
            begin = int(walls[i - 1]) + 1 if i else 0
            part = stretches(y[begin:walls[i]], q)
            part[:, :2] += begin
            new.append(part)
        runs = smallest(np.concatenate([runs, *new]))
    runs[:, :2] -= np.searchsorted(walls, runs[:, 0])[:, None]
    return runs


def _search(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, off = tb.utf8(batch.column(1))
            for a, z in tb.runs(off, _CHUNK):
                part, cuts = data[off[a]:off[z]], off[a:z + 1] - off[a]
                start, end, counts = tb.words(part, cuts)
                bounds = np.concatenate(([0], np.cumsum(counts)))
                runs = find_runs(tb.Fingerprints(part).spans(start, end), bounds)
                runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
                # A word goes if it follows the first period of a run.
                change = np.zeros(len(start) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 1], -1)
                gone = np.cumsum(change)[:-1] > 0
                text = np.searchsorted(bounds, runs[:, 0], side="right") - 1
                limits = np.searchsorted(text, np.arange(z - a + 1))
                kept = []
                for i in range(z - a):
                    words = part[cuts[i]:cuts[i + 1]].tobytes().split()
                    if limits[i] < limits[i + 1]:
                        words = [w for w, g in zip(words, gone[bounds[i]:bounds[i + 1]].tolist(), strict=True) if not g]
                    kept.append(b" ".join(words))
                values = pa.StructArray.from_arrays(
                    [pa.array(runs[:, 0] - bounds[text]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, z - a), pa.ListArray.from_arrays(pa.array(limits, pa.int32()), values),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])
    return run


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(id, runs, collapsed) of every document.

    ``runs`` are (start, length, period) in words, by start and period, each of at
    least ``min_words`` words.  ``collapsed`` is the text with only the first
    period of each run, its words joined by single spaces.  Null and empty texts
    have no runs and collapse to the empty text.  Rows that repeat an id are
    treated each on their own.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]
    shape = f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return texts.mapInArrow(_search(min_words), shape).withColumnRenamed("id", id_col)


def longest_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs, id_col, text_col)
    # The greatest length wins, then the smallest start, then the smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(F.col(id_col), "runs", "collapsed", best.alias("best"), F.sha2(lines.cast("binary"), 256).alias("runs_sha256")).select(
        F.col(id_col), F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        "runs_sha256", F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
