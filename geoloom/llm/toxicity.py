"""Toxicity scores of documents: gradient-boosted trees over dense features, with isotonic calibration.

The features are densities of a lexicon, nearness of its words to second-person
pronouns, and rates of capitals, punctuation and obfuscated spellings.  The
lexicon is learned from labelled rows: words and word beginnings that occur
mostly in toxic texts.  Half of the rows judge the words of the other half, so
the trees don't learn from words that a single text made look toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import textbytes as tb
from geoloom.llm.labelled import remainder, training_sample
from geoloom.llm.text_stats import by_owner, per_text, terms
from geoloom.llm.settings import configure_texts
from geoloom.session import ship_package

# Labelled rows to learn from at most; entries of the lexicon at most; texts that an entry needs.
TRAINING_ROWS, LEXICON_TERMS, SUPPORT = 12_000, 20_000, 3
BEGINNINGS = (4, 5, 6, 8)
NEAR_WORDS = 5
# Second-person pronouns in English, German, French and Spanish.
PRONOUNS = ["you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "ta",
            "tes", "vous", "votre", "tú", "ti", "tus", "usted", "ustedes", "vosotros"]
_CHUNK = 1 << 21


def _print_of(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return tb.Fingerprints(data).spans(np.array([0]), np.array([len(data)]))[0]


class Lexicon(NamedTuple):
    """Fingerprints of words and word beginnings with their log odds; the size is bounded."""

    flags: np.ndarray
    prints: np.ndarray
    odds: np.ndarray

    @classmethod
    def of(cls, prints: np.ndarray, odds: np.ndarray) -> Lexicon:
        order = np.argsort(prints)
        flags = np.zeros(1 << 22, bool)
        flags[prints >> np.uint64(42)] = True
        return cls(flags, prints[order], odds[order])

    def look_up(self, prints: np.ndarray) -> np.ndarray:
        """The log odds of each fingerprint, 0 if it isn't listed."""
        out = np.zeros(len(prints))
        maybe = np.flatnonzero(self.flags[prints >> np.uint64(42)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.prints, prints[maybe]), len(self.prints) - 1)
            out[maybe] = np.where(self.prints[at] == prints[maybe], self.odds[at], 0)
        return out


def _word_prints(t) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word numbers, fingerprints) of whole words, then of their beginnings."""
    yield np.arange(len(t.start)), t.prints.spans(t.start, t.end) ^ np.uint64(1)
    for n in BEGINNINGS:
        longer = np.flatnonzero(t.end - t.start > n)
        yield longer, t.prints.spans(t.start[longer], t.start[longer] + n)


def features(data: np.ndarray, offsets: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """One row of dense features for each text."""
    t, n = terms(data, offsets), np.maximum(np.diff(offsets), 1)
    words = np.maximum(t.counts, 1)
    kinds = list(_word_prints(t))
    whole, begins = lexicon.look_up(kinds[0][1]), np.zeros(len(t.start))
    for numbers, prints in kinds[1:]:
        begins[numbers] = np.maximum(begins[numbers], lexicon.look_up(prints))
    columns = [np.log1p(t.counts)]
    for odds in (whole, begins, np.maximum(whole, begins)):
        top = np.zeros(len(words))
        np.maximum.at(top, t.owner[odds > 0], odds[odds > 0])
        strong = (odds > 2).astype(float)
        columns += [top, by_owner(odds, t) / words, np.log1p(by_owner(strong, t)), by_owner(strong, t) / words]
    listed = np.maximum(whole, begins) > 2
    pronoun = np.isin(kinds[0][1] ^ np.uint64(1), np.array([_print_of(p) for p in PRONOUNS]))
    before = np.concatenate(([0], np.cumsum(pronoun)))
    at = np.arange(len(pronoun))
    near = before[np.minimum(at + NEAR_WORDS + 1, len(pronoun))] > before[np.maximum(at - NEAR_WORDS, 0)]
    columns.append(by_owner(listed & near, t) / np.maximum(by_owner(listed, t), 1))
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    odd = ~letter & (data > 32)
    # A digit or symbol between two letters, and a character three times in a row.
    inside, triple = np.zeros(len(data), bool), np.zeros(len(data), bool)
    inside[1:-1] = letter[:-2] & odd[1:-1] & letter[2:]
    triple[2:] = (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & letter[2:]
    columns += [per_text(k, offsets) / n for k in (upper, data == 33, odd & ~digit, inside, triple)]
    return np.column_stack(columns)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, y, half) to how many texts of each kind hold a term."""
    for batch in batches:
        kind = (batch.column(1).to_numpy(zero_copy_only=False) + 2 * batch.column(2).to_numpy(zero_copy_only=False)).astype(np.int64)
        data, off = tb.utf8(batch.column(0))
        for a, z in tb.runs(off, 4 * _CHUNK):
            t = terms(data[off[a]:off[z]], off[a:z + 1] - off[a])
            numbers, prints = (np.concatenate(x) for x in zip(*_word_prints(t), strict=True))
            owner = t.owner[numbers]
            order = np.lexsort((owner, prints))
            prints, owner = prints[order], owner[order]
            first = np.ones(len(prints), bool)
            first[1:] = (prints[1:] != prints[:-1]) | (owner[1:] != owner[:-1])
            prints, of = prints[first], kind[a:z][owner[first]]
            starts = np.flatnonzero(np.diff(prints, prepend=~prints[:1]) != 0) if len(prints) else np.zeros(0, np.int64)
            counts = [np.add.reduceat((of == k).astype(np.int64), starts) if len(starts) else starts for k in range(4)]
            yield pa.RecordBatch.from_arrays([pa.array(prints[starts].view(np.int64)), *(pa.array(c) for c in counts)],
                                             ["term", "n0", "n1", "n2", "n3"])


def learn_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Three lexicons from (id, text, y, half): by the rows of half 0, of half 1, and of both."""
    totals = np.ones(4)
    for row in sample.groupBy((F.col("y") + 2 * F.col("half")).alias("k")).count().collect():
        totals[int(row["k"])] += row["count"]
    # Kinds 1 and 3 are toxic texts, 0 and 2 are others.
    odds = (F.log((F.col("n1") + F.col("n3") + 0.5) / float(totals[1] + totals[3]))
            - F.log((F.col("n0") + F.col("n2") + 0.5) / float(totals[0] + totals[2])))
    found = (sample.select("text", "y", "half").mapInArrow(_count_terms, "term long, n0 long, n1 long, n2 long, n3 long")
             .groupBy("term").agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(4)))
             .where(F.col("n1") + F.col("n3") >= SUPPORT).withColumn("odds", odds).where("odds > 1")
             .orderBy(F.desc(F.col("odds") * F.sqrt(F.col("n1") + F.col("n3"))), "term").limit(LEXICON_TERMS).toPandas())
    prints, n = found["term"].to_numpy(np.int64).view(np.uint64), [found[f"n{k}"].to_numpy(float) for k in range(4)]

    def by(clean, toxic, all_clean, all_toxic):
        value = np.log((toxic + 0.5) / all_toxic) - np.log((clean + 0.5) / all_clean)
        keep = (toxic >= min(SUPPORT, 2)) & (value > 1)
        return Lexicon.of(prints[keep], value[keep]) if keep.any() else Lexicon.of(np.zeros(1, np.uint64), np.zeros(1))

    return [by(n[0], n[1], totals[0], totals[1]), by(n[2], n[3], totals[2], totals[3]),
            by(n[0] + n[2], n[1] + n[3], totals[0] + totals[2], totals[1] + totals[3])]


def _featurise(lexicons: list[Lexicon]):
    """(id, text, choice of lexicon, y) to (id, features, y)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, off = tb.utf8(batch.column(1))
            choice, rows = batch.column(2).to_numpy(zero_copy_only=False), []
            for a, z in tb.runs(off, _CHUNK):
                found = {c: features(data[off[a]:off[z]], off[a:z + 1] - off[a], lexicons[c]) for c in np.unique(choice[a:z])}
                rows += [found[c][i] for i, c in enumerate(choice[a:z])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64())), batch.column(3)],
                                             ["id", "features", "y"])
    return run


def classify_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, score, predicted): labels of held-out documents (fold 0 of 5) are never learned from.

    Null and empty texts are scored like texts without words.  A part of the
    labelled rows is left out for calibration.  If it is empty, or the others
    aren't of both kinds, every score is the share of toxic rows among all of them.
    """
    ship_package(docs.sparkSession)
    kind, held_out = dict(docs.dtypes)[id_col], remainder(id_col, 5) == 0
    sample = (training_sample(docs, labels, "toxic", ~held_out, TRAINING_ROWS, id_col, text_col)
              .withColumn("half", F.pmod(F.xxhash64("id", F.lit(5)), F.lit(2)).cast("int")).coalesce(12).persist())
    late = F.pmod(F.xxhash64("id", F.lit(9)), F.lit(10)) < 3
    shares = sample.agg(F.avg("y"), F.min(F.when(~late, F.col("y"))), F.max(F.when(~late, F.col("y"))), F.count_if(late)).first()
    result = [F.col("id").alias(id_col), (F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0).alias("held_out")]
    if shares[1] == shares[2] or not shares[3]:
        return docs.select(F.col(id_col).alias("id")).select(
            *result, F.lit(float(shares[0] or 0)).alias("score"), F.lit(int((shares[0] or 0) >= 0.5)).alias("predicted"))

    lexicons = learn_lexicons(sample)
    shape = f"id {kind}, features array<double>, y int"
    rows = (sample.select("id", "text", 1 - F.col("half"), "y").mapInArrow(_featurise(lexicons), shape)
            .select("y", array_to_vector("features").alias("features"),
                    late.alias("late")).coalesce(4).persist())
    trees = GBTClassifier(labelCol="y", maxIter=20, maxDepth=3, stepSize=0.3, seed=1, cacheNodeIds=False).fit(rows.where("not late"))
    raw = vector_to_array("probability")[1]
    curve = IsotonicRegression(labelCol="y", featuresCol="raw", predictionCol="score").fit(
        trees.transform(rows.where("late")).select(raw.alias("raw"), F.col("y").cast("double")))
    rows.unpersist()
    sample.unpersist()
    scored = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(2), F.lit(None).cast("int"))
              .mapInArrow(_featurise(lexicons), shape).select("id", array_to_vector("features").alias("features")))
    return curve.transform(trees.transform(scored).select("id", raw.alias("raw"))).select(
        *result, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    configure_texts(spark)
    return classify_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
