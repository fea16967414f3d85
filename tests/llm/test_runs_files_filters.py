"""Periodic runs, token files and the filter audit against brute force, over small rows that include odd ones."""

import itertools
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoloom.llm import filter_audit, periodic_runs, token_files
from geoloom.llm.settings import configure_texts
from tests.llm.test_texts import TEXTS, prose

SPACE = "\x20\x09-\x0D"


@pytest.fixture(scope="module")
def texts():
    """Odd texts, then ones in which words repeat: made-up cycles, Fibonacci words and cycles of cycles."""
    draw, found = random.Random(4), [*TEXTS, "x " * 40, "A b\tc\n" * 7, "É " * 13]
    a, b = "a", "ab"
    for _ in range(8):
        a, b = b, b + a
    found.append(" ".join(b))
    for n in range(1, 40):
        cycle = [draw.choice("abc") for _ in range(draw.randint(1, 4))]
        block = (cycle * n)[:n]
        found.append(" ".join(draw.choices("ab", k=draw.randint(0, 5)) + (block * 3)[:draw.randint(n, 3 * n)]))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    configure_texts(spark)
    rows = [(i * 3 - 9, t, [None, "", "x", "y"][i % 4], i, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, runs int, part int").repartition(3).persist()


def all_runs(w):
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((i, j - i, q) for (i, j), q in found.items())


def test_periodic_runs(docs, texts):
    short = [t if len(t or "") < 4000 else None for t in texts]
    rows = docs.where("length(text) < 4000 or text is null")
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(rows).collect()}
    digests = {r["doc_id"]: r for r in periodic_runs.longest_runs(rows).collect()}
    n = 0
    for i, t in enumerate(short):
        if t is None and texts[i] is not None:
            continue
        words = re.findall(f"[^{SPACE}]+", t or "")
        runs = all_runs(words)
        n += len(runs)
        gone = {k for s, length, q in runs for k in range(s + q, s + length)}
        r = got[i * 3 - 9]
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        d = digests[i * 3 - 9]
        assert (d["n_runs"], d["start"], d["length"], d["period"]) == (len(runs), *best)
        assert d["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
    assert n > 40
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_runs_do_not_cross_texts():
    x = np.array([1, 2, 3, 1, 2, 3, 1, 2, 3], np.uint64)
    assert periodic_runs.find_runs(x, np.array([0, 5, 9])).tolist() == []
    assert periodic_runs.find_runs(x, np.array([0, 9, 9])).tolist() == [[0, 9, 3]]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8") as f:
        return f.read()


def test_token_files(spark, docs, texts, vocabulary):
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(vocabulary)
    want = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    path = os.path.join(tempfile.mkdtemp(prefix="token-files-"), "ids")
    token_files.write_token_files(docs, path, vocabulary, shard_ids=700)
    assert spark.read.parquet(path).count() > 5
    start = np.cumsum([0, *map(len, want)]).tolist()
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, path).collect()}
    assert len(got) == len(texts)
    for i, ids in enumerate(want):
        r = got[i * 3 - 9]
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert (r["start"], r["n_tokens"]) == (start[i], len(ids))
    some = token_files.read_token_files(spark, path, [-9, 9, 48, 60, 10**9]).collect()
    assert sorted(some) == sorted(got[i] for i in (-9, 9, 48, 60))
    assert token_files.read_token_files(spark, path, []).count() == 0
    empty = path + "-empty"
    token_files.write_token_files(docs.limit(0), empty, vocabulary)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_token_files_with_repeated_and_null_ids(spark, vocabulary):
    rows = spark.createDataFrame([(5, "a"), (5, "a"), (None, "b c"), (5, None)], "doc_id long, text string")
    path = os.path.join(tempfile.mkdtemp(prefix="token-files-"), "ids")
    token_files.write_token_files(rows, path, vocabulary)
    got = sorted(map(tuple, token_files.read_token_files(spark, path).select(F.coalesce("doc_id", F.lit(0)), "start", "n_tokens").collect()))
    assert [(i, n) for i, _, n in got] in ([(0, 3), (5, 1), (5, 2), (5, 2)], [(0, 3), (5, 2), (5, 1), (5, 2)], [(0, 3), (5, 2), (5, 2), (5, 1)])
    assert got[0][1] == 0 and got[1][1] == 3


@pytest.mark.parametrize("text", ["the cat sat on the mat. " * 400, "a" * 999, prose(20, 3000), ""])
def test_grammar_gives_the_ids_back(text):
    ids = np.frombuffer(text.encode(), np.uint8).astype(np.int64)
    g = token_files.compress(ids, 256, 1 << 16)
    table = token_files.Expander(g.rules, g.lengths(), 256)
    assert table.all(g.symbols).tolist() == ids.tolist()
    assert not len(ids) or len(g.symbols) < 0.7 * len(ids)
    ends = np.cumsum(table.size[g.symbols])
    for a in range(0, len(ids) - 40, 97):
        assert table.some(g.symbols, ends, a, a + 31).tolist() == ids[a:a + 31].tolist()


def test_filter_audit(spark, docs, texts):
    labels = spark.createDataFrame([(i * 3 - 9, [0, 1, None][i % 3], int(i % 4 == 0)) for i in range(0, len(texts), 2)], "doc_id long, quality int, toxic int")
    seen, rows = set(), []
    for i, t in enumerate(texts):
        t = t or ""
        w = re.findall(f"[^{SPACE}]+", t)
        fails = {f for f, bad in zip("ABCDE", (
            len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), re.search("[#$%&*|]", t), t in seen),
            strict=True) if bad}
        seen.add(t)
        rows.append(([None, "", "x", "y"][i % 4] or "", fails, i % 2 == 0 and i % 3 == 1, i % 4 == 0))
    want, shapley = {}, {}
    for part in {"", "x", "y"}:
        own = [r for r in rows if r[0] == part]
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), sum(f in r[1] for r in own) - len(gone),
                                                    sum(r[1] == {f} for r in own), sum(r[2] for r in gone), sum(r[3] for r in gone))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_words_with_equal_beginnings_are_told_apart():
    text = " ".join(["abcdefgh", "abcdefghi", "abcdefghij", "abcdefghi", "abcdefgh" * 3, "abcdefgh" * 3 + "x", "abcdefgh" * 3]).encode()
    m = filter_audit.measure(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert (m["words"][0], m["distinct"][0]) == (7, 5)


def test_checksum_of_ids(spark, docs, vocabulary):
    path = os.path.join(tempfile.mkdtemp(prefix="token-files-"), "ids")
    token_files.write_token_files(docs.where("doc_id = 0"), path, vocabulary)
    r = token_files.read_token_files(spark, path).select("ids", F.crc32("ids").alias("crc")).first()
    assert r["crc"] == zlib.crc32(bytes(r["ids"]))
