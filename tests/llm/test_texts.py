"""Corpus operators against brute force, over small rows that include odd ones."""

import hashlib
import os
import random
import re
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest

from geoloom.llm import bpe, decontaminate, exact_dedup, license_scan, near_dedup, quality, repeated_spans, sharding, token_counts, toxicity
from geoloom.llm.components import connected_components
from geoloom.llm.settings import configure_texts

SPACE = re.compile("[\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    """Made-up words; each seed gives others."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeglmnoprstu", k=draw.randint(2, 8))) for _ in range(n))


BASE, OTHER = prose(1, 300), prose(2, 300)
TEXTS = [None, "", " \n", "a", "A  a", "aa", BASE, BASE, BASE + " ", "\n" + BASE.replace(" ", "  ", 40), BASE.replace(" ", " x ", 3),
         OTHER, OTHER[:900] + prose(3, 200), prose(4, 40) + OTHER[500:1400], "é ß 漢字 \U0001F600 " * 30, "t" * 3000, prose(5, 9000)]


@pytest.fixture(scope="module")
def docs(spark):
    configure_texts(spark)
    # Columns that are called like results must not get in the way.
    rows = [(i * 3, t, "xx", True, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept boolean, size int").repartition(3).persist()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def rows_of(df):
    got = {r["doc_id"]: r for r in df.collect()}
    assert sorted(got) == [i * 3 for i in range(len(TEXTS))]
    return [got[i * 3] for i in range(len(TEXTS))]


def test_exact_copies(docs, none):
    plain = [SPACE.sub("", t or "") for t in TEXTS]
    for i, r in enumerate(rows_of(exact_dedup.mark_copies(docs).select("doc_id", "copies.*"))):
        same = [j for j, p in enumerate(plain) if p == plain[i]]
        keep = min(same, key=lambda j: (-len(TEXTS[j] or ""), j)) * 3
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(same), keep == i * 3)
        assert r["text_sha256"] == hashlib.sha256(plain[i].encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(plain))
    assert exact_dedup.drop_copies(none).count() == 0


def near_groups(texts):
    """Of each text the size of its shingle set and the first text that links reach, by comparing all pairs."""
    def shingles(t):
        w = [x for x in SPACE.split((t or "").translate({c: c + 32 for c in range(65, 91)})) if x]
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a & b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in texts:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    return list(zip(map(len, sets), label, strict=True))


def test_near_duplicates(docs, none):
    for i, (r, (n, first)) in enumerate(zip(rows_of(near_dedup.near_duplicates(docs, shingle_words=4)), near_groups(TEXTS), strict=True)):
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (n, first * 3, first == i)
    assert near_dedup.near_duplicates(none).count() == 0


def test_near_duplicates_in_blocks(spark, monkeypatch):
    """A family of texts, some linked and many just below the threshold, that takes several blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 16)
    draw, base = random.Random(12), BASE.split()
    texts = []
    for _ in range(90):
        cut, at = draw.randint(5, 70), draw.randint(0, 229)
        texts.append(" ".join(base[:at] + base[at + cut:]))
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == near_groups(texts)


def test_blocks_find_links_between_components(spark):
    """Without any link known beforehand, comparing blocks alone joins the same groups."""
    texts = [BASE, BASE.replace(" ", " x ", 3), OTHER, BASE + " y", OTHER + " z", prose(6, 200)]
    rows = spark.createDataFrame([(1, i, i, 0) for i in range(len(texts))], "key long, node long, component long, first long")
    pairs = near_dedup.join_components(rows, spark.createDataFrame(list(enumerate(texts)), "id long, text string"), 4, 80)
    assert sorted(map(tuple, connected_components(pairs).collect())) == [(0, 0), (1, 0), (2, 2), (3, 0), (4, 2)]


def test_components(spark):
    edges = [(i + 1, i) for i in range(2, 40)] + [(90, 50), (70, 90), (5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 2 for i in range(2, 41)} | {50: 50, 70: 50, 90: 50}


def test_difference_cover():
    for r in (0, 1, 2, 3):
        period, residues = repeated_spans.difference_cover(r)
        assert len(set(np.subtract.outer(residues, residues).ravel() % period)) == period


@pytest.mark.parametrize("unit", [b"", b"a", b"ab", b"abcabd", b"\0"])
def test_suffixes_of_a_bucket_are_sorted(unit):
    rng = np.random.default_rng(len(unit))
    part = bytes(rng.integers(97, 100, 700, dtype=np.uint8))
    text = part + unit * 300 + b"x" + part[100:600] + unit * 200 + part[:450]
    data, length = np.frombuffer(text, np.uint8), 100
    valid = np.arange(len(data)) <= len(data) - length
    seen = Counter(text[i:i + length] for i in np.flatnonzero(valid))
    got = repeated_spans.repeated_starts(data, valid, np.zeros(len(data), bool), length)
    assert got.tolist() == [bool(v) and seen[text[i:i + length]] > 1 for i, v in enumerate(valid)]
    order, _ = repeated_spans.suffix_order(data, valid, length)
    firsts = [text[i:i + length] for i in order]
    assert firsts == sorted(firsts)


def test_repeated_spans(docs, none):
    data, seen = [(t or "").encode() for t in TEXTS], {}
    for i, d in enumerate(data):
        for p in range(len(d) - 399):
            seen.setdefault(d[p:p + 400], []).append((i, p))
    gone = [bytearray(len(d)) for d in data]
    for places in seen.values():
        if len(places) > 1:
            for i, p in places:
                gone[i][p:p + 400] = b"\1" * 400
    for i, r in enumerate(rows_of(repeated_spans.remove_repeated_spans(docs))):
        runs = len(re.findall(b"\1+", bytes(gone[i])))
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(data[i]), sum(gone[i]), runs)
        assert bytes(r["kept"]) == bytes(b for b, g in zip(data[i], gone[i], strict=True) if not g)
    assert repeated_spans.remove_repeated_spans(none).count() == 0


def test_shards(docs, none):
    got = rows_of(sharding.assign_shards(docs, weights=[1, 1, 2]))
    for r, t in zip(got, TEXTS, strict=True):
        data = (t or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        assert r["grown_shard"] in (r["shard"], 3)
    for s in range(3):
        own = sorted(r["slot"] for r in got if r["shard"] == s)
        assert own == list(range(len(own)))
    assert sharding.assign_shards(none).count() == 0


def test_weights_set_the_shares(spark):
    ids = spark.range(20000)
    n = dict(map(tuple, ids.groupBy(sharding.rendezvous_shard(ids["id"], [1, 3])).count().collect()))
    assert 0.73 < n[1] / 20000 < 0.77


def test_bpe(docs, none):
    import tiktoken
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS))
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, ranks)
    decoded = rows_of(bpe.decode(encoded, ranks))
    for t, r, back in zip(TEXTS, rows_of(encoded), decoded, strict=True):
        assert r["ids"] == library.encode_ordinary(t or "")
        assert bytes(back["text"]) == (t or "").encode()
    assert bpe.encode(none, ranks).count() == 0


def test_bpe_of_repeated_rows(spark):
    """Blocks with the same ids and other texts, and with the same texts, don't mix."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS))
    texts = ["ab ab cab", "cab ab", "ab ab cab"]
    rows = spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string").repartitionByRange(3, "text")
    rows = rows.union(spark.createDataFrame([(7, "ab ab cab")], rows.schema))
    got = [bytes(r["text"]).decode() for r in bpe.decode(bpe.encode(rows, ranks), ranks).collect()]
    assert sorted(got) == sorted([*texts, "ab ab cab"])


def test_short_benchmark_items(spark):
    """Items shorter than a q-gram are found as whole words, wherever they stand."""
    texts = ["it took 42 KM.", "142 km", "42 kms", "42\n km", None, "", "é42 km", "so (42 km) it is, 42 km", "ja"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, "42 km"), (2, "Ja"), (3, " "), (4, prose(11, 30))], "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"], r["start_byte"], r["end_byte"]) for r in decontaminate.find_benchmark_passages(docs, benchmark).collect())
    assert got == [(0, 1, 8, 13), (3, 1, 0, 5), (7, 1, 4, 9), (7, 1, 18, 23), (8, 2, 0, 2)]


@pytest.mark.parametrize("n", [1, 3, 6])
def test_toxicity_with_few_labels(spark, docs, n):
    ids = [i for i in range(0, 3 * len(TEXTS), 3) if zlib.crc32(str(i).encode()) % 5][:n]
    labels = spark.createDataFrame([(i, k % 2) for k, i in enumerate(ids)], "doc_id long, toxic int")
    got = toxicity.classify_toxicity(docs, labels).collect()
    assert len(got) == len(TEXTS) and all(0 <= r["score"] <= 1 for r in got)


def test_token_counts(docs, none):
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    known, longest = set(pieces), max(map(len, pieces))

    def greedy(word):
        symbols, at, n = [*word.encode()], 0, 0
        symbols[-1] += 256
        while at < len(symbols):
            at += next(k for k in range(longest, 0, -1) if tuple(symbols[at:at + k]) in known and at + k <= len(symbols))
            n += 1
        return n

    for t, r in zip(TEXTS, rows_of(token_counts.count_tokens(docs, pieces)), strict=True):
        found = __import__("regex").findall(token_counts.SPLIT, unicodedata.normalize("NFC", t or "").lower())
        assert (r["n_words"], r["n_tokens"]) == (len(found), sum(map(greedy, found)))
    assert token_counts.count_tokens(none, pieces).count() == 0


def test_licenses(spark):
    texts = ["Released under the MIT License.", "The MIT-license, the mit License", None, "", "General public; license",
             "This program is free software: you can now redistribute it and/or modify it under the terms of the GNU General Public "
             "License as published by the Free Software Foundation", "Der Hund mit Apache", "ÉMIT license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"])
           for r in license_scan.scan_licenses(docs).collect()}
    nothing = (0, None, None, "", "")
    assert got == {0: (1, 3, 3, "mit", "mit"), 1: (2, 1, 4, "mit", "mit"), 2: nothing, 3: nothing, 4: (1, 0, 0, "gpl", "gpl"),
                   5: (1, 20, 20, "gpl", "gpl"), 6: nothing, 7: nothing}
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_benchmark_passages(spark):
    item, near = prose(7, 40), prose(7, 40).replace("a", "", 4)
    texts = [None, "", prose(8, 500), f"{prose(9, 90)} {item.upper()} {prose(10, 90)}", near, item.replace(" ", "\n  "), item[:80]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(11, 30))], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontaminate.find_benchmark_passages(docs, benchmark).collect()}
    assert got == {(3, 1): 0, (4, 1): 4, (5, 1): 0}
    assert sorted(r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [0, 1, 2, 6]
    assert decontaminate.find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize(("classify", "label", "folds", "held"), [(quality.classify_quality, "quality", 4, 2),
                                                                   (toxicity.classify_toxicity, "toxic", 5, 0)])
def test_held_out_accuracy(spark, sf001, docs, classify, label, folds, held):
    configure_texts(spark)
    texts, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    y = {r["doc_id"]: r[label] for r in labels.collect()}
    got = classify(texts, labels).collect()
    assert len(got) == texts.count() and all(0 <= r["score"] <= 1 for r in got)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == held) for r in got)
    late = [r["predicted"] == y[r["doc_id"]] for r in got if r["held_out"] and r["doc_id"] in y]
    assert sum(late) / len(late) > 0.9
    # Odd texts get a score as well, and labels may be missing altogether.
    assert classify(docs, labels.limit(0)).count() == len(TEXTS)
