"""Passage removal, ranked search and source comparison against brute-force versions, on small made-up rows."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from test_text_operators import SCHEMA, made_up_docs

from squadlake.llm import divergence, passages, search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    rows = made_up_docs(seed=5)
    return [*rows, (900, "Z" * 50_000 + " É9 a_b " + rows[20][1].upper(), None, 1, "s"), (901, "a b " * 5000, "c", 1, "s")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize(("length", "seed"), [(35, 12), (9, 2), (5, 4)])
def test_passages_match_brute_force(docs, rows, length, seed):
    texts = [(r[0], (r[1] or "").encode().split()) for r in rows]
    windows = Counter(tuple(w[i : i + length]) for _, w in texts for i in range(len(w) - length + 1))
    want = []
    for doc_id, words in texts:
        gone = np.zeros(len(words) + 1, bool)
        for i in range(len(words) - length + 1):
            if windows[tuple(words[i : i + length])] > 1:
                gone[i : i + length] = True
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0))
        kept = b" ".join(w for w, g in zip(words, gone, strict=False) if not g).decode()
        want.append((doc_id, len(words), int(gone.sum()), list(map(tuple, edges.reshape(-1, 2).tolist())), kept))
    found = passages.remove_passages(docs, length, seed).collect()
    assert sorted(map(str, want)) == sorted(str((*r[:3], list(map(tuple, r["spans"])), r["kept"])) for r in found)
    assert any(r["n_removed"] for r in found)


def test_least_places():
    values = np.random.default_rng(1).integers(0, 5, 200)
    for width in (1, 2, 3, 7, 24):
        assert passages.least_places(values, width).tolist() == [i + int(values[i : i + width].argmin()) for i in range(200 - width + 1)]


def test_search_matches_brute_force(spark, docs, rows):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda text: term.findall((text or "").translate(LOWER))
    times = [Counter(terms(r[1])) for r in rows]
    sizes, held_by = [sum(t.values()) for t in times], Counter(t for own in times for t in own)
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    items = [(i, rows[i + 20][1][:200], "x") for i in range(8)] + [(8, None, "x"), (9, "?!", "x"), (0, rows[20][1][:200], "x"), (10, "unheard-of x", "x"), (None, "one two", "x")]
    want = []
    for item, text, _ in items:
        scores = []
        for r, own, n in zip(rows, times, sizes, strict=True):
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1))) * ((10**9 * own[t]) // (1000 * own[t] + 20 * (50 + 50 * n * n_docs // n_terms)))
                for t in set(terms(text)) if own[t]
            )
            scores += [(-score, r[0] is None, r[0] or 0)] * (score > 0)
        want += [(item, rank + 1, None if gone else i, -score) for rank, (score, gone, i) in enumerate(sorted(scores)[:7])]
    index = search.SearchIndex(docs)
    benchmark = spark.createDataFrame(items, "item_id long, text string, score string")
    for block_chars in (1 << 20, 400):
        assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in index.search(benchmark, 7, block_chars).collect())
    assert index.search(benchmark.limit(0)).count() == 0 == search.SearchIndex(docs.limit(0)).search(benchmark).count()


def test_pair_bounds_skip_documents():
    # Two common terms that never meet: together they add no more than one of them.
    lists = {0: (np.arange(0, 500), np.full(500, 10)), 1: (np.arange(500, 1000), np.full(500, 10)), 2: (np.array([3, 700]), np.array([9, 8]))}
    units = [(0, 1), (2, 2)]
    for least, want in ((18, [3, 700]), (19, [3])):
        found, scores, looked_at = search.best_documents(lists, units, [10, 9], 1000, least)
        assert found.tolist() == want and scores.tolist() == [19, 18][: len(want)] and looked_at == 2
        assert search.best_documents(lists, units, [20, 9], 1000, least)[2] == 1000


def test_divergence_matches_brute_force(spark, docs, rows):
    langs = ["en", "", None, "en", "fr", "en"]
    texts = [(r[1], langs[i % 6], r[2], 1, "s") for i, r in enumerate(rows)] + [(None, "zz", "b", 1, "s")]
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    held_by, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in texts:
        own = Counter(term.findall((text or "").translate(LOWER)))
        held_by[lang or ""].update(own.keys())
        counts[lang or "", source or ""].update(own)
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    want = []
    for lang, held in held_by.items():
        kept = [t for t, n in held.items() if n >= 5]
        own = {s: [c[t] for t in kept] for (other, s), c in counts.items() if other == lang}
        share = lambda c: [1 + 10**9 * (n + 2) // (sum(c) + 2 * len(c)) for n in c]
        whole, shares = share([sum(c) for c in zip(*own.values(), strict=True)]), {s: share(c) for s, c in own.items()}
        for s, p in shares.items():
            pairs = sorted((-sum(map(apart, p, q)), other) for other, q in shares.items() if other != s)
            terms = sorted((-apart(a, b), t.encode()) for t, a, b, n in zip(kept, p, whole, own[s], strict=True) if n and a > b)
            want += [(lang, s, "pair", item, -value, i + 1) for i, (value, item) in enumerate(pairs)]
            want += [(lang, s, "term", item.decode(), -value, i + 1) for i, (value, item) in enumerate(terms[:4])]
    df = spark.createDataFrame(texts, "text string, lang string, source string, level int, term string").repartition(3)
    found = [tuple(r) for r in divergence.compare_sources(df, 5, 4).collect()]
    assert sorted(found) == sorted(want) and {r[2] for r in found} == {"pair", "term"}
    assert divergence.compare_sources(df.limit(0)).count() == 0


def test_passages_of_an_empty_table(docs):
    assert passages.remove_passages(docs.limit(0)).count() == 0


def test_shards_are_stored_apart(spark):
    docs = spark.range(8).selectExpr("id doc_id", "concat('word ', id) text").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        files = search.SearchIndex(docs).shards.inputFiles()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [pq.ParquetFile(name.removeprefix("file:")).metadata.num_row_groups for name in files] == [8]


def test_distinct_numbers_come_in_order():
    for values in ([], [5], [3, 1, 3, 2, 1], [1 << 62, 0, 1 << 62]):
        assert divergence._distinct(np.array(values, np.int64)).tolist() == sorted(set(values))
