"""Operators on texts against brute-force versions, on small made-up rows with odd cases."""

import itertools
import math
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from squadlake.llm import decontamination, host_rules, line_runs, mixing, ngram_trie, quality, repeats, simhash
from squadlake.llm.mixing import SourceMix, draw_counts, permuted, share_targets
from squadlake.llm.ngram_trie import DISCOUNT, PRIOR, CodedLevel, pack, score_texts

SCHEMA = "doc_id long, text string, source string, size int, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_docs(seed=1, n=60):
    """Random texts with copies, near copies, shared lines, NULLs, blank texts, and repeated rows and ids.

    The last two columns have names that operators use themselves.
    """
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    line = lambda k: " ".join(rng.choices(vocabulary, k=k))
    passage, common = "\n".join(line(20) for _ in range(4)), line(9)
    texts = [None, "", " \t\n", "one", "Two words", "x " * 300, line(8000)]
    for i in range(n):
        text = "\n".join(line(rng.randint(1, 40)) for _ in range(rng.randint(1, 8)))
        texts += [text] + [text] * (i % 9 == 0) + [text + " end"] * (i % 7 == 0)
        texts += [line(12) + "\n" + passage + "\n" + line(5)] * (i % 10 == 0) + [common + "\n" + line(7)] * (i % 4 == 0)
    rows = [(i, t, rng.choice(["a", "b", "c", None]), 1, "s") for i, t in enumerate(texts)]
    return rows + [rows[9], (9, "another text for the same id", "a", 1, "s"), (None, texts[12], "b", 1, "s")]


@pytest.fixture(scope="module")
def rows():
    return made_up_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    mix = SourceMix(empty, (1.0,), 1.5)
    results = [
        mix.documents(), mix.blocks(), score_texts(empty.selectExpr("*", "true learned")), repeats.remove_repeats(empty), simhash.near_duplicates(empty),
        line_runs.remove_repeated_runs(empty), quality.classify(empty, quality.train(empty, labels)),
        decontamination.find_overlaps(empty, items), host_rules.apply_rules(empty),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_targets_stop_at_twice_the_source():
    assert share_targets([100, 10, 0, 90], [3, 1, 2, 3], 1.5) == pytest.approx([140, 20, 0, 140])
    assert share_targets([10, 10], [1, 1], 5) == [20, 20]


def test_draws_and_permutations():
    drawn = draw_counts([500, 30, 0, 7], 100, 1)
    assert drawn.groupby("source_no")["n"].sum().to_dict() == {0: 500, 1: 30, 3: 7}
    assert drawn.groupby("shard")["n"].sum().tolist() == [100] * 5 + [37]
    for n in (1, 2, 7, 1000):
        numbers = permuted(np.arange(2 * n), np.full(2 * n, n), np.full(2 * n, 5))
        assert sorted(numbers[:n]) == sorted(numbers[n:]) == list(range(n))


def test_mix_takes_near_its_targets(docs, rows):
    mix = SourceMix(docs, (3.0, 1.0, 2.0), 1.5, block_words=16, shard_slots=200)
    found = mix.documents().collect()
    assert sorted(r["size"] for r in found) == sorted(len(WORD.findall(r[1] or "")) for r in rows)
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    taken = Counter()
    for r in found:
        taken[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(n - target) <= 32 for (_, target), n in taken.items())
    again = SourceMix(docs.repartition(5), (3.0, 1.0, 2.0), 1.5, 16, 200).documents().collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    blocks = mix.blocks().collect()
    assert sum(len(WORD.findall(b["text"])) for b in blocks) == sum(taken.values())
    assert len({(b["shard"], b["slot"]) for b in blocks}) == len(blocks)


def test_texts_are_cut_into_blocks_without_copies(spark):
    texts = ["", " a\tb  c\u00a0d é\x0b\x1cf g ", "one", "é " * 40, "  "]
    starts = [3, 4, 15, 2, 7]
    column = pa.array(["left out", *texts])[1:]
    pieces = mixing._cut(4).func(column, pa.array(starts))
    for text, start, found in zip(texts, starts, pieces.to_pylist(), strict=True):
        places = [m.start() for i, m in enumerate(WORD.finditer(text)) if i and (start + i) % 4 == 0]
        assert found == [text[a:b] for a, b in zip([0, *places], [*places, None], strict=True)]
    assert pieces.flatten().buffers()[2].address == column.buffers()[2].address


def test_words_are_counted_in_the_mixed_texts(docs, monkeypatch):
    cut = mixing._cut
    monkeypatch.setattr(mixing, "_cut", lambda n: lambda *columns: F.transform(cut(n)(*columns), lambda part: F.lit("one")))
    mix = SourceMix(docs, (3.0, 1.0, 2.0), 1.5, block_words=16, shard_slots=200)
    n_parts = mix.blocks().agg(F.sum(F.size("doc_ids"))).first()[0]
    assert mix.documents().agg(F.sum("taken")).first()[0] == n_parts > 0


def test_elias_fano_round_trip():
    rng = np.random.default_rng(2)
    for n, top in ((0, 5), (1, 1 << 64), (1, 2), (1000, 1 << 64), (1000, 1001), (50, 1 << 20)):
        values = np.sort(rng.integers(0, top, n, dtype=np.uint64, endpoint=False))
        level = CodedLevel(*pack(values, top))
        assert (level.at(np.arange(n)) == values).all()
        wanted = np.concatenate([values, rng.integers(0, top, 500, dtype=np.uint64), np.array([0, top - 1], np.uint64)])
        place = level.find(wanted)
        assert ((place >= 0) == np.isin(wanted, values)).all() and (level.at(place[place >= 0]) == wanted[place >= 0]).all()


def test_levels_are_searched_as_coded():
    values = np.arange(0, 8_000_000, 8, dtype=np.uint64)
    coded = pack(values, 8_000_000)
    tracemalloc.start()
    place = CodedLevel(*coded).find(values[::1000])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (place == np.arange(0, len(values), 1000)).all() and peak < values.nbytes


@pytest.mark.parametrize("chars_per_trie", [5000, 10**8])
def test_ngram_scores(docs, rows, chars_per_trie):
    train = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 3]
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    counts, pairs, triples = Counter(), Counter(), Counter()
    for r in train:
        counts.update(tokens(r[1]))
        pairs.update(zip([None, *tokens(r[1])], tokens(r[1]), strict=False))
        triples.update(zip([None, *tokens(r[1])], tokens(r[1]), tokens(r[1])[1:], strict=False))
    thirds, spread = Counter(t[:2] for t in triples), sum(counts.values()) + len(counts) + 1

    def scores(text):
        base = score = 0
        before = None
        for a, b in zip([None, *tokens(text)], tokens(text), strict=False):
            single = (counts[b] + 1) / spread
            seen = (pairs[a, b] + PRIOR * single) / (counts[a] + PRIOR)
            if a is not None and pairs[before, a]:
                seen = (max(triples[before, a, b] - DISCOUNT, 0) + DISCOUNT * thirds[before, a] * seen) / pairs[before, a]
            before = a
            base, score = base + math.log10(single), score + math.log10(seen)
        return base, score

    learned = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")).cast("binary")) % 3 != 0
    found = score_texts(docs.withColumn("learned", learned), chars_per_trie).collect()
    want = sorted((len(tokens(r[1])), *scores(r[1]), sum(counts[t] > 0 for t in tokens(r[1]))) for r in rows)
    got = sorted((r["n_tokens"], r["base_score"], r["score"], r["n_known"]) for r in found)
    for (n, base, score, known), (n_want, base_want, score_want, known_want) in zip(got, want, strict=True):
        assert (n, known) == (n_want, known_want) and base == pytest.approx(base_want) and abs(score - score_want) <= 0.021 * n
    assert {r["train_tokens"] for r in found} == {sum(counts.values())} and sum(r["learned"] for r in found) == len(train)


def test_texts_without_anything_learned(docs):
    found = score_texts(docs.withColumn("learned", F.lit(None).cast("boolean"))).collect()
    assert all(r["score"] == pytest.approx(r["base_score"]) == 0 and r["n_known"] == 0 for r in found)


@pytest.mark.parametrize("length", [40, 100])
def test_repeats_match_brute_force(docs, rows, length):
    seen, want = set(), []
    for r in in_order(rows):
        data = (r[1] or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = True
            seen.add(data[at : at + length])
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        want.append((len(data), int(gone.sum()), int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum()), kept))
    found = [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(docs, length).collect()]
    # Rows with the same id may stand in either order: compare what is left in all.
    assert len(found) == len(want) and sum(f[1] for f in found) == sum(w[1] for w in want)
    assert len(set(found) - set(want)) <= 2


def test_fingerprints_and_components(docs, rows):
    def brute(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [brute(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None) for g in set(group)}
    want = sorted((r[0] is None, r[0] or 0, p, smallest[g]) for r, p, g in zip(rows, prints, group, strict=True))
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["fingerprint"] % 2**64, r["component_id"]) for r in found) == want
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_split_buckets_lose_no_link(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(5)]
    values = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(60)}
    df = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    from squadlake.operators.graph import link_components

    def components(*sizes):
        return sorted(link_components(simhash.near_links(df, 3, *sizes)).collect())

    assert components(7, 10_000) == components(10_000, 7) == components(10_000, 10_000) == components(7, 7)


def test_links_are_found_through_tree_edges():
    rng = random.Random(8)
    far = [rng.getrandbits(64) for _ in range(simhash.TREE_SIZE)]
    near = [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in far[::5]]
    values = np.array(sorted({*far, *near}), np.uint64)
    tree = simhash.BKTree(values)
    assert len(tree.values) == 1 and any(child.children for child in tree.children.values())
    for distance, child in tree.children.items():
        assert (np.bitwise_count(values[child.at] ^ tree.values[0]) == distance).all()
    found = [pair for q, v in tree.search(values, 3) for pair in zip(q.tolist(), v.tolist(), strict=True)]
    want = np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= 3).tolist()
    assert sorted(map(list, found)) == want and len(want) > len(values) + 100


def test_buckets_keep_their_size():
    for n_prints in (0, 400, 10**5, 10**8):
        masks = simhash.bucket_masks(n_prints, 3, 500)
        assert len(masks) == (10 if n_prints > 1000 else 1)
        assert all(n_prints <= 800 * 2 ** mask.bit_count() for mask in masks)
    # With all bits in use, masks are every two of the five parts, each whole.
    assert {mask.bit_count() for mask in simhash.bucket_masks(10**15)} <= {24, 25, 26}


def test_repeated_runs_of_lines(docs, rows):
    lines = [[x for x in (r[1] or "").split("\n") if WORD.search(x)] for r in in_order(rows)]
    n_words = lambda run: sum(len(WORD.findall(x)) for x in run)
    seen, removed = set(), 0
    for own in lines:
        gone = set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = tuple(own[a:b])
                if n_words(run) >= 50:
                    gone.update(range(a, b) if run in seen else ())
                    seen.add(run)
        removed += len(gone)
    found = line_runs.remove_repeated_runs(docs)
    assert found.drop("_n_removed").columns == docs.columns and found.count() == len(rows)
    assert sum(r["_n_removed"] for r in found.collect()) == removed > 0


def test_quality_classifier_on_held_out_rows(spark):
    rng = random.Random(6)
    good = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randint(1, 80))) + "."
    bad = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) + "$$$" for _ in range(rng.randint(5, 80)))
    rows = [(i, (bad if i % 4 == 0 else good)()) for i in range(400)] + [(None, None), (400, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = quality.classify(docs, quality.train(docs, labels)).collect()
    assert all(r["accepted"] == (r["doc_id"] % 4 > 0) for r in found if r["doc_id"] is not None and 200 <= r["doc_id"] < 400)
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)


def test_quality_is_learned_from_all_labels_in_parts(spark):
    # Good texts have one of 40 words each; bad ones are rare.
    text = lambda i: " ".join(["bad" if i % 20 == 0 else f"good{i % 40}"] * (3 + i % 5))
    docs = spark.createDataFrame([(i, text(i)) for i in range(800)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 20 > 0)) for i in range(800)], "doc_id long, quality int")
    found = quality.classify(docs, quality.train(docs, labels, part_rows=100)).collect()
    assert all(r["accepted"] == (r["doc_id"] % 20 > 0) for r in found)


def test_few_labels_are_joined_as_many_are(spark, capsys):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    quality._labelled(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int")).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_quality_features_are_packed_a_few_rows_at_a_time():
    texts = [" ".join(f"w{i * 7 + j}" for j in range(3000)) for i in range(400)] + ["", None]
    rows = pa.RecordBatch.from_pydict({"doc_id": range(402), "text": texts})
    packed = list(quality.packed_features(iter([rows])))
    assert max(part.num_rows for part in packed) < 100
    assert [i for part in packed for i in part.column("doc_id").to_pylist()] == list(range(402))
    features = [row for part in packed for row in part.column("features").to_pylist()]
    for i in (7, 399, 401):
        assert features[i] == next(quality.packed_features(iter([rows.slice(i, 1)]))).column("features")[0].as_py()


def test_quality_learning_holds_features_once():
    rng = np.random.default_rng(1)
    features = rng.random((4000, quality.N_FEATURES)).astype("<f2")
    rows = pa.table({"doc_id": range(4000), "quality": [i % 2 for i in range(4000)], "features": [row.tobytes() for row in features]})
    tracemalloc.start()
    fitted = quality._fit_part(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert fitted.column("n_pairs").to_pylist() == [4_000_000]
    assert peak < 1.8 * features.size * 4


def test_changed_benchmark_passages_are_found(spark):
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    items = [(i, " ".join(words(30))) for i in range(20)] + [(20, None), (21, "short one")]
    changed = items[3][1].split()
    changed[10], changed[20] = "other", "words"
    texts = {
        1: " ".join([*words(50), items[2][1].upper(), *words(9)]), 2: " ".join([*changed, *words(40)]), 3: " ".join(words(3000)),
        4: None, 5: "", 6: items[5][1],
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (1 << 20, 500):
        found = decontamination.find_overlaps(docs, benchmark, block_chars=block_chars).collect()
        assert {(r["doc_id"], r["item_id"], r["n_equal"]) for r in found} == {(1, 2, 30), (2, 3, 28), (6, 5, 30)}
        clean = decontamination.without_overlaps(docs, benchmark, block_chars=block_chars)
        assert sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 5] and clean.columns == docs.columns


def test_repetitive_texts_meet_once():
    # Made-up texts that repeat one word, and one line with a changed word now and then.
    line = [f"w{i}" for i in range(40)]
    lines = [("new" if (i * 40 + k) % 97 == 0 else w) for i in range(3000) for k, w in enumerate(line)]
    index = decontamination.SeedIndex.build([1, 2], ["ha " * 2000, " ".join(line * 30)])
    began = time.perf_counter()
    found = list(index.overlaps(pa.array(["ha " * 100_000, " ".join(lines), "so ha " * 50 + "ha " * 13]), 13, 0.8))
    assert time.perf_counter() - began < 5
    assert {f[:2] for f in found if f[0] != 1} == {(0, 1), (2, 1)} and [f[4] for f in found if f[0] == 0] == [2000]
    assert {f[1] for f in found if f[0] == 1} == {2} and max(f[4] for f in found if f[0] == 1) > 1000


def test_overlaps_match_a_comparison_of_all_words():
    """Every text and item that share 13 words, 80 % of them equal at one shift, are found, and no others."""
    rng = random.Random(12)
    for _ in range(60):
        words = [f"w{i}" for i in range(rng.choice([2, 4, 30]))]
        texts = [[rng.choice(words) for _ in range(rng.randint(0, 60))] for _ in range(8)]
        texts += [t * 3 for t in texts[:2]] + [[w if rng.random() < 0.85 else "x" for w in t] for t in texts]
        items, docs = texts[::2], texts[1::2]

        def alike(doc, item):
            for shift in range(-len(doc), len(item)):
                equal = [doc[k] == item[k + shift] for k in range(len(doc)) if 0 <= k + shift < len(item)]
                sums = np.concatenate([[0], np.cumsum(equal)])
                if any(5 * (sums[b] - sums[a]) >= 4 * (b - a) for a in range(len(equal)) for b in range(a + 13, min(len(equal), a + 26) + 1)):
                    return True
            return False

        index = decontamination.SeedIndex.build(list(range(len(items))), [" ".join(t) for t in items])
        found = {f[:2] for f in index.overlaps(pa.array([" ".join(t) for t in docs]), 13, 0.8)}
        assert found == {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if alike(doc, item)}


def test_masks_fit_between_any_allowed_changes():
    masks = [(int(mask, 2), len(mask)) for mask in decontamination.MASKS]
    for n_words, n_changed in ((13, 2), (15, 3), (20, 4), (25, 5)):
        changes = np.array([sum(1 << at for at in places) for places in itertools.combinations(range(n_words), n_changed)])
        hit = np.zeros(len(changes), bool)
        for mask, span in masks:
            for shift in range(n_words - span + 1):
                hit |= changes & (mask << shift) == 0
        assert hit.all()


def test_passages_with_every_fifth_word_changed_are_found(spark):
    # Made-up words; the lengths are the shortest with one more change each, and a long one.
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in (13, 15, 20, 25, 200)]
    changed = lambda text, first: " ".join("other" if k % 5 == first else w for k, w in enumerate(text.split()))
    rows = [(10 * n + first, changed(text, first)) for n, text in items for first in (3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_overlaps(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, d // 10) for d, _ in rows}
    assert decontamination.without_overlaps(docs, benchmark).count() == 0


def test_stretches_match_brute_force():
    rng = np.random.default_rng(9)
    for _ in range(300):
        equal = rng.random(rng.integers(0, 30)) < 0.8
        good = [(a, b) for a in range(len(equal)) for b in range(a + 5, len(equal) + 1) if 5 * equal[a:b].sum() >= 4 * (b - a)]
        found = decontamination._best_stretch(equal, 5, 0.8)
        assert found in good if good else found == (0, 0)
        every = list(decontamination._stretches(equal, 5, 0.8))
        assert set(every) <= set(good) and all(any(a < d and c < b for c, d in every) for a, b in good)
        assert all(b <= c for (_, b), (c, _) in itertools.pairwise(sorted(every)))


def test_every_quoted_part_of_an_item_is_found(spark):
    # Made-up words: the item's middle is rewritten at equal length, then every fifth word of it is changed.
    item = [f"w{i}" for i in range(60)]
    parts = [*item[:20], *["new"] * 20, *item[40:]]
    fifths = ["new" if i % 5 == 4 else w for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(parts)), (2, " ".join(fifths))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.find_overlaps(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_word"], r["n_words"], r["n_equal"]) for r in found) == [(1, 0, 20, 20), (1, 40, 20, 20), (2, 0, 59, 48)]


def test_passages_in_capitals_are_found(spark):
    # Made-up words, most of them with a letter outside A-Z.
    passage = " ".join(f"ñ{chr(97 + i)}é{i}" if i % 3 else f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(1, f"so {passage.upper()} on")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passage)], "item_id long, text string")
    assert [(r["item_id"], r["n_equal"]) for r in decontamination.find_overlaps(docs, benchmark).collect()] == [(7, 15)]


def test_rules_match_brute_force(docs, rows):
    def figures(text):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    found = host_rules.apply_rules(docs).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(tuple(r[c] for c in columns) for r in found) == sorted(figures(r[1]) for r in rows)


def test_bad_hosts_are_rejected_and_small_ones_are_not(spark):
    rows = [(f"h{i % 30}", False) for i in range(3000)] + [("bad", i % 10 > 0) for i in range(500)] + [("small", True), (None, False)]
    found = {r["host"]: r["host_failed"] for r in host_rules.host_verdicts(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert found.pop("bad") and not any(v for k, v in found.items() if k != "small")


def test_benchmark_is_searched_in_small_parts_of_a_batch(spark):
    quote = " ".join(f"quoted{i}" for i in range(20))
    texts = [" ".join(f"w{i}x{j}" for j in range(700)) + (f" {quote}" if i % 50 == 49 else "") for i in range(600)]
    parts = list(decontamination.SeedIndex.build([1], [quote]).parts(pa.array(texts)))
    assert max(sum(map(len, part.to_pylist())) for _, part in parts) <= 1_000_000
    assert [text for _, part in parts for text in part.to_pylist()] == texts
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    kept = decontamination.without_overlaps(docs, spark.createDataFrame([(1, quote)], "item_id long, text string"))
    assert [r["doc_id"] for r in kept.select("doc_id").collect()] == [i for i in range(600) if i % 50 != 49]


def test_word_pairs_fill_all_tries_alike():
    texts = pa.array([" ".join(f"w{i * j % 997}" for j in range(1, 200)) for i in range(1, 200)])
    hashes, tokens, _ = ngram_trie._encode(texts, 8)
    own = ngram_trie.Sequences(tokens, ngram_trie._parts(hashes, 8), 8)
    sizes = np.bincount(own.pair_tries, minlength=8)
    assert max(sizes) < 1.3 * min(sizes)


def test_word_sequences_are_told_apart_in_little_memory():
    tokens = np.random.default_rng(1).integers(0, 20_000, 300_000).astype(np.int32)
    tracemalloc.start()
    own = ngram_trie.Sequences(tokens, np.zeros(20_000, np.int32), 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 105 * len(tokens)
    assert (own.pairs[own.pair_of] == ngram_trie._pairs(tokens, 20_000)).all()
    for top in (7, 1 << 40, 1 << 62):
        values = np.random.default_rng(2).integers(0, top, 5000)
        for found, right in zip(ngram_trie._distinct(values, top), np.unique(values, return_inverse=True), strict=True):
            assert (found == right).all()
