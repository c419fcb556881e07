"""Finds benchmark passages in documents, also where some words have been changed.

Spaced seeds: a mask laid over successive words selects six of them; the others may differ. The hashes
of all masked windows of the benchmark are looked up for every window of every document. Around each hit
the two texts are compared word by word, and the overlap counts if enough of its words are equal.

The masks miss no overlap of 13 or more words with 80 % of them equal, wherever the changed words stand:
one mask at least fits between the changes of 2 words in 13, 3 in 15, 4 in 20 and 5 in 25, and every
longer overlap contains one of these.

Repetitive texts would hit each other at every shift. So each text is searched only where its words are
new: a window of ``REACH`` words that has stood in the same text before has no hits that its first copy
doesn't have as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.arrow_text import PART_BYTES, arrow_words, batch_parts
from squadlake.llm.strings import WordStrings, mixed
from squadlake.llm.text import stored

MASKS = ("1101111", "11100010011", "1010000101011")
MIN_WORDS = 13
MIN_EQUAL = 0.8
BLOCK_CHARS = 32_000_000
LEAST_PART_BYTES = 1_000_000  # of texts that are searched together; workers keep what memory that takes
REACH = 25  # words in which a mask fits, however their allowed changes are spread

_OFFSETS = [np.flatnonzero(np.array(list(mask)) == "1") for mask in MASKS]


def _seeds(ids: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of the masked window at each of ``starts``."""
    with np.errstate(over="ignore"):
        out = np.zeros(len(starts), np.uint64)
        for offset in offsets:
            out = (out ^ ids[starts + offset].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return out


def _windows(begins: np.ndarray, n: int, span: int) -> np.ndarray:
    """Starts of the windows of ``span`` words that stay within one text."""
    inside = np.zeros(n + 1, bool)
    inside[: max(0, n - span + 1)] = True
    for back in range(1, span):
        at = begins[1:-1] - back
        inside[at[at >= 0]] = False
    return np.flatnonzero(inside[:n])


def _new_places(ids: np.ndarray, begins: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Which windows of ``span`` words lie in a window of ``REACH`` words that is the first of its kind in its text."""
    text = np.searchsorted(begins, starts, "right") - 1
    used, text = np.unique(text, return_inverse=True)
    first, sizes = begins[used], begins[used + 1] - begins[used]
    n_windows = np.maximum(sizes - REACH + 1, 1)
    ends = np.cumsum(n_windows)
    owner = np.repeat(np.arange(len(used)), n_windows)
    at = first[owner] + np.arange(len(owner)) - (ends - n_windows)[owner]
    strings = WordStrings(mixed(ids.astype(np.uint64) + np.uint64(2)))(at, np.minimum(at + REACH, begins[used + 1][owner]))
    new = np.zeros(len(owner) + 1, np.int64)
    new[1 + np.unique(mixed(strings + owner.astype(np.uint64)), return_index=True)[1]] = 1
    new = np.cumsum(new)
    place = starts - first[text]
    low, high = np.maximum(place + span - REACH, 0), np.minimum(place, n_windows[text] - 1)
    base = (ends - n_windows)[text]
    return new[base + high + 1] > new[base + low]


@dataclass
class SeedIndex:
    """Words and masked windows of one block of the benchmark."""

    items: np.ndarray
    vocabulary: pa.Array
    ids: np.ndarray
    begins: np.ndarray
    keys: list[np.ndarray]
    places: list[np.ndarray]

    @classmethod
    def build(cls, items: list, texts: list[str | None]) -> SeedIndex:
        words, begins = arrow_words(pa.array(texts, pa.string()), pc.utf8_lower)
        vocabulary = words.unique()
        ids = pc.index_in(words, vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
        keys, places = [], []
        for offsets in _OFFSETS:
            starts = _windows(begins, len(ids), offsets[-1] + 1)
            starts = starts[_new_places(ids, begins, starts, offsets[-1] + 1)]
            seeds = _seeds(ids, starts, offsets)
            order = np.argsort(seeds, kind="stable")
            keys.append(seeds[order])
            places.append(starts[order])
        return cls(np.array(items, dtype=object), vocabulary, ids, begins, keys, places)

    def parts(self, texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        """``texts`` in small parts, larger ones for a large vocabulary, as each part has to prepare it for look-ups."""
        return batch_parts(texts, min(PART_BYTES, max(LEAST_PART_BYTES, self.vocabulary.nbytes)))

    def hits(self, ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the texts and in the benchmark with an equal masked window."""
        known, found = ids >= 0, []
        for offsets, keys, places in zip(_OFFSETS, self.keys, self.places, strict=True):
            starts = _windows(begins, len(ids), offsets[-1] + 1)
            for offset in offsets:
                starts = starts[known[starts + offset]]
            seeds = _seeds(ids, starts, offsets)
            low, high = np.searchsorted(keys, seeds), np.searchsorted(keys, seeds, "right")
            hit = np.flatnonzero(high > low)
            hit = hit[_new_places(ids, begins, starts[hit], offsets[-1] + 1)]
            starts, low, times = starts[hit], low[hit], (high - low)[hit]
            at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            found.append((np.repeat(starts, times), places[at]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def overlaps(self, texts: pa.Array, min_words: int, min_equal: float) -> Iterator[tuple]:
        """(text number, item, first word in the text, in the item, length, equal words) of each overlap."""
        words, begins = arrow_words(texts, pc.utf8_lower)
        ids = pc.fill_null(pc.index_in(words, self.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        here, there = self.hits(ids, begins)
        text = np.searchsorted(begins, here, "right") - 1
        item = np.searchsorted(self.begins, there, "right") - 1
        # Hits of one text and item with the same shift lie on one alignment.
        lines = np.unique(np.stack([text, item, here - there]), axis=1).T if len(here) else []
        for (t, i), shifts in groupby(lines, lambda line: (int(line[0]), int(line[1]))):
            found = []
            for *_, shift in shifts:
                first = max(self.begins[i], begins[t] - shift)
                last = min(self.begins[i + 1], begins[t + 1] - shift)
                equal = ids[first + shift : last + shift] == self.ids[first:last]
                for a, b in _stretches(equal, min_words, min_equal):
                    found.append((int(equal[a:b].sum()), int(first + shift - begins[t] + a), int(first - self.begins[i] + a), int(b - a)))
            for n_equal, here, there, n_words in _apart(found):
                yield t, self.items[i], here, there, n_words, n_equal


def _apart(found: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Stretches without those whose middle lies in a better one, both in the text and in the item."""
    kept = []
    for n_equal, here, there, n_words in sorted(found, key=lambda x: (-x[0], x[1:])):
        half = n_words // 2
        if not any(a <= here + half < a + n and b <= there + half < b + n for _, a, b, n in kept):
            kept.append((n_equal, here, there, n_words))
    yield from kept


def _best_stretch(equal: np.ndarray, min_words: int, min_equal: float) -> tuple[int, int]:
    """Of the stretches with enough words and enough of them equal, the one with most equal words beyond
    the share asked for, as long as it can be; (0, 0) if there is none."""
    if len(equal) < min_words:
        return 0, 0
    share = int(min_equal * 10**9)  # whole numbers, so that equal sums are told as such
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 10**9 - share, -share))])
    gain = sums[min_words:] - np.minimum.accumulate(sums)[: len(sums) - min_words]
    end = len(gain) - 1 - int(gain[::-1].argmax())
    return (int(sums[: end + 1].argmin()), end + min_words) if gain[end] >= 0 else (0, 0)


def _stretches(equal: np.ndarray, min_words: int, min_equal: float) -> Iterator[tuple[int, int]]:
    """The best stretch, then those in the words before and after it, until none is left there."""
    parts = [(0, len(equal))]
    while parts:
        first, last = parts.pop()
        a, b = _best_stretch(equal[first:last], min_words, min_equal)
        if a < b:
            yield first + a, first + b
            parts += [(first, first + a), (first + b, last)]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[tuple[SeedIndex, bool]]:
    """The benchmark in blocks of a bounded size, so that one of any length fits in memory, and whether more follow."""
    rows = benchmark.where("text is not null").select("item_id", "text")
    n = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    for block in range(n):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        yield SeedIndex.build([r["item_id"] for r in part], [r["text"] for r in part]), block < n - 1


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, min_equal: float = MIN_EQUAL, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Overlaps of ``docs`` (doc_id, text) with ``benchmark`` (item_id, text), one row for each passage.

    Columns: doc_id, item_id, doc_word, item_word (where the overlap begins), n_words and n_equal. An
    overlap has at least ``min_words`` words, a share of ``min_equal`` of them equal whatever their case. All are found
    unless one of the two limits is below its default; then the masks may miss some of the additional ones. If a
    document quotes several parts of an item, each is a row; a part that it quotes again, with the same words
    around it, is reported where it stands first. NULL and short texts overlap nothing; repeated rows give
    repeated results. Each block of the benchmark is searched in all documents without moving them.
    """
    schema = "doc_id long, item_id long, doc_word int, item_word int, n_words int, n_equal int"
    found = []
    for index, more in _blocks(benchmark, block_chars):

        def search(batches: Iterator[pa.RecordBatch], index: SeedIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id")
                for at, texts in index.parts(batch.column("text")):
                    rows = [(ids[at + t].as_py(), *rest) for t, *rest in index.overlaps(texts, min_words, min_equal)]
                    columns = zip(*rows, strict=True) if rows else [[]] * 6
                    types = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
                    names = ["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_equal"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        found.append(stored(part, "overlaps") if more else part)  # what is stored needs its block no more
    return reduce(DataFrame.unionByName, found)


def without_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, min_equal: float = MIN_EQUAL, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """The rows of ``docs`` that overlap no item of ``benchmark``; see ``find_overlaps``."""
    for index, more in _blocks(benchmark, block_chars):

        def keep(batches: Iterator[pa.RecordBatch], index: SeedIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, texts in index.parts(batch.column("text")):
                    clean = np.ones(len(texts), bool)
                    for t, *_ in index.overlaps(texts, min_words, min_equal):
                        clean[t] = False
                    yield batch.slice(at, len(texts)).filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
        docs = stored(docs, "without-overlaps") if more else docs
    return docs
