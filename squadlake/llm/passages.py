"""Removes passages of a fixed number of words that occur in more than one place, all copies alike.

1. Seeds: of all strings of ``SEED_WORDS`` words in a window, winnowing chooses the one with the smallest
   hash, so equal windows choose equal seeds. Successive windows with one seed make a piece of text.
2. Pieces that share a seed are matched. If all of them are equal, they are repeated as a whole.
3. Otherwise one of each kind of piece is extended: its seed grows to the left and to the right until the
   string has as many words as a window, once for each way to share these words out over the two sides.
   Extended strings that two kinds have in common are matches; adjoining ones make a maximal repeat.

Matches are counted, never listed in pairs, so a passage may stand in any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.arrow_text import arrow_words, batch_parts
from squadlake.llm.strings import WordStrings, mixed, word_hashes
from squadlake.llm.text import numbered, stored

WINDOW_WORDS = 35
SEED_WORDS = 12


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value in every window of ``width`` values."""
    places, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = places[:-step], places[step:]
        places = np.where(values[left] <= values[right], left, right)
        span += step
    return places


def _pieces(strings: WordStrings, begins: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Seed, mark (hash of all its words and its shape), first window and number of windows of each piece."""
    n = int(begins[-1])
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    at = np.arange(n - seed + 1)
    seeds = strings(at, at + seed)
    places = least_places(seeds, length - seed + 1)
    start = np.arange(len(places))
    inside = start + length <= np.repeat(begins[1:], np.diff(begins))[: len(places)]
    changes = np.concatenate([[True], (places[1:] != places[:-1]) | ~inside[:-1], [True]])
    first = np.flatnonzero(changes[:-1] & inside)
    last = np.flatnonzero((changes[1:] | ~np.append(inside[1:], False)) & inside)
    shape = ((places[first] - first) * length + last - first).astype(np.uint64)
    mark = mixed(strings(first, last + length) + shape)
    return seeds[places[first]], mark, first, last - first + 1


def _arrow(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _find_pieces(texts: DataFrame, length: int, seed: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file, index = (batch.column(c).to_numpy() for c in ("file", "index"))
            for at, part in batch_parts(batch.column("text")):
                words, begins = arrow_words(part, lambda w: w)
                seeds, marks, first, n = _pieces(WordStrings(word_hashes(words)), begins, length, seed)
                text = np.searchsorted(begins, first, "right") - 1
                yield _arrow(
                    {
                        "file": file[at + text], "index": index[at + text], "first": (first - begins[text]).astype(np.int32),
                        "n": n.astype(np.int32), "seed": seeds.view(np.int64), "mark": marks.view(np.int64),
                    }
                )

    return texts.mapInArrow(find, "file long, index long, first int, n int, seed long, mark long")


def _extend(texts: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """Every string of ``length`` words around the seeds of ``kinds``, read from the text each kind stands in."""
    wanted = kinds.groupBy("place.file", "place.index").agg(
        F.collect_list("place.first").alias("first"), F.collect_list("place.n").alias("n"),
        F.collect_list("seed").alias("seed"), F.collect_list(F.col("copies") == 1).alias("single"),
    )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in batch_parts(batch.column("text")):
                words, begins = arrow_words(part, lambda w: w)
                lists = {c: batch.column(c).slice(at, len(part)) for c in ("first", "n", "seed", "single")}
                text = np.repeat(np.arange(len(part)), lists["n"].value_lengths().to_numpy(zero_copy_only=False))
                first, n, seed, single = (x.flatten().to_numpy(zero_copy_only=False) for x in lists.values())
                piece = np.repeat(np.arange(len(n)), n)
                place = first[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
                text = text[piece]
                strings = WordStrings(word_hashes(words))(begins[text] + place, begins[text] + place + length)
                file, index = (batch.column(c).to_numpy()[at + text] for c in ("file", "index"))
                yield _arrow(
                    {
                        "file": file, "index": index, "first": place.astype(np.int32), "seed": seed[piece],
                        "string": strings.view(np.int64), "single": single[piece],
                    }
                )

    joined = texts.join(wanted, ["file", "index"])
    return joined.mapInArrow(extend, "file long, index long, first int, seed long, string long, single boolean")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("_row.file", "_row.index", "text")


def repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Spans of words (file, index, first, end) of ``docs`` (_row, text) that also stand elsewhere.

    They may overlap and adjoin; together they cover exactly the words of all repeated windows.
    """
    pieces = stored(_find_pieces(_texts(docs), length, seed), "passage-seeds")
    seeds = pieces.groupBy("seed").agg(F.count("*").alias("copies"), (F.min("mark") != F.max("mark")).alias("differ"))
    pieces = stored(pieces.join(stored(seeds.where("copies > 1").drop("copies"), "shared-seeds"), "seed"), "seeded-pieces")
    differ = pieces.where("differ")
    place = F.struct("file", "index", "first", "n")
    kinds = stored(differ.groupBy("seed", "mark").agg(F.min(place).alias("place"), F.count("*").alias("copies")), "piece-kinds")
    equal = pieces.where("not differ").drop("differ", "seed", "mark").unionByName(
        differ.join(kinds.where("copies > 1").select("seed", "mark"), ["seed", "mark"]).select("file", "index", "first", "n")
    )
    strings = stored(_extend(_texts(docs), kinds, length), "extended-seeds")
    shared = stored(strings.groupBy("seed", "string").agg(F.count("*").alias("kinds")).where("kinds > 1").drop("kinds"), "shared-strings")
    partly = strings.where("single").join(shared, ["seed", "string"]).select("file", "index", "first", F.lit(1).alias("n"))
    return equal.unionByName(partly).select("file", "index", "first", (F.col("first") + F.col("n") + length - 1).alias("end"))


def remove_passages(docs: DataFrame, length: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, spans and kept.

    A word is removed if it lies in ``length`` successive words of its text that also begin anywhere else,
    in the same text or another; no copy is spared. ``spans`` lists the removed runs (first word, end),
    ``kept`` the other words, joined by spaces. Words are compared as they are. NULL texts count as
    empty; repeated rows and ids are texts of their own, so they lose all long passages. ``seed`` words
    must be fewer than ``length``.
    """
    docs = numbered(docs.select("doc_id", "text"))
    spans = repeated_passages(docs, length, seed).groupBy("file", "index")
    spans = spans.agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("found"))
    types = "doc_id long, n_words long, n_removed long, spans array<struct<first:int,end:int>>, kept string"
    run = pa.struct([("first", pa.int32()), ("end", pa.int32())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            found = batch.column("found")
            lengths = np.concatenate([[0], np.cumsum(found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            first, end = (x.to_numpy(zero_copy_only=False) for x in found.flatten().flatten())
            for text, a, b in zip(batch.column("text"), lengths, lengths[1:], strict=False):
                words = (text.as_py() or "").encode().split()
                reach = np.maximum.accumulate(end[a:b])
                new = np.flatnonzero(np.concatenate([[True], first[a + 1 : b] > reach[:-1]])) if a < b else []
                own = [(int(first[a + i]), int(reach[j - 1])) for i, j in zip(new, [*new, b - a][1:], strict=True)]
                sizes.append(len(words))
                runs.append([{"first": i, "end": j} for i, j in own])
                for i, j in reversed(own):
                    del words[i:j]
                kept.append(b" ".join(words).decode())
            removed = [sum(r["end"] - r["first"] for r in own) for own in runs]
            arrays = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "spans", "kept"])

    joined = docs.select("doc_id", "text", "_row.*").join(spans, ["file", "index"], "left").select("doc_id", "text", "found")
    return joined.mapInArrow(cut, types)
