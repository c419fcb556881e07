"""Removes repeated strings of a fixed length from all texts, byte by byte.

1. Every window of ``length`` bytes has an anchor: the 24 bytes in it with the smallest hash, a choice
   that depends on the window alone. Neighbouring windows mostly share theirs and make one piece of text.
   Equal windows have equal anchors, so pieces are dealt out by anchor.
2. Among equal pieces all but the first are repeats as a whole. An anchor with one piece left is done.
3. The pieces that are left share an anchor but differ elsewhere, mostly at the ends of repeated
   passages. A window holds one of four longer strings around its anchor; pieces that share none of them
   with another one are done too. The suffixes of the others are sorted column by column: each round puts
   one more symbol of every piece in front of its suffix and updates the collection's Burrows-Wheeler
   transform, whose stable sort is the new order. Windows with a common prefix of ``length`` then stand
   side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.arrow_text import batch_parts
from squadlake.llm.text import numbered, stored

LENGTH = 100
ANCHOR = 24
CHARS_PER_TASK = 16_000_000
PIECES_PER_TASK = 10_000
PART_BYTES = 2_000_000  # hashing takes some 80 times as much memory
_PLACE_BITS = np.uint64(27)
_SYMBOLS = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_PIECES = "task int, anchor binary, mark binary, around binary, doc binary, first binary, n binary"
_SIDES = 4


def _joined(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Hashes of strings made of two parts."""
    with np.errstate(over="ignore"):
        out = a[:n] * np.uint64(0x9E3779B97F4A7C15)
        out += b[:n]
        out ^= out >> np.uint64(31)
    return out


def _hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Hash of the string of each of the given lengths at every place where it fits, by doubling."""
    powers = {1: _SYMBOLS[data]}
    while 2 * max(powers) <= max(lengths):
        m = max(powers)
        powers[2 * m] = _joined(powers[m], powers[m][m:], len(data) - 2 * m + 1)
    out = []
    for length in lengths:
        whole, done = None, 0
        for m in sorted(powers, reverse=True):
            if length - done >= m:
                whole = powers[m] if whole is None else _joined(whole, powers[m][done:], len(data) - done - m + 1)
                done += m
        out.append(whole)
    return out


def _pieces(data: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, mark (hash of the whole piece), short hashes of the strings around the anchor, first
    window and number of windows of each piece."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros((0, _SIDES), np.uint16), np.zeros(0, np.int64), np.zeros(0, np.int64)
    step = -(-(length - ANCHOR) // _SIDES)
    anchors, windows, sides = _hashes(data, (ANCHOR, length, length - step))
    least = (anchors >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(anchors), dtype=np.uint64)
    width, span = length - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    at = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    inside = np.ones(len(at) + length, bool)
    for end in begins[1:]:
        inside[max(0, end - length + 1) : end] = False
    inside = inside[: len(at)]
    new = inside.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
    last = inside.copy()
    last[:-1] &= (at[1:] != at[:-1]) | ~inside[1:]
    first, last = np.flatnonzero(new), np.flatnonzero(last)
    shape = ((at[first] - first) * 256 + last - first).astype(np.uint64)
    mark = _joined(_joined(windows[first], windows[last], len(first)), shape, len(first))
    # A window that begins step * j to step * (j + 1) bytes before its anchor holds the j-th string.
    starts = np.clip(at[first][:, None] - step * np.arange(_SIDES), 0, len(sides) - 1)
    return anchors[at[first]], mark, (sides[starts] >> np.uint64(48)).astype("<u2"), first, last - first + 1


def _dealt_pieces(docs: DataFrame, length: int, n_tasks: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in batch_parts(batch.column("text"), PART_BYTES):
                encoded = [t.encode() for t in texts.fill_null("").to_pylist()]
                begins = np.concatenate([[0], np.cumsum([len(t) for t in encoded])]).astype(np.int64)
                anchor, mark, around, first, n = _pieces(np.frombuffer(b"".join(encoded), np.uint8), begins, length)
                text = np.searchsorted(begins, first, "right") - 1
                doc = batch.column("_doc").to_numpy(zero_copy_only=False)[at + text]
                task = (anchor % np.uint64(n_tasks)).astype(np.int32)
                order = np.argsort(task, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(task, minlength=n_tasks))])
                columns = [c[order] for c in (anchor, mark, around, doc.astype("<i8"), (first - begins[text]).astype("<i4"), n.astype(np.uint8))]
                rows = [[t, *[c[ends[t] : ends[t + 1]].tobytes() for c in columns]] for t in range(n_tasks) if ends[t] < ends[t + 1]]
                arrays = zip(*rows, strict=True) if rows else [[]] * 7
                types = [pa.int32(), *[pa.binary()] * 6]
                yield pa.RecordBatch.from_arrays([pa.array(a, t) for a, t in zip(arrays, types, strict=True)], ["task", "anchor", "mark", "around", "doc", "first", "n"])

    return docs.select("_doc", "text").mapInArrow(cut, _PIECES)


def _compare_pieces(length: int):
    """Repeats among whole pieces, and the pieces that are left to compare (``anchor`` isn't NULL)."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        types = {"anchor": "<u8", "mark": "<u8", "doc": "<i8", "first": "<i4", "n": np.uint8}
        anchor, mark, doc, first, n = (np.frombuffer(b"".join(rows[c]), t) for c, t in types.items())
        order = np.lexsort((first, doc, mark, anchor))
        around = np.frombuffer(b"".join(rows["around"]), "<u2").reshape(-1, _SIDES)[order]
        anchor, mark, doc, first, n = (x[order] for x in (anchor, mark, doc, first, n))
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        original = new_anchor | np.concatenate([[True], mark[1:] != mark[:-1]])
        kinds = np.add.reduceat(original.astype(np.int64), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
        left = np.flatnonzero(original & (kinds > 1))
        shares = np.zeros(len(left), bool)
        for side in range(_SIDES):
            key = (anchor[left] >> np.uint64(16) << np.uint64(16)) | around[left, side]
            _, group, size = np.unique(key, return_inverse=True, return_counts=True)
            shares |= size[group] > 1
        shown = ~original
        shown[left[shares]] = True
        out = pd.DataFrame({"doc": doc, "first": first, "end": first + n.astype(np.int32) - 1 + length, "anchor": anchor.view(np.int64)})[shown]
        out["anchor"] = out["anchor"].astype("Int64").where(original[shown], pd.NA)
        return out

    return compare


def sorted_suffixes(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Piece and length of every suffix in alphabetical order, built a column at a time from the ends."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    ends, data = np.cumsum(sizes), np.frombuffer(b"".join(pieces), np.uint8)
    all_pieces = np.arange(len(pieces), dtype=np.int32)
    owner, size = all_pieces, np.zeros(len(pieces), np.int32)
    for _ in range(int(sizes.max(initial=0))):
        open_ = size < sizes[owner]
        owner, size = owner[open_], size[open_]
        transform = data[ends[owner] - size - 1]  # the symbol before each suffix
        order = np.argsort(transform, kind="stable")
        owner, size = np.concatenate([all_pieces, owner[order]]), np.concatenate([np.zeros(len(pieces), np.int32), size[order] + 1])
    return owner, size


def _compare_windows(length: int):
    """Windows of pieces that stand in another piece before: spans (doc, first, end)."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        pieces = rows["piece"].tolist()
        owner, size = sorted_suffixes(pieces)
        owner, size = owner[size >= length], size[size >= length]
        sizes = np.array([len(p) for p in pieces], np.int64)
        data, begin = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes)[owner] - size
        new = np.ones(len(owner), bool)
        for at in range(1, len(owner), 1 << 16):
            now = begin[at - 1 : at + (1 << 16)]
            text = np.lib.stride_tricks.sliding_window_view(data, length)[now]
            new[at : at + len(now) - 1] = (text[1:] != text[:-1]).any(axis=1)
        doc, first = rows["doc"].to_numpy()[owner], rows["first"].to_numpy()[owner] + sizes[owner] - size
        order = np.lexsort((first, doc, np.cumsum(new)))
        later = order[~new]  # the order keeps each set of equal windows in its place
        return pd.DataFrame({"doc": doc[later], "first": first[later], "end": first[later] + length})

    return compare


def _with_order(docs: DataFrame) -> DataFrame:
    """Adds ``_doc``, a number that rises with doc_id; repeated ids follow each other, NULL comes last."""
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").limit(1)
    if repeated.isEmpty():
        return docs.withColumn("_doc", F.col("doc_id"))
    rows = numbered(docs)
    ids = stored(rows.select("doc_id", "_row").sort(F.col("doc_id").asc_nulls_last(), "_row"), "ids-in-order")
    # Spark numbers the files of a sorted table in the order of their rows.
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    places = ids.select("_row", (F.shiftleft(file, 40) + F.col("_metadata.row_index")).alias("_doc"))
    return stored(rows.join(places, "_row").drop("_row"), "ordered-documents")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans (doc, first, end) of UTF-8 bytes of ``docs`` (_doc, text) that repeat earlier text."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    found = stored(
        _dealt_pieces(docs, length, 1 + chars // CHARS_PER_TASK)
        .groupBy("task")
        .applyInPandas(_compare_pieces(length), "doc long, first int, end int, anchor long"),
        "repeated-pieces",
    )
    left = found.where("anchor is not null")
    n_tasks = 1 + left.count() // PIECES_PER_TASK
    wanted = left.groupBy("doc").agg(F.collect_list(F.struct("first", "end", "anchor")).alias("wanted"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, wanted in zip(batch["_doc"], batch["text"], batch["wanted"], strict=True):
                data = text.encode()
                rows += [(int(w["anchor"] % n_tasks), doc, w["first"], data[w["first"] : w["end"]]) for w in wanted]
            yield pd.DataFrame(rows, columns=["task", "doc", "first", "piece"])

    pieces = docs.select("_doc", "text").join(wanted, F.col("_doc") == F.col("doc")).select("_doc", "text", "wanted")
    windows = (
        pieces.mapInPandas(read, "task int, doc long, first int, piece binary")
        .groupBy("task")
        .applyInPandas(_compare_windows(length), "doc long, first int, end int")
    )
    return found.where("anchor is null").drop("anchor").unionByName(windows)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and kept.

    A byte is removed if it lies in a string of ``length`` bytes that also starts earlier: in a document
    with a smaller doc_id (NULL last, repeated ids in stored order) or further ahead in its own. Strings
    may overlap and are judged on the texts as they came. ``kept`` holds the other bytes, ``n_spans``
    counts the removed runs. NULL texts count as empty.
    """
    docs = _with_order(docs.select("doc_id", "text"))
    spans = repeated_spans(docs, length).groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                data, kept, at, n = (text or "").encode(), [], 0, 0
                for span in spans if spans is not None else []:
                    if span["first"] > at or n == 0:
                        kept.append(data[at : span["first"]])
                        n += 1
                    at = max(at, span["end"])
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), n, kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    joined = docs.join(spans, F.col("_doc") == F.col("doc"), "left").select("doc_id", "text", "spans")
    return joined.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
