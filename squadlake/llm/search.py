"""Ranked lexical search: the highest-scoring documents for each of many queries.

Documents are indexed in shards, each with the postings of its terms. For a set of queries every shard
then gets the impacts of the queried terms, the highest impact of each term and, for pairs of terms that
one query holds, the highest joint impact in the intersection of their lists. A document that has both
terms of a pair scores at most the joint maximum, one that has one of them at most that term's maximum.
Sums of these pair bounds are lower than sums of single maxima, so more lists and documents are skipped
once the best scores so far are known (MaxScore). Results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from squadlake.llm.arrow_text import batch_parts
from squadlake.llm.terms import LETTERS_AND_DIGITS, arrow_terms
from squadlake.llm.text import stored

TOP = 50
BLOCK_CHARS = 4_000_000
_SHARD = "doc_ids array<long>, lengths array<int>, terms array<string>, ends array<int>, docs array<int>, times array<int>"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One shard for each part of a batch: which documents hold a term, and how often."""
    for batch in batches:
        for at, texts in batch_parts(batch.column("text")):
            terms, begins = arrow_terms(texts, LETTERS_AND_DIGITS)
            coded, lengths = terms.dictionary_encode(), np.diff(begins)
            doc = np.repeat(np.arange(len(texts)), lengths)
            keys, times = np.unique(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(texts) + doc, return_counts=True)
            term, doc = np.divmod(keys, len(texts))
            ends = np.cumsum(np.bincount(term, minlength=len(coded.dictionary)))
            columns = {
                "doc_ids": batch.column("doc_id").slice(at, len(texts)), "lengths": pa.array(lengths, pa.int32()),
                "terms": coded.dictionary.cast(pa.string()), "ends": pa.array(ends, pa.int32()),
                "docs": pa.array(doc, pa.int32()), "times": pa.array(times, pa.int32()),
            }
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()]
            yield pa.RecordBatch.from_arrays(lists, list(columns))


def _values(row: pa.RecordBatch, column: str) -> np.ndarray:
    return row.column(column).flatten().to_numpy(zero_copy_only=False)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, 1) for i in range(batch.num_rows))


class Queries:
    """A block of queries: the numbers of their terms, which are paired with their neighbours by weight."""

    def __init__(self, items: list, texts: list[str | None]):
        terms, begins = arrow_terms(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
        coded = terms.dictionary_encode()
        numbers = coded.indices.to_numpy(zero_copy_only=False)
        self.items, self.terms = items, coded.dictionary.cast(pa.string())
        self.own = [np.unique(numbers[a:b]) for a, b in zip(begins, begins[1:], strict=False)]

    def weigh(self, n_docs: int, held_by: dict[int, int]) -> None:
        """Give terms their weights, by how many of the documents hold them, and pair them."""
        self.weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by.get(t, 0) + 1))) for t in range(len(self.terms))]
        ordered = [sorted((t for t in own if t in held_by), key=lambda t: (self.weights[t], t)) for own in self.own]
        self.units = [[(own[i], own[min(i + 1, len(own) - 1)]) for i in range(0, len(own), 2)] for own in ordered]
        self.pairs = {pair: i for i, pair in enumerate(sorted({p for units in self.units for p in units}))}


def _held_by(shards: DataFrame, queries: Queries) -> dict[int, int]:
    """Number of documents that hold each queried term; terms that none holds are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            place = pc.index_in(row.column("terms").flatten(), queries.terms)
            sizes = np.diff(_values(row, "ends"), prepend=0)
            found = place.is_valid().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([place.drop_null(), pa.array(sizes[found], pa.int64())], ["term", "n"])

    counts = shards.select("terms", "ends").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n"))
    return dict(map(tuple, counts.collect()))


_LISTS = "doc_ids array<long>, terms array<int>, ends array<int>, docs array<int>, impacts array<long>, bounds array<long>"


def _weighted(shards: DataFrame, queries: Queries, n_docs: int, n_terms: int) -> DataFrame:
    """Each shard's lists of queried terms with impacts, and the bound of each pair."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            place = pc.index_in(queries.terms, row.column("terms").flatten()).fill_null(-1).to_numpy(zero_copy_only=False)
            ends, all_docs, all_times = (_values(row, c) for c in ("ends", "docs", "times"))
            spread = np.array([20 * (50 + 50 * int(n) * n_docs // n_terms) for n in _values(row, "lengths")], np.int64)
            lists = {}
            for term in np.flatnonzero(place >= 0):
                part = slice(ends[place[term] - 1] if place[term] else 0, ends[place[term]])
                docs, times = all_docs[part], all_times[part].astype(np.int64)
                lists[int(term)] = docs, queries.weights[term] * (10**9 * times // (1000 * times + spread[docs]))
            bounds, joint = np.zeros(len(queries.pairs), np.int64), np.zeros(len(spread), np.int64)
            for (a, b), i in queries.pairs.items():
                own = [lists[t] for t in {a, b} if t in lists]
                for docs, impacts in own:
                    joint[docs] += impacts
                bounds[i] = max((int(joint[docs].max()) for docs, _ in own), default=0)
                for docs, _ in own:
                    joint[docs] = 0
            columns = {
                "doc_ids": row.column("doc_ids").flatten(), "terms": pa.array(list(lists), pa.int32()),
                "ends": pa.array(np.cumsum([len(d) for d, _ in lists.values()]), pa.int32()),
                "docs": pa.array(np.concatenate([np.zeros(0, np.int32), *(d for d, _ in lists.values())]), pa.int32()),
                "impacts": pa.array(np.concatenate([np.zeros(0, np.int64), *(x for _, x in lists.values())]), pa.int64()),
                "bounds": pa.array(bounds),
            }
            arrays = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()]
            yield pa.RecordBatch.from_arrays(arrays, list(columns))

    return shards.mapInArrow(weigh, _LISTS)


def best_documents(lists: dict, units: list, bounds: list[int], n_docs: int, least: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Documents that may score ``least`` or more, with their scores, and how many were looked at.

    ``units`` are pairs of terms, ``bounds`` what each adds at most to a document's score. Lists that are
    long for what they add come last, when few documents are left to look up in them.
    """
    sizes = [1 + sum(len(lists[t][0]) for t in set(unit) if t in lists) for unit in units]
    order = sorted(range(len(units)), key=lambda i: bounds[i] / sizes[i])
    through = np.cumsum([bounds[i] for i in order])
    n_minor = int(np.searchsorted(through, least))  # documents with only these units score less
    scores = np.zeros(n_docs, np.int64)
    for i in order[n_minor:]:
        for docs, impacts in (lists[t] for t in set(units[i]) if t in lists):
            scores[docs] += impacts
    found = np.flatnonzero(scores)
    looked_at = len(found)
    for rank in range(n_minor - 1, -1, -1):
        found = found[scores[found] + through[rank] >= least]
        for docs, impacts in (lists[t] for t in set(units[order[rank]]) if t in lists):
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores[found] += np.where(docs[at] == found, impacts[at], 0)
    found = found[scores[found] >= max(least, 1)]
    return found, scores[found], looked_at


def _search(weighted: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The best documents of each task for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none, np.zeros(0, bool))] * len(queries.items)
        for row in _rows(batches):
            ids = row.column("doc_ids").flatten()
            missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy(zero_copy_only=False)
            ends, docs, impacts, bounds = (_values(row, c) for c in ("ends", "docs", "impacts", "bounds"))
            begins = np.concatenate([[0], ends])
            lists = {int(t): (docs[a:b], impacts[a:b]) for t, a, b in zip(_values(row, "terms"), begins, ends, strict=False)}
            for i, units in enumerate(queries.units):
                scores, own, gone = best[i]
                least = int(scores[-1]) if len(scores) == top else 0
                limits = [int(bounds[queries.pairs[u]]) for u in units]
                if sum(limits) < max(least, 1):
                    continue
                found, more, _ = best_documents(lists, units, limits, len(ids), least)
                scores, own, gone = (np.concatenate(x) for x in ((scores, more), (own, ids[found]), (gone, missing[found])))
                order = np.lexsort((own, gone, -scores))[:top]
                best[i] = scores[order], own[order], gone[order]
        number = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        scores, own, gone = (np.concatenate([b[k] for b in best]) for k in range(3)) if best else (none, none, none.astype(bool))
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(own, pa.int64(), mask=gone), pa.array(scores)], ["query", "doc_id", "score"])

    return weighted.mapInArrow(search, "query int, doc_id long, score long")


class SearchIndex:
    """Postings of all terms of ``docs`` (doc_id, text), stored in shards.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z lower-cased. Rows with the
    same id are documents of their own; NULL texts have no terms.
    """

    def __init__(self, docs: DataFrame):
        self.shards = stored(docs.select("doc_id", "text").mapInArrow(_index, _SHARD), "search-index", group_rows=1)
        length = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
        sums = self.shards.agg(F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.sum(length)).first()
        self.n_docs, self.n_terms = sums[0] or 0, sums[1] or 0

    def search(self, items: DataFrame, top: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
        """The ``top`` best documents for each row of ``items`` (item_id, text): item_id, rank, doc_id, score.

        A document scores the sum of its impacts over the distinct terms of the item; more occurrences,
        rarer terms and shorter documents raise it. Documents that score 0 are left out. Equal scores are
        ranked by doc_id, NULL last. Repeated items are answered once each. Items are searched in blocks
        of about ``block_chars`` characters, one block after the other.
        """
        rows = items.where("text is not null").select("item_id", "text")
        n_blocks = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
        found = []
        for block in range(n_blocks):
            part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
            queries = Queries([r["item_id"] for r in part], [r["text"] for r in part])
            queries.weigh(self.n_docs, _held_by(self.shards, queries))
            weighted = stored(_weighted(self.shards, queries, self.n_docs, self.n_terms), "weighted-lists", group_rows=1)
            best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
            ranked = _search(weighted, queries, top).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            names = items.sparkSession.createDataFrame(list(enumerate(queries.items)), "query int, item_id long")
            found.append(stored(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "search-results"))
        return reduce(DataFrame.unionByName, found)
