"""Quality classifier learned from preference pairs.

A Bradley-Terry model says how likely one document is preferred to another: the logistic function of
the difference between their scores. A score is linear in the features of a text: its words, pairs of
successive words and strings of three bytes within words, hashed to a fixed number of buckets. The weights
come from logistic loss on feature differences of (good, bad) pairs, learned in parts. Documents are then
accepted above a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from squadlake.llm.arrow_text import arrow_words, batch_parts
from squadlake.llm.strings import mixed, word_hashes

PART_ROWS = 10_000  # labelled documents that one task learns from
LEAST_OF_KIND = 100  # good and bad documents that a part should have at least
RANK_ACCURACY = 100_000  # ranks of scores are exact up to about so many documents, and to their 1/100,000 above
PART_BYTES = 1_000_000  # of texts whose words are looked at together; workers keep what memory that takes
BLOCK_ROWS = 500  # rows of features that are converted at once
N_PAIRS = 100_000
ACCEPT_FROM = 0.3
BUCKETS = 1024
SHORT = 5  # words added to each text's length, so that those of a few words say less
N_FEATURES = BUCKETS + 3


class WordFeatures:
    """Feature buckets of the words of several texts: some for each distinct word, one for each pair of words."""

    def __init__(self, texts: pa.Array):
        words, self.begins = arrow_words(texts, lambda w: w)
        coded = words.dictionary_encode()
        self.words = coded.indices.to_numpy(zero_copy_only=False)
        distinct = coded.dictionary.cast(pa.large_string())
        hashes = word_hashes(distinct)
        # All distinct words in a row, each followed by a space: a string of three bytes for each byte of a word.
        data = np.frombuffer((" " + "".join(w + " " for w in distinct.to_pylist()) + " ").encode(), np.uint8).astype(np.uint64)
        inside = np.flatnonzero(data[1:-2] != 32) + 1
        strings = (data[inside - 1] << np.uint64(16)) | (data[inside] << np.uint64(8)) | data[inside + 1]
        owner = np.cumsum(data[1:-2] == 32)[inside - 1]
        order = np.argsort(np.concatenate([np.arange(len(hashes)), owner]), kind="stable")
        self.buckets = self._bucket(np.concatenate([hashes, strings]))[order]
        self.ends = np.cumsum(1 + np.bincount(owner, minlength=len(hashes)))
        own = hashes[self.words]
        with np.errstate(over="ignore"):
            before = np.concatenate([np.zeros(1, np.uint64), own[:-1]])[: len(own)] * np.uint64(0x9E3779B97F4A7C15)
        before[self.begins[:-1][self.begins[:-1] < len(own)]] = 0
        self.pairs = self._bucket(before + own)

    @staticmethod
    def _bucket(values: np.ndarray) -> np.ndarray:
        return (mixed(values + np.uint64(1)) % np.uint64(BUCKETS)).astype(np.int64)

    def rows(self) -> Iterator[np.ndarray]:
        """Features of each text: the root of how often each bucket occurs for each word, so that a few odd words
        show in a long text; then its length and its share of repeated words."""
        first = np.concatenate([[0], self.ends])
        for a, b in zip(self.begins, self.begins[1:], strict=False):
            own, n = self.words[a:b], max(1, b - a)
            sizes = first[own + 1] - first[own]
            places = np.arange(sizes.sum()) + np.repeat(first[own] - np.cumsum(sizes) + sizes, sizes)
            counts = np.bincount(self.buckets[places], minlength=BUCKETS) + np.bincount(self.pairs[a:b], minlength=BUCKETS)
            yield np.concatenate([np.sqrt(counts / (n + SHORT)), [np.log1p(b - a) / 10, 1 / n, 1 - len(np.unique(own)) / n]])


def packed_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the features of their last column, a text, in its place: as bytes in half precision, a few rows at a time."""
    for batch in batches:
        for at, part in batch_parts(batch.column(batch.num_columns - 1), PART_BYTES):
            packed = pa.array([row.astype("<f2").tobytes() for row in WordFeatures(part).rows()], pa.binary())
            kept = [column.slice(at, len(part)) for column in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, packed], [*batch.schema.names[:-1], "features"])


@dataclass(frozen=True)
class QualityModel:
    """Weights of a Bradley-Terry score, and the score of texts without words relative to the threshold."""

    weights: np.ndarray
    base: float

    def total(self, text: Column | str) -> Column:
        """The score of a text before it is mapped to 0 to 1: 0 at the threshold."""
        weights, base = self.weights, self.base

        @arrow_udf("double")
        def of(texts: pa.Array) -> pa.Array:
            return pa.array([base + float(row @ weights) for _, part in batch_parts(texts, PART_BYTES) for row in WordFeatures(part).rows()], pa.float64())

        return of(text)

    def score(self, text: Column | str) -> Column:
        """Score of a text from 0 to 1. It is ``ACCEPT_FROM`` at the threshold; higher means better."""
        total = self.total(text) + float(np.log(ACCEPT_FROM / (1 - ACCEPT_FROM)))
        return 1 / (1 + F.exp(-F.greatest(F.least(total, F.lit(30.0)), F.lit(-30.0))))


def _weighted_sum(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``weights @ rows`` in double precision, in blocks: at once, numpy would copy all rows as doubles."""
    return sum(weights[i : i + BLOCK_ROWS] @ rows[i : i + BLOCK_ROWS] for i in range(0, len(rows), BLOCK_ROWS))


def fit_pairs(good: np.ndarray, bad: np.ndarray, n_pairs: int = N_PAIRS, penalty: float = 1e-3, seed: int = 3) -> np.ndarray:
    """Weights that make good rows win against bad ones: accelerated gradient descent on logistic loss of differences."""
    rng = np.random.default_rng(seed)
    a, b = rng.integers(len(good), size=n_pairs), rng.integers(len(bad), size=n_pairs)
    steepest = np.ones(good.shape[1], good.dtype)
    for _ in range(20):
        steepest = good.T @ (good @ steepest) / len(good) + bad.T @ (bad @ steepest) / len(bad)
        size = float(np.linalg.norm(steepest))
        steepest /= size
    step = 1 / (0.5 * size + penalty)
    weights = ahead = np.zeros(good.shape[1], good.dtype)
    for i in range(300):
        lost = 1 / (1 + np.exp(np.clip((good @ ahead)[a] - (bad @ ahead)[b], -30, 30)))
        slope = penalty * ahead - (_weighted_sum(np.bincount(a, lost, len(good)), good) - _weighted_sum(np.bincount(b, lost, len(bad)), bad)) / n_pairs
        before, weights = weights, (ahead - step * slope).astype(good.dtype)
        ahead = weights + i / (i + 3) * (weights - before)
    return weights


def _fit_part(rows: pa.Table) -> pa.Table:
    """Weights learned from one part of the labelled rows (doc_id, quality, features), which holds good and bad ones."""
    order = pc.sort_indices(rows, [("quality", "descending"), ("doc_id", "ascending"), ("features", "ascending")]).to_numpy()
    ids, quality = (rows.column(c).to_numpy()[order] for c in ("doc_id", "quality"))
    first = np.ones(len(ids), bool)
    first[1:] = (ids[1:] != ids[:-1]) | (quality[1:] != quality[:-1])
    n_good = int((quality[first] == 1).sum())  # they come first
    order = order[first]
    x = np.empty((len(order), N_FEATURES), np.float32)
    for i in range(0, len(order), BLOCK_ROWS):
        block = rows.column("features").take(pa.array(order[i : i + BLOCK_ROWS])).to_pylist()
        x[i : i + BLOCK_ROWS] = np.frombuffer(b"".join(block), "<f2").reshape(-1, N_FEATURES)
    slopes = np.zeros(N_FEATURES)
    if 0 < n_good < len(x):
        x -= x.mean(axis=0)
        scale = np.sqrt(np.einsum("ij,ij->j", x, x) / len(x)) + np.float32(0.3)
        x /= scale
        slopes = (fit_pairs(x[:n_good], x[n_good:]) / scale).astype(float)
    n_pairs = n_good * (len(x) - n_good)
    return pa.table({"n_pairs": pa.array([n_pairs], pa.int64()), "slopes": pa.array([slopes], pa.list_(pa.float64()))})


def _labelled(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``texts`` with their labels. Labels grow with the texts, so they are never sent whole to every task."""
    return texts.join(labels.hint("merge"), "doc_id")


def train(docs: DataFrame, labels: DataFrame, part_rows: int = PART_ROWS) -> QualityModel:
    """Learn from all ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    The labelled documents are dealt by the hash of their ids to parts of about ``part_rows``. Each part learns
    weights from its pairs, and the model has their mean, weighted by pairs. Of a rare kind, documents go to
    several parts, so that every part has pairs.

    Rows without an id, text or label are left out; an id with different labels counts once for each, one with
    different texts once. The threshold is the score quantile given by the share of bad documents. With labels
    of one kind only there are no pairs, and every document is accepted (or, if all are bad, rejected).
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    texts = docs.where("text is not null").select("doc_id", "text")
    sizes = dict(map(tuple, labels.join(texts.select("doc_id").distinct(), "doc_id").groupBy("quality").count().collect()))
    n_good, n_bad = sizes.get(1, 0), sizes.get(0, 0)
    if not n_good or not n_bad:
        return QualityModel(np.zeros(N_FEATURES), -5.0 if n_bad else 5.0)

    n_parts = -(-(n_good + n_bad) // part_rows)
    copies = {kind: min(n_parts, -(-LEAST_OF_KIND * n_parts // n)) for kind, n in ((1, n_good), (0, n_bad))}
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("quality") == 1, copies[1] - 1).otherwise(copies[0] - 1)))
    rows = _labelled(texts, labels).select("doc_id", "quality", "text")
    packed = T.StructType([*rows.schema.fields[:2], T.StructField("features", T.BinaryType())])
    rows = rows.mapInArrow(packed_features, packed).select("*", copy.alias("copy"))
    part = F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(n_parts))
    fitted = rows.groupBy(part.alias("part")).applyInArrow(_fit_part, "n_pairs long, slopes array<double>").where("n_pairs > 0").collect()
    slopes = np.average([r["slopes"] for r in fitted], axis=0, weights=[r["n_pairs"] for r in fitted])

    # The middle between the last score that is to be rejected and the first that is to be accepted.
    # Texts are scored where they are read, as their scores are cheaper to exchange.
    scores = texts.select("doc_id", QualityModel(slopes, 0.0).total("text").alias("score")).join(labels, "doc_id")
    scores = scores.groupBy("doc_id", "quality").agg(F.min("score").alias("score"))
    ranks = [(n_bad - 0.5) / (n_good + n_bad), (n_bad + 0.5) / (n_good + n_bad)]
    return QualityModel(slopes, -float(np.mean(scores.agg(F.percentile_approx("score", ranks, RANK_ACCURACY)).first()[0])))


def classify(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` and ``accepted`` added (columns of these names are replaced); NULL texts count as empty."""
    return docs.withColumn("score", model.score("text")).withColumn("accepted", F.col("score") >= ACCEPT_FROM)


def keep_accepted(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that the model accepts, as they are."""
    return docs.where(model.score("text") >= ACCEPT_FROM)
