"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Fingerprints within ``radius`` bits of each other agree fully in at least two of ``radius + 2`` parts of
their bits. They are dealt out by the first bits of every pair of parts, as many as leave some
``TREE_SIZE`` fingerprints in a bucket. Each bucket becomes a BK-tree, whose children are keyed by their
distance to the parent, and a search follows only edges within the radius. Buckets above ``MAX_TREE_SIZE``
are split into several trees, and every tree is searched with every part of its bucket. Only links to one
fingerprint of each connected set leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from squadlake.llm.text import numbered, stored
from squadlake.operators.graph import link_components

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TREE_SIZE = 500
MAX_TREE_SIZE = 20_000
LEAF_SIZE = 24


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in over half the hashes of the shingles.

    Only A-Z are lower-cased. A text with fewer words than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(shingle_words)), strict=True)) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds ``fingerprint``, the 64 bits as a signed long."""

    @pandas_udf(LongType())
    def of(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in text], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", of("text"))


class BKTree:
    """Fingerprints below their first one by distance; small groups stay flat."""

    def __init__(self, values: np.ndarray, at: np.ndarray | None = None):
        at = np.arange(len(values)) if at is None else at
        self.values, self.at, self.children = values, at, {}
        if len(values) > LEAF_SIZE:
            self.values, self.at = values[:1], at[:1]
            away = np.bitwise_count(values[1:] ^ values[0])
            if len(distances := np.unique(away)) == 1 and len(values) > 8 * LEAF_SIZE:
                distances = []  # no distance splits the group: keep it flat
                self.values, self.at = values, at
            for d in distances:
                self.children[int(d)] = BKTree(values[1:][away == d], at[1:][away == d])

    def search(self, queries: np.ndarray, radius: int, at: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query number, value number) within the radius, piece by piece."""
        at = np.arange(len(queries)) if at is None else at
        for begin in range(0, len(queries), 1 << 14):
            part = queries[begin : begin + (1 << 14)]
            for first in range(0, len(self.values), 256):
                q, v = np.nonzero(np.bitwise_count(part[:, None] ^ self.values[None, first : first + 256]) <= radius)
                if len(q):
                    yield at[begin + q], self.at[first + v]
        if self.children:
            away = np.bitwise_count(queries ^ self.values[0]).astype(np.int64)
            for d, child in self.children.items():
                near = np.abs(away - d) <= radius
                if near.any():
                    yield from child.search(queries[near], radius, at[near])


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked numbers the smallest label among them."""
    while True:
        la, lb = labels[a], labels[b]
        if (la == lb).all():
            return labels
        low = np.minimum(la, lb)
        np.minimum.at(labels, la, low)
        np.minimum.at(labels, lb, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _links(tree: np.ndarray, others: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of both arrays that are connected, each with the first one of its set."""
    same = others is tree
    values = tree if same else np.concatenate([tree, others])
    labels, base = np.arange(len(values)), 0 if same else len(tree)
    for q, v in BKTree(tree).search(others, radius):
        labels = _merge(labels, q + base, v)
    moved = np.flatnonzero(labels != np.arange(len(values)))
    return values[moved], values[labels[moved]]


def bucket_masks(n_prints: int, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> list[int]:
    """The bits that name a fingerprint's buckets: the first of every two of ``radius + 2`` parts.

    Buckets hold some ``tree_size`` of ``n_prints`` evenly spread fingerprints, or more once all bits are in use.
    """
    n_parts = radius + 2
    starts = [round(64 * i / n_parts) for i in range(n_parts + 1)]
    n_bits = max(0, round(math.log2(max(1, n_prints) / tree_size)))
    part = lambda i, n: ((1 << min(n, starts[i + 1] - starts[i])) - 1) << starts[i]
    return [part(a, n_bits - n_bits // 2) | part(b, n_bits // 2) for a, b in combinations(range(n_parts), 2)][: None if n_bits else 1]


def near_links(
    prints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE, max_tree_size: int = MAX_TREE_SIZE
) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within ``radius`` bits, directly
    or through others. At most one link for each value and bucket; values without a neighbour have none.
    """
    masks = bucket_masks(prints.count(), radius, tree_size)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])).alias("bucket"),
    )
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    sizes = sizes.withColumn("n_trees", F.ceil(F.col("size") / max_tree_size))
    members = (
        keyed.join(sizes, "bucket")
        .groupBy("bucket", "n_trees", F.pmod(F.xxhash64("fingerprint"), F.col("n_trees")).alias("tree"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    )
    none = F.array().cast("array<long>")
    alone = members.select("members", none.alias("others"))
    split = members.where("n_trees > 1")
    other = split.select("bucket", F.col("tree").alias("other"), F.col("members").alias("others"))
    across = split.join(other, "bucket").where("tree < other").select("members", "others")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for tree, others in zip(batch["members"], batch["others"], strict=True):
                tree = np.asarray(tree, np.int64).view(np.uint64)
                found.append(_links(tree, np.asarray(others, np.int64).view(np.uint64) if len(others) else tree, radius))
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
                yield pd.DataFrame({"a": a, "b": b})

    return alone.unionByName(across).mapInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): _row, doc_id, fingerprint, component_id, is_first.

    ``component_id`` is the smallest doc_id that can be reached over links of at most ``radius`` bits.
    ``is_first`` marks one row in each component: that of the smallest doc_id, the first stored among
    repeated rows. NULL texts count as empty and link to each other; NULL ids come last.
    """
    prints = stored(
        fingerprints(numbered(docs.select("doc_id", "text")), shingle_words).select("_row", "doc_id", "fingerprint"), "fingerprints"
    )
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    classes = stored(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprint-classes")
    components = link_components(near_links(classes, radius))
    classes = classes.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = classes.groupBy("component").agg(F.min("first").alias("component_first"))
    return prints.join(classes.join(firsts, "component").select("fingerprint", "component_first"), "fingerprint").select(
        "_row",
        "doc_id",
        "fingerprint",
        F.col("component_first.doc_id").alias("component_id"),
        (F.col("_row") == F.col("component_first._row")).alias("is_first"),
    )


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each component of near-duplicates; see ``near_duplicates``."""
    docs = numbered(docs)
    extra = near_duplicates(docs, shingle_words, radius).where("not is_first").select("_row")
    return docs.join(extra, "_row", "left_anti").drop("_row")
