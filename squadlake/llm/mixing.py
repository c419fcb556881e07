"""Mixes sources to target weights, as shards of fixed-length blocks of words.

The documents of each source are laid end to end and cut into blocks of equal length. Every output
shard draws from a multinomial law how many of its slots each source fills. The n-th draw of a source
is sent through a pseudorandom permutation of the source's block numbers, a new one for each pass over
the source, and the slot takes the block with that number. Nothing depends on the order of rows or
tasks, so reruns give the same mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from squadlake.llm.text import SPACE_CHARS, count_words, stored

BLOCK_WORDS = 128
SHARD_SLOTS = 1 << 20
DOCS_PER_RUN = 10_000
_IS_SPACE = np.isin(np.arange(256), list(SPACE_CHARS.encode()))


def share_targets(sizes: list[int], weights: list[float], share: float, max_epochs: float = 2.0) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight, at most ``max_epochs`` times a source.

    What a source can't give is shared among the others by weight, until none is above its limit.
    """
    left = share * sum(sizes)
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0]
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > max_epochs * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = max_epochs * sizes[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def draw_counts(quotas: list[int], shard_slots: int, seed: int) -> pd.DataFrame:
    """Slots of each source in each shard: multinomial draws in proportion to what the sources still owe.

    The draws of all shards add up to the quotas. Columns: source_no, shard, first_slot (within the
    shard), first_draw (of the source so far), n.
    """
    rng = np.random.default_rng(seed)
    owed = np.array(quotas, dtype=np.int64)
    drawn = np.zeros_like(owed)
    rows = []
    shard = 0
    while owed.sum() > 0:
        counts, free = np.zeros_like(owed), min(shard_slots, int(owed.sum()))
        while free > 0:
            open_ = owed - counts
            counts += np.minimum(rng.multinomial(free, open_ / open_.sum()), open_)
            free = min(shard_slots, int(owed.sum())) - int(counts.sum())
        first = np.cumsum(counts) - counts
        rows += [(int(s), shard, int(first[s]), int(drawn[s]), int(counts[s])) for s in np.flatnonzero(counts)]
        owed, drawn, shard = owed - counts, drawn + counts, shard + 1
    return pd.DataFrame(rows, columns=["source_no", "shard", "first_slot", "first_draw", "n"]).astype("int64")


def permuted(draw: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Block number of each draw: a Feistel permutation of 0..n-1, another one for each pass and key."""
    draw, n = draw.astype(np.uint64), n.astype(np.uint64)
    with np.errstate(over="ignore"):
        key = (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (draw // n * np.uint64(0xC2B2AE3D27D4EB4F))
        half = np.maximum(np.ceil(np.ceil(np.log2(np.maximum(n, 2).astype(float) + 1)) / 2), 1).astype(np.uint64)
        mask = (np.uint64(1) << half) - np.uint64(1)
        value, todo = draw % n, np.arange(len(draw))
        while len(todo):  # a value outside 0..n-1 goes through again until it falls inside
            left, right = value[todo] >> half[todo], value[todo] & mask[todo]
            for turn in range(4):
                mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
                mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
                left, right = right, left ^ ((mixed >> np.uint64(33)) & mask[todo])
            value[todo] = (left << half[todo]) | right
            todo = todo[value[todo] >= n[todo]]
    return value.astype(np.int64)


@pandas_udf(LongType())
def _block_of(draw: pd.Series, n_blocks: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(draw.to_numpy(), n_blocks.to_numpy(), key.to_numpy()))


def _cut(block_words: int):
    """Column function that cuts a text where the blocks of its source begin; no character is lost.

    The pieces share the bytes of the texts, which are neither copied nor decoded.
    """

    @arrow_udf("array<string>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.list_(pa.string()))
        texts = texts.cast(pa.string())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
        of_bytes, firsts = np.frombuffer(data or b"", np.uint8), []
        for a, b, start in zip(ends, ends[1:], starts.to_numpy(), strict=False):
            gap = np.concatenate([[True], _IS_SPACE[of_bytes[a:b]]])
            words = np.flatnonzero(gap[:-1] & ~gap[1:])
            firsts.append(a + np.concatenate([[0], words[block_words - start % block_words :: block_words]]))
        bounds = np.concatenate([*firsts, ends[-1:]]).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), data])
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, firsts)]).astype(np.int32), pieces)

    return cut


class SourceMix:
    """A mix of ``docs`` (doc_id, source, text) in which sources take part by weight.

    ``weights`` repeat over the sources in the order of their code points, NULL last. The mix takes
    ``share`` times all words, and no source more than twice. The list of sources is held by the
    driver: it is the mix's recipe, with one weight each. NULL and blank texts have no words and take
    no part; repeated rows and ids count as separate documents. An empty table gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: tuple[float, ...],
        share: float,
        block_words: int = BLOCK_WORDS,
        shard_slots: int = SHARD_SLOTS,
        seed: int = 17,
    ):
        self.spark, self.block_words = docs.sparkSession, block_words
        self._docs = docs.select("doc_id", "source", "text").withColumn("size", count_words(F.col("text")))
        self.sizes = stored(
            self._docs.select("doc_id", "source", "size", F.xxhash64("doc_id", "text").alias("mark")), "mix-sizes"
        )
        found = self.sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
        sizes = [r["size"] for r in found]
        self.targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share)
        blocks = [-(-size // block_words) for size in sizes]
        quotas = [round(t * b / s) if s else 0 for t, b, s in zip(self.targets, blocks, sizes, strict=True)]
        self.sources = self.spark.createDataFrame(
            [
                (i, r["source"], r["size"], t, b)
                for i, (r, t, b) in enumerate(zip(found, self.targets, blocks, strict=True))
            ],
            "source_no long, source string, source_size long, target double, n_blocks long",
        )
        self._runs = max(1, sum(r["n"] for r in found) // DOCS_PER_RUN)
        counts = draw_counts(quotas, shard_slots, seed)
        self.slots = (
            self.spark.createDataFrame(counts, "source_no long, shard long, first_slot long, first_draw long, n long")
            .join(F.broadcast(self.sources.select("source_no", "n_blocks")), "source_no")
            .withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
            .select(
                "source_no",
                "shard",
                (F.col("first_slot") + F.col("k")).alias("slot"),
                _block_of(F.col("first_draw") + F.col("k"), "n_blocks", F.col("source_no") + seed).alias("block"),
            )
        )

    def _with_source(self, rows: DataFrame) -> DataFrame:
        """Adds the source's number and figures. The list of sources has one row each and is broadcast."""
        sources = self.sources.withColumnRenamed("source", "named")
        return rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources["named"])).drop("named")

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Adds ``start``: words of the source before the document.

        A source is laid out in many runs, chosen by hash; running sums are taken within runs and over
        the runs' totals, so that a large source isn't summed in one task.
        """
        run = F.pmod("mark", F.lit(self._runs))
        totals = (
            self._with_source(self.sizes.where("size > 0"))
            .groupBy("source_no", run.alias("run"))
            .agg(F.sum("size").alias("total"))
        )
        before = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.select("source_no", "run", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
        inside = (
            Window.partitionBy("source_no", "run")
            .orderBy("mark", "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        rows = self._with_source(rows.where("size > 0")).withColumn("run", run)
        return (
            rows.withColumn("through", F.sum("size").over(inside))
            .join(totals, ["source_no", "run"])
            .withColumn("start", F.col("base") + F.col("through") - F.col("size"))
        )

    def _passages(self) -> DataFrame:
        """The mix as drawn: every slot with the passages (start, doc_id, text) that its block is made of.

        ``start`` is the document's place in its source, which tells repeated ids apart.
        """
        rows = self._docs.withColumn("mark", F.xxhash64("doc_id", "text"))
        first = F.floor(F.col("start") / self.block_words)
        pieces = self._placed(rows).select(
            "source_no", "start", "doc_id", first.alias("first"), F.posexplode(_cut(self.block_words)("text", "start"))
        )
        packed = pieces.groupBy("source_no", (F.col("first") + F.col("pos")).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("start", "doc_id", F.col("col").alias("text")))).alias("parts")
        )
        return self.slots.join(packed, ["source_no", "block"])

    def documents(self) -> DataFrame:
        """One row for each document: doc_id, size, source_size, target (of its source) and taken.

        ``taken`` counts the words of the document in the mixed texts, repeats included.
        """
        mixed = self._passages().select("source_no", F.explode("parts").alias("part"))
        taken = mixed.groupBy("source_no", F.col("part.start").alias("start")).agg(F.sum(count_words(F.col("part.text"))).alias("taken"))
        rows = self._placed(self.sizes).select("doc_id", "size", "source_no", "start", "source_size", "target")
        rows = rows.join(taken, ["source_no", "start"], "left")
        columns = ["doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")]
        empty = self._with_source(self.sizes.where("size = 0")).withColumn("taken", F.lit(0).cast("long"))
        return rows.select(columns).unionByName(empty.select(columns))

    def blocks(self) -> DataFrame:
        """The mixed corpus: shard, slot, source, block, doc_ids and text of every slot.

        Texts keep their characters. ``doc_ids`` lists the documents that a block is cut from.
        """
        return (
            self._passages()
            .join(F.broadcast(self.sources), "source_no")
            .select(
                "shard",
                "slot",
                "source",
                "block",
                F.col("parts.doc_id").alias("doc_ids"),
                F.array_join("parts.text", "\n").alias("text"),
            )
        )
