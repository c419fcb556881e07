"""Counts the tokens of each document in flat token files, which have no index.

A file holds token numbers of equal width, one document after another, each closed by an end-of-document
number. Blocks of a file are searched for that number independently. Each block then needs the place of
the last end before it, which a running maximum over the blocks gives, and the number of ends before it,
a running sum; so documents that span blocks are counted whole. These run over one small row for each
block; the ends themselves stay where they were stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from squadlake.llm.text import stored

BLOCK_TOKENS = 1 << 22


def count_tokens(spark: SparkSession, folder: str, end_token: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for each document in the files of ``folder``: path, index (in its file, from 0), n_tokens.

    The end token isn't counted. Tokens after the last end are a document too. Empty files have no
    documents; a file whose length is no multiple of the token width raises an error. ``folder`` must be
    readable by all executors, through Spark and through Arrow's file systems.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    blocks = files.where("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_tokens * width).cast("long"))).alias("begin")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['path']} has {row['length']} bytes, no multiple of {width}")
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    tokens = np.frombuffer(file.read_at(min(block_tokens * width, row["length"] - row["begin"]), row["begin"]), dtype)
                first = row["begin"] // width
                ends = first + np.flatnonzero(tokens == end_token)
                through = first + len(tokens)
                if through * width == row["length"] and tokens[-1] != end_token:
                    ends = np.append(ends, through)  # the file ends within a document
                yield pa.RecordBatch.from_pylist([{"path": row["path"], "first": first, "ends": ends.tolist()}], schema=found)

    found = pa.schema([("path", pa.string()), ("first", pa.int64()), ("ends", pa.list_(pa.int64()))])
    ends = blocks.repartition("path", "begin").mapInArrow(scan, "path string, first long, ends array<long>").where(F.size("ends") > 0)
    ends = stored(ends, "document-ends")
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    blocks = ends.select("path", "first", F.element_at("ends", -1).alias("last"), F.size("ends").alias("n"))
    before = blocks.select(
        "path",
        "first",
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
    )
    placed = ends.join(before, ["path", "first"])
    lengths = F.transform("ends", lambda end, i: end - 1 - F.when(i == 0, F.col("last_end")).otherwise(F.get("ends", i - 1)))
    return placed.select("path", "n_before", F.posexplode(lengths)).select(
        "path", (F.col("n_before") + F.col("pos")).alias("index"), F.col("col").alias("n_tokens")
    )
