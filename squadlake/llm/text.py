"""Words of a text and stored intermediate tables, shared by the operators of this subpackage.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return; other Unicode spaces belong to words.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.session import new_work_dir

SPACE_CHARS = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The words of a text as an array; empty for NULL, empty or blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def count_words(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, which cuts its lineage.

    Spark holds a whole row group in memory to write or read it. ``group_rows`` limits them for rows of
    several megabytes, of which a group has 100 or more otherwise.
    """
    path = new_work_dir(df.sparkSession, name)
    limits = {"parquet.block.row.count.limit": group_rows} if group_rows else {}
    df.write.options(**limits).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(docs: DataFrame) -> DataFrame:
    """``docs`` as rows of files, stored first if need be, so that every read gives them in one order."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return stored(docs, "documents")
    return docs


def numbered(docs: DataFrame) -> DataFrame:
    """Adds ``_row``, the place where a row is stored, which tells repeated rows and ids apart."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    return settled(docs).select("*", place.alias("_row"))
