"""Operators over squad snapshot documents: document identity, newest document per team, copies.

Per-team choices are aggregations, not windows: ``min`` over an ordering struct is combined map-side,
so a team that holds a large share of all documents never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.times import parse_iso_utc
from squadlake.operators.documents import ENVELOPE
from squadlake.session import store


def document_key(df: DataFrame) -> Column:
    """SHA-256 of every field of the row, nested content, order and NULLs included: rows have equal keys
    if they are equal in every field, NULL being equal to NULL only."""
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return F.sha2(row, 256)


def squad_counts(squad: Column | str = "response.list.squad") -> tuple[Column, Column]:
    """``n_groups`` (NULL if squad is NULL) and ``n_members`` (NULL member lists count 0; NULL if squad
    is NULL) of the nested raw layer."""
    s = F.col(squad) if isinstance(squad, str) else squad
    n_groups = F.when(s.isNotNull(), F.size(s))
    n_members = F.aggregate(
        s, F.lit(0).cast("bigint"), lambda acc, g: acc + F.coalesce(F.size(g["members"]), F.lit(0)).cast("bigint")
    )
    return n_groups, n_members


def describe_snapshots(snapshots: DataFrame, key: Column | None = None) -> DataFrame:
    """One row per raw document with ``doc_key``, team_id, ingested_at, ingested_ts, status,
    n_groups and n_members; nested content is kept in ``response``. ``key`` is what tells documents apart,
    by default all their fields."""
    n_groups, n_members = squad_counts()
    return snapshots.select(
        (document_key(snapshots) if key is None else key).alias("doc_key"),
        F.col(f"{ENVELOPE}.team_id").alias("team_id"),
        F.col(f"{ENVELOPE}.ingested_at").alias("ingested_at"),
        parse_iso_utc(F.col(f"{ENVELOPE}.ingested_at")).alias("ingested_ts"),
        "status",
        n_groups.alias("n_groups"),
        n_members.alias("n_members"),
        "response",
    )


def latest_per_team(described: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Each team's newest document: greatest parsed time; ties to the most members, the most groups,
    then status ascending with NULL last, then the document key.

    Documents without a team or with an unparsable time are ignored. Returns team_id, doc_key,
    ingested_ts, status, n_groups, n_members. More ``keys`` choose one document for each of their values.
    """
    pick = F.min(
        F.struct(
            (-F.unix_micros("ingested_ts")).alias("t"),
            F.col("n_members").isNull().alias("m_null"),
            (-F.col("n_members")).alias("m"),
            F.col("n_groups").isNull().alias("g_null"),
            (-F.col("n_groups")).alias("g"),
            F.col("status").isNull().alias("s_null"),
            F.col("status").alias("status"),
            F.col("doc_key").alias("doc_key"),
            F.col("ingested_ts").alias("ingested_ts"),
            F.col("n_groups").alias("n_groups"),
            F.col("n_members").alias("n_members"),
        )
    )
    valid = described.filter(F.col("team_id").isNotNull() & F.col("ingested_ts").isNotNull())
    return valid.groupBy(*keys).agg(pick.alias("_p")).select(
        *keys,
        F.col("_p.doc_key").alias("doc_key"),
        F.col("_p.ingested_ts").alias("ingested_ts"),
        F.col("_p.status").alias("status"),
        F.col("_p.n_groups").alias("n_groups"),
        F.col("_p.n_members").alias("n_members"),
    )


def with_place(rows: DataFrame) -> DataFrame:
    """Adds ``_place``, the file and row where each row is stored; rows that aren't read from files are stored first."""
    try:
        rows.select("_metadata.row_index")
    except AnalysisException:
        rows = store(rows, "documents")
    return rows.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))


def newest_documents(snapshots: DataFrame, **keys: Column) -> DataFrame:
    """The raw rows of each team's newest document, one copy each, with its ``ingested_ts``.

    Named ``keys`` choose one document for each of their values, and are added as columns; they may use
    the columns of :func:`describe_snapshots`. Documents are told apart by where they are stored, so their
    content is neither compared nor moved: the choice, one small row for each team, is stored, and Spark
    brings it to the documents.
    """
    placed = with_place(snapshots)
    described = describe_snapshots(placed, key=F.col("_place")).withColumns(keys)
    chosen = latest_per_team(described, ["team_id", *keys]).select(F.col("doc_key").alias("_place"), *keys, "ingested_ts")
    return placed.join(store(chosen, "newest-documents"), "_place").drop("_place")


def latest_documents(snapshots: DataFrame) -> DataFrame:
    """The raw rows of each team's newest document, one copy each."""
    return newest_documents(snapshots).select(snapshots.columns)
