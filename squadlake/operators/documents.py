"""Operators over raw JSON document text: shape checks, counts, response triage and provenance.

Bodies are parsed once per row into Spark's Variant type with ``try_parse_json``. Variant rejects a
repeated key in one object, a leading byte-order mark and cut-short text, which all become NULL, so a
bad document never fails the job and never needs Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.json import as_array, as_object_members, computed_once, parse_json_text, variant_integer
from squadlake.functions.times import format_iso_utc

BOM = "\ufeff"
SQUAD_PATH = "$.response.list.squad"
ENVELOPE = "_ingestion_metadata"

# Verdicts of the document check, in the order the rules are applied.
REASONS = ("malformed_json", "missing_path", "no_groups", "bad_group", "bad_members", "ok")

# Response outcomes of a squad request.
OUTCOMES = ("ok", "malformed_json", "forbidden", "not_found", "http_error", "timeout", "connection_error")
# api_status used when a successful payload carries no status key.
UNKNOWN_STATUS = "inconnu"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_document(body: Column | str, strip_bom: bool = False) -> Column:
    """JSON text -> Variant; NULL when the text is not one valid JSON value."""
    b = _c(body)
    if strip_bom:
        b = F.regexp_replace(b, "^" + BOM, "")
    return parse_json_text(b)


def _member_count(group: Column) -> Column:
    """Members listed in one group: 0 when the key is absent, NULL for a non-object group or a
    ``members`` that is null or not an array."""
    obj = as_object_members(group)
    arr = as_array(obj["members"])
    return (
        F.when(obj.isNull(), F.lit(None).cast("bigint"))
        .when(obj["members"].isNull(), F.lit(0).cast("bigint"))
        .otherwise(F.size(arr).cast("bigint"))
    )


def document_shape(doc: Column | str) -> Column:
    """Shape verdict of a parsed document as ``struct<reason, n_groups, n_first_members, n_members>``.

    Only the first group decides validity; ``n_members`` counts every group and is NULL as soon as
    one group is not an object or holds a non-array ``members``.
    """
    v = _c(doc)
    squad = F.variant_get(v, SQUAD_PATH, "variant")
    groups = as_array(squad)
    first = as_object_members(F.get(groups, 0))
    first_members = as_array(first["members"])
    reason = (
        F.when(v.isNull(), F.lit("malformed_json"))
        .when(squad.isNull(), F.lit("missing_path"))
        .when(groups.isNull() | (F.size(groups) == 0), F.lit("no_groups"))
        .when(first.isNull(), F.lit("bad_group"))
        .when(first["members"].isNotNull() & first_members.isNull(), F.lit("bad_members"))
        .otherwise(F.lit("ok"))
    )
    n_groups = F.when(groups.isNotNull(), F.size(groups))
    n_first = F.when(reason == "ok", F.coalesce(F.size(first_members), F.lit(0)))
    n_members = F.aggregate(groups, F.lit(0).cast("bigint"), lambda acc, g: acc + _member_count(g))
    return F.struct(
        reason.alias("reason"),
        n_groups.alias("n_groups"),
        n_first.alias("n_first_members"),
        n_members.alias("n_members"),
    )


def check_documents(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Annotate every row with ``is_valid``, ``reason``, ``n_groups``, ``n_first_members`` and
    ``n_members``; no row is dropped."""
    parsed = computed_once(df, "_doc", parse_document(body_col))
    return (
        computed_once(parsed, "_shape", document_shape("_doc"))
        .withColumn("is_valid", F.col("_shape.reason") == "ok")
        .withColumn("reason", F.col("_shape.reason"))
        .withColumn("n_groups", F.col("_shape.n_groups"))
        .withColumn("n_first_members", F.col("_shape.n_first_members"))
        .withColumn("n_members", F.col("_shape.n_members"))
        .drop("_doc", "_shape")
    )


def document_summary(doc: Column | str) -> Column:
    """Envelope and size fields of a parsed object document:
    ``struct<team_id, ingested_at, status, n_groups, n_members>``."""
    v = _c(doc)
    shape = document_shape(v)
    return F.struct(
        variant_integer(v, f"$.{ENVELOPE}.team_id").alias("team_id"),
        F.try_variant_get(v, f"$.{ENVELOPE}.ingested_at", "string").alias("ingested_at"),
        F.try_variant_get(v, "$.status", "string").alias("status"),
        shape["n_groups"].alias("n_groups"),
        shape["n_members"].alias("n_members"),
    )


def object_documents(df: DataFrame, body_col: str = "body", doc_col: str = "doc") -> DataFrame:
    """Keep rows whose body (after an optional byte-order mark) is one JSON object, with the parsed
    Variant in ``doc_col``. Other rows are dropped; see :func:`unparsable_documents`."""
    parsed = computed_once(df, doc_col, parse_document(body_col, strip_bom=True))
    return parsed.filter(F.try_variant_get(F.col(doc_col), "$", "struct<>").isNotNull())


def unparsable_documents(df: DataFrame, body_col: str = "body") -> DataFrame:
    """The complement of :func:`object_documents`: rows that do not hold one JSON object."""
    doc = parse_document(body_col, strip_bom=True)
    return df.filter(F.try_variant_get(doc, "$", "struct<>").isNull())


def classify_responses(
    df: DataFrame,
    status_col: str = "status_code",
    error_col: str = "error",
    body_col: str = "body",
) -> DataFrame:
    """Add ``outcome`` and ``api_status`` to HTTP results, one verdict per row instead of an exception.

    A 200 is 'ok' only when the body is one JSON object; the payload's ``status`` is read as text and
    defaults to 'inconnu' when the key is absent.
    """
    code = F.col(status_col)
    err = F.lower(F.col(error_col))
    df, doc = computed_once(df, "_doc", parse_json_text(F.col(body_col))), F.col("_doc")
    ok_body = F.try_variant_get(doc, "$", "struct<>").isNotNull()
    outcome = (
        F.when(code == 200, F.when(ok_body, F.lit("ok")).otherwise(F.lit("malformed_json")))
        .when(code == 403, F.lit("forbidden"))
        .when(code == 404, F.lit("not_found"))
        .when(code.isNotNull(), F.lit("http_error"))
        .when(err.contains("timeout") | err.contains("timed out"), F.lit("timeout"))
        .otherwise(F.lit("connection_error"))
    )
    status = F.variant_get(doc, "$.status", "variant")
    api_status = F.when(
        outcome == "ok",
        F.when(status.isNull(), F.lit(UNKNOWN_STATUS)).otherwise(F.try_variant_get(status, "$", "string")),
    )
    return computed_once(df, "outcome", outcome).withColumn("api_status", api_status).drop("_doc")


def stamp_documents(
    df: DataFrame,
    source: str,
    at: _dt.datetime,
    key_col: str = "team_id",
    body_col: str = "body",
    out_col: str = "document",
) -> DataFrame:
    """Add the provenance envelope to JSON object payloads.

    The envelope ``{ingested_at, source, team_id}`` is put first; a payload that already carries
    ``_ingestion_metadata`` keeps its own value. Adds ``kept_own`` and the stamped JSON text in
    ``out_col`` (UTF-8, non-ASCII unescaped).
    """
    payload = F.try_variant_get(parse_json_text(F.col(body_col)), "$", "map<string,variant>")
    envelope = F.to_variant_object(
        F.struct(
            F.lit(format_iso_utc(at)).alias("ingested_at"),
            F.lit(source).alias("source"),
            F.col(key_col).cast("bigint").alias("team_id"),
        )
    )
    kept_own = F.map_contains_key(payload, ENVELOPE)
    stamped = F.when(kept_own, payload).otherwise(F.map_concat(F.create_map(F.lit(ENVELOPE), envelope), payload))
    return df.withColumn("kept_own", kept_own).withColumn(out_col, F.to_json(stamped))
