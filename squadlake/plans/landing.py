"""Jobs on landed documents: all-or-nothing landing by day, compaction, and the run from responses to Gold."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.functions.times import run_time, utc_date
from squadlake.operators.documents import classify_responses, stamp_documents
from squadlake.plans import defaults, layers
from squadlake.plans.fetch import REQUEST_OUTCOMES_SQL, land_responses, requests
from squadlake.session import new_work_dir, read_table
from squadlake.sources.layers import read_layer, write_layer

COMPACT_BYTES = 128 * 1024 * 1024


class FailedRequest(RuntimeError):
    """A request of a batch that must be complete has failed."""


def refresh_from_fetches(
    spark: SparkSession, tables_dir: str, source: str = defaults.SOURCE, at: _dt.datetime = defaults.RUN_TIME
) -> DataFrame:
    """Land the logged squad responses and build all layers from them; returns the published Gold table.

    Documents that fail the check are landed and flagged, and form part of the raw layer. Every run stores
    new versions of all layers; a database of its own shows them.
    """
    root = new_work_dir(spark, "refresh")
    land_responses(read_table(spark, tables_dir, "fetch_log"), f"{root}/landing", f"{root}/requests", source, at)
    landed = spark.read.text(f"{root}/landing").select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
    stored = layers.store_layers(spark, landed, root, run_time(at))
    database = f"{defaults.DATABASE}_{root.rsplit('-', 1)[-1]}"
    layers.publish_layers(spark, {name: layer.path for name, layer in stored.items()}, database)
    return spark.table(f"`{database}`.`{defaults.TABLES['gold']}`").select(*layers.GOLD_COLUMNS)


def daily_batches(fetched: DataFrame) -> DataFrame:
    """Requests of each UTC day and the day's first failed one: day, n_requests, failed (NULL if all are ok)."""
    outcomes = requests(classify_responses(fetched).select("request_id", "requested_at", "outcome"))
    failed = F.when(F.col("outcome") != "ok", F.struct("requested_at", "request_id", "outcome"))
    return outcomes.groupBy(utc_date("requested_at").alias("day")).agg(F.count("*").alias("n_requests"), F.min(failed).alias("failed"))


def land_complete_days(
    fetched: DataFrame, root: str, source: str, at: _dt.datetime, strict: bool = False
) -> DataFrame:
    """Land the documents of days on which every request was successful, in one folder for each day.

    Writes to ``root``, which must be new. With ``strict``, a failed request raises :class:`FailedRequest`
    before any document is written. Returns a row for each day; its documents are counted in the folder.
    """
    spark = fetched.sparkSession
    write_layer(daily_batches(fetched), f"{root}/days")
    days = read_layer(spark, f"{root}/days")
    if strict:
        first = days.agg(F.min("failed").alias("f")).select("f.*").first()
        if first["request_id"] is not None:
            raise FailedRequest(f"request {first['request_id']} at {first['requested_at']}: {first['outcome']}")
    complete = days.where("failed is null").select(F.col("day").alias("complete_day"))
    dated = fetched.withColumn("day", utc_date("requested_at"))
    landed = requests(dated.join(complete, F.col("day").eqNullSafe(F.col("complete_day")), "left_semi"))
    documents = stamp_documents(landed, source, run_time(at)).select("day", F.col("document").alias("value"))
    documents.write.partitionBy("day").text(f"{root}/landing")
    # Days are read from the files' paths: without a complete day there are no folders to find the column in.
    folder = F.regexp_extract("_metadata.file_path", r".*/day=([^/]*)/[^/]*$", 1)
    written = spark.read.option("recursiveFileLookup", True).text(f"{root}/landing")
    counted = written.groupBy(F.try_to_date(folder).alias("landed_day")).agg(F.count("*").alias("n"))
    return days.join(counted, F.col("day").eqNullSafe(F.col("landed_day")), "left").select(
        "day",
        "n_requests",
        F.col("failed").isNull().alias("landed"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_landed"),
        F.col("failed.request_id").alias("failed_request_id"),
        F.col("failed.outcome").alias("failed_outcome"),
    )


def strict_daily_landing(
    spark: SparkSession, tables_dir: str, source: str = defaults.SOURCE, at: _dt.datetime = defaults.RUN_TIME
) -> DataFrame:
    """Land each day's squad responses whole or not at all, and name the first failure of the other days."""
    return land_complete_days(read_table(spark, tables_dir, "fetch_log"), new_work_dir(spark, "daily-landing"), source, at)


def compact_files(landed: DataFrame, path: str, target_bytes: int = COMPACT_BYTES) -> DataFrame:
    """Store landed files (path, modified_at, body) in few large ones, a folder for each UTC month.

    A month gets one stored file for every full ``target_bytes`` of its bodies, at least one; its rows are
    dealt to them by path. Everything is read back and compared; a difference raises an error. Returns the
    stored rows with their month.
    """
    spark = landed.sparkSession
    rows = landed.select("path", "modified_at", "body", F.trunc(utc_date("modified_at"), "month").alias("month"))
    per_month = rows.groupBy("month").agg(F.sum(F.octet_length("body")).alias("n_bytes"))
    shares = per_month.select(F.col("month").alias("of"), F.greatest(F.floor(F.col("n_bytes") / target_bytes), F.lit(1)).alias("n_files"))
    n_files = shares.agg(F.sum("n_files")).first()[0] or 1
    # One row for each month.
    dealt = rows.join(F.broadcast(shares), F.col("month").eqNullSafe(F.col("of")))
    dealt = dealt.repartition(n_files, "month", F.pmod(F.xxhash64("path"), F.col("n_files")))
    write_layer(dealt.select(*rows.columns), path, partition_by=["month"])
    stored = read_layer(spark, path, schema=rows.schema)

    def contents(df: DataFrame):
        mark = F.xxhash64("path", "modified_at", F.sha2("body", 256)).cast("decimal(20,0)")
        return df.agg(F.count("*"), F.sum(mark)).first()

    if contents(stored) != contents(rows):
        raise OSError(f"{path} differs from the landed files")
    return stored


def compact_landed_files(spark: SparkSession, tables_dir: str, target_bytes: int = COMPACT_BYTES) -> DataFrame:
    """Merge landed files into few large ones and count documents, bytes and stored files of each month."""
    stored = compact_files(read_table(spark, tables_dir, "landed_files"), new_work_dir(spark, "compacted"), target_bytes)
    per_file = stored.groupBy("month", F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("n_documents"), F.sum(F.octet_length("body")).alias("n_bytes")
    )
    return per_file.groupBy("month").agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_stored_files")
    )


# DuckDB SQL stating the expected result (raw tables as views under their names); the tests compare with it.
# Days with their requests, whether all were successful, and the first that was not.
STRICT_DAILY_LANDING_SQL = REQUEST_OUTCOMES_SQL + """
SELECT requested_at::DATE AS day, count(*) AS n_requests, bool_and(outcome = 'ok') AS landed,
       CASE WHEN bool_and(outcome = 'ok') THEN count(*) ELSE 0 END AS n_landed,
       arg_min(request_id, (requested_at, request_id)) FILTER (outcome <> 'ok') AS failed_request_id,
       arg_min(outcome, (requested_at, request_id)) FILTER (outcome <> 'ok') AS failed_outcome
FROM o GROUP BY ALL
"""
