"""Streaming ingestion and reporting jobs; see the package docstring for the restart model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from squadlake.operators import flatten, scoring
from squadlake.operators.documents import ENVELOPE, classify_responses, unparsable_documents
from squadlake.operators.snapshots import document_key, latest_per_team, squad_counts
from squadlake.functions.times import parse_iso_utc
from squadlake.plans.layers import BRONZE_COLUMNS, bronze_rows
from squadlake.sources.files import raw_columns
from squadlake.sources.layers import read_layer, write_layer

log = logging.getLogger(__name__)

BATCH = "batch_id"
# Spark skips files that are a week older than the newest one it has seen, unless told otherwise.
ANY_AGE = "36500d"
# Each batch looks up its files again: Spark starts a task for every file, unless told otherwise, and every
# task reports to the driver.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    late = sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)
    if late:
        log.warning("%d rows came later than the watermark allows and were left out", late)


def _source(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).options(maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_AGE).parquet(source_dir)


# ---------------------------------------------------------------------------------------------
# Landed files -> raw layer


def ingest_landing(
    spark: SparkSession,
    landing_root: str,
    raw_path: str,
    rejects_path: str,
    checkpoint: str,
    files_per_batch: int = 50,
    listing_tasks: int = 16,
) -> DataFrame:
    """Append newly landed files to the raw layer; files that do not hold one JSON object are set
    aside with their paths. Files of any name, age and depth below ``landing_root`` count. They are taken
    in modification-time order; the checkpoint remembers which files are done, so a restart neither
    repeats nor skips one."""
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_AGE, recursiveFileLookup=True)
        .load(landing_root)
    )
    files = raw_columns(stream, landing_root)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_layer(bronze_rows(batch), f"{raw_path}/{BATCH}={batch_id}")
        write_layer(unparsable_documents(batch).select("path"), f"{rejects_path}/{BATCH}={batch_id}")
        batch.unpersist()

    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), listing_tasks))
    try:
        query = (
            files.writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        _drain(query)
    finally:
        spark.conf.set(LISTING_TASKS, before)
    return read_layer(spark, raw_path).select(*BRONZE_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Raw snapshots -> Silver, dedup, latest state, leaderboard


def stream_silver(
    spark: SparkSession, source_dir: str, schema: T.StructType, sink: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Append the Silver rows of each arriving batch of raw documents (exactly-once file sink);
    ``processed_at`` is the micro-batch's own time."""
    docs = _source(spark, source_dir, schema, files_per_batch)
    members = flatten.unnest_members(flatten.with_envelope(docs))
    silver = flatten.to_silver(members, F.current_timestamp())
    query = (
        silver.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return spark.read.parquet(sink)


def stream_dedup(
    spark: SparkSession, source_dir: str, schema: T.StructType, sink: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Pass each distinct raw document once. The state holds one small key per distinct document
    (a digest of all fields), not the documents."""
    docs = _source(spark, source_dir, schema, files_per_batch)
    _, n_members = squad_counts()
    keyed = docs.select(
        document_key(docs).alias("doc_key"),
        F.col(f"{ENVELOPE}.team_id").alias("team_id"),
        F.col(f"{ENVELOPE}.ingested_at").alias("ingested_at"),
        n_members.alias("n_members"),
    )
    distinct = keyed.dropDuplicates(["doc_key"]).select("team_id", "ingested_at", "n_members")
    query = (
        distinct.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return spark.read.parquet(sink)


def stream_latest_state(
    spark: SparkSession, source_dir: str, schema: T.StructType, sink: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Each team's newest document as documents stream in; a late document never replaces a newer
    one. The state is one ordering struct per team; each batch stores the full table in its own folder,
    and readers get the newest one."""
    docs = _source(spark, source_dir, schema, files_per_batch)
    n_groups, n_members = squad_counts()
    described = docs.select(
        F.lit(0).cast("bigint").alias("doc_key"),
        F.col(f"{ENVELOPE}.team_id").alias("team_id"),
        parse_iso_utc(F.col(f"{ENVELOPE}.ingested_at")).alias("ingested_ts"),
        "status",
        n_groups.alias("n_groups"),
        n_members.alias("n_members"),
    )
    latest = latest_per_team(described).select("team_id", "ingested_ts", "status", "n_groups", "n_members")

    def run(batch: DataFrame, batch_id: int) -> None:
        write_layer(batch, f"{sink}/{BATCH}={batch_id}")

    query = (
        latest.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return newest_batch(spark.read.parquet(sink))


def stream_leaderboard(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    sink: str,
    checkpoint: str,
    k: int = 10,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep the top-k performer board current. Top-k is decomposable under a total order, so each
    batch merges its scored rows with the stored board of k rows and keeps the first k."""
    docs = _source(spark, source_dir, schema, files_per_batch)
    members = flatten.unnest_members(flatten.with_envelope(docs))
    scored = scoring.add_metrics(flatten.to_silver(members, F.current_timestamp()))
    cols = ["player_id", "name", "position_group", "goals", "assists", "performance_score", "market_tier"]
    board_schema = "player_id int, name string, position_group string, goals int, assists int, performance_score int, market_tier string"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        previous = f"{sink}/{BATCH}={batch_id - 1}"
        rows = batch.select(*cols)
        if batch_id > 0:
            rows = rows.unionByName(spark_.read.schema(board_schema).parquet(previous))
        board = scoring.top_by_score(rows, k, columns=cols)
        write_layer(board, f"{sink}/{BATCH}={batch_id}")

    query = (
        scored.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return spark.read.schema(board_schema + f", {BATCH} bigint").parquet(sink)


# ---------------------------------------------------------------------------------------------
# Fetch log -> hourly outcome counts


def stream_outcome_windows(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    sink: str,
    checkpoint: str,
    lateness: str = "3 days",
    files_per_batch: int = 1,
) -> DataFrame:
    """Requests per (UTC hour, outcome) as request records arrive. Repeated records of a request are
    dropped within the watermark; each batch stores all counts in its own folder (their number grows with
    the time span, not with the number of requests), and readers get the newest ones."""
    log = _source(spark, source_dir, schema, files_per_batch)
    distinct = log.withWatermark("requested_at", lateness).dropDuplicatesWithinWatermark(["request_id"])
    counts = classify_responses(distinct).groupBy(F.window("requested_at", "1 hour"), "outcome").agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    out = counts.select(F.col("window.start").alias("window_start"), "outcome", "n_requests")

    def run(batch: DataFrame, batch_id: int) -> None:
        write_layer(batch, f"{sink}/{BATCH}={batch_id}")

    query = (
        out.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return newest_batch(spark.read.parquet(sink))


def newest_batch(table: DataFrame) -> DataFrame:
    """The rows that the last batch stored, for jobs whose batches each store the whole result."""
    last = table.agg(F.max(BATCH)).collect()[0][0]
    return table.filter(F.col(BATCH) == last).drop(BATCH)
