"""Queries over the squad request log: outcomes, provenance, landing, retries and fetch health."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlake.functions.json import as_array, computed_once, variant_integer
from squadlake.functions.times import run_time, utc_date
from squadlake.operators.documents import ENVELOPE, SQUAD_PATH, classify_responses, document_shape, stamp_documents
from squadlake.plans import defaults
from squadlake.session import new_work_dir, read_table
from squadlake.sources.files import read_json_lines, write_json_lines
from squadlake.sources.layers import read_layer, write_layer

# Outcomes worth another request: transport failures, rate limiting and server errors.
RETRY_OUTCOMES = ("timeout", "connection_error")


def requests(fetch_log: DataFrame) -> DataFrame:
    """One row per request_id; repeated log rows are identical copies."""
    return fetch_log.dropDuplicates(["request_id"])


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests with ``outcome`` and ``api_status``, found before repeats are removed so that bodies
    move only where they are needed."""
    return requests(classify_responses(read_table(spark, tables_dir, "fetch_log")))


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and payload status of every squad request."""
    return classified(spark, tables_dir).select("request_id", "team_id", "status_code", "outcome", "api_status")


def _stamped(spark: SparkSession, tables_dir: str, source: str, at: _dt.datetime) -> DataFrame:
    ok = classified(spark, tables_dir).filter(F.col("outcome") == "ok")
    return stamp_documents(ok, source, run_time(at))


def _envelope_fields(doc_col: str) -> list:
    doc = F.try_parse_json(F.col(doc_col))
    return [
        F.try_variant_get(doc, f"$.{ENVELOPE}.ingested_at", "string").alias("ingested_at"),
        F.try_variant_get(doc, f"$.{ENVELOPE}.source", "string").alias("source"),
        variant_integer(doc, f"$.{ENVELOPE}.team_id").alias("team_id"),
    ]


def provenance_stamp(
    spark: SparkSession, tables_dir: str, source: str = defaults.SOURCE, at: _dt.datetime = defaults.RUN_TIME
) -> DataFrame:
    """Envelope fields of each stamped successful payload, and whether it kept its own envelope."""
    stamped = _stamped(spark, tables_dir, source, at)
    return stamped.select("request_id", *_envelope_fields("document"), "kept_own").withColumnRenamed(
        "team_id", "envelope_team_id"
    )


def raw_json_roundtrip(
    spark: SparkSession, tables_dir: str, source: str = defaults.SOURCE, at: _dt.datetime = defaults.RUN_TIME
) -> DataFrame:
    """Write stamped documents to a landing folder as JSON Lines (overwriting it) and read them back."""
    path = new_work_dir(spark, "landing")
    write_json_lines(_stamped(spark, tables_dir, source, at), path)
    back = read_json_lines(spark, path)
    doc = F.try_parse_json("document")
    return back.select(
        *_envelope_fields("document"),
        F.try_variant_get(doc, "$.status", "string").alias("status"),
        F.size(as_array(doc, SQUAD_PATH)).alias("_n"),
        as_array(doc, SQUAD_PATH).isNotNull().alias("_arr"),
    ).select("ingested_at", "source", "team_id", "status", F.when(F.col("_arr"), F.col("_n")).alias("n_groups"))


def land_responses(
    fetched: DataFrame, landing_path: str, work_path: str, source: str, at: _dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Classify every response, stamp and land the successful payloads, validate what was landed.

    The per-request result (with the stamped text) is stored once in ``work_path``; the landing
    folder and the reports are written from that stored table, so the fetch log is scanned once.
    Returns the per-request rows and the counts per outcome.
    """
    spark = fetched.sparkSession
    triaged = stamp_documents(classify_responses(requests(fetched)), source, run_time(at))
    landed, shape = F.col("outcome") == "ok", F.col("_shape")
    stamped = computed_once(triaged, "_text", F.when(landed, F.col("document")))
    parsed = computed_once(stamped, "_doc", F.try_parse_json("_text"))
    result = computed_once(parsed, "_shape", document_shape("_doc")).select(
        "request_id",
        "team_id",
        "outcome",
        "api_status",
        landed.alias("landed"),
        F.when(landed, shape["reason"]).alias("reason"),
        F.when(landed, shape["n_groups"]).alias("n_groups"),
        F.when(landed, shape["n_members"]).alias("n_members"),
        F.col("_text").alias("document"),
    )
    write_layer(result, work_path)
    stored = read_layer(spark, work_path)
    write_json_lines(stored.filter("landed"), landing_path)
    per_request = stored.drop("document")
    counts = per_request.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_requests"))
    return per_request, counts


def land_fetched_responses(
    spark: SparkSession, tables_dir: str, source: str = defaults.SOURCE, at: _dt.datetime = defaults.RUN_TIME
) -> DataFrame:
    """Land the logged squad responses: one row per request with its outcome and landing verdict."""
    fetched = read_table(spark, tables_dir, "fetch_log")
    per_request, _ = land_responses(
        fetched, new_work_dir(spark, "landing"), new_work_dir(spark, "landing_results"), source, at
    )
    return per_request


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams whose latest request failed in a retryable way (timeout, connection, 429 or 5xx)."""
    reqs = classified(spark, tables_dir)
    latest = reqs.groupBy("team_id").agg(
        F.max(F.struct("requested_at", "request_id", "outcome", "status_code")).alias("l")
    ).select("team_id", "l.request_id", "l.requested_at", "l.outcome", "l.status_code")
    retryable = F.col("outcome").isin(*RETRY_OUTCOMES) | (
        (F.col("outcome") == "http_error") & ((F.col("status_code") == 429) | (F.col("status_code") >= 500))
    )
    return latest.filter(retryable)


def team_fetch_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, successes and success rate per catalog team."""
    teams = read_table(spark, tables_dir, "teams").select("team_id", "active")
    per_team = classified(spark, tables_dir).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("outcome") == "ok", 1)).alias("n_ok"),
    )
    joined = teams.join(per_team, "team_id", "left")
    n_req = F.coalesce(F.col("n_requests"), F.lit(0)).cast("bigint")
    n_ok = F.coalesce(F.col("n_ok"), F.lit(0)).cast("bigint")
    return joined.select(
        "team_id",
        "active",
        n_req.alias("n_requests"),
        n_ok.alias("n_ok"),
        F.when(n_req > 0, n_ok / n_req).alias("success_rate"),
    )


def fetch_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, teams and response times per UTC day and outcome."""
    reqs = classified(spark, tables_dir)
    return reqs.groupBy(utc_date("requested_at").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("team_id").alias("n_teams"),
        F.avg("elapsed_ms").alias("avg_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )


STALE_AS_OF = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)


def stale_teams(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.datetime = STALE_AS_OF,
    max_age: _dt.timedelta = _dt.timedelta(days=7),
) -> DataFrame:
    """Active teams with no successful fetch, or none since ``as_of - max_age``."""
    teams = read_table(spark, tables_dir, "teams").filter(F.col("active")).select("team_id", "team_name")
    per_team = classified(spark, tables_dir).groupBy("team_id").agg(
        F.max(F.when(F.col("outcome") == "ok", F.col("requested_at"))).alias("last_ok_at"),
        F.count(F.lit(1)).alias("n_requests"),
    )
    cutoff = F.lit(as_of - max_age).cast("timestamp")
    joined = teams.join(per_team, "team_id", "left")
    return joined.filter(F.col("last_ok_at").isNull() | (F.col("last_ok_at") < cutoff)).select(
        "team_id",
        "team_name",
        "last_ok_at",
        F.coalesce(F.col("n_requests"), F.lit(0)).cast("bigint").alias("n_requests"),
    )


def fetch_latency_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response times that 50, 95 and 99 percent of each team's requests don't exceed, in milliseconds.

    Requests with equal times are counted first, so a busy team sends one row for each time it has.
    """
    log = read_table(spark, tables_dir, "fetch_log").select("request_id", "team_id", "elapsed_ms")
    times = requests(log).filter("elapsed_ms is not null").groupBy("team_id", "elapsed_ms").agg(F.count("*").alias("n"))
    team = Window.partitionBy("team_id")
    through = F.sum("n").over(team.orderBy("elapsed_ms"))
    ranked = times.withColumn("through", through).withColumn("n_requests", F.sum("n").over(team))
    at = lambda p: F.min(F.when(F.col("through") * 100 >= F.col("n_requests") * p, F.col("elapsed_ms"))).alias(f"p{p}")
    return ranked.groupBy("team_id", "n_requests").agg(at(50), at(95), at(99)).select("team_id", "n_requests", "p50", "p95", "p99")


def _medians(times: DataFrame, keys: list[str]) -> DataFrame:
    """For each of ``keys`` the number of requests and the smallest time that half of them don't exceed."""
    group = Window.partitionBy(*keys)
    counts = times.groupBy(*keys, "elapsed_ms").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("through", F.sum("n").over(group.orderBy("elapsed_ms"))).withColumn("n_requests", F.sum("n").over(group))
    return counts.where(F.col("through") * 2 >= F.col("n_requests")).groupBy(*keys, "n_requests").agg(F.min("elapsed_ms").alias("median_ms"))


def fetch_slowdown_days(spark: SparkSession, tables_dir: str, factor: int = 3) -> DataFrame:
    """Days on which a team's median response time was more than ``factor`` times its usual one.

    Equal times of a team and day are counted first, so a busy team sends few rows.
    """
    log = read_table(spark, tables_dir, "fetch_log").select("request_id", "team_id", "requested_at", "elapsed_ms")
    times = requests(log).where("elapsed_ms is not null")
    times = times.groupBy("team_id", utc_date("requested_at").alias("day"), "elapsed_ms").agg(F.count("*").alias("n"))
    usual = _medians(times, ["team_id"]).select("team_id", F.col("median_ms").alias("usual_ms"))
    days = _medians(times, ["team_id", "day"]).join(usual, "team_id")
    return days.where(F.col("median_ms") > factor * F.col("usual_ms")).select("team_id", "day", "n_requests", "median_ms", "usual_ms")


def approx_latency_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated response-time percentiles per outcome (rank error about 1/accuracy)."""
    reqs = classified(spark, tables_dir).filter(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return reqs.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "outcome",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# DuckDB SQL stating expected results (raw tables as views under their names); the tests compare with it.
# Requests, each once, with their outcome; the statements below select from it. An object that repeats a key is malformed
# (compared here for the outermost object only).
REQUEST_OUTCOMES_SQL = """
WITH o AS (
  SELECT DISTINCT ON (request_id) *,
         CASE WHEN status_code = 200 AND json_type(valid) = 'OBJECT'
                   AND len(json_keys(valid)) = len(list_distinct(json_keys(valid))) THEN 'ok'
              WHEN status_code = 200 THEN 'malformed_json' WHEN status_code = 403 THEN 'forbidden'
              WHEN status_code = 404 THEN 'not_found' WHEN status_code IS NOT NULL THEN 'http_error'
              WHEN lower(error) LIKE '%timeout%' OR lower(error) LIKE '%timed out%' THEN 'timeout'
              ELSE 'connection_error' END AS outcome
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS valid FROM fetch_log))
"""

# Share of successful requests of each catalog team.
TEAM_FETCH_SUCCESS_SQL = REQUEST_OUTCOMES_SQL + """
SELECT t.team_id, t.active, count(request_id) AS n_requests, count(*) FILTER (outcome = 'ok') AS n_ok,
       CASE WHEN count(request_id) > 0 THEN count(*) FILTER (outcome = 'ok') / count(request_id) END AS success_rate
FROM (SELECT DISTINCT team_id, active FROM teams) AS t LEFT JOIN o USING (team_id) GROUP BY ALL
"""

# Requests and response times of each day and outcome.
FETCH_DAILY_HEALTH_SQL = REQUEST_OUTCOMES_SQL + """
SELECT requested_at::DATE AS day, outcome, count(*) AS n_requests, count(DISTINCT team_id) AS n_teams,
       avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM o GROUP BY ALL
"""

# Active teams without a successful request in the week before July 2026.
STALE_TEAMS_SQL = REQUEST_OUTCOMES_SQL + """
SELECT t.team_id, t.team_name, max(requested_at) FILTER (outcome = 'ok') AS last_ok_at, count(request_id) AS n_requests
FROM (SELECT DISTINCT team_id, team_name FROM teams WHERE active) AS t LEFT JOIN o USING (team_id)
GROUP BY ALL HAVING last_ok_at IS NULL OR last_ok_at < '2026-06-24 00:00:00+00'
"""

# Teams whose last request failed in a way worth another try.
RETRY_QUEUE_SQL = REQUEST_OUTCOMES_SQL + """
SELECT team_id, request_id, requested_at, outcome, status_code
FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY requested_at DESC, request_id DESC) AS place FROM o)
WHERE place = 1 AND (outcome IN ('timeout', 'connection_error')
                     OR outcome = 'http_error' AND (status_code = 429 OR status_code >= 500))
"""

# Days on which a team's median response time was more than three times its usual one.
FETCH_SLOWDOWN_DAYS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM fetch_log), t AS (SELECT * FROM r WHERE elapsed_ms IS NOT NULL),
u AS (SELECT team_id, quantile_disc(elapsed_ms, 0.5) AS usual_ms FROM t GROUP BY 1),
d AS (SELECT team_id, requested_at::DATE AS day, count(*) AS n_requests, quantile_disc(elapsed_ms, 0.5) AS median_ms FROM t GROUP BY ALL)
SELECT team_id, day, n_requests, median_ms, usual_ms FROM d JOIN u USING (team_id) WHERE median_ms > 3 * usual_ms
"""
