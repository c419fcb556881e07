"""A log of each team's outages, kept while request records arrive."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from squadlake.operators.documents import classify_responses
from squadlake.sources.layers import write_layer
from squadlake.streaming.jobs import BATCH, _drain, _source

# Times are microseconds since 1970. The state holds the outage that settled requests leave open, and the requests
# that later records may still precede.
STATE = "first_request_id long, started_at long, n_failed long, times array<long>, ids array<long>, oks array<boolean>"
ROWS = "team_id long, settled boolean, first_request_id long, started_at long, n_failed long, recovered_at long"
NO_OUTAGE = (None, None, 0)


def follow(outage: tuple, requests: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Carry an open outage through successive requests (time, id, ok): the one open at the end, and those that ended."""
    ended = []
    for at, request_id, ok in requests:
        first, started, failed = outage
        if not ok:
            outage = (first, started, failed + 1) if failed else (request_id, at, 1)
        elif failed:
            ended.append((*outage, at))
            outage = NO_OUTAGE
    return outage, ended


def update_team(key, batches, state):
    """Add a team's new requests. Gives the outages that are settled, and all that later records may still change.

    A team with none of the latter gets one row without a request, which replaces what was given before.
    """
    first, started, failed, *waiting = state.get if state.exists else (*NO_OUTAGE, [], [], [])
    requests = set(zip(*waiting))
    for batch in batches:
        requests.update(zip(batch["at"].tolist(), batch["request_id"].tolist(), batch["ok"].tolist()))
    bound = state.getCurrentWatermarkMs() * 1000
    settled = sorted(r for r in requests if r[0] < bound)
    waiting = sorted(r for r in requests if r[0] >= bound)
    outage, ended = follow((first, started, failed), settled)
    state.update((*outage, *([r[i] for r in waiting] for i in range(3))))
    last, changeable = follow(outage, waiting)
    if last[2] or not changeable:
        changeable.append((*last, None))
    rows = [(key[0], True, *o) for o in ended] + [(key[0], False, *o) for o in changeable]
    numbers = ["first_request_id", "started_at", "n_failed", "recovered_at"]
    yield pd.DataFrame(rows, columns=["team_id", "settled", *numbers]).astype(dict.fromkeys(numbers, "Int64"))


def stream_outages(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    sink: str,
    checkpoint: str,
    lateness: str = "3 days",
    files_per_batch: int = 1,
) -> DataFrame:
    """Every outage of each team: successive requests, by time and id, none of which succeeded.

    Records may come late by ``lateness``; a success that does splits the outage it falls in. Repeated records
    count once; those without team, id or time are left out. Each batch stores the outages of the teams it
    touches in its own folder, so a repeated batch replaces its rows.
    """
    records = classify_responses(_source(spark, source_dir, schema, files_per_batch)).select(
        "team_id", "request_id", "requested_at", F.unix_micros("requested_at").alias("at"), (F.col("outcome") == "ok").alias("ok")
    ).dropna()
    rows = records.withWatermark("requested_at", lateness).groupBy("team_id").applyInPandasWithState(
        update_team, ROWS, STATE, "update", GroupStateTimeout.EventTimeTimeout
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        write_layer(batch, f"{sink}/{BATCH}={batch_id}")

    _drain(
        rows.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    return outage_log(spark.read.schema(f"{ROWS}, {BATCH} long").parquet(sink))


def outage_log(stored: DataFrame) -> DataFrame:
    """The outages as they stand now: the settled ones, and each team's latest account of the others."""
    newest = stored.groupBy("team_id").agg(F.max(BATCH).alias("newest"))
    valid = (F.col("settled") | (F.col(BATCH) == F.col("newest"))) & F.col("first_request_id").isNotNull()
    return stored.join(newest, "team_id").where(valid).select(
        "first_request_id",
        "team_id",
        F.timestamp_micros("started_at").alias("started_at"),
        "n_failed",
        F.timestamp_micros("recovered_at").alias("recovered_at"),
    )


# DuckDB SQL stating the expected result over requests (request_id, team_id, requested_at, ok), one row each.
OUTAGES_SQL = """
WITH n AS (
  SELECT *, count(*) FILTER (ok) OVER (PARTITION BY team_id ORDER BY requested_at, request_id) AS n_ok FROM requests),
f AS (
  SELECT first(request_id ORDER BY requested_at, request_id) AS first_request_id, team_id, min(requested_at) AS started_at,
         count(*) AS n_failed, n_ok
  FROM n WHERE NOT ok GROUP BY team_id, n_ok)
SELECT first_request_id, f.team_id, started_at, n_failed, requested_at AS recovered_at
FROM f LEFT JOIN n ON n.ok AND n.team_id = f.team_id AND n.n_ok = f.n_ok + 1
"""
