"""Queries over each team's sequence of documents: rank movement, stat history, roster changes and the
upserted current player table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlake.functions.metrics import market_tier
from squadlake.functions.times import parse_iso_utc
from squadlake.operators import flatten, scoring
from squadlake.operators.sequences import with_previous
from squadlake.plans import defaults
from squadlake.session import new_work_dir, read_table
from squadlake.sources.layers import read_layer, write_layer


def timed_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with their document's ingestion text and parsed time; rows without a team or a
    parsable time are left out."""
    snaps = read_table(spark, tables_dir, "squad_snapshots")
    members = flatten.unnest_members(flatten.with_envelope(snaps))
    silver = flatten.to_silver(members, defaults.RUN_TIME, extra=["ingested_at"])
    return silver.withColumn("ingested_ts", parse_iso_utc("ingested_at")).filter(
        F.col("team_id").isNotNull() & F.col("ingested_ts").isNotNull()
    )


def rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's best rank within the team's squad per document time, against the previous time
    the player appeared for the team."""
    snaps = read_table(spark, tables_dir, "squad_snapshots")
    members = flatten.unnest_members(flatten.with_envelope(snaps))
    silver = flatten.to_silver(members, defaults.RUN_TIME, extra=["ingested_at"])
    ranked = scoring.dense_rank_within(scoring.add_metrics(silver), ["team_id", "ingested_at"])
    timed = ranked.withColumn("ingested_ts", parse_iso_utc("ingested_at")).filter(
        F.col("team_id").isNotNull() & F.col("ingested_ts").isNotNull()
    )
    best = timed.groupBy("team_id", "player_id", "ingested_ts").agg(F.min("team_rank").alias("team_rank"))
    prev = with_previous(best, ["team_id", "player_id"], "ingested_ts", ["team_rank"])
    return prev.select(
        "team_id",
        "player_id",
        "ingested_ts",
        "team_rank",
        F.col("prev_team_rank").alias("previous_rank"),
        (F.col("prev_team_rank") - F.col("team_rank")).alias("movement"),
    )


def player_stat_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's statistics per team and document time, with the change in goals since the
    previous time. Late-arriving documents are placed by time."""
    per_time = timed_silver(spark, tables_dir).groupBy("team_id", "player_id", "ingested_ts").agg(
        F.max("goals").alias("goals"), F.max("assists").alias("assists"), F.max("appearances").alias("appearances")
    )
    prev = with_previous(per_time, ["team_id", "player_id"], "ingested_ts", ["goals"])
    return prev.select(
        "team_id",
        "player_id",
        "ingested_ts",
        "goals",
        "assists",
        "appearances",
        (F.col("goals") - F.col("prev_goals")).alias("goals_delta"),
    )


def market_tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a player kept one market tier under a team; the last one has no end.

    Of several values at one time the highest counts. Documents without the player end no period.
    """
    tier = market_tier(F.max("transfer_value_eur")).alias("market_tier")
    per_time = timed_silver(spark, tables_dir).groupBy("team_id", "player_id", "ingested_ts").agg(tier)
    before = with_previous(per_time, ["team_id", "player_id"], "ingested_ts", ["market_tier"])
    changes = before.where(~F.col("market_tier").eqNullSafe(F.col("prev_market_tier")))
    # Windows hold only the changes of one player.
    following = Window.partitionBy("team_id", "player_id").orderBy("ingested_ts")
    return changes.select(
        "team_id",
        "player_id",
        "market_tier",
        F.col("ingested_ts").alias("valid_from"),
        F.lead("ingested_ts").over(following).alias("valid_to"),
    )


def roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who join or leave a team's squad between consecutive documents of the team.

    Rosters are (team, time, player) sets, stored once. The team's previous time comes from the bucketed
    lag over its distinct times; 'joined' and 'left' are anti joins between consecutive rosters.
    """
    path = new_work_dir(spark, "rosters")
    write_layer(timed_silver(spark, tables_dir).select("team_id", "ingested_ts", "player_id").distinct(), path)
    roster = read_layer(spark, path)
    times = roster.select("team_id", "ingested_ts").distinct()
    steps = with_previous(times, ["team_id"], "ingested_ts", []).filter(F.col("prev_ingested_ts").isNotNull())

    current = roster.join(steps, ["team_id", "ingested_ts"])
    previous_roster = roster.select(
        "team_id", F.col("ingested_ts").alias("prev_ingested_ts"), "player_id"
    )
    joined = current.join(previous_roster, ["team_id", "prev_ingested_ts", "player_id"], "left_anti").select(
        "team_id", "ingested_ts", "player_id", F.lit("joined").alias("change")
    )
    before = previous_roster.join(steps, ["team_id", "prev_ingested_ts"])
    left = before.join(roster, ["team_id", "ingested_ts", "player_id"], "left_anti").select(
        "team_id", "ingested_ts", "player_id", F.lit("left").alias("change")
    )
    return joined.unionByName(left)


# Current player table columns.
CURRENT_COLUMNS = (
    "team_id",
    "player_id",
    "name",
    "position_group",
    "goals",
    "assists",
    "appearances",
    "transfer_value_eur",
    "last_ingested_at",
)


def current_player_rows(silver_timed: DataFrame) -> DataFrame:
    """Reduce rows to one per (team_id, player_id): the latest time wins; among rows of that time the
    smallest position_group (NULL last), then the largest goals, appearances and assists.

    An aggregation (``min`` over an ordering struct) combined map-side, so a hot team is reduced in
    every task before the shuffle.
    """
    order = F.struct(
        (-F.unix_micros("last_ingested_at")).alias("t"),
        F.col("position_group").isNull().alias("g_null"),
        F.col("position_group").alias("g"),
        (-F.col("goals")).alias("goals_desc"),
        (-F.col("appearances")).alias("apps_desc"),
        F.col("assists").isNull().alias("a_null"),
        (-F.col("assists")).alias("assists_desc"),
        F.col("name").alias("n"),
        F.col("transfer_value_eur").alias("v"),
        F.struct(*CURRENT_COLUMNS).alias("row"),
    )
    return silver_timed.groupBy("team_id", "player_id").agg(F.min(order).alias("_o")).select("_o.row.*")


def upsert_current(spark: SparkSession, stored_path: str | None, batch: DataFrame, out_path: str) -> DataFrame:
    """Merge a batch of timed Silver rows into the stored current table and write the result to
    ``out_path`` (a new version folder; the previous version is left in place for readers)."""
    incoming = batch.select(
        "team_id",
        "player_id",
        "name",
        "position_group",
        "goals",
        "assists",
        "appearances",
        "transfer_value_eur",
        F.col("ingested_ts").alias("last_ingested_at"),
    )
    merged = incoming if stored_path is None else read_layer(spark, stored_path).unionByName(incoming)
    write_layer(current_player_rows(merged), out_path)
    return read_layer(spark, out_path)


def silver_upsert_latest(spark: SparkSession, tables_dir: str, stored_path: str | None = None) -> DataFrame:
    """Current player table per team: the documents' Silver rows merged into the table at ``stored_path``
    (none: an empty one). The result is a new stored version; merging the same rows again changes nothing."""
    return upsert_current(spark, stored_path, timed_silver(spark, tables_dir), new_work_dir(spark, "current_players"))


# DuckDB SQL stating expected results (raw tables as views under their names); the tests compare with it.
# Cleaned member rows with their document's time; the statements below select from it.
TIMED_MEMBERS_SQL = r"""
WITH d AS (
  SELECT _ingestion_metadata.team_id AS team_id, _ingestion_metadata.ingested_at AS ingested_at, response.list.squad AS squad,
         CASE WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)$')
              THEN try_cast(replace(replace(ingested_at, 'Z', ''), '+00:00', '') AS TIMESTAMP) END AS ingested_ts
  FROM squad_snapshots),
g AS (SELECT team_id, ingested_at, ingested_ts, unnest(squad) AS g FROM d WHERE team_id IS NOT NULL AND ingested_ts IS NOT NULL),
m AS (SELECT team_id, ingested_at, ingested_ts, unnest(g.members) AS m FROM g),
c AS (
  SELECT team_id, ingested_at, ingested_ts, m.id::INT AS player_id, m.name AS name, m.stats.goals::INT AS goals,
         m.stats.assists::INT AS assists, m.stats.appearances::INT AS appearances, coalesce(m.stats.transfer_value, 0.0) AS v
  FROM m
  WHERE m.id BETWEEN -2147483648 AND 2147483647 AND m.name IS NOT NULL AND m.stats.goals >= 0
    AND m.stats.appearances >= 0)
"""

# Largest statistics of each player at each time, and the change in goals.
PLAYER_STAT_HISTORY_SQL = TIMED_MEMBERS_SQL + """
SELECT *, goals - lag(goals) OVER (PARTITION BY team_id, player_id ORDER BY ingested_ts) AS goals_delta
FROM (SELECT team_id, player_id, ingested_ts, max(goals) AS goals, max(assists) AS assists, max(appearances) AS appearances
      FROM c GROUP BY ALL)
"""

# Best rank of each player at each time within the document, and the places gained.
RANK_MOVEMENT_SQL = TIMED_MEMBERS_SQL + """,
r AS (
  SELECT *, dense_rank() OVER (PARTITION BY team_id, ingested_at ORDER BY goals + assists DESC NULLS LAST)::INT AS place FROM c),
b AS (SELECT team_id, player_id, ingested_ts, min(place) AS team_rank FROM r GROUP BY ALL),
p AS (SELECT *, lag(team_rank) OVER (PARTITION BY team_id, player_id ORDER BY ingested_ts) AS previous_rank FROM b)
SELECT *, previous_rank - team_rank AS movement FROM p
"""

# Periods of equal market tier: a period begins where the tier differs from the one before.
MARKET_TIER_HISTORY_SQL = TIMED_MEMBERS_SQL + """,
t AS (
  SELECT team_id, player_id, ingested_ts,
         CASE WHEN max(v) >= 100000000 THEN 'Classe Mondiale' WHEN max(v) >= 50000000 THEN 'Haut Niveau'
              WHEN max(v) >= 10000000 THEN 'Standard' ELSE 'Rotation' END AS market_tier
  FROM c GROUP BY ALL),
s AS (SELECT *, lag(market_tier) OVER (PARTITION BY team_id, player_id ORDER BY ingested_ts) AS earlier FROM t)
SELECT team_id, player_id, market_tier, ingested_ts AS valid_from,
       lead(ingested_ts) OVER (PARTITION BY team_id, player_id ORDER BY ingested_ts) AS valid_to
FROM s WHERE earlier IS DISTINCT FROM market_tier
"""
