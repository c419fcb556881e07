"""Queries over the nested raw layer: document times, newest documents, copies, labels and names."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlake.functions.metrics import market_tier
from squadlake.functions.times import parse_iso_utc, utc_date
from squadlake.operators import flatten, scoring
from squadlake.operators.documents import ENVELOPE
from squadlake.operators.graph import connected_components
from squadlake.operators.snapshots import (
    describe_snapshots,
    document_key,
    latest_documents,
    latest_per_team,
    newest_documents,
    squad_counts,
)
from squadlake.plans import defaults
from squadlake.plans.layers import silver_from_snapshots
from squadlake.session import ensure_checkpoint_dir, read_table


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "squad_snapshots")


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_from_snapshots(_snapshots(spark, tables_dir), defaults.RUN_TIME)


def _latest_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned member rows of each team's newest document (one copy of it)."""
    return silver_from_snapshots(latest_documents(_snapshots(spark, tables_dir)), defaults.RUN_TIME)


def ingestion_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct envelope time text with the UTC instant it names (NULL if not ISO-8601 UTC)."""
    text = F.col(f"{ENVELOPE}.ingested_at")
    distinct = _snapshots(spark, tables_dir).select(text.alias("ingested_at")).filter(F.col("ingested_at").isNotNull()).distinct()
    return distinct.select("ingested_at", parse_iso_utc("ingested_at").alias("ingested_ts"))


def latest_snapshot_per_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's newest squad document, whatever its arrival order, ignoring copies."""
    # Documents that tie in all of these columns look the same here, so no key has to tell them apart.
    return latest_per_team(describe_snapshots(_snapshots(spark, tables_dir), key=F.lit(0))).select(
        "team_id", "ingested_ts", "status", "n_groups", "n_members"
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents landed more than once as exact copies, with their number of copies.

    Rows are grouped by a digest of every field, so the shuffle carries a few bytes per document.
    """
    snaps = _snapshots(spark, tables_dir)
    _, n_members = squad_counts()
    keyed = snaps.select(
        document_key(snaps).alias("doc_key"),
        F.col(f"{ENVELOPE}.team_id").alias("team_id"),
        F.col(f"{ENVELOPE}.ingested_at").alias("ingested_at"),
        n_members.alias("n_members"),
    )
    grouped = keyed.groupBy("doc_key", "team_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("copies"), F.max("n_members").alias("n_members")
    )
    return grouped.filter(F.col("copies") >= 2).select("team_id", "ingested_at", "n_members", "copies")


def repeated_member_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids listed more than once in one document, with the groups listing them.

    Each raw row gets its own identity (repeated documents are checked separately); members are
    unnested and counted per (row, id). The aggregation is keyed by row, so a hot team spreads over
    all tasks.
    """
    snaps = _snapshots(spark, tables_dir).withColumn("_row", F.monotonically_increasing_id())
    groups = snaps.select(
        "_row",
        F.col(f"{ENVELOPE}.team_id").alias("team_id"),
        F.col(f"{ENVELOPE}.ingested_at").alias("ingested_at"),
        F.explode("response.list.squad").alias("g"),
    )
    members = groups.select(
        "_row", "team_id", "ingested_at", F.col("g.type").alias("type"), F.explode("g.members").alias("m")
    ).filter(F.col("m.id").isNotNull())
    counted = members.groupBy("_row", "team_id", "ingested_at", F.col("m.id").alias("player_id")).agg(
        F.count(F.lit(1)).alias("n_listed"), F.array_sort(F.collect_set("type")).alias("groups")
    )
    return counted.filter(F.col("n_listed") >= 2).select("team_id", "ingested_at", "player_id", "n_listed", "groups")


def _fold(label: Column) -> Column:
    """Group label with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))


def group_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of group labels that differ only in case or surrounding spaces."""
    groups = flatten.unnest_groups(_snapshots(spark, tables_dir)).filter(F.col("position_group").isNotNull())
    counted = groups.groupBy(F.col("position_group").alias("raw_type")).agg(F.count(F.lit(1)).alias("n_groups"))
    folded = counted.withColumn("folded", _fold(F.col("raw_type")))
    w = Window.partitionBy("folded")
    # The most frequent spelling of each folded label; ties go to the smallest raw label. The window
    # runs over distinct labels only, a handful of rows per folded value.
    ordered = w.orderBy(F.desc("n_groups"), F.asc("raw_type")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    best = F.first(F.col("raw_type")).over(ordered)
    return folded.select(
        "raw_type",
        "folded",
        "n_groups",
        F.count(F.lit(1)).over(w).alias("n_variants"),
        (F.col("raw_type") == best).alias("is_main"),
    )


def name_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty, padded, non-ASCII and overlong member names per team (distinct team, player, name)."""
    names = _silver(spark, tables_dir).filter(F.col("team_id").isNotNull()).select("team_id", "player_id", "name").distinct()
    n = F.col("name")
    return names.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.count(F.when(n == "", 1)).alias("n_empty"),
        F.count(F.when(n.rlike(r"^\s|\s$"), 1)).alias("n_padded"),
        F.count(F.when(n.rlike(r"[^\x00-\x7F]"), 1)).alias("n_non_ascii"),
        F.count(F.when(F.char_length(n) > 100, 1)).alias("n_long"),
    )


def _silver_count(squad: Column) -> Column:
    """Members of one document that Silver keeps, counted in place with higher-order functions."""

    def keeps(m: Column) -> Column:
        s = m["stats"]
        return (
            m["id"].try_cast("int").isNotNull()
            & m["name"].isNotNull()
            & (s["goals"].try_cast("int") >= 0)
            & (s["appearances"].try_cast("int") >= 0)
        )

    return F.aggregate(
        F.coalesce(squad, F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, g: acc + F.size(F.filter(F.coalesce(g["members"], F.array()), keeps)).cast("bigint"),
    )


def daily_ingest_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, distinct documents, teams, members and Silver rows per UTC day of ingestion."""
    snaps = _snapshots(spark, tables_dir)
    _, n_members = squad_counts()
    per_doc = snaps.select(
        utc_date(parse_iso_utc(F.col(f"{ENVELOPE}.ingested_at"))).alias("day"),
        document_key(snaps).alias("doc_key"),
        F.col(f"{ENVELOPE}.team_id").alias("team_id"),
        F.coalesce(n_members, F.lit(0)).alias("n_members"),
        _silver_count(F.col("response.list.squad")).alias("n_silver"),
    )
    return per_doc.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.countDistinct("doc_key").alias("n_distinct"),
        F.countDistinct("team_id").alias("n_teams"),
        F.sum("n_members").cast("bigint").alias("n_members"),
        F.sum("n_silver").cast("bigint").alias("n_silver_rows"),
    )


def team_leaderboards_latest(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each team's k best performers in its newest document, with their rank in that document."""
    scored = scoring.add_metrics(_latest_silver(spark, tables_dir))
    ranked = scoring.dense_rank_within(scored, ["team_id"])
    w = Window.partitionBy("team_id").orderBy(
        F.desc_nulls_last("performance_score"),
        F.asc_nulls_first("player_id"),
        F.asc_nulls_first("name"),
        F.asc_nulls_first("position_group"),
    )
    return ranked.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= k).select(
        "team_id", "pos", "player_id", "name", "position_group", "performance_score", "team_rank"
    )


def league_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players, goals, assists and average value per league and position group over newest squads."""
    teams = read_table(spark, tables_dir, "teams").select("team_id", "league")
    rows = _latest_silver(spark, tables_dir).join(teams, "team_id")
    return rows.groupBy("league", "position_group").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("goals").cast("bigint").alias("total_goals"),
        F.sum("assists").cast("bigint").alias("total_assists"),
        F.avg("transfer_value_eur").alias("avg_value"),
    )


def dashboard_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams, players, goals and market value of the newest squads: in all, by country, by league and by team.

    ``level`` tells a column that a total leaves out from a stored NULL.
    """
    teams = read_table(spark, tables_dir, "teams").select("team_id", "country", "league")
    rows = _latest_silver(spark, tables_dir).select("team_id", "player_id", "goals", "transfer_value_eur").join(teams, "team_id")
    # Bits of the columns that a level leaves out: country 4, league 2, team 1.
    left_out = F.grouping_id()
    level = F.when(left_out == 0, "team").when(left_out == 1, "league").when(left_out == 3, "country").otherwise("all")
    keys = ["country", "league", "team_id"]
    # Distinct counts read copies, since a level's NULLs also blank the key itself.
    rows = rows.withColumn("team", F.col("team_id"))
    return rows.groupingSets([keys, keys[:2], keys[:1], []], *keys).agg(
        level.alias("level"),
        F.countDistinct("team").alias("n_teams"),
        F.countDistinct("player_id").alias("n_players"),
        F.sum("goals").cast("bigint").alias("total_goals"),
        F.sum("transfer_value_eur").alias("squad_value"),
    ).select("level", *keys, "n_teams", "n_players", "total_goals", "squad_value")


def nationality_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct players per nationality in each team's newest squad."""
    return _latest_silver(spark, tables_dir).groupBy("team_id", "nationality").agg(
        F.countDistinct("player_id").alias("n_players")
    )


def tier_distribution_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count and total value per market tier in each team's newest squad."""
    rows = _latest_silver(spark, tables_dir).withColumn("market_tier", market_tier("transfer_value_eur"))
    return rows.groupBy("team_id", "market_tier").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("transfer_value_eur").alias("total_value")
    )


def team_squad_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams ranked by the total market value of their newest squad."""
    teams = read_table(spark, tables_dir, "teams").select("team_id", "team_name")
    per_team = _latest_silver(spark, tables_dir).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("transfer_value_eur").alias("squad_value")
    )
    named = per_team.join(teams, "team_id", "left")
    ranked = scoring.global_dense_rank(named, score="squad_value", name="value_rank")
    return ranked.select("team_id", "team_name", "n_rows", "squad_value", "value_rank")


def players_in_multiple_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players found in the squads of two or more teams, with the sorted team ids."""
    pairs = _silver(spark, tables_dir).filter(F.col("team_id").isNotNull()).select("player_id", "team_id").distinct()
    per_player = pairs.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_teams"), F.array_sort(F.collect_list("team_id")).alias("team_ids")
    )
    return per_player.filter(F.col("n_teams") >= 2)


def team_value_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market value of each team's newest squad of every month.

    The newest document of a month is chosen as for :func:`latest_snapshot_per_team`; only cleaned member
    rows count, and months without any are left out.
    """
    documents = newest_documents(_snapshots(spark, tables_dir), month=F.trunc(utc_date("ingested_ts"), "month"))
    members = flatten.unnest_members(flatten.with_envelope(documents), ["team_id", "month", "ingested_ts"])
    silver = flatten.to_silver(members, defaults.RUN_TIME, extra=["month", "ingested_ts"])
    return silver.groupBy("team_id", "month", "ingested_ts").agg(
        F.count("*").alias("n_rows"), F.sum("transfer_value_eur").alias("squad_value")
    ).select("team_id", "month", "ingested_ts", "n_rows", "squad_value")


def value_gain_by_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squad value of each league in the first and last month of a season, July to June, and what it gained.

    Only teams with a squad in both months count, so that both sums cover the same teams.
    """
    trend = team_value_trend(spark, tables_dir).where(F.month("month").isin(6, 7))
    season = F.when(F.month("month") == 7, F.col("month")).otherwise(F.add_months("month", -11))
    value_in = lambda month: F.max(F.when(F.month("month") == month, F.col("squad_value")))
    per_team = trend.groupBy("team_id", season.alias("season")).agg(value_in(7).alias("first"), value_in(6).alias("last"))
    teams = read_table(spark, tables_dir, "teams").select("team_id", "league")
    return per_team.where("first is not null and last is not null").join(teams, "team_id").groupBy("season", "league").agg(
        F.count("*").alias("n_teams"), F.sum("first").alias("first_value"), F.sum("last").alias("last_value")
    ).withColumn("value_gain", F.col("last_value") - F.col("first_value"))


def team_transfer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks of teams connected through shared players, to any chain length."""
    ensure_checkpoint_dir(spark)
    pairs = _silver(spark, tables_dir).filter(F.col("team_id").isNotNull()).select("team_id", "player_id")
    return connected_components(pairs, node="team_id", via="player_id")


# DuckDB SQL stating the expected result (raw tables as views under their names); the tests compare with it.
# Distinct envelope times and their UTC instants (ISO-8601 with optional 1-6 digit fraction, Z or +00:00).
INGESTION_TIME_PARSE_SQL = r"""
SELECT ingested_at,
       CASE WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)$')
            THEN try_cast(replace(replace(ingested_at, 'Z', ''), '+00:00', '') AS TIMESTAMP) END AS ingested_ts
FROM (SELECT DISTINCT _ingestion_metadata.ingested_at AS ingested_at FROM squad_snapshots
      WHERE _ingestion_metadata.ingested_at IS NOT NULL)
"""


# DuckDB SQL stating the expected result (raw tables as views under their names); the tests compare with it.
# Group label spellings with their folded form, counts and the most frequent spelling per folded label.
GROUP_LABEL_VARIANTS_SQL = r"""
WITH g AS (SELECT unnest(response.list.squad) AS g FROM squad_snapshots),
t AS (SELECT g.type AS raw_type, count(*)::BIGINT AS n_groups FROM g WHERE g.type IS NOT NULL GROUP BY 1),
f AS (SELECT *, lower(regexp_replace(raw_type, '^\s+|\s+$', '', 'g')) AS folded FROM t)
SELECT raw_type, folded, n_groups, (count(*) OVER (PARTITION BY folded))::BIGINT AS n_variants,
       raw_type = first_value(raw_type) OVER (PARTITION BY folded ORDER BY n_groups DESC, raw_type ASC) AS is_main
FROM f
"""

# DuckDB SQL stating the expected result (raw tables as views under their names); the tests compare with it.
# Players found under two or more teams in cleaned member rows.
PLAYERS_IN_MULTIPLE_TEAMS_SQL = r"""
WITH g AS (SELECT _ingestion_metadata.team_id AS team_id, unnest(response.list.squad) AS g FROM squad_snapshots),
m AS (SELECT team_id, unnest(g.members) AS m FROM g),
c AS (SELECT team_id, CASE WHEN m.id BETWEEN -2147483648 AND 2147483647 THEN m.id::INT END AS player_id,
             m.name AS name, m.stats.goals AS goals, m.stats.appearances AS apps FROM m)
SELECT player_id, count(DISTINCT team_id)::BIGINT AS n_teams, list_sort(list(DISTINCT team_id)) AS team_ids
FROM c
WHERE player_id IS NOT NULL AND name IS NOT NULL AND goals >= 0 AND apps >= 0 AND team_id IS NOT NULL
GROUP BY player_id HAVING count(DISTINCT team_id) >= 2
"""


# DuckDB SQL stating the expected result (raw tables as views under their names); the tests compare with it.
# Each team's newest document by parsed time; ties to most members, most groups, status (NULL last).
LATEST_SNAPSHOT_PER_TEAM_SQL = r"""
WITH d AS (
  SELECT _ingestion_metadata.team_id AS team_id,
         CASE WHEN regexp_matches(_ingestion_metadata.ingested_at,
                                  '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)$')
              THEN try_cast(replace(replace(_ingestion_metadata.ingested_at, 'Z', ''), '+00:00', '') AS TIMESTAMP)
         END AS ingested_ts,
         status,
         CASE WHEN response.list.squad IS NOT NULL THEN len(response.list.squad) END::INT AS n_groups,
         CASE WHEN response.list.squad IS NOT NULL
              THEN coalesce(list_sum(list_transform(response.list.squad, lambda g: coalesce(len(g.members), 0))), 0)
         END::BIGINT AS n_members
  FROM squad_snapshots),
r AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY ingested_ts DESC, n_members DESC NULLS LAST,
                                                              n_groups DESC NULLS LAST, status ASC NULLS LAST) AS rn
  FROM d WHERE team_id IS NOT NULL AND ingested_ts IS NOT NULL)
SELECT team_id, ingested_ts, status, n_groups, n_members FROM r WHERE rn = 1
"""

# Cleaned member rows of each team's newest document, with their market tier; the statements below select from it.
NEWEST_SQUADS_SQL = r"""
WITH d AS (
  SELECT _ingestion_metadata.team_id AS team_id, response.list.squad AS squad, status,
         CASE WHEN regexp_matches(_ingestion_metadata.ingested_at,
                                  '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)$')
              THEN try_cast(replace(replace(_ingestion_metadata.ingested_at, 'Z', ''), '+00:00', '') AS TIMESTAMP)
         END AS ingested_ts
  FROM squad_snapshots),
n AS (
  SELECT *, row_number() OVER (
           PARTITION BY team_id
           ORDER BY ingested_ts DESC,
                    list_sum(list_transform(squad, lambda g: coalesce(len(g.members), 0))) DESC NULLS LAST,
                    len(squad) DESC NULLS LAST, status ASC NULLS LAST) AS place
  FROM d WHERE team_id IS NOT NULL AND ingested_ts IS NOT NULL),
g AS (SELECT team_id, unnest(squad) AS g FROM n WHERE place = 1),
m AS (SELECT team_id, g.type AS position_group, unnest(g.members) AS m FROM g),
c AS (
  SELECT team_id, position_group, m.id AS player_id, m.nationality AS nationality, m.stats.goals AS goals,
         m.stats.assists AS assists, coalesce(m.stats.transfer_value, 0.0) AS v,
         CASE WHEN v >= 100000000 THEN 'Classe Mondiale' WHEN v >= 50000000 THEN 'Haut Niveau'
              WHEN v >= 10000000 THEN 'Standard' ELSE 'Rotation' END AS market_tier
  FROM m
  WHERE m.id BETWEEN -2147483648 AND 2147483647 AND m.name IS NOT NULL AND m.stats.goals >= 0
    AND m.stats.appearances >= 0)
"""

# Distinct players of each nationality in the newest squads.
NATIONALITY_BREAKDOWN_SQL = NEWEST_SQUADS_SQL + """
SELECT team_id, nationality, count(DISTINCT player_id) AS n_players FROM c GROUP BY ALL
"""

# Rows and total value of each market tier in the newest squads.
TIER_DISTRIBUTION_SQL = NEWEST_SQUADS_SQL + """
SELECT team_id, market_tier, count(*) AS n_rows, sum(v) AS total_value FROM c GROUP BY ALL
"""

# Teams ranked by the value of their newest squad.
TEAM_SQUAD_VALUE_SQL = NEWEST_SQUADS_SQL + """
SELECT team_id, any_value(t.team_name) AS team_name, any_value(n_rows) AS n_rows, any_value(squad_value) AS squad_value,
       (dense_rank() OVER (ORDER BY any_value(squad_value) DESC))::INT AS value_rank
FROM (SELECT team_id, count(*) AS n_rows, sum(v) AS squad_value FROM c GROUP BY team_id)
LEFT JOIN teams AS t USING (team_id) GROUP BY team_id
"""

# Figures of each league and position group over the newest squads.
LEAGUE_GROUP_SUMMARY_SQL = NEWEST_SQUADS_SQL + """
SELECT league, position_group, count(*) AS n_rows, sum(goals)::BIGINT AS total_goals, sum(assists)::BIGINT AS total_assists,
       avg(v) AS avg_value
FROM c JOIN (SELECT DISTINCT team_id, league FROM teams) USING (team_id) GROUP BY ALL
"""

# Figures of the newest squads at four levels.
DASHBOARD_DRILLDOWN_SQL = NEWEST_SQUADS_SQL + """,
r AS (SELECT c.*, country, league FROM c JOIN (SELECT DISTINCT team_id, country, league FROM teams) USING (team_id)),
a AS (
  SELECT 'team' AS level, country, league, team_id, * EXCLUDE (country, league, team_id), team_id AS team FROM r
  UNION ALL BY NAME SELECT 'league' AS level, * EXCLUDE (team_id), team_id AS team FROM r
  UNION ALL BY NAME SELECT 'country' AS level, * EXCLUDE (league, team_id), team_id AS team FROM r
  UNION ALL BY NAME SELECT 'all' AS level, * EXCLUDE (country, league, team_id), team_id AS team FROM r)
SELECT level, country, league, team_id, count(DISTINCT team) AS n_teams, count(DISTINCT player_id) AS n_players,
       sum(goals)::BIGINT AS total_goals, sum(v) AS squad_value
FROM a GROUP BY ALL
"""

# Ids listed twice or more in one document, with the groups that list them.
REPEATED_MEMBER_IDS_SQL = """
WITH d AS (SELECT row_number() OVER () AS doc, * FROM squad_snapshots),
g AS (SELECT doc, _ingestion_metadata AS env, unnest(response.list.squad) AS g FROM d),
m AS (SELECT doc, env, g.type AS type, unnest(g.members).id AS player_id FROM g)
SELECT any_value(env.team_id) AS team_id, any_value(env.ingested_at) AS ingested_at, player_id, count(*) AS n_listed,
       coalesce(list_sort(list(DISTINCT type) FILTER (type IS NOT NULL)), []) AS groups
FROM m WHERE player_id IS NOT NULL GROUP BY doc, player_id HAVING count(*) >= 2
"""

# Squad value of each league in the first and last month of a season, over teams with a squad in both.
VALUE_GAIN_BY_LEAGUE_SQL = r"""
WITH d AS (
  SELECT _ingestion_metadata.team_id AS team_id, response.list.squad AS squad, status,
         CASE WHEN regexp_matches(_ingestion_metadata.ingested_at,
                                  '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)$')
              THEN try_cast(replace(replace(_ingestion_metadata.ingested_at, 'Z', ''), '+00:00', '') AS TIMESTAMP)
         END AS ts
  FROM squad_snapshots),
n AS (
  SELECT *, date_trunc('month', ts)::DATE AS month, row_number() OVER (
           PARTITION BY team_id, date_trunc('month', ts)
           ORDER BY ts DESC, list_sum(list_transform(squad, lambda g: coalesce(len(g.members), 0))) DESC NULLS LAST,
                    len(squad) DESC NULLS LAST, status ASC NULLS LAST) AS place
  FROM d WHERE team_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT team_id, month, unnest(squad) AS g FROM n WHERE place = 1),
m AS (SELECT team_id, month, unnest(g.members) AS m FROM g),
v AS (
  SELECT team_id, month, sum(coalesce(m.stats.transfer_value, 0.0)) AS squad_value FROM m
  WHERE m.id BETWEEN -2147483648 AND 2147483647 AND m.name IS NOT NULL AND m.stats.goals >= 0 AND m.stats.appearances >= 0
  GROUP BY ALL)
SELECT a.month AS season, league, count(*) AS n_teams, sum(a.squad_value) AS first_value, sum(b.squad_value) AS last_value,
       sum(b.squad_value) - sum(a.squad_value) AS value_gain
FROM v AS a JOIN v AS b ON a.team_id = b.team_id AND month(a.month) = 7 AND b.month = a.month + INTERVAL 11 MONTH
JOIN teams AS t ON t.team_id = a.team_id GROUP BY ALL
"""
