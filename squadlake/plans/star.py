"""Monthly squad figures as a star schema for dashboard tools: one fact table and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.functions.metrics import market_tier
from squadlake.functions.times import utc_date
from squadlake.operators import flatten
from squadlake.operators.snapshots import newest_documents
from squadlake.plans import defaults
from squadlake.session import new_work_dir, read_table, shared_root, store
from squadlake.sources.layers import ensure_database, read_layer, register_table, write_layer

# Key of each dimension; the fact table refers to all of them.
DIMENSIONS = {"dim_team": "team_id", "dim_player": "player_id", "dim_month": "month"}
FACTS = "fact_player_month"


def star_tables(snapshots: DataFrame, teams: DataFrame) -> dict[str, DataFrame]:
    """The fact table and the dimensions by name.

    A fact is a player in a team's newest document of a month. Players have one name throughout, the newest;
    teams that the catalog doesn't list have neither name nor league; months have no gaps.
    """
    documents = newest_documents(snapshots, month=F.trunc(utc_date("ingested_ts"), "month"))
    members = flatten.unnest_members(flatten.with_envelope(documents), ["team_id", "month", "ingested_ts"])
    silver = flatten.to_silver(members, defaults.RUN_TIME, extra=["month", "ingested_ts"])
    figures = ["goals", "assists", "appearances", "transfer_value_eur"]
    listed = silver.groupBy("month", "team_id", "player_id").agg(
        *[F.max(c).alias(c) for c in figures],
        F.min(F.struct((-F.unix_micros("ingested_ts")).alias("age"), "name")).alias("newest"),
    )
    listed = store(listed, "player-months")
    span = listed.agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months"))
    named = teams.select("team_id", "team_name", "league")
    return {
        FACTS: listed.select("month", "team_id", "player_id", *figures),
        "dim_team": named.join(listed.select("team_id").distinct(), "team_id", "full"),
        "dim_player": listed.groupBy("player_id").agg(F.min("newest")["name"].alias("player_name")),
        "dim_month": span.select(F.explode("months").alias("month")).select(
            "month", F.year("month").alias("year"), F.month("month").alias("month_of_year")
        ),
    }


def check_star(tables: dict[str, DataFrame]) -> None:
    """Raise an error if a dimension repeats a key or a fact misses its row in one."""
    for name, key in DIMENSIONS.items():
        if not tables[name].groupBy(key).count().where("count > 1").isEmpty():
            raise ValueError(f"{name} repeats values of {key}")
        if not tables[FACTS].join(tables[name], key, "left_anti").isEmpty():
            raise ValueError(f"{FACTS} has values of {key} that {name} lacks")


def dashboard_star_schema(spark: SparkSession, tables_dir: str, database: str = f"{defaults.DATABASE}_dashboard") -> DataFrame:
    """Store and check the star schema, point the tables of ``database`` at it, and return every fact with
    the attributes that its keys find in the dimensions."""
    root = new_work_dir(spark, "dashboard")
    built = star_tables(read_table(spark, tables_dir, "squad_snapshots"), read_table(spark, tables_dir, "teams"))
    for name, rows in built.items():
        write_layer(rows, f"{root}/{name}")
    tables = {name: read_layer(spark, f"{root}/{name}") for name in built}
    check_star(tables)
    ensure_database(spark, database, f"{shared_root(spark)}/squadlake/databases/{database}.db")
    for name, table in tables.items():
        register_table(spark, f"`{database}`.`{name}`", f"{root}/{name}", schema=table.schema)
    facts = tables[FACTS]
    for name, key in DIMENSIONS.items():
        facts = facts.join(tables[name], key)
    return facts.select(
        "month", "team_id", "player_id", "team_name", "league", "player_name", "goals", "assists", "appearances",
        "transfer_value_eur", market_tier("transfer_value_eur").alias("market_tier"),
    )


# DuckDB SQL stating the expected result (raw tables as views under their names); the tests compare with it.
DASHBOARD_STAR_SCHEMA_SQL = r"""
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
g AS (SELECT team_id, month, ts, unnest(squad) AS g FROM n WHERE place = 1),
m AS (SELECT team_id, month, ts, unnest(g.members) AS m FROM g),
c AS (
  SELECT month, team_id, ts, m.id::INT AS player_id, m.name AS name, m.stats AS s FROM m
  WHERE m.id BETWEEN -2147483648 AND 2147483647 AND m.name IS NOT NULL AND m.stats.goals >= 0 AND m.stats.appearances >= 0),
p AS (SELECT player_id, first(name ORDER BY ts DESC, name) AS player_name FROM c GROUP BY player_id),
f AS (
  SELECT month, team_id, player_id, max(s.goals)::INT AS goals, max(s.assists)::INT AS assists,
         max(s.appearances)::INT AS appearances, max(coalesce(s.transfer_value, 0.0)) AS v
  FROM c GROUP BY ALL)
SELECT month, team_id, player_id, team_name, league, player_name, goals, assists, appearances, v AS transfer_value_eur,
       CASE WHEN v >= 100000000 THEN 'Classe Mondiale' WHEN v >= 50000000 THEN 'Haut Niveau'
            WHEN v >= 10000000 THEN 'Standard' ELSE 'Rotation' END AS market_tier
FROM f JOIN p USING (player_id) LEFT JOIN teams USING (team_id)
"""
