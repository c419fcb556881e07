"""Erasing players from the stored layers, as data protection asks."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.functions.times import parse_iso_utc, run_time
from squadlake.operators import flatten
from squadlake.operators.snapshots import with_place
from squadlake.plans import defaults
from squadlake.plans.layers import LayerResult, build_gold, build_silver
from squadlake.session import new_work_dir, read_table, store
from squadlake.sources.layers import read_layer, write_layer

log = logging.getLogger(__name__)


def _listed(documents: DataFrame, *keep: str) -> DataFrame:
    """The id of every squad entry, NULL ids included."""
    groups = flatten.unnest_groups(documents, keep)
    return groups.select(*keep, F.explode("members").alias("m")).select(*keep, F.col("m.id").alias("id"))


def current_players(snapshots: DataFrame) -> DataFrame:
    """Ids that a team's newest squad lists, in any group and whether or not cleaning keeps the entry.

    Documents without members don't count as squads; of several squads of the newest time, all count.
    """
    timed = flatten.with_envelope(snapshots).withColumn("at", parse_iso_utc("ingested_at")).where("team_id is not null and at is not null")
    last_listed = store(_listed(timed, "team_id", "at").groupBy("team_id", "id").agg(F.max("at").alias("at")), "last-listed")
    newest = last_listed.groupBy("team_id").agg(F.max("at").alias("at"))
    return last_listed.join(newest, ["team_id", "at"]).where("id is not null").select("id").distinct()


def without_former_players(snapshots: DataFrame) -> tuple[DataFrame, int]:
    """The raw documents without the entries of former players, and the number of players erased.

    All else stays as it is: documents and groups left empty, entries without an id, and copies. Each document
    meets only the ids that leave it.
    """
    placed = with_place(snapshots)
    listed = _listed(placed, "_place").where("id is not null")
    former = listed.join(current_players(snapshots), "id", "left_anti")
    n_players = former.select("id").distinct().count()
    leaving = former.groupBy("_place").agg(F.collect_set("id").alias("_leaving"))

    def remaining(group):
        stays = lambda member: member["id"].isNull() | ~F.array_contains("_leaving", member["id"])
        return group.withField("members", F.filter(group["members"], stays))

    squad = F.transform("response.list.squad", remaining)
    response = F.when(F.col("_leaving").isNull(), F.col("response")).otherwise(F.col("response").withField("list.squad", squad))
    return placed.join(leaving, "_place", "left").withColumn("response", response).select(snapshots.columns), n_players


def _store_layers(spark: SparkSession, snapshots: DataFrame, root: str, at: _dt.datetime) -> LayerResult:
    """Store raw layer, Silver and Gold below ``root``; returns Gold."""
    write_layer(snapshots, f"{root}/bronze")
    silver = build_silver(spark, read_layer(spark, f"{root}/bronze"), f"{root}/silver", at)
    return build_gold(spark, silver.table, f"{root}/gold")


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def erase_former_players(spark: SparkSession, tables_dir: str, at: _dt.datetime = defaults.RUN_TIME) -> DataFrame:
    """Store the layers, then replace them by ones without the players that no team's newest squad lists.

    The layers are rebuilt from the remaining raw documents, so ranks close up. The first version is deleted
    once the second is complete; both were made by this run. Returns the remaining Gold rows.
    """
    before, after = new_work_dir(spark, "layers"), new_work_dir(spark, "layers")
    _store_layers(spark, read_table(spark, tables_dir, "squad_snapshots"), before, run_time(at))
    remaining, n_players = without_former_players(read_layer(spark, f"{before}/bronze"))
    gold = _store_layers(spark, remaining, after, run_time(at))
    _delete(spark, before)
    log.warning("erased %d players from %s", n_players, after)
    return gold.table.select(
        "player_id", "name", "position_group", "performance_score", "performance_rank", "market_tier", "team_id"
    )


# DuckDB SQL stating the expected result (raw tables as views under their names); the tests compare with it.
REMAINING_PLAYERS_SQL = r"""
WITH d AS (
  SELECT _ingestion_metadata.team_id AS team_id, response.list.squad AS squad,
         CASE WHEN regexp_matches(_ingestion_metadata.ingested_at,
                                  '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)$')
              THEN try_cast(replace(replace(_ingestion_metadata.ingested_at, 'Z', ''), '+00:00', '') AS TIMESTAMP)
         END AS ts
  FROM squad_snapshots),
g AS (SELECT team_id, ts, unnest(squad) AS g FROM d),
m AS (SELECT team_id, ts, g.type AS position_group, unnest(g.members) AS m FROM g),
newest AS (SELECT team_id, max(ts) AS ts FROM m WHERE team_id IS NOT NULL GROUP BY team_id),
current AS (SELECT DISTINCT m.id AS id FROM m JOIN newest USING (team_id, ts)),
c AS (
  SELECT m.id::INT AS player_id, m.name AS name, position_group, (m.stats.goals + m.stats.assists)::INT AS performance_score,
         coalesce(m.stats.transfer_value, 0.0) AS v, team_id
  FROM m WHERE m.id IN (SELECT id FROM current WHERE id IS NOT NULL)
    AND m.id BETWEEN -2147483648 AND 2147483647 AND m.name IS NOT NULL AND m.stats.goals >= 0 AND m.stats.appearances >= 0)
SELECT player_id, name, position_group, performance_score,
       (dense_rank() OVER (ORDER BY performance_score DESC NULLS LAST))::INT AS performance_rank,
       CASE WHEN v >= 100000000 THEN 'Classe Mondiale' WHEN v >= 50000000 THEN 'Haut Niveau'
            WHEN v >= 10000000 THEN 'Standard' ELSE 'Rotation' END AS market_tier, team_id
FROM c
"""
