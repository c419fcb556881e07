"""Scouting: similar but cheaper players of other teams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlake.operators import scoring
from squadlake.operators.snapshots import latest_documents
from squadlake.plans import defaults
from squadlake.plans.layers import silver_from_snapshots
from squadlake.session import read_table, store

PLAYER = ["team_id", "player_id"]


def squad_players(snapshots: DataFrame) -> DataFrame:
    """Each player of the newest squads once for each team, with value, folded position group, and goals (x)
    and assists (y) per game in hundredths. Players without group, assists or value are left out."""
    rows = scoring.add_metrics(silver_from_snapshots(latest_documents(snapshots), defaults.RUN_TIME))
    rows = rows.where("position_group is not null and assists is not null and transfer_value_eur > 0")
    hundredths = lambda rate: F.round(F.col(rate) * 100).cast("long")
    first = F.min(
        F.struct(
            "position_group",
            *[(-F.col(c)).alias(c) for c in ("goals", "appearances", "assists", "transfer_value_eur")],
            hundredths("goals_per_game").alias("x"),
            hundredths("assists_per_game").alias("y"),
        )
    )
    return rows.groupBy(*PLAYER).agg(first.alias("p")).select(
        *PLAYER,
        F.lower(F.regexp_replace("p.position_group", r"^\s+|\s+$", "")).alias("role"),
        (-F.col("p.transfer_value_eur")).alias("value"),
        "p.x",
        "p.y",
    )


def cheapest_of_each_rate(players: DataFrame, k: int) -> DataFrame:
    """The players that can be among anyone's first ``k`` candidates.

    Players of one role with the same rates are equally similar to anyone, so the cheapest come first. A search
    leaves out one team and one player: k + 1 of each, and 3k + 2 in all, leave k whichever these are.
    """
    rates = ["role", "x", "y"]
    for keys, n in ((["team_id"], k + 1), (["player_id"], k + 1), ([], 3 * k + 2)):
        cheapest = Window.partitionBy(*rates, *keys).orderBy("value", "player_id", "team_id")
        players = players.withColumn("_n", F.row_number().over(cheapest)).where(F.col("_n") <= n).drop("_n")
    return players


def similar_cheaper(players: DataFrame, k: int = 5, reach: int = 4, growth: int = 8) -> DataFrame:
    """The first ``k`` cheaper players of the same role in other teams, by difference in rates, then value and ids.

    Rates are laid out in squares with sides of ``reach``. A player is compared with the candidates of the
    squares around its own, which hold all that differ by ``reach`` or less. Who finds fewer than ``k`` of those
    searches again in squares ``growth`` times as wide, until they hold all rates.
    """
    players = store(players, "squad-players")
    offered = store(
        cheapest_of_each_rate(players, k).select(
            "role", F.col("team_id").alias("candidate_team_id"), F.col("player_id").alias("candidate_id"),
            F.col("value").alias("candidate_value"), F.col("x").alias("cx"), F.col("y").alias("cy"),
        ),
        "candidates",
    )
    # The cheapest of a role have no candidates at any distance.
    searching = players.join(players.groupBy("role").agg(F.min("value").alias("least")), "role").where("value > least").drop("least")
    widest = players.agg(F.max("x") - F.min("x") + F.max("y") - F.min("y")).collect()[0][0] or 0
    order = ["difference", "candidate_value", "candidate_id", "candidate_team_id"]
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    found = []
    while True:
        square = lambda c: F.floor(F.col(c) / reach)
        near = offered.withColumn("sx", F.explode(F.transform(around, lambda i: square("cx") + i)))
        near = near.withColumn("sy", F.explode(F.transform(around, lambda i: square("cy") + i)))
        pairs = searching.withColumns({"sx": square("x"), "sy": square("y")}).join(near, ["role", "sx", "sy"]).where(
            "candidate_value < value and candidate_team_id != team_id and candidate_id != player_id"
        ).withColumn("difference", F.abs(F.col("x") - F.col("cx")) + F.abs(F.col("y") - F.col("cy")))
        place = F.row_number().over(Window.partitionBy(*PLAYER).orderBy(*order))
        nearest = store(pairs.withColumn("pos", place).where(F.col("pos") <= k).select(*PLAYER, "pos", *order), "nearest")
        if reach >= widest:
            found.append(nearest)
            return reduce(DataFrame.unionByName, found).withColumn("difference", F.col("difference") / 100)
        settled = nearest.where((F.col("pos") == k) & (F.col("difference") <= reach)).select(*PLAYER)
        found.append(nearest.join(settled, PLAYER, "left_semi"))
        searching = store(searching.join(settled, PLAYER, "left_anti"), "searching")
        reach *= growth


def replacement_candidates(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each player of a newest squad the ``k`` most similar cheaper players of other teams."""
    players = squad_players(read_table(spark, tables_dir, "squad_snapshots"))
    return similar_cheaper(players, k).select(
        *PLAYER, "pos", "candidate_team_id", "candidate_id", "difference", "candidate_value"
    )


# DuckDB SQL stating the result of similar_cheaper by comparing all players, given as the view players.
SIMILAR_CHEAPER_SQL = """
SELECT a.team_id, a.player_id,
       (row_number() OVER (PARTITION BY a.team_id, a.player_id
                           ORDER BY abs(a.x - b.x) + abs(a.y - b.y), b.value, b.player_id, b.team_id))::INT AS pos,
       b.team_id AS candidate_team_id, b.player_id AS candidate_id,
       (abs(a.x - b.x) + abs(a.y - b.y)) / 100 AS difference, b.value AS candidate_value
FROM players AS a JOIN players AS b
  ON a.role = b.role AND b.value < a.value AND a.team_id != b.team_id AND a.player_id != b.player_id
QUALIFY pos <= 5
"""
