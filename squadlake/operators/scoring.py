"""Gold metrics: score, per-game rates, market tier and dense ranks.

The global rank never sends the whole table through one task. Spark plans an unpartitioned window as
``Exchange SinglePartition``, so :func:`global_dense_rank` instead deals the *distinct* scores out in
ranges, ranks each range by itself, adds how many scores the ranges before it hold, and joins the ranks
back. The ranges are stored, so Spark knows their size: it broadcasts a small set of scores and leaves the
large table in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlake.functions.metrics import market_tier, per_game, performance_score
from squadlake.session import store

# Gold columns, in order.
GOLD_COLUMNS = (
    "player_id",
    "name",
    "age",
    "nationality",
    "position",
    "position_group",
    "goals",
    "assists",
    "appearances",
    "transfer_value_eur",
    "performance_score",
    "goals_per_game",
    "assists_per_game",
    "performance_rank",
    "market_tier",
    "processed_at",
    "team_id",
)


def add_metrics(silver: DataFrame) -> DataFrame:
    """Add ``performance_score``, ``goals_per_game``, ``assists_per_game`` and ``market_tier``."""
    return (
        silver.withColumn("performance_score", performance_score("goals", "assists"))
        .withColumn("goals_per_game", per_game("goals", "appearances"))
        .withColumn("assists_per_game", per_game("assists", "appearances"))
        .withColumn("market_tier", market_tier("transfer_value_eur"))
    )


def global_dense_rank(df: DataFrame, score: str = "performance_score", name: str = "performance_rank") -> DataFrame:
    """Dense rank of ``score`` over all rows, highest first, NULL scores last sharing one rank.

    No task ranks more than one range of the distinct scores; only the sizes of the ranges meet on the driver.
    """
    highest_first = F.desc_nulls_last("_score")
    scores = df.select(F.col(score).alias("_score")).distinct().repartitionByRange(highest_first)
    scores = store(scores.withColumn("_range", F.spark_partition_id()), "score-ranges")
    # One small row for each range, of which there are as many as shuffle partitions at most.
    sizes = dict(map(tuple, scores.groupBy("_range").count().collect()))
    before = F.array(*[F.lit(sum(n for r, n in sizes.items() if r < i)) for i in range(max(sizes, default=0) + 1)])
    place = F.row_number().over(Window.partitionBy("_range").orderBy(highest_first))
    ranked = scores.select("_score", (F.get(before, F.col("_range")) + place).cast("int").alias(name))
    return df.join(ranked, df[score].eqNullSafe(ranked["_score"])).drop("_score")


def dense_rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    score: str = "performance_score",
    name: str = "team_rank",
) -> DataFrame:
    """Dense rank of ``score`` within each partition (one squad document), NULL scores last.

    NULL keys equal each other, so all documents without an envelope form one partition. Windows hold
    distinct scores only, and rows meet their rank by partition and score: such a partition stays spread.
    """
    columns = [*partition_by, score]
    scores = df.select(*[F.col(c).alias(f"_{c}") for c in columns]).distinct()
    w = Window.partitionBy(*[f"_{c}" for c in partition_by]).orderBy(F.desc_nulls_last(f"_{score}"))
    ranked = scores.withColumn(name, F.dense_rank().over(w))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return df.join(ranked, same).drop(*[f"_{c}" for c in columns])


def to_gold(silver: DataFrame) -> DataFrame:
    """Silver rows -> Gold rows in Gold column order (score, rates, global rank, tier)."""
    return global_dense_rank(add_metrics(silver)).select(*GOLD_COLUMNS)


def top_by_score(gold: DataFrame, k: int = 10, columns: Sequence[str] | None = None) -> DataFrame:
    """First ``k`` rows by score (NULL last), ties broken by player_id, name, group, goals, assists and
    tier. Sort plus limit plans as a per-partition top-k (``TakeOrderedAndProject``)."""
    cols = list(columns or ("name", "position_group", "goals", "assists", "performance_score", "market_tier"))
    order = [
        F.desc_nulls_last("performance_score"),
        F.asc_nulls_first("player_id"),
        F.asc_nulls_first("name"),
        F.asc_nulls_first("position_group"),
        F.asc_nulls_first("goals"),
        F.asc_nulls_first("assists"),
        F.asc_nulls_first("market_tier"),
    ]
    return gold.orderBy(*order).limit(k).select(*cols)


def group_summary(gold: DataFrame, by: str = "position_group") -> DataFrame:
    """Per group: members counted, total goals, total assists and the average value (0 decimals)."""
    return (
        gold.groupBy(by)
        .agg(
            F.count("player_id").alias("nb_joueurs"),
            F.sum("goals").cast("bigint").alias("total_buts"),
            F.sum("assists").cast("bigint").alias("total_passes"),
            F.round(F.avg("transfer_value_eur"), 0).alias("valeur_moy_eur"),
        )
        .orderBy(F.asc_nulls_first(by))
    )
