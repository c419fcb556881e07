"""Learned models over member rows: performance profiles, market value and role."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.operators import scoring
from squadlake.operators.learning import assemble, index_labels, kmeans_profiles
from squadlake.plans import defaults
from squadlake.plans.history import timed_silver
from squadlake.plans.layers import scored_rows, silver_from_snapshots
from squadlake.operators.snapshots import latest_documents
from squadlake.session import read_table, store

# The four playing groups a role model predicts (folded labels).
ROLES = ("goalkeepers", "defenders", "midfielders", "forwards")

# Market values up to here are known to the forecast; later ones judge it.
FORECAST_FROM = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)


def _is_test(player_id: str = "player_id") -> F.Column:
    """Held-out rule: players whose id is divisible by 5 form the test set."""
    return (F.col(player_id) % 5) == 0


def _latest_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_from_snapshots(latest_documents(read_table(spark, tables_dir, "squad_snapshots")), defaults.RUN_TIME)


def player_kmeans_clusters(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """k performance profiles of Gold rows by goals and assists per game."""
    points = scored_rows(spark, tables_dir).filter(
        F.col("goals_per_game").isNotNull() & F.col("assists_per_game").isNotNull()
    ).select(F.col("goals_per_game").alias("goals"), F.col("assists_per_game").alias("assists"))
    return kmeans_profiles(points, ["goals", "assists"], k=k, seed=seed).select(
        "cluster", "n_rows", "center_goals", "center_assists", "sse"
    )


def _fold(col: str) -> F.Column:
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def transfer_value_model(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A random forest on log market value from age, output and folded position group;
    predictions for the held-out players."""
    rows = _latest_silver(spark, tables_dir).filter(
        (F.col("transfer_value_eur") > 0) & F.col("age").isNotNull()
    ).select(
        "team_id",
        "player_id",
        "position_group",
        F.col("age").cast("double").alias("age"),
        F.col("goals").cast("double").alias("goals"),
        F.coalesce(F.col("assists"), F.lit(0)).cast("double").alias("assists"),
        F.col("appearances").cast("double").alias("appearances"),
        F.coalesce(_fold("position_group"), F.lit("")).alias("group_folded"),
        F.col("transfer_value_eur").alias("actual"),
        F.log("transfer_value_eur").alias("log_value"),
    )
    indexed, groups = index_labels(rows, "group_folded", "group_idx")
    data = store(assemble(indexed, ["age", "goals", "assists", "appearances", "group_idx"]), "value-model-rows")
    train = data.filter(~_is_test())
    model = RandomForestRegressor(
        featuresCol="_features", labelCol="log_value", numTrees=80, maxDepth=6, minInstancesPerNode=5,
        maxBins=max(32, len(groups)), seed=seed
    ).fit(train)
    scored = model.transform(data.filter(_is_test()))
    return scored.select(
        "team_id", "player_id", "position_group", "actual", F.exp("prediction").alias("predicted")
    )


def player_role_classifier(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Random forest telling a member's position group from scoring rates, appearances and age;
    predictions for the held-out players."""
    rows = scoring.add_metrics(_latest_silver(spark, tables_dir)).withColumn("actual", _fold("position_group"))
    rows = rows.filter(F.col("actual").isin(*ROLES)).select(
        "team_id",
        "player_id",
        "actual",
        F.col("goals_per_game").alias("gpg"),
        F.coalesce(F.col("assists_per_game"), F.lit(0.0)).alias("apg"),
        F.col("appearances").cast("double").alias("apps"),
        F.coalesce(F.col("age").cast("double"), F.lit(-1.0)).alias("age"),
    )
    indexed, labels = index_labels(rows, "actual", "_label")
    data = store(assemble(indexed, ["gpg", "apg", "apps", "age"]), "role-model-rows")
    model = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", numTrees=60, maxDepth=8, seed=seed
    ).fit(data.filter(~_is_test()))
    scored = model.transform(data.filter(_is_test()))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select("team_id", "player_id", "actual", names[F.col("prediction").cast("int")].alias("predicted"))


def value_forecast(spark: SparkSession, tables_dir: str, cutoff: _dt.datetime = FORECAST_FROM) -> DataFrame:
    """Each player's market value at the latest known time, forecast from the values before ``cutoff``.

    A player's value is taken to go on growing or falling at its own steady rate: the slope of a straight line
    through the logarithms of its earlier values, carried on from the last of them. Repeated documents count once.
    """
    values = timed_silver(spark, tables_dir).where("transfer_value_eur > 0").groupBy("team_id", "player_id", "ingested_ts").agg(
        F.max("transfer_value_eur").alias("value")
    )
    known = F.col("ingested_ts") < F.lit(cutoff)
    days = lambda at: (F.unix_micros(at) - F.unix_micros(F.lit(cutoff))) / 86_400_000_000
    courses = values.groupBy("team_id", "player_id").agg(
        F.max(F.when(known, F.struct("ingested_ts", "value"))).alias("last"),
        F.max(F.when(~known, F.struct("ingested_ts", "value"))).alias("target"),
        # NULL for a single value, which then stays as it is.
        F.regr_slope(F.when(known, F.log("value")), F.when(known, days("ingested_ts"))).alias("rate"),
    )
    ahead = days("target.ingested_ts") - days("last.ingested_ts")
    return courses.where("last is not null and target is not null").select(
        "team_id",
        "player_id",
        F.col("last.value").alias("last_value"),
        F.col("target.ingested_ts").alias("target_ts"),
        F.col("target.value").alias("actual"),
        (F.col("last.value") * F.exp(F.coalesce("rate", F.lit(0.0)) * ahead)).alias("predicted"),
    )
