"""Raw (Bronze), Silver and Gold layer jobs and the reports on Gold.

Each stage reads the stored output of the stage before it, so a failure or a lost executor only
reruns one stage, and every stored layer is a lineage cut.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadlake.functions.times import run_time
from squadlake.operators import flatten, scoring
from squadlake.operators.documents import document_summary, object_documents, unparsable_documents
from squadlake.plans import defaults
from squadlake.session import new_work_dir, read_table, shared_root
from squadlake.sources.layers import ensure_database, read_layer, register_table, write_layer

log = logging.getLogger(__name__)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("position_group", T.StringType()),
        T.StructField("goals", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("appearances", T.IntegerType()),
        T.StructField("transfer_value_eur", T.DoubleType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("team_id", T.LongType()),
    ]
)

# Gold is partitioned on a copy of position_group, so the stored value itself (including '' or a
# padded label) is read back exactly, while each group still has its own folder.
GROUP_FOLDER = "group_folder"

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("position_group", T.StringType()),
        T.StructField("goals", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("appearances", T.IntegerType()),
        T.StructField("transfer_value_eur", T.DoubleType()),
        T.StructField("performance_score", T.IntegerType()),
        T.StructField("goals_per_game", T.DoubleType()),
        T.StructField("assists_per_game", T.DoubleType()),
        T.StructField("performance_rank", T.IntegerType()),
        T.StructField("market_tier", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("team_id", T.LongType()),
        T.StructField(GROUP_FOLDER, T.StringType()),
    ]
)

GOLD_COLUMNS = list(scoring.GOLD_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Building blocks (DataFrame -> DataFrame)


def silver_from_snapshots(snapshots: DataFrame, at: _dt.datetime) -> DataFrame:
    """Nested raw layer -> Silver rows."""
    members = flatten.unnest_members(flatten.with_envelope(snapshots))
    return flatten.to_silver(members, at)


def silver_from_documents(docs: DataFrame, at: _dt.datetime, doc_col: str = "doc", keep: Sequence[str] = ()) -> DataFrame:
    """Parsed JSON documents -> Silver rows, reading member numbers leniently."""
    members = flatten.unnest_variant_members(docs, doc_col, keep)
    return flatten.to_silver(members, at, extra=keep)


def bronze_rows(landed: DataFrame) -> DataFrame:
    """Landed files -> raw-layer rows: path, the summary columns and the full document as Variant."""
    docs = object_documents(landed.select("path", "body"))
    return docs.select("path", document_summary("doc").alias("_s"), "doc").select(
        "path",
        "_s.team_id",
        "_s.ingested_at",
        "_s.status",
        "_s.n_groups",
        "_s.n_members",
        "doc",
    )


BRONZE_COLUMNS = ["path", "team_id", "ingested_at", "status", "n_groups", "n_members"]


# ---------------------------------------------------------------------------------------------
# Layer jobs (read stored input, write stored output)


@dataclass
class LayerResult:
    """A stored layer: its location, a reader over it, its row count and named reports on it."""

    path: str
    table: DataFrame
    n_rows: int
    reports: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self):
        log.info("stored %d rows in %s", self.n_rows, self.path)


def _count_while_writing(df: DataFrame, name: str) -> tuple[DataFrame, object]:
    from pyspark.sql import Observation

    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n_rows")), obs


def build_silver(spark: SparkSession, snapshots: DataFrame, path: str, at: _dt.datetime) -> LayerResult:
    """Write Silver from the nested raw layer and count the rows while writing."""
    return store_silver(spark, silver_from_snapshots(snapshots, at), path)


def store_silver(spark: SparkSession, rows: DataFrame, path: str) -> LayerResult:
    """Write Silver rows and count them while writing."""
    observed, obs = _count_while_writing(rows, "silver")
    write_layer(observed, path)
    return LayerResult(path, read_layer(spark, path, schema=SILVER_SCHEMA), obs.get["n_rows"])


def build_gold(spark: SparkSession, silver: DataFrame, path: str) -> LayerResult:
    """Write Gold from stored Silver, one folder per position_group value; reports the ten best
    performers and the position groups."""
    gold = scoring.to_gold(silver).withColumn(GROUP_FOLDER, F.col("position_group"))
    observed, obs = _count_while_writing(gold, "gold")
    write_layer(observed, path, partition_by=[GROUP_FOLDER])
    table = read_gold(spark, path)
    reports = {"top_performers": scoring.top_by_score(table), "position_group_summary": scoring.group_summary(table)}
    return LayerResult(path, table, obs.get["n_rows"], reports)


def read_gold(spark: SparkSession, path: str, groups: Sequence[str | None] | None = None) -> DataFrame:
    """Read Gold in its column order. With ``groups``, only those folders are listed and read
    (partition pruning) and values are matched exactly; ``None`` in ``groups`` asks for NULL."""
    df = read_layer(spark, path, schema=GOLD_SCHEMA)
    if groups is not None:
        values = [g for g in groups if g is not None]
        folder = F.col(GROUP_FOLDER).isin(values) if values else F.lit(False)
        exact = F.col("position_group").isin(values) if values else F.lit(False)
        if any(g is None for g in groups) or "" in values:
            # NULL and '' share the default partition folder.
            folder = folder | F.col(GROUP_FOLDER).isNull()
        if any(g is None for g in groups):
            exact = exact | F.col("position_group").isNull()
        df = df.filter(folder).filter(exact)
    return df.select(*GOLD_COLUMNS)


def build_bronze(spark: SparkSession, landed: DataFrame, path: str, rejects_path: str | None = None) -> LayerResult:
    """Write the raw layer from landed files: one row per file holding one JSON object, nesting kept
    as Variant. Files that do not parse are written apart with their paths when ``rejects_path`` is
    given."""
    observed, obs = _count_while_writing(bronze_rows(landed), "bronze")
    write_layer(observed, path)
    if rejects_path is not None:
        write_layer(unparsable_documents(landed.select("path", "body")).select("path"), rejects_path)
    return LayerResult(path, read_layer(spark, path), obs.get["n_rows"])


# ---------------------------------------------------------------------------------------------
# Named queries


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "squad_snapshots")


def silver_players(spark: SparkSession, tables_dir: str, at: _dt.datetime = defaults.RUN_TIME) -> DataFrame:
    """Flatten and clean the raw nested layer into stored Silver; returns the stored rows."""
    result = build_silver(spark, _snapshots(spark, tables_dir), new_work_dir(spark, "silver"), run_time(at))
    return result.table


def silver_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A few rows of stored Silver, for a quick look."""
    return silver_players(spark, tables_dir).limit(n)


def gold_players(spark: SparkSession, tables_dir: str, at: _dt.datetime = defaults.RUN_TIME) -> DataFrame:
    """Score, rate, rank and tier Silver rows into stored Gold, partitioned by position group."""
    return build_layers(spark, tables_dir, at)["gold"].table


def build_layers(spark: SparkSession, tables_dir: str, at: _dt.datetime = defaults.RUN_TIME) -> dict[str, LayerResult]:
    """Silver then Gold from squad_snapshots, each stage from the stored one before."""
    silver = build_silver(spark, _snapshots(spark, tables_dir), new_work_dir(spark, "silver"), run_time(at))
    gold = build_gold(spark, silver.table, new_work_dir(spark, "gold"))
    return {"silver": silver, "gold": gold}


def gold_rows(spark: SparkSession, tables_dir: str, at: _dt.datetime = defaults.RUN_TIME) -> DataFrame:
    """Gold rows computed without storing (for reports that need no stored layer)."""
    return scoring.to_gold(silver_from_snapshots(_snapshots(spark, tables_dir), run_time(at)))


def scored_rows(spark: SparkSession, tables_dir: str, at: _dt.datetime = defaults.RUN_TIME) -> DataFrame:
    """Gold rows without their rank, which costs a second pass, for reports that don't show it."""
    return scoring.add_metrics(silver_from_snapshots(_snapshots(spark, tables_dir), run_time(at)))


def top_performers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best performers by score from Gold."""
    return scoring.top_by_score(scored_rows(spark, tables_dir), k)


def position_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, goals, assists and average value per position group of Gold."""
    return scoring.group_summary(scored_rows(spark, tables_dir))


def gold_partition_scan(
    spark: SparkSession, tables_dir: str, groups: Sequence[str | None] = ("Forwards",)
) -> DataFrame:
    """Store Gold, then read back only the folders of the requested position groups."""
    gold = build_layers(spark, tables_dir)["gold"]
    return read_gold(spark, gold.path, groups)


def quarantine_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member rows that cleaning drops, with the first rule each breaks; stored apart from Silver."""
    members = flatten.unnest_members(flatten.with_envelope(_snapshots(spark, tables_dir)))
    rejected = flatten.quarantined_members(members).select(
        "team_id", "raw_id", "name", "position_group", "reason"
    )
    path = new_work_dir(spark, "quarantine_members")
    write_layer(rejected, path)
    return read_layer(spark, path)


def rank_per_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of score within each squad document (team_id, ingested_at)."""
    snapshots = _snapshots(spark, tables_dir)
    members = flatten.unnest_members(flatten.with_envelope(snapshots))
    silver = flatten.to_silver(members, run_time(defaults.RUN_TIME), extra=["ingested_at"])
    scored = scoring.add_metrics(silver)
    ranked = scoring.dense_rank_within(scored, ["team_id", "ingested_at"])
    return ranked.select(
        "team_id", "ingested_at", "player_id", "name", "position_group", "performance_score", "team_rank"
    )


def publish_layers(
    spark: SparkSession,
    paths: dict[str, str],
    database: str = defaults.DATABASE,
    tables: dict[str, str] | None = None,
) -> DataFrame:
    """Register the stored layers in ``database`` (created if absent) and count each through SQL. Tables
    that show an earlier version of a layer are pointed at the new one."""
    tables = tables or defaults.TABLES
    ensure_database(spark, database, f"{shared_root(spark)}/squadlake/databases/{database}.db")
    for layer, path in paths.items():
        name = f"`{database}`.`{tables[layer]}`"
        if layer == "gold":
            register_table(spark, name, path, schema=GOLD_SCHEMA, partition_by=[GROUP_FOLDER])
        elif layer == "silver":
            register_table(spark, name, path, schema=SILVER_SCHEMA)
        else:
            register_table(spark, name, path, schema=spark.read.parquet(path).schema)
    counts = [
        spark.sql(f"SELECT '{layer}' AS layer, count(*) AS n_rows FROM `{database}`.`{tables[layer]}`")
        for layer in paths
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_catalog(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Store raw, Silver and Gold from squad_snapshots and register them in a database."""
    snapshots = _snapshots(spark, tables_dir)
    bronze_path = new_work_dir(spark, "bronze")
    write_layer(snapshots, bronze_path)
    layers = build_layers(spark, tables_dir)
    paths = {"bronze": bronze_path, "silver": layers["silver"].path, "gold": layers["gold"].path}
    db = database or f"{defaults.DATABASE}_{bronze_path.rsplit('-', 1)[-1]}"
    counted = publish_layers(spark, paths, db)
    # Counting is an action on the catalog; store the small result so it does not depend on the
    # registration state at collection time.
    return spark.createDataFrame(counted.collect(), "layer string, n_rows bigint")


def sql_leaderboard(spark: SparkSession, tables_dir: str, k: int = 15, database: str | None = None) -> DataFrame:
    """The published leaderboard query: the first k Gold rows by rank, through the SQL catalog."""
    layers = build_layers(spark, tables_dir)
    db = database or f"{defaults.DATABASE}_{layers['gold'].path.rsplit('-', 1)[-1]}"
    publish_layers(spark, {"gold": layers["gold"].path}, db)
    return spark.sql(
        f"""
        SELECT name, position_group, goals, assists, performance_score, market_tier
        FROM `{db}`.`{defaults.TABLES['gold']}`
        ORDER BY performance_rank ASC, player_id ASC NULLS FIRST, name ASC NULLS FIRST,
                 position_group ASC NULLS FIRST, goals ASC NULLS FIRST, assists ASC NULLS FIRST,
                 market_tier ASC NULLS FIRST
        LIMIT {int(k)}
        """
    )


def bronze_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the raw layer from landed files and store it; unparsable files are set aside."""
    landed = read_table(spark, tables_dir, "landed_files")
    result = build_bronze(spark, landed, new_work_dir(spark, "bronze"), new_work_dir(spark, "bronze_rejects"))
    return result.table.select(*BRONZE_COLUMNS)


def silver_with_lineage(spark: SparkSession, tables_dir: str, at: _dt.datetime = defaults.RUN_TIME) -> DataFrame:
    """Silver rows from landed files, each with the path of the file it came from."""
    landed = read_table(spark, tables_dir, "landed_files")
    docs = object_documents(landed.select(F.col("path").alias("source_path"), "body"))
    return silver_from_documents(docs, run_time(at), keep=["source_path"])


def store_layers(spark: SparkSession, landed: DataFrame, root: str, at: _dt.datetime) -> dict[str, LayerResult]:
    """Raw layer, Silver and Gold of landed files below ``root``, each from the stored previous layer."""
    bronze = build_bronze(spark, landed, f"{root}/bronze", f"{root}/bronze_rejects")
    silver = store_silver(spark, silver_from_documents(bronze.table, at), f"{root}/silver")
    return {"bronze": bronze, "silver": silver, "gold": build_gold(spark, silver.table, f"{root}/gold")}


def run_full_refresh(
    spark: SparkSession,
    landed: DataFrame,
    root: str,
    at: _dt.datetime,
    database: str,
) -> DataFrame:
    """Raw layer, Silver and Gold in order, each from the stored previous layer, then registration.

    Each run stores a new version below ``root``, and the tables of ``database`` then show that version
    only. Readers never see a half-written layer; earlier versions stay until someone deletes them.
    """
    version = f"{root.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    stored = store_layers(spark, landed, version, at)
    return publish_layers(spark, {name: layer.path for name, layer in stored.items()}, database)


def full_refresh(spark: SparkSession, tables_dir: str, at: _dt.datetime = defaults.RUN_TIME) -> DataFrame:
    """The whole chain from landed files to registered tables; row counts per layer."""
    landed = read_table(spark, tables_dir, "landed_files")
    root = new_work_dir(spark, "full_refresh")
    database = f"{defaults.DATABASE}_{root.rsplit('-', 1)[-1]}"
    counts = run_full_refresh(spark, landed, root, run_time(at), database).collect()
    return spark.createDataFrame(counts, "layer string, n_rows bigint")


# DuckDB SQL stating the expected result (raw tables as views under their names); the tests compare with it.
# Top ten members of Gold by score (Silver rules applied to the nested raw layer).
TOP_PERFORMERS_SQL = r"""
WITH g AS (SELECT unnest(response.list.squad) AS g, _ingestion_metadata AS env FROM squad_snapshots),
m AS (SELECT g.type AS position_group, unnest(g.members) AS m FROM g),
s AS (
  SELECT CASE WHEN m.id BETWEEN -2147483648 AND 2147483647 THEN m.id::INT END AS player_id, m.name AS name,
         position_group, m.stats.goals::INT AS goals, m.stats.assists::INT AS assists,
         m.stats.appearances::INT AS appearances, coalesce(m.stats.transfer_value, 0.0) AS v
  FROM m),
c AS (SELECT * FROM s WHERE player_id IS NOT NULL AND name IS NOT NULL AND goals >= 0 AND appearances >= 0)
SELECT name, position_group, goals, assists, (goals + assists)::INT AS performance_score,
       CASE WHEN v >= 100000000 THEN 'Classe Mondiale' WHEN v >= 50000000 THEN 'Haut Niveau'
            WHEN v >= 10000000 THEN 'Standard' ELSE 'Rotation' END AS market_tier
FROM c
ORDER BY goals + assists DESC NULLS LAST, player_id ASC NULLS FIRST, name ASC NULLS FIRST,
         position_group ASC NULLS FIRST, goals ASC NULLS FIRST, assists ASC NULLS FIRST, market_tier ASC NULLS FIRST
LIMIT 10
"""


# DuckDB SQL stating the expected result (raw tables as views under their names); the tests compare with it.
# Per-group summary of Gold.
POSITION_GROUP_SUMMARY_SQL = r"""
WITH g AS (SELECT unnest(response.list.squad) AS g FROM squad_snapshots),
m AS (SELECT g.type AS position_group, unnest(g.members) AS m FROM g),
s AS (
  SELECT CASE WHEN m.id BETWEEN -2147483648 AND 2147483647 THEN m.id::INT END AS player_id, m.name AS name,
         position_group, m.stats.goals::INT AS goals, m.stats.assists::INT AS assists,
         m.stats.appearances::INT AS appearances, coalesce(m.stats.transfer_value, 0.0) AS v
  FROM m),
c AS (SELECT * FROM s WHERE player_id IS NOT NULL AND name IS NOT NULL AND goals >= 0 AND appearances >= 0)
SELECT position_group, count(player_id)::BIGINT AS nb_joueurs, sum(goals)::BIGINT AS total_buts,
       sum(assists)::BIGINT AS total_passes, round(avg(v), 0)::DOUBLE AS valeur_moy_eur
FROM c GROUP BY position_group
"""
