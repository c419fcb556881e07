"""Silver divided by ingestion day, and rebuilding chosen days of it.

A catalog table shows one folder for each day. A backfill writes the rebuilt days to new folders and then
points their days at them, so readers of other days notice nothing and a failed run changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadlake.functions.times import parse_iso_utc, run_time, utc_date
from squadlake.operators import flatten
from squadlake.operators.documents import ENVELOPE
from squadlake.plans import defaults
from squadlake.plans.layers import SILVER_SCHEMA
from squadlake.session import new_work_dir, read_table, shared_root
from squadlake.sources.layers import ensure_database, register_table, write_layer

DAILY_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField("day", T.DateType())])


def daily_silver(snapshots: DataFrame, at: _dt.datetime) -> DataFrame:
    """Silver rows with ``day``, the UTC date of their document's ingestion; NULL if it has no valid time."""
    dated = flatten.with_envelope(snapshots).withColumn("day", utc_date(parse_iso_utc("ingested_at")))
    return flatten.to_silver(flatten.unnest_members(dated, ["team_id", "day"]), at, extra=["day"])


def _store(rows: DataFrame, path: str) -> None:
    """Write daily rows. Rebalancing by day keeps files few, and still splits a very large day."""
    write_layer(rows.hint("rebalance", "day"), path, partition_by=["day"])


def backfill_days(
    spark: SparkSession, snapshots: DataFrame, table: str, path: str, first_day: _dt.date, last_day: _dt.date, at: _dt.datetime
) -> None:
    """Rebuild the days from ``first_day`` to ``last_day`` of the daily Silver ``table`` from all their documents.

    The rows go to ``path``, which must be new; earlier folders of these days stay but are no longer read.
    """
    day = utc_date(parse_iso_utc(f"{ENVELOPE}.ingested_at"))
    _store(daily_silver(snapshots.where(day.between(first_day, last_day)), at), path)
    days = [first_day + _dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    stored = {r["day"] for r in spark.read.schema(DAILY_SCHEMA).parquet(path).select("day").distinct().collect()}
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION (day='{d}')" for d in days))
    if stored:
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(f"PARTITION (day='{d}') LOCATION '{path}/day={d}'" for d in sorted(stored)))
    spark.catalog.refreshTable(table)


def silver_daily_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_day: _dt.date = _dt.date(2026, 6, 1),
    last_day: _dt.date = _dt.date(2026, 6, 30),
    at: _dt.datetime = defaults.RUN_TIME + _dt.timedelta(days=1),
    first_run_at: _dt.datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Store Silver by ingestion day, then rebuild the chosen days only; returns the whole table."""
    snapshots = read_table(spark, tables_dir, "squad_snapshots")
    root = new_work_dir(spark, "daily-silver")
    _store(daily_silver(snapshots, run_time(first_run_at)), f"{root}/first")
    database = f"{defaults.DATABASE}_{root.rsplit('-', 1)[-1]}"
    ensure_database(spark, database, f"{shared_root(spark)}/squadlake/databases/{database}.db")
    table = f"`{database}`.`silver_by_day`"
    register_table(spark, table, f"{root}/first", schema=DAILY_SCHEMA, partition_by=["day"])
    backfill_days(spark, snapshots, table, f"{root}/backfill", first_day, last_day, run_time(at))
    return spark.table(table)
