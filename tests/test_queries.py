"""Named queries against DuckDB SQL of their expected results and brute-force checks, on the small and odd tables."""

import math
import os

import duckdb
import pandas as pd
import pytest

from squadlake.plans import fetch, history, layers, snapshots
from squadlake.plans.oracles import ORACLES

TABLES = ("teams", "squad_snapshots", "landed_files", "fetch_log")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def normal(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.tz_localize(None) if value.tzinfo else value
        return value.to_pydatetime()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(list(v) if isinstance(v, (list, tuple)) else normal(v) for v in r) for r in df), key=repr)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_quarantine_and_silver_partition_unnested_members(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    con = duck(tables_dir)
    unnested = con.execute(
        "SELECT count(*) FROM (SELECT unnest(g.members) FROM (SELECT unnest(response.list.squad) AS g FROM squad_snapshots))"
    ).fetchall()[0][0]
    kept = layers.gold_rows(spark, tables_dir).count()
    dropped = layers.quarantine_members(spark, tables_dir).count()
    assert kept + dropped == unnested


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_latest_snapshot_brute_force(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = {r.team_id: (r.ingested_ts, r.n_members, r.n_groups, r.status) for r in snapshots.latest_snapshot_per_team(spark, tables_dir).collect()}
    docs = snapshots.describe_snapshots(spark.read.parquet(os.path.join(tables_dir, "squad_snapshots.parquet"))).collect()
    best = {}
    for d in docs:
        if d.team_id is None or d.ingested_ts is None:
            continue
        key = (d.ingested_ts, -1 if d.n_members is None else d.n_members, -1 if d.n_groups is None else d.n_groups)
        cur = best.get(d.team_id)
        status_key = (d.status is None, d.status or "")
        if cur is None or key > cur[0] or (key == cur[0] and status_key < cur[1]):
            best[d.team_id] = (key, status_key, (d.ingested_ts, d.n_members, d.n_groups, d.status))
    assert got == {t: v[2] for t, v in best.items()}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_fetch_outcomes_one_row_per_request(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    df = fetch.fetch_outcomes(spark, tables_dir)
    n = duck(tables_dir).execute("SELECT count(DISTINCT request_id) FROM fetch_log").fetchall()[0][0]
    assert df.count() == n == df.select("request_id").distinct().count()
    assert df.filter("outcome IS NULL").count() == 0


def test_roster_changes_brute_force(spark, small_dir):
    timed = history.timed_silver(spark, small_dir).select("team_id", "ingested_ts", "player_id").distinct().collect()
    rosters = {}
    for r in timed:
        rosters.setdefault(r.team_id, {}).setdefault(r.ingested_ts, set()).add(r.player_id)
    expected = set()
    for team, by_time in rosters.items():
        times = sorted(by_time)
        for prev, cur in zip(times, times[1:]):
            expected |= {(team, cur, p, "joined") for p in by_time[cur] - by_time[prev]}
            expected |= {(team, cur, p, "left") for p in by_time[prev] - by_time[cur]}
    got = {tuple(r) for r in history.roster_changes(spark, small_dir).collect()}
    assert got == expected


def test_gold_partition_scan_reads_exact_groups(spark, odd_dir):
    gold = layers.build_layers(spark, odd_dir)["gold"]
    everything = layers.read_gold(spark, gold.path).collect()
    groups = sorted({r.position_group for r in everything}, key=lambda g: (g is None, g or ""))
    wanted = [groups[0], groups[-1]]
    got = layers.read_gold(spark, gold.path, wanted).collect()
    assert sorted(map(repr, got)) == sorted(repr(r) for r in everything if r.position_group in wanted)
    plan = layers.read_gold(spark, gold.path, ["Forwards"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "group_folder" in plan
