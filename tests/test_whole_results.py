"""Results that must not depend on limits, missing values or how the input is split."""

import datetime as dt
import json
import math
import os

import pandas as pd
from pyspark.sql import functions as F

from squadlake.functions.json import parse_json_text
from squadlake.operators.graph import connected_components, link_components
from squadlake.operators.snapshots import document_key
from squadlake.plans import  fetch, layers, snapshots
from squadlake.streaming import jobs


def test_components_follow_long_chains(spark):
    pairs = [(team, player) for team in range(300) for player in (team, team + 1)]
    found = connected_components(spark.createDataFrame(pairs, "team_id long, player_id long")).collect()
    assert {(r.component, r.size) for r in found} == {(0, 300)} and len(found) == 300
    assert link_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0


def test_document_key_tells_nulls_apart(spark):
    rows = spark.createDataFrame([(3, None, []), (None, 3, []), (3, None, None), (3, None, [])], "a int, b int, c array<int>")
    keys = [r.k for r in rows.select(document_key(rows).alias("k")).collect()]
    assert len(set(keys)) == 3 and keys[0] == keys[3]


def test_text_after_json_is_rejected(spark):
    good = ['{"a":1}', " [1, 2]\n", '"x"', "{}", "1"]
    bad = ['{"a":1}}', '{"a":1},{"b":1}', '{"a":1} {"b":2}', "[1] x", "1 2", "", '{"a":', None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    parsed = [r.ok for r in df.select(parse_json_text("t").isNotNull().alias("ok")).collect()]
    assert parsed == [True] * len(good) + [False] * len(bad)


def test_old_and_deep_files_are_ingested(spark, tmp_path):
    landing = tmp_path / "landing"

    def land(name, days):
        path = landing / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text('{"status": "success"}')
        at = (dt.datetime(2026, 1, 31) - dt.timedelta(days=days)).timestamp()
        os.utime(path, (at, at))

    def ingest():
        folders = [str(tmp_path / x) for x in ("raw", "rejects", "checkpoint")]
        return jobs.ingest_landing(spark, str(landing), *folders).count()

    land("a/one.json", 0)
    assert ingest() == 1
    land("a/b/c/late.json", 20)
    land("two.txt", 1)
    assert ingest() == 3


def test_latency_percentiles_are_logged_values(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/fetch_log.parquet").toPandas().drop_duplicates("request_id").dropna(subset="elapsed_ms")
    want = set()
    for team, times in log.groupby("team_id", dropna=False)["elapsed_ms"]:
        ordered = sorted(times)
        at = [int(ordered[math.ceil(len(ordered) * p / 100) - 1]) for p in (50, 95, 99)]
        want.add((None if pd.isna(team) else int(team), len(ordered), *at))
    assert {tuple(r) for r in fetch.fetch_latency_by_team(spark, odd_dir).collect()} == want


def test_value_trend_ends_with_the_newest_squad(spark, small_dir):
    trend = snapshots.team_value_trend(spark, small_dir).toPandas()
    assert not trend.duplicated(["team_id", "month"]).any()
    newest = trend.sort_values("month").groupby("team_id").tail(1).set_index("team_id")
    squads = snapshots.team_squad_value(spark, small_dir).toPandas().set_index("team_id")
    both = newest.join(squads, rsuffix="_latest", how="inner")
    latest = snapshots.latest_snapshot_per_team(spark, small_dir).toPandas().set_index("team_id")
    both = both[both["ingested_ts"] == latest["ingested_ts"].reindex(both.index)]
    assert len(both) and ((both["squad_value"] - both["squad_value_latest"]).abs() < 1).all()
    assert (both["n_rows"] == both["n_rows_latest"]).all()


def test_preview_shows_stored_rows(spark, small_dir):
    silver = layers.silver_players(spark, small_dir)
    preview = layers.silver_preview(spark, small_dir)
    assert preview.count() == 5 and preview.columns == silver.columns
    assert preview.exceptAll(silver.where(F.lit(True))).count() == 0
