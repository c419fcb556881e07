"""Jobs that store landed documents and daily Silver: what they keep, replace and refuse."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from squadlake.plans import backfill, defaults, fetch, landing, layers
from squadlake.streaming import jobs


def test_compaction_keeps_every_file(spark, odd_dir):
    files = spark.read.parquet(f"{odd_dir}/landed_files.parquet")
    want = Counter(f"{r.modified_at:%Y-%m}" for r in files.select("modified_at").collect())
    n_bytes = files.agg(F.sum("size_bytes")).first()[0]
    for target in (landing.COMPACT_BYTES, 10_000):
        found = landing.compact_landed_files(spark, odd_dir, target).collect()
        assert {f"{r.month:%Y-%m}": r.n_documents for r in found} == want
        assert sum(r.n_bytes for r in found) == n_bytes
        assert all(1 <= r.n_stored_files <= 1 + r.n_bytes // target for r in found)
    assert max(r.n_stored_files for r in found) > 1


def test_strict_landing_writes_complete_days_only(spark, tmp_path):
    # Made-up requests: the second day has a failure, logged before the day's successful request.
    at = lambda day, hour: dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)
    ok, down = (200, None, '{"status": "é"}'), (503, None, "down")
    rows = [(1, 7, at(1, 1), *ok), (1, 7, at(1, 1), *ok), (2, 8, at(1, 2), *ok), (3, 7, at(2, 1), *down), (4, 7, at(2, 2), *ok)]
    log = spark.createDataFrame(rows, "request_id long, team_id long, requested_at timestamp, status_code int, error string, body string")
    found = landing.land_complete_days(log, f"{tmp_path}/a", "test", defaults.RUN_TIME).collect()
    assert {(r.day.day, *r[1:]) for r in found} == {(1, 2, True, 2, None, None), (2, 2, False, 0, 3, "http_error")}
    landed = spark.read.text(f"{tmp_path}/a/landing").collect()
    assert [(json.loads(r.value)["status"], r.day.day) for r in landed] == [("é", 1)] * 2
    with pytest.raises(landing.FailedRequest, match="request 3 "):
        landing.land_complete_days(log.where("request_id > 2"), f"{tmp_path}/b", "test", defaults.RUN_TIME, strict=True)
    assert not (tmp_path / "b" / "landing").exists()


def test_no_complete_day_lands_nothing(spark, tmp_path):
    # Made-up requests, one failed on each day.
    rows = [(n, 7, dt.datetime(2026, 1, n, 1, tzinfo=dt.timezone.utc), 503, None, "down") for n in (1, 2)]
    log = spark.createDataFrame(rows, "request_id long, team_id long, requested_at timestamp, status_code int, error string, body string")
    found = landing.land_complete_days(log, f"{tmp_path}/a", "test", defaults.RUN_TIME).collect()
    assert {(r.day.day, *r[1:]) for r in found} == {(n, 1, False, 0, n, "http_error") for n in (1, 2)}


def test_refresh_from_fetches_matches_landed_documents(spark, odd_dir):
    gold = landing.refresh_from_fetches(spark, odd_dir)
    assert gold.columns == layers.GOLD_COLUMNS
    documents = fetch._stamped(spark, odd_dir, defaults.SOURCE, defaults.RUN_TIME).select("document").collect()

    def number(value):
        try:
            return int(float(value))
        except (TypeError, ValueError):
            return None

    items = lambda value: [x for x in value if isinstance(x, dict)] if isinstance(value, list) else []
    want = Counter()
    for row in documents:
        doc = json.loads(row.document)
        response = doc.get("response") if isinstance(doc.get("response"), dict) else {}
        listed = response.get("list") if isinstance(response.get("list"), dict) else {}
        envelope = doc["_ingestion_metadata"] if isinstance(doc["_ingestion_metadata"], dict) else {}
        for group in items(listed.get("squad")):
            for member in items(group.get("members")):
                stats = member.get("stats") if isinstance(member.get("stats"), dict) else {}
                player, goals, games = number(member.get("id")), number(stats.get("goals")), number(stats.get("appearances"))
                if player is None or abs(player) >= 1 << 31 or member.get("name") is None or None in (goals, games) or min(goals, games) < 0:
                    continue
                want[envelope.get("team_id"), player, group.get("type"), goals, games] += 1
    found = Counter(tuple(r) for r in gold.select("team_id", "player_id", "position_group", "goals", "appearances").collect())
    assert found == want and want


def test_backfill_replaces_chosen_days_only(spark, odd_dir):
    first, last = dt.date(2026, 6, 1), dt.date(2026, 6, 30)
    daily = backfill.silver_daily_backfill(spark, odd_dir, first, last)
    whole = layers.silver_players(spark, odd_dir)
    columns = [c for c in whole.columns if c != "processed_at"]
    rows = lambda df: Counter(map(str, df.select(columns).collect()))
    assert rows(daily) == rows(whole)
    rebuilt = F.coalesce(F.col("day").between(first, last), F.lit(False)).alias("rebuilt")
    times = {(r.rebuilt, r.n) for r in daily.select(rebuilt, "processed_at").groupBy("rebuilt").agg(F.countDistinct("processed_at").alias("n")).collect()}
    assert times == {(False, 1), (True, 1)} and daily.select("processed_at").distinct().count() == 2


def test_landed_files_are_listed_by_few_tasks(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for n in range(60):
        (tmp_path / "landing" / f"{n}.json").write_text('{"status": "ok"}')
    context = spark.sparkContext
    context.setJobGroup("before", "")
    context.parallelize([1], 1).count()
    first = context.statusTracker().getJobInfo(context.statusTracker().getJobIdsForGroup("before")[0]).stageIds[0]
    places = [f"{tmp_path}/{name}" for name in ("landing", "raw", "rejects", "checkpoint")]
    assert jobs.ingest_landing(spark, *places, files_per_batch=60).count() == 60
    stages = [context.statusTracker().getStageInfo(first + n) for n in range(1, 100)]
    assert max(s.numTasks for s in stages if s) < 60
