"""Star schema, erasure, forecasts, replacements and outages against SQL or brute force."""

import logging

import duckdb
import numpy as np
import pandas as pd
import pytest

from squadlake.operators.documents import classify_responses
from squadlake.plans import erasure, models, replacements, star
from squadlake.streaming import outages


def rows_of(frame: pd.DataFrame) -> list:
    """Rows in one order, with NULLs and times in one form."""
    clean = lambda v: None if pd.isna(v) else str(pd.Timestamp(v)) if hasattr(v, "year") else float(v) if isinstance(v, (int, float, np.number)) else v
    return sorted((tuple(map(clean, r)) for r in frame.itertuples(index=False)), key=repr)


def expected(sql: str, folder: str | None = None, **frames) -> list:
    db = duckdb.connect()
    for name in ("squad_snapshots", "teams") if folder else ():
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    for name, frame in frames.items():
        db.register(name, frame)
    return rows_of(db.execute(sql).df())


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_star_schema(spark, tables):
    got = star.dashboard_star_schema(spark, tables)
    assert rows_of(got.toPandas()) == expected(star.DASHBOARD_STAR_SCHEMA_SQL, tables)
    stored = spark.table("squadlake_dashboard.fact_player_month")
    assert stored.count() == got.count()
    months = [r.month for r in spark.table("squadlake_dashboard.dim_month").orderBy("month").collect()]
    assert months == [d.date() for d in pd.date_range(months[0], months[-1], freq="MS")]


def test_star_check_finds_faults(spark):
    frame = lambda column, *values: spark.createDataFrame([(v,) for v in values], f"{column} int")
    facts = spark.createDataFrame([(1, 1, 1)], "month int, team_id int, player_id int")
    tables = {"fact_player_month": facts, "dim_team": frame("team_id", 1), "dim_player": frame("player_id", 1), "dim_month": frame("month", 1)}
    star.check_star(tables)
    for broken in (frame("player_id", 1, 1), frame("player_id", 2)):
        with pytest.raises(ValueError, match="dim_player"):
            star.check_star({**tables, "dim_player": broken})


def test_former_players_leave_all_layers(spark, tables, caplog):
    with caplog.at_level(logging.WARNING):
        gold = erasure.erase_former_players(spark, tables)
    assert "erased" in caplog.text
    assert rows_of(gold.toPandas()) == expected(erasure.REMAINING_PLAYERS_SQL, tables)
    root = gold.inputFiles()[0].split("/gold/")[0]
    raw = spark.read.parquet(f"{root}/bronze")
    before = spark.read.parquet(f"{tables}/squad_snapshots.parquet")
    assert raw.schema == before.schema and raw.count() == before.count()
    groups = "size(response.list.squad)"
    assert rows_of(raw.selectExpr("status", groups).toPandas()) == rows_of(before.selectExpr("status", groups).toPandas())
    again, n_players = erasure.without_former_players(raw)
    assert n_players == 0 and again.exceptAll(raw).isEmpty()


def test_forecast_halves_the_error(spark, small_dir):
    got = models.value_forecast(spark, small_dir).toPandas()
    error = lambda guess: np.log(guess / got["actual"]).abs().median()
    assert len(got) and not got.duplicated(["team_id", "player_id"]).any() and (got["predicted"] > 0).all()
    assert error(got["predicted"]) <= error(got["last_value"]) / 2


def test_replacements(spark, tables):
    players = replacements.squad_players(spark.read.parquet(f"{tables}/squad_snapshots.parquet")).toPandas()
    got = replacements.replacement_candidates(spark, tables).toPandas()
    assert len(got) and rows_of(got) == expected(replacements.SIMILAR_CHEAPER_SQL, players=players)


def test_replacements_with_many_ties(spark):
    random = np.random.default_rng(5)
    # Made up: few distinct rates and values, players in several teams, and some far from all others.
    pairs = sorted({(int(t), int(p)) for t, p in random.integers((0, 0), (12, 150), (900, 2))})
    players = pd.DataFrame(pairs, columns=["team_id", "player_id"])
    players["role"] = random.choice(["a", "b"], len(players))
    players["value"] = random.integers(1, 9, len(players)).astype(float)
    players["x"] = random.choice([0, 1, 2, 5, 40, 300], len(players), p=[0.5, 0.2, 0.1, 0.1, 0.08, 0.02])
    players["y"] = random.choice([0, 3, 4, 90], len(players), p=[0.6, 0.2, 0.15, 0.05])
    got = replacements.similar_cheaper(spark.createDataFrame(players)).toPandas()
    want = expected(replacements.SIMILAR_CHEAPER_SQL, players=players)
    columns = ["team_id", "player_id", "pos", "candidate_team_id", "candidate_id", "difference", "candidate_value"]
    assert rows_of(got[columns]) == want


def test_outages_with_late_and_repeated_records(spark, tables, tmp_path):
    log = spark.read.parquet(f"{tables}/fetch_log.parquet")
    n, n_files = log.count(), 5
    source, args = tmp_path / "source", [str(tmp_path / "log"), str(tmp_path / "checkpoint")]
    source.mkdir()
    frame = log.toPandas()
    if (frame["requested_at"].cummax() - frame["requested_at"]).max() > pd.Timedelta("3d"):
        # Rows in no order at all, which no stream delivers: by time, but for some that come two days late.
        late = pd.to_timedelta(np.arange(n) % 7 // 6 * 2, "D")
        frame = frame.iloc[np.argsort(frame["requested_at"] + late)]
    for i in range(n_files):
        part = frame.iloc[n * i // n_files : n * (i + 1) // n_files]
        spark.createDataFrame(part, log.schema).coalesce(1).write.parquet(str(source / f"part={i}"))
        # The job stops after each file and goes on where it was.
        got = outages.stream_outages(spark, f"{source}/*", log.schema, *args)
    requests = classify_responses(log).selectExpr("request_id", "team_id", "requested_at", "outcome = 'ok' AS ok").distinct().toPandas()
    assert rows_of(got.toPandas()) == expected(outages.OUTAGES_SQL, requests=requests)
    assert got.toPandas()["n_failed"].sum() == (~requests["ok"]).sum()
