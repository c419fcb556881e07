import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from squadlake.operators.graph import connected_components
from squadlake.operators.scoring import global_dense_rank
from squadlake.operators.sequences import with_previous


def test_global_rank_matches_window_rank(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, *range(-3, 40)])) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, performance_score int")
    ours = {r.id: r.performance_rank for r in global_dense_rank(df).collect()}
    window = df.withColumn("r", F.dense_rank().over(Window.orderBy(F.desc_nulls_last("performance_score"))))
    assert ours == {r.id: r.r for r in window.collect()}


def test_previous_matches_plain_lag(spark):
    rng = random.Random(5)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for key in range(6):
        stamps = sorted(rng.sample(range(0, 40 * 24 * 3600), 30))
        rows += [(key % 2, key, base + dt.timedelta(seconds=s), rng.randint(0, 9)) for s in stamps]
    df = spark.createDataFrame(rows, "a int, b int, ts timestamp, v int")
    ours = with_previous(df, ["a", "b"], "ts", ["v"]).select("a", "b", "ts", "prev_ts", "prev_v")
    w = Window.partitionBy("a", "b").orderBy("ts")
    plain = df.select("a", "b", "ts", F.lag("ts").over(w).alias("prev_ts"), F.lag("v").over(w).alias("prev_v"))
    assert sorted(ours.collect()) == sorted(plain.collect())


def brute_components(pairs):
    teams_of = {}
    for team, player in pairs:
        teams_of.setdefault(player, set()).add(team)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    linked = set()
    for teams in teams_of.values():
        teams = sorted(teams)
        if len(teams) > 1:
            linked.update(teams)
            for t in teams[1:]:
                parent[find(t)] = find(teams[0])
    groups = {}
    for t in linked:
        groups.setdefault(find(t), []).append(t)
    return {t: (min(g), len(g)) for g in groups.values() for t in g}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    # Made-up memberships: a chain 1-2-3-4 through players, a pair 10-11, and loners.
    pairs = [(1, 100), (2, 100), (2, 101), (3, 101), (3, 102), (4, 102), (10, 200), (11, 200), (20, 300), (21, 301)]
    pairs += [(rng.randint(30, 60), rng.randint(400, 470)) for _ in range(120)]
    df = spark.createDataFrame(pairs, "team_id long, player_id int")
    got = {r.team_id: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == brute_components(pairs)
