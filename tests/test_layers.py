import datetime as dt
import json

from pyspark.sql import functions as F

from squadlake.operators import scoring
from squadlake.plans.layers import silver_from_documents, silver_from_snapshots
from squadlake.operators.documents import object_documents

AT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

SNAPSHOT_SCHEMA = (
    "_ingestion_metadata struct<ingested_at:string, source:string, team_id:bigint>, "
    "response struct<list:struct<squad:array<struct<members:array<struct<age:bigint, id:bigint, name:string, "
    "nationality:string, position:string, stats:struct<appearances:bigint, assists:bigint, goals:bigint, "
    "transfer_value:double>>>, type:string>>>>, status string"
)

# A made-up squad document with the numbers of the golden case: (id, group, goals, assists, games, value in millions).
GOLDEN = [
    (101, "Goalkeepers", 0, 0, 28, 40),
    (102, "Goalkeepers", 0, 0, 10, 15),
    (201, "Defenders", 2, 5, 30, 25),
    (202, "Defenders", 1, 0, 15, 70),
    (203, "Defenders", 2, 1, 33, 35),
    (204, "Defenders", 0, 3, 22, 30),
    (301, "Midfielders", 3, 7, 35, 8),
    (302, "Midfielders", 4, 11, 38, 10),
    (303, "Midfielders", 8, 6, 40, 120),
    (304, "Midfielders", 2, 2, 32, 90),
    (401, "Forwards", 24, 9, 39, 180),
    (402, "Forwards", 14, 8, 40, 100),
    (403, "Forwards", 23, 13, 42, 200),
    (404, "Forwards", 16, 4, 38, 12),
]
# Made-up names, some non-ASCII.
NAMES = ["Ána Keeper", "Bo Gloves", "Çem Back", "Dag Wall", "Eliška Stone", "Fei Guard", "Gör Mid", "Hal Link",
         "Ivo Pass", "Jó Engine", "Kai Strike", "Lev Nine", "Mø Goal", "Nia Wing"]


def golden_document() -> str:
    groups = {}
    for (pid, group, g, a, apps, value), name in zip(GOLDEN, NAMES):
        groups.setdefault(group, []).append(
            {"id": pid, "name": name, "age": 25, "nationality": "X", "position": "P",
             "stats": {"goals": g, "assists": a, "appearances": apps, "transfer_value": value * 1_000_000.0}}
        )
    squad = [{"type": t, "members": m} for t, m in groups.items()]
    return json.dumps({"_ingestion_metadata": {"ingested_at": "2024-01-01T00:00:00Z", "source": "s", "team_id": 1},
                       "status": "success", "response": {"list": {"squad": squad}}}, ensure_ascii=False)


def as_snapshots(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    return df.select(F.from_json("body", SNAPSHOT_SCHEMA).alias("d")).select("d.*")


def test_golden_gold_rows(spark):
    gold = scoring.to_gold(silver_from_snapshots(as_snapshots(spark, [golden_document()]), AT))
    got = {r.player_id: r for r in gold.collect()}
    assert len(got) == 14
    expected = {
        403: (36, 0.55, 0.31, 1, "Classe Mondiale"),
        401: (33, 0.62, 0.23, 2, "Classe Mondiale"),
        402: (22, 0.35, 0.20, 3, "Classe Mondiale"),
        404: (20, 0.42, 0.11, 4, "Standard"),
        302: (15, 0.11, 0.29, 5, "Standard"),
        303: (14, 0.20, 0.15, 6, "Classe Mondiale"),
        301: (10, 0.09, 0.20, 7, "Rotation"),
        201: (7, 0.07, 0.17, 8, "Standard"),
        304: (4, 0.06, 0.06, 9, "Haut Niveau"),
        203: (3, 0.06, 0.03, 10, "Standard"),
        204: (3, 0.00, 0.14, 10, "Standard"),
        202: (1, 0.07, 0.00, 11, "Haut Niveau"),
        101: (0, 0.00, 0.00, 12, "Standard"),
        102: (0, 0.00, 0.00, 12, "Standard"),
    }
    for pid, (score, gpg, apg, rank, tier) in expected.items():
        r = got[pid]
        assert (r.performance_score, r.goals_per_game, r.assists_per_game, r.performance_rank, r.market_tier) == (
            score, gpg, apg, rank, tier), pid
    top = scoring.top_by_score(gold, 10, columns=["name"]).collect()
    assert [r.name for r in top] == [NAMES[[x[0] for x in GOLDEN].index(p)] for p in [403, 401, 402, 404, 302, 303, 301, 201, 304, 203]]
    summary = {r.position_group: tuple(r)[1:] for r in scoring.group_summary(gold).collect()}
    assert summary == {
        "Defenders": (4, 5, 9, 40000000.0),
        "Forwards": (4, 77, 34, 123000000.0),
        "Goalkeepers": (2, 0, 0, 27500000.0),
        "Midfielders": (4, 17, 26, 57000000.0),
    }


# Made-up members exercising every cleaning rule.
EDGE_MEMBERS = [
    ({"id": 1, "name": "", "stats": {"goals": 0, "assists": -2, "appearances": 0}}, (0, -2, 0, 0.0)),
    ({"id": 2, "name": "b", "stats": {"goals": 3, "assists": None, "appearances": 0, "transfer_value": None}}, (3, None, 0, 0.0)),
    ({"id": None, "name": "c", "stats": {"goals": 1, "assists": 1, "appearances": 1}}, None),
    ({"id": 3, "name": None, "stats": {"goals": 1, "assists": 1, "appearances": 1}}, None),
    ({"id": 4, "name": "d", "stats": {"goals": -1, "assists": 1, "appearances": 1}}, None),
    ({"id": 5, "name": "e", "stats": {"goals": 1, "assists": 1, "appearances": None}}, None),
    ({"id": 6, "name": "f"}, None),
    ({"id": 3000000000, "name": "g", "stats": {"goals": 1, "assists": 1, "appearances": 1}}, None),
]


def test_member_cleaning_rules(spark):
    squad = [{"type": "A", "members": [m for m, _ in EDGE_MEMBERS]}, {"type": "B", "members": None}, {"type": "C", "members": []}]
    doc = json.dumps({"response": {"list": {"squad": squad}}})
    silver = silver_from_snapshots(as_snapshots(spark, [doc]), AT)
    got = {r.player_id: (r.goals, r.assists, r.appearances, r.transfer_value_eur) for r in silver.collect()}
    assert got == {m["id"]: exp for m, exp in EDGE_MEMBERS if exp is not None}


def test_lenient_documents_read_text_numbers(spark):
    # Made-up member numbers spelled as text and fractions.
    doc = ('{"_ingestion_metadata":{"team_id":7},"response":{"list":{"squad":[{"type":"A","members":['
           '{"id":"12","name":"a","stats":{"goals":"12.7","assists":12.7,"appearances":"3","transfer_value":"n/a"}},'
           '{"id":1,"name":"b","stats":{"goals":"n/a","assists":1,"appearances":1}}]}]}}}')
    docs = object_documents(spark.createDataFrame([("p", doc)], "path string, body string"))
    rows = silver_from_documents(docs, AT).collect()
    assert [(r.player_id, r.goals, r.assists, r.appearances, r.transfer_value_eur, r.team_id) for r in rows] == [
        (12, 12, 12, 3, 0.0, 7)
    ]


def test_upsert_is_order_independent(spark, tmp_path):
    from squadlake.plans.history import upsert_current

    # Made-up timed Silver rows for one team over three document times.
    base = dt.datetime(2025, 1, 1)
    rows = [
        (1, 10, "a", "Forwards", 1, 0, 5, 1.0, base),
        (1, 11, "b", "Defenders", 0, 0, 5, 2.0, base),
        (1, 10, "a", "Forwards", 2, 1, 6, 1.5, base + dt.timedelta(days=1)),
        (1, 10, "a", "Midfielders", 3, 1, 6, 1.5, base + dt.timedelta(days=1)),
        (1, 10, "a2", "Forwards", 9, None, 9, 3.0, base + dt.timedelta(days=2)),
        (1, 10, "a3", None, 12, 0, 9, 3.0, base + dt.timedelta(days=2)),
    ]
    schema = ("team_id long, player_id int, name string, position_group string, goals int, assists int, "
              "appearances int, transfer_value_eur double, ingested_ts timestamp")
    batches = [spark.createDataFrame(rows[i::2], schema) for i in range(2)]

    def merged(order):
        path = None
        for n, i in enumerate(order):
            out = str(tmp_path / f"v{''.join(map(str, order))}_{n}")
            upsert_current(spark, path, batches[i], out)
            path = out
        return sorted(spark.read.parquet(path).collect())

    forward, backward = merged([0, 1]), merged([1, 0])
    assert forward == backward
    got = {r.player_id: (r.name, r.position_group, r.goals) for r in forward}
    assert got == {10: ("a2", "Forwards", 9), 11: ("b", "Defenders", 0)}
