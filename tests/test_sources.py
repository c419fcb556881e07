"""The HTTP source with transports that need no network, and tables that follow their layers."""

import http.client
import io
import urllib.error
import urllib.request
import uuid
from types import SimpleNamespace

import pytest

from squadlake.operators.scoring import dense_rank_within
from squadlake.plans import defaults, history, layers
from squadlake.sources.http import KeptConnection, fetch, urllib_transport
from squadlake.sources.layers import register_table


@pytest.fixture
def canned():
    """Made-up answers: a success, an HTTP error, a timeout and a lost connection."""
    answers = {
        "1": (200, None, '{"status": "é"}'),
        "2": (404, None, "gone"),
        "3": (None, "ReadTimeout: 15 s", None),
        "4": (None, "ConnectionError: refused", None),
    }
    return lambda url, params, headers, timeout, row: answers[params["team"]]


def test_fetch_gives_one_row_for_each_key(spark, canned):
    keys = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")], "team_id long, label string").coalesce(1)
    answers = fetch(keys, "http://example.invalid", "team", transport=canned)
    assert answers.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    got = {r.team_id: (r.label, r.status_code, r.error, r.body, r.elapsed_ms is None) for r in answers.collect()}
    assert got == {
        1: ("a", 200, None, '{"status": "é"}', False),
        2: (None, 404, None, "gone", False),
        3: ("c", None, "ReadTimeout: 15 s", None, False),
        4: ("d", None, "ConnectionError: refused", None, True),
        None: ("e", None, "no key", None, True),
    }


def test_strict_fetch_fails_with_the_first_failure(spark, canned):
    keys = spark.createDataFrame([(1,), (2,)], "team_id long")
    assert fetch(keys.where("team_id = 1"), "http://example.invalid", "team", transport=canned, strict=True).count() == 1
    with pytest.raises(Exception, match="request for team_id 2 failed: 404"):
        fetch(keys, "http://example.invalid", "team", transport=canned, strict=True).collect()


def test_plain_transport_turns_failures_into_values(monkeypatch):
    class Answer(io.BytesIO):
        status = 200

    def outcome(result):
        def urlopen(request, timeout):
            assert request.full_url == "http://example.invalid/x?a=1&team=7" and timeout == 15
            if isinstance(result, Exception):
                raise result
            return result

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        return urllib_transport("http://example.invalid/x?a=1", {"team": "7"}, {}, 15, {})

    assert outcome(Answer("é".encode())) == (200, None, "é")
    assert outcome(urllib.error.HTTPError("u", 403, "no", {}, io.BytesIO(b"stop"))) == (403, None, "stop")
    assert outcome(TimeoutError("slow")) == (None, "ReadTimeout: slow", None)
    assert outcome(urllib.error.URLError("timed out")) == (None, "ReadTimeout: timed out", None)
    assert outcome(urllib.error.URLError("refused")) == (None, "ConnectionError: refused", None)


def test_ranks_within_squads_treat_null_keys_as_equal(spark):
    rows = [(1, "x", 5), (1, "x", 5), (1, "x", 3), (1, "x", None), (1, None, 1), (None, None, 2), (None, None, 9), (None, None, None)]
    ranked = dense_rank_within(spark.createDataFrame(rows, "team_id int, at string, score int"), ["team_id", "at"], "score")
    assert ranked.columns == ["team_id", "at", "score", "team_rank"]
    want = [(1, "x", 5, 1), (1, "x", 5, 1), (1, "x", 3, 2), (1, "x", None, 3), (1, None, 1, 1), (None, None, 2, 2), (None, None, 9, 1), (None, None, None, 3)]
    assert sorted(map(repr, map(tuple, ranked.collect()))) == sorted(map(repr, want))


def test_a_second_refresh_replaces_the_first(spark, small_dir, tmp_path):
    landed = spark.read.parquet(f"{small_dir}/landed_files.parquet")
    database = "refresh_test"

    def refresh(files):
        counts = layers.run_full_refresh(spark, files, str(tmp_path / "layers"), defaults.RUN_TIME, database)
        return {r.layer: r.n_rows for r in counts.collect()}

    first = refresh(landed)
    assert refresh(landed) == first and first["gold"] == first["silver"] > 0
    paths = sorted(r.path for r in landed.select("path").collect())
    half = refresh(landed.where(landed.path < paths[len(paths) // 2]))
    assert all(0 < half[layer] < first[layer] for layer in first)
    assert spark.table(f"{database}.{defaults.TABLES['gold']}").count() == half["gold"]


def test_registering_leaves_other_tables_alone(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("numbers")
    spark.sql("CREATE DATABASE IF NOT EXISTS owned LOCATION '{}'".format(tmp_path / "owned"))
    spark.sql("CREATE TABLE owned.kept USING parquet AS SELECT * FROM numbers")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "`owned`.`kept`", str(tmp_path / "elsewhere"))
    assert spark.table("owned.kept").count() == 3


def test_gold_reports_and_counts(spark, small_dir):
    gold = layers.build_layers(spark, small_dir)["gold"]
    assert gold.n_rows == gold.table.count()
    for name, query in (("top_performers", layers.top_performers), ("position_group_summary", layers.position_group_summary)):
        assert gold.reports[name].collect() == query(spark, small_dir).collect()


def test_merging_the_same_players_again_changes_nothing(spark, odd_dir, tmp_path):
    once = history.silver_upsert_latest(spark, odd_dir)
    once.write.parquet(str(tmp_path / "current"))
    again = history.silver_upsert_latest(spark, odd_dir, str(tmp_path / "current"))
    assert once.count() == again.count() > 0 and once.exceptAll(again).count() == 0


def test_one_session_for_all_requests_of_a_partition(spark):
    def session():
        own = uuid.uuid4().hex
        return lambda *_: (200, None, own)

    keys = spark.range(60).withColumnRenamed("id", "team")
    answers = fetch(keys, "http://example.invalid", "team", "team", session=session, partitions=3).collect()
    assert len(answers) == 60 and len({r["body"] for r in answers}) == 3


def test_a_connection_is_kept_until_the_server_closes_it(monkeypatch):
    opened = []

    class Connection:
        """A made-up server that closes each connection after three requests."""

        def __init__(self, server, timeout):
            opened.append(self)
            self.paths = []

        def request(self, method, path, headers):
            if len(self.paths) == 3:
                raise http.client.RemoteDisconnected("closed")
            self.paths.append(path)

        def getresponse(self):
            return SimpleNamespace(status=404 if "team=2" in self.paths[-1] else 200, read=self.paths[-1].encode)

    monkeypatch.setattr(http.client, "HTTPConnection", Connection)
    monkeypatch.setattr(urllib.request, "getproxies", dict)
    send = KeptConnection()
    answers = [send("http://example.invalid/squads?v=2", {"team": str(i)}, {}, 15, None) for i in range(5)]
    assert answers == [(404 if i == 2 else 200, None, f"/squads?v=2&team={i}") for i in range(5)]
    assert [len(c.paths) for c in opened] == [3, 2]
