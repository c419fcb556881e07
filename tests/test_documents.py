import datetime as dt
import json

from pyspark.sql import functions as F

from squadlake.operators.documents import check_documents, classify_responses, stamp_documents

# Made-up document shapes: the value of response.list.squad (0-9) or the whole body (10-12).
SHAPES = [
    ('[{"members":[{"id":1},{"id":2}]},{"members":[{"id":3}]}]', "ok", 2, 3, 2),
    ('[{"members":[]}]', "ok", 1, 0, 0),
    ('[{"type":"A"}]', "ok", 1, 0, 0),
    ('[{"members":[{"id":1}]},{"members":null}]', "ok", 2, None, 1),
    ("[]", "no_groups", 0, 0, None),
    ('{"members":[]}', "no_groups", None, None, None),
    ("null", "no_groups", None, None, None),
    ('[{"members":null}]', "bad_members", 1, None, None),
    ('[{"members":7}]', "bad_members", 1, None, None),
    ("[7]", "bad_group", 1, None, None),
]
WHOLE = [
    ('{"response":{}}', "missing_path"),
    ('{"response":null}', "missing_path"),
    ('{"response":', "malformed_json"),
    ("", "malformed_json"),
    ("\ufeff" + '{"response":{"list":{"squad":[]}}}', "malformed_json"),
    ('{"response":{"list":{"squad":[]}},"response":1}', "malformed_json"),
    ("[1,2]", "missing_path"),
    ('{"response":{"list":[]}}', "missing_path"),
    ('{"response":{"list":{}}}', "missing_path"),
    ('{"response":{"list":{"squad":[]}}} x', "malformed_json"),
    ('{"response":{"list":{"squad":[]}}}\n', "no_groups"),
]


def test_document_shape_truth_table(spark):
    rows = [(i, '{"response":{"list":{"squad":' + s + "}}}") for i, (s, *_rest) in enumerate(SHAPES)]
    rows += [(100 + i, b) for i, (b, _) in enumerate(WHOLE)]
    got = {r.k: r for r in check_documents(spark.createDataFrame(rows, "k int, body string")).collect()}
    for i, (_, reason, n_groups, n_members, n_first) in enumerate(SHAPES):
        r = got[i]
        assert (r.reason, r.n_groups, r.n_members, r.n_first_members) == (reason, n_groups, n_members, n_first), i
        assert r.is_valid == (reason == "ok")
    for i, (_, reason) in enumerate(WHOLE):
        assert got[100 + i].reason == reason, WHOLE[i]
        if reason != "no_groups":
            assert got[100 + i].n_groups is None


def test_response_triage(spark):
    rows = [
        (0, 200, None, '{"status":"success","response":{}}'),
        (1, 200, None, '{"response":{}}'),
        (2, 403, None, '{"message":"no"}'),
        (3, 404, None, None),
        (4, 500, None, "<html>"),
        (5, None, "ReadTimeout: read timed out after 15 seconds", None),
        (6, None, "ConnectionError: failed", None),
        (7, 200, None, "<html>oops</html>"),
        (8, 429, None, None),
        (9, 200, None, '{"status":null}'),
        (10, None, None, None),
        (11, None, "Request TIMEOUT", None),
        (12, 200, None, '{"status":"success"}trailing'),
    ]
    df = classify_responses(spark.createDataFrame(rows, "k int, status_code int, error string, body string"))
    got = {r.k: (r.outcome, r.api_status) for r in df.collect()}
    assert got == {
        0: ("ok", "success"),
        1: ("ok", "inconnu"),
        2: ("forbidden", None),
        3: ("not_found", None),
        4: ("http_error", None),
        5: ("timeout", None),
        6: ("connection_error", None),
        7: ("malformed_json", None),
        8: ("http_error", None),
        9: ("ok", None),
        10: ("connection_error", None),
        11: ("timeout", None),
        12: ("malformed_json", None),
    }


def test_stamp_adds_or_keeps_envelope(spark):
    at = dt.datetime(2026, 1, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc)
    rows = [
        (1, '{"status":"success","name":"Zoë","n":5000.0}'),
        (2, '{"_ingestion_metadata":{"ingested_at":"x","source":"own","team_id":9},"status":"success"}'),
    ]
    df = stamp_documents(spark.createDataFrame(rows, "team_id long, body string"), "src", at)
    got = {r.team_id: r for r in df.collect()}
    first = json.loads(got[1].document)
    assert first["_ingestion_metadata"] == {"ingested_at": "2026-01-02T03:04:05.000006Z", "source": "src", "team_id": 1}
    assert first["name"] == "Zoë" and "Zoë" in got[1].document
    assert first["n"] == 5000 and not got[1].kept_own
    second = json.loads(got[2].document)
    assert second["_ingestion_metadata"] == {"ingested_at": "x", "source": "own", "team_id": 9}
    assert got[2].kept_own
    assert list(first)[0] == "_ingestion_metadata"
    assert df.filter(F.col("document").isNull()).count() == 0
