import datetime as dt

from pyspark.sql import functions as F

from squadlake.functions.casts import lenient_int, variant_to_int
from squadlake.functions.metrics import market_tier, per_game, performance_score
from squadlake.functions.times import format_iso_utc, parse_iso_utc, utc_date


def test_lenient_int_text_and_numbers(spark):
    rows = [("12",), ("12.7",), ("-12.7",), ("1e3",), ("n/a",), ("",), ("3000000000",), (None,), ("NaN",), (" 12",)]
    df = spark.createDataFrame(rows, "v string").select(lenient_int("v").alias("i"))
    assert [r.i for r in df.collect()] == [12, 12, -12, 1000, None, None, None, None, None, None]


def test_variant_to_int(spark):
    texts = ["12", '"12"', '"12.7"', "12.7", '"n/a"', "true", "null", "3000000000", "[1]", '{"a":1}', '"1e3"']
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(variant_to_int(F.parse_json("t")).alias("i"))
    assert [r.i for r in df.collect()] == [12, 12, 12, 12, None, None, None, None, None, None, 1000]


def test_parse_iso_utc(spark):
    texts = [
        "2024-07-01T01:02:03.456789Z",
        "2024-07-01T01:02:03Z",
        "2024-07-01T01:02:03.4+00:00",
        "2024-07-01 01:02:03Z",
        " 2024-07-01T01:02:03Z",
        "2024-07-01T01:02:03.1234567Z",
        "2024-02-30T01:02:03Z",
        "2024-07-01T01:02:03+01:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_utc("t").alias("ts"))
    got = [r.ts for r in df.collect()]
    assert got[0] == dt.datetime(2024, 7, 1, 1, 2, 3, 456789)
    assert got[1] == dt.datetime(2024, 7, 1, 1, 2, 3)
    assert got[2] == dt.datetime(2024, 7, 1, 1, 2, 3, 400000)
    assert got[3:] == [None] * 5


def test_utc_date_and_format(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 1, 23, 59, 59),)], "ts timestamp")
    assert df.select(utc_date("ts")).collect()[0][0] == dt.date(2024, 7, 1)
    assert format_iso_utc(dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)) == "2026-07-01T00:00:00.000000Z"


def test_rates_round_half_up_and_zero_games(spark):
    rows = [(1, 8), (23, 40), (3, 0), (0, 0), (-2, 1), (None, 5)]
    df = spark.createDataFrame(rows, "n int, g int").select(per_game("n", "g").alias("r"))
    assert [r.r for r in df.collect()] == [0.13, 0.58, 3.0, 0.0, -2.0, None]


def test_score_is_null_when_assists_null(spark):
    df = spark.createDataFrame([(1, 2), (1, None), (0, -2)], "g int, a int").select(performance_score("g", "a").alias("s"))
    assert [r.s for r in df.collect()] == [3, None, -2]


def test_market_tier_bounds_inclusive(spark):
    values = [9_999_999.0, 10_000_000.0, 50_000_000.0, 100_000_000.0, 0.0, 49_999_999.0]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(market_tier("v").alias("t"))
    assert [r.t for r in df.collect()] == [
        "Rotation",
        "Standard",
        "Haut Niveau",
        "Classe Mondiale",
        "Rotation",
        "Standard",
    ]
