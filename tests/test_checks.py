"""Line grammar, host extraction and URL checks on hand-made edge cases."""

from pyspark.sql import functions as F

from pagemetrics.functions.columns import url_host
from pagemetrics.plans import quality
from pagemetrics.plans.quality import line_problem


def test_line_problems(spark):
    cases = [
        ("m,type=A,day=B price=1.5", None),
        ("m,type=A price=1.5 1740960000000000000", None),
        ("m,type=A\\,b price=1.5", None),
        ("m,type=A price=2i,seats=3", None),
        ("", "empty line"),
        (None, "empty line"),
        ("m,type=A price=1\n", "line break"),
        ("m,type=A", "no field"),
        ("m,type=A price=NaN", "non-finite value"),
        ("m,type=,day=B price=1", "empty tag value"),
        ("m,duration=2-days,-consecutive price=1", "malformed"),
        ("m,type=a=b price=1", "malformed"),
    ]
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(cases)], "i int, line string")
    got = {r.i: r.reason for r in df.select("i", line_problem("line").alias("reason")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_hosts(spark):
    cases = [
        ("  https://TIX.Example.test:8443/shows?a=1 ", "tix.example.test"),
        ("http://a.example#frag", "a.example"),
        ("htp:/broken url 80", None),
        ("https://x.example/path://y", "x.example"),
        ("", None),
    ]
    df = spark.createDataFrame([(u,) for u, _ in cases], "url string")
    assert [r.h for r in df.select(url_host("url").alias("h")).collect()] == [h for _, h in cases]


def test_url_validation(spark, scratch):
    import os

    from pagemetrics.plans.fetches import validate_request_urls

    # Made-up requests, including a padded, an upper-case, a malformed and an empty URL.
    rows = [(1, " https://a.example/x "), (2, "HTTPS://B.Example"), (3, "htp:/broken url"), (4, ""), (5, None),
            (6, "ftp://c.example/"), (7, "https:///nohost"), (8, "https://has space/x")]
    tables = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, "request_id long, url string").withColumn(
        "run_name", F.lit(None).cast("string")
    ).withColumn("requested_at", F.current_timestamp()).write.parquet(f"{tables}/scrape_requests.parquet")
    got = {r.request_id: (r.clean_url, r.valid, r.reason) for r in validate_request_urls(spark, tables).collect()}
    assert got == {
        1: ("https://a.example/x", True, None),
        2: ("HTTPS://B.Example", True, None),
        3: ("htp:/broken url", False, "malformed"),
        4: ("", False, "missing"),
        5: (None, False, "missing"),
        6: ("ftp://c.example/", False, "malformed"),
        7: ("https:///nohost", False, "malformed"),
        8: ("https://has space/x", False, "malformed"),
    }


def test_price_anomalies_in_short_and_constant_series(spark, monkeypatch):
    prices = {
        "varied": [10.0, 11.0, 12.0, 10.0, 11.0, 12.0, 11.0, 10.0, 90.0],
        "mostly constant": [20.0] * 9 + [35.0],
        "constant": [20.0] * 9,
        "short": [5.0, 500.0],
    }
    rows = [("db", "rp", key, i, value) for key, values in prices.items() for i, value in enumerate(values)]
    points = spark.createDataFrame(rows, "db_name string, retention_policy string, series_key string, time_ns long, value double")
    monkeypatch.setattr(quality, "_price_points", lambda *_: points)
    found = quality.price_anomaly_flags(spark, "").collect()
    assert {(r.series_key, r.price, r.status, r.score is None) for r in found} == {
        ("varied", 90.0, "anomaly", False),
        ("mostly constant", 35.0, "anomaly", False),
        ("short", 5.0, "too little history", True),
        ("short", 500.0, "too little history", True),
    }
