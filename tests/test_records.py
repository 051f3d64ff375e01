"""Price parsing and line formatting as Spark expressions."""

import math

import pytest

from pagemetrics.operators.records import line_rejects, normalize_tags, parse_prices, to_lines

PRICES = [
    ("£48.85", 48.85), ("$12", 12.0), ("12€", 12.0), ("£ 12", 12.0), ("1£2", 12.0), ("12d", 12.0),
    ("12F", 12.0), ("£$5", 5.0), ("+5", 5.0), ("5.", 5.0), ("-£5", -5.0), ("£0", 0.0), ("1e3", 1000.0),
    ("0x1p3", 8.0), ("£10£20", 1020.0), ("Infinity", math.inf), ("1e999", math.inf), ("", None),
    ("£", None), ("Sold out", None), ("From £20", None), ("£10 £20", None), ("£1,200.00", None),
    ("9,50€", None), ("¥500", None), ("1_000", None), ("nan", None), ("inf", None), ("infinity", None),
    ("１２", None),
]


def test_prices_parse_like_java(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PRICES)], "i int, price_text string")
    got = {r.i: r.price for r in parse_prices(df).collect()}
    for i, (text, want) in enumerate(PRICES):
        assert got[i] == want, text
    nan = parse_prices(spark.createDataFrame([("NaN",)], "price_text string")).first().price
    assert math.isnan(nan)


def _line_rows(spark, rows):
    df = spark.createDataFrame(rows, "type string, day string, duration string, price double")
    return to_lines(normalize_tags(df))


def test_lines_follow_the_fixed_format(spark):
    rows = [
        ("Members’ day", "B", "C", 1.0),
        ("it's", "B", "C", 1.0),
        ("A", "B", "C", 10_000_000.0),
        ("A", "B", "C", 0.0001),
        ("A", "Tue, 20", "C", 1.0),
        ("", "B", "C", 1.0),
        ("Public price", "Friday 23 May", "3.30pm - 8pm", 48.85),
    ]
    lines = [r.line for r in _line_rows(spark, rows).collect()]
    assert lines == [
        "RHS,type=Members-day,day=B,duration=C price=1.0",
        "RHS,type=it's,day=B,duration=C price=1.0",
        "RHS,type=A,day=B,duration=C price=1.0E7",
        "RHS,type=A,day=B,duration=C price=1.0E-4",
        "RHS,type=A,day=Tue,-20,duration=C price=1.0",
        "RHS,type=,day=B,duration=C price=1.0",
        "RHS,type=Public-price,day=Friday-23-May,duration=3.30pm---8pm price=48.85",
    ]


def test_non_finite_lines_are_rejected(spark):
    rows = [("A", "B", "C", float("nan")), ("A", "B", "C", float("inf")), ("A", "B", "C", 2.0)]
    rejects = line_rejects(_line_rows(spark, rows)).collect()
    assert sorted(r.line for r in rejects) == [
        "RHS,type=A,day=B,duration=C price=Infinity",
        "RHS,type=A,day=B,duration=C price=NaN",
    ]


def test_time_suffix(spark):
    df = spark.createDataFrame([("A", "B", "C", 1.0)], "type string, day string, duration string, price double")
    df = df.selectExpr("*", "timestamp'2025-03-03 00:00:00' as fetched_at")
    line = to_lines(normalize_tags(df), time_col="fetched_at").first().line
    assert line.endswith(" 1740960000000000000")


@pytest.mark.parametrize("text", ["Members’ price", "3.30pm - 8pm", "Tarif réduit, =x"])
def test_normalize_only_changes_spaces_and_quote(spark, text):
    df = spark.createDataFrame([(text, "", "")], "type string, day string, duration string")
    assert normalize_tags(df).first().type_tag == text.replace(" ", "-").replace("’", "")
