"""Trends over weeks and days, and when to fetch again, on made-up rows."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from statistics import median

import pytest
from pyspark.sql import functions as F

from pagemetrics.plans import crawling, store, trends
from test_queries import _same

NOON = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)  # a Monday


def test_index_compares_matched_series(spark):
    weeks = {("d", "a"): {0: [2, 8], 1: [8], 3: [8]}, ("d", "b"): {0: [10], 1: [5], 3: [20]}, ("d", "c"): {3: [1000]}, ("e", "a"): {0: [1], 2: [7]}, ("e", "b"): {1: [3]}}
    rows = [(db, "p", s, date(2025, 3, 3) + timedelta(weeks=w, days=i), float(v)) for (db, s), held in weeks.items() for w, vs in held.items() for i, v in enumerate(vs)]

    def index(scale):
        df = spark.createDataFrame([(*r[:4], r[4] * (scale if r[2] == "a" else 1)) for r in rows], "db_name string, retention_policy string, series_key string, date date, value double")
        return {(r["db_name"], (r["week"] - date(2025, 3, 3)).days // 7): (r["matched"], r["change"] and round(r["change"], 9), round(r["price_index"], 9)) for r in trends.chained_index(df).collect()}

    expected = {("d", 0): (0, None, 100), ("d", 1): (2, 1, 100), ("d", 3): (2, 2, 200), ("e", 0): (0, None, 100), ("e", 1): (0, None, 100), ("e", 2): (0, None, 100)}
    assert index(1) == index(37.5) == expected


def test_index_of_the_store_has_every_priced_week(spark, sf001):
    points = store.apply_point_writes(spark, sf001).where("measurement = 'ticket_price' and field = 'price' and value > 0 and value < 1e300")
    weeks = {(r["db_name"], r["time_ns"] // 10**9 // 86400) for r in points.select("db_name", "time_ns").collect()}
    weeks = {(db, date(1970, 1, 1) + timedelta(days=d - (d + 3) % 7)) for db, d in weeks}
    assert {(r["db_name"], r["week"]) for r in trends.weekly_price_index(spark, sf001).collect()} == weeks


def test_change_summary(spark):
    nan, inf = float("nan"), math.inf
    changes = [("x", 1.0, 3.0), ("x", 3.0, 2.5), ("y", None, 4.0), ("y", 4.0, nan), (None, 1.0, inf), (None, 8.0, 4.0)]
    rows = [("u", item, None, "", NOON + timedelta(days=i), a, b) for i, (item, a, b) in enumerate(changes)] + [("u", "x", "", "", NOON + timedelta(days=7), 1.0, None)]
    df = spark.createDataFrame(rows, "url string, type string, day string, duration string, changed_at timestamp, old_price double, new_price double")
    got = {r["week"]: tuple(r)[2:] for r in trends.summarize_changes(df).collect()}
    assert got == {date(2025, 3, 3): (3, 6, 1, 2, 6.5 / 3, 2.0, 4.0), date(2025, 3, 10): (1, 1, 0, 0, None, None, None)}


def test_growth_adds_up_to_all_series(spark, sf001):
    got = trends.series_cardinality_growth(spark, sf001).collect()
    series = {(r["db_name"], r["measurement"]): r["count"] for r in store.list_series(spark, sf001).groupBy("db_name", "measurement").count().collect()}
    for key, count in series.items():
        rows = sorted((r["day"], r["new_series"], r["total_series"]) for r in got if (r["db_name"], r["measurement"]) == key)
        assert sum(r[1] for r in rows) == rows[-1][2] == count
    writes = trends.first_sightings(store.accepted_writes(spark, sf001))
    early, late = (trends.first_sightings(store.accepted_writes(spark, sf001, where=F.col("written_at").between(*span))) for span in (("2000-01-01", "2025-04-01"), ("2025-03-20", "2099-01-01")))
    merged = trends.merge_sightings(late, early)
    assert merged.exceptAll(writes).isEmpty() and merged.count() == writes.count()


def test_retry_waits_against_reference_sql(spark, sf001):
    _same(crawling.fetch_retry_backoff(spark, sf001), sf001, crawling.FETCH_RETRY_BACKOFF_SQL)


def test_medians_are_exact(spark):
    pick = random.Random(2)
    groups = {(h, n): [pick.choice([pick.randrange(-3_000_000, 9_000_000), 5]) for _ in range(n)] for h in ("a", None) for n in (1, 2, 7, 500, 501)}
    df = spark.createDataFrame([(*k, v) for k, vs in groups.items() for v in vs], "h string, a int, v long")
    assert {(r["h"], r["a"]): r["median"] for r in crawling.exact_medians(df, ["h", "a"], "v").collect()} == {k: median(vs) for k, vs in groups.items()}


def test_schedule_catches_more_changes(spark):
    """Pages change at random with known rates; gaps between visits are irregular."""
    pick, rates, rows = random.Random(4), {"http://h/a": 2.0, "http://h/b": 0.2, "http://h/c": 0.02}, []
    for url, rate in rates.items():
        at = NOON
        for i in range(400):
            days = pick.choice([0.2, 0.5, 1.0, 2.3]) if i else None
            at += timedelta(days=days or 0)
            rows.append((url, at, days, pick.random() < 1 - math.exp(-rate * days) if i else None))
    visits = spark.createDataFrame(rows, "url string, fetched_at timestamp, days double, changed boolean")
    plan = {r["url"]: r for r in crawling.schedule(visits).collect()}
    for url, rate in rates.items():
        assert plan[url]["changes_per_day"] == pytest.approx(rate, rel=0.25, abs=0.02)
    caught = lambda every: sum((1 - math.exp(-rates[u] * t)) / t for u, t in every.items())
    per_day = sum(1 / r["interval_days"] for r in plan.values())
    assert per_day == pytest.approx(sum(399 / sum(r[2] or 0 for r in rows if r[0] == u) for u in rates))
    assert caught({u: r["interval_days"] for u, r in plan.items()}) > 1.2 * caught(dict.fromkeys(rates, 3 / per_day))
