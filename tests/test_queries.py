"""Jobs over the test tables, checked against reference SQL in DuckDB and
against each other."""

import math
import os

import duckdb
import pytest

from pagemetrics.plans import fetches, pages, scans, store

TABLES = ["scrape_requests", "page_fetches", "ts_points", "ts_shards", "ts_databases", "ts_responses", "line_outbox"]


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _same(df, tables_dir, sql):
    cols, want = _duck(tables_dir, sql)
    got = df.select(*cols).collect()
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in want), key=repr)
    assert a == b


@pytest.mark.parametrize(
    "job,sql",
    [
        (fetches.url_requests, fetches.URL_REQUESTS_SQL),
        (fetches.host_fetch_summary, fetches.HOST_FETCH_SUMMARY_SQL),
        (fetches.retry_failed_requests, fetches.RETRY_FAILED_REQUESTS_SQL),
        (fetches.fetch_pages, fetches.FETCH_PAGES_SQL),
        (store.late_writes, store.LATE_WRITES_SQL),
    ],
)
def test_against_reference_sql(spark, sf001, job, sql):
    _same(job(spark, sf001), sf001, sql)


def test_prices_cover_every_record_once(spark, sf001):
    recs = pages.extract_price_records(spark, sf001)
    parsed = pages.parse_prices(spark, sf001)
    unparsed = pages.unparsed_prices(spark, sf001)
    n = recs.count()
    assert parsed.count() == n
    assert parsed.where("price is not null").count() + unparsed.count() == n
    assert recs.select("fetch_id", "pos").distinct().count() == n


def test_lines_split_into_storable_and_rejects(spark, sf001):
    lines = pages.to_lines(spark, sf001).count()
    storable = pages.price_lines_from_fetches(spark, sf001).count()
    rejects = pages.line_rejects(spark, sf001).count()
    assert storable + rejects == lines


def test_whole_job_writes_each_line_once(spark, sf001):
    from pagemetrics.plans import scrape

    got = scrape.scrape_price_points(spark, sf001, batch_size=100)
    assert got.count() == got.select("request_id", "pos").distinct().count() > 0
    assert all(" price=" in r.line for r in got.limit(50).collect())


def test_scrape_resumes_after_a_stop(spark, sf001, scratch):
    from pagemetrics.plans import scrape

    state = f"{scratch}/scrape"
    with pytest.raises(Exception):
        scrape.scrape_price_points(spark, sf001, batch_size=50, state_dir=state, sink_options={"failAfterRequests": "3"})
    resumed = scrape.resume_scrape_after_stop(spark, sf001, batch_size=50, state_dir=state)
    clean = scrape.scrape_price_points(spark, sf001, batch_size=50, state_dir=f"{scratch}/clean")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, clean.collect()))


def test_scan_ranges_and_shards(spark, sf001):
    whole = scans.scan_measurement(spark, sf001)
    ranged = scans.scan_time_range(spark, sf001)
    lo, hi = 1741564800000000000, 1742774400000000000
    assert ranged.count() == whole.where(f"time_ns between {lo} and {hi}").count()
    sharded = scans.scan_sharded(spark, sf001)
    assert sharded.count() == sharded.select("retention_policy", "series_key", "time_ns").distinct().count()


def test_store_consistency(spark, sf001):
    applied = store.apply_point_writes(spark, sf001)
    key = ["db_name", "retention_policy", "series_key", "time_ns", "field"]
    assert applied.count() == applied.select(*key).distinct().count()
    per_shard = store.points_per_shard(spark, sf001)
    assert per_shard.agg({"values": "sum"}).first()[0] == applied.count()
