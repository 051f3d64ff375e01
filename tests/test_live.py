"""Reading a store shard by shard. All replies are made up."""

import json
from datetime import datetime, timezone

import pytest

from pagemetrics.plans import live

DAY = [datetime(2025, 3, d, tzinfo=timezone.utc) for d in range(1, 5)]
NS = 1_000_000_000
START = int(DAY[0].timestamp()) * NS


def body(values, partial=False, error=None):
    series = [{"name": "m", "columns": ["time", "day", "page", "price", "type"], "values": values}] if values else []
    return json.dumps({"results": [{"statement_id": 0, "series": series} | ({"partial": True} if partial else {}) | ({"error": error} if error else {})]})


FIRST = [["2025-03-01T00:00:00Z", "Mon", None, 5, "VIP"], ["2025-03-01T10:00:00.123456789Z", "Mon", "p", 1.5, "VIP"]]
AGAIN = [["2025-03-01T10:00:00.123456789Z", "Mon", "p", 2, "VIP"], ["2025-03-02T00:00:00Z", "Mon", "p", 9, "VIP"]]
SECOND = [["2025-03-02T00:00:00Z", "Mon", "p", 7, "VIP"]]
GOOD = [(1, 0, 200, body(FIRST, partial=True)), (1, 1, 200, body(AGAIN)), (2, 0, 200, body(SECOND)), (3, 0, 200, body([]))]
BAD = {
    "missing or repeated chunk": GOOD[1:],
    "last chunk never came": [GOOD[0], *GOOD[2:]],
    "ended before its last chunk": [(1, 0, 200, body(FIRST)), *GOOD[1:]],
    "no reply": GOOD[:3],
    "status 500": [*GOOD[:3], (3, 0, 500, body([]))],
    "invalid json": [*GOOD[:3], (3, 0, 200, '{"results":[{')],
    "result error": [*GOOD[:3], (3, 0, 200, body([], error="timeout"))],
}


@pytest.fixture()
def store(spark):
    shards = [(i + 1, "db", "autogen", DAY[i], DAY[i + 1]) for i in range(3)]
    return (
        spark.createDataFrame(shards, "shard_id long, db_name string, retention_policy string, start_time timestamp, end_time timestamp"),
        spark.createDataFrame([("db",), ("empty",)], "db_name string"),
    )


EXPECTED = {
    (1, START, "VIP", "Mon", None, 5.0), (1, START + 36000 * NS + 123456789, "VIP", "Mon", "p", 2.0), (2, START + 86400 * NS, "VIP", "Mon", "p", 7.0),
}


def points(df, scan=None):
    return {(r["shard_id"], r["time_ns"], r["type"], r["day"], r["page"], r["price"]) for r in df.collect() if scan in (None, r["scan_id"])}


def test_only_whole_scans_give_rows(spark, store):
    scans = {0: ("db", GOOD), 99: ("gone", GOOD), **{i: ("db", replies) for i, replies in enumerate(BAD.values(), 1)}}
    rows = [(scan, db, "m", *reply) for scan, (db, replies) in scans.items() for reply in replies]
    replies = spark.createDataFrame(rows, "scan_id long, db_name string, measurement string, shard_id long, chunk int, http_status int, body string")
    found, failed = live.whole_scans(replies, *store)
    assert found.count() == 3 and points(found, scan=0) == EXPECTED
    reasons = {r["scan_id"]: r["reason"] for r in failed.collect()}
    assert reasons == {99: "database not found", **{i: reason for i, reason in enumerate(BAD, 1)}}
