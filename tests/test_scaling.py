"""Work is dealt so that larger tables mean more tasks and fewer fixed costs."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import types as T

from pagemetrics.operators import extract
from pagemetrics.plans import store

START = datetime(2025, 3, 1)


def save_log(spark, folder, writes=60):
    """A made-up write log of one series, half a minute between its points."""
    logged = (
        "id AS write_batch", "timestamp_seconds(1740787200 + id * 30) AS written_at", "'d' AS db_name", "CAST(NULL AS STRING) AS retention_policy",
        "'m' AS measurement", "map('page', 'p') AS tags", "CAST(NULL AS BIGINT) AS time_ns", "map('price', CAST(id AS DOUBLE)) AS fields",
    )
    spark.range(writes).selectExpr(*logged).write.parquet(f"{folder}/ts_points.parquet")
    spark.createDataFrame([("d", "p")], "db_name string, default_policy string").write.parquet(f"{folder}/ts_databases.parquet")
    shard = [(1, "d", "p", START - timedelta(days=1), START + timedelta(days=2))]
    spark.createDataFrame(shard, "shard_id long, db_name string, retention_policy string, start_time timestamp, end_time timestamp").write.parquet(
        f"{folder}/ts_shards.parquet"
    )


def test_longer_write_logs_take_more_tasks(spark, scratch, monkeypatch):
    save_log(spark, scratch)
    monkeypatch.setattr(store, "WRITES_PER_TASK", 2)
    assert store.stored_points(spark, scratch).rdd.getNumPartitions() == 30
    held = store.points_per_shard(spark, scratch).first()
    assert (held["points"], held["series"], held["values"]) == (60, 1, 60)
    hour = store.downsample_hourly(spark, scratch).first()
    assert (hour["n"], hour["min_price"], hour["max_price"], hour["mean_price"], hour["last_price"]) == (60, 0, 59, 29.5, 59)


def test_repeated_writes_are_told_apart_in_few_shuffles(spark, scratch):
    save_log(spark, scratch, writes=1)
    nan = float("nan")
    written = [  # made-up writes: time, database, policy, fields
        *[(1, "d", None, {"a": 1.0})] * 2, (1, "d", "p", {"a": 1.0}),
        (2, "d", None, {"a": 1.0}), (2, "d", None, {"b": 2.0}),
        (3, "d", None, {}), (3, "d", None, {"a": None}), (3, "d", None, {"a": 0.0}), (3, "d", None, {"a": -0.0}),
        (4, "d", None, {"b": 1.0, "a": nan}), (4, "d", None, {"a": 1.0, "b": 1.0}),
        *[(5, "unknown", None, {"a": nan, "b": 1.0})] * 2,
        (6, "d", None, {"a": 1.0}),
    ]
    rows = spark.createDataFrame(written, "time_ns long, db_name string, retention_policy string, fields map<string,double>")
    rows = rows.selectExpr("*", "1L AS write_batch", "timestamp_seconds(9) AS written_at", "'m' AS measurement", "map('page', 'p') AS tags")
    rows.write.mode("append").parquet(f"{scratch}/ts_points.parquet")
    found = store.duplicate_point_writes(spark, scratch)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 3
    assert sorted(tuple(r)[3:] + (r["db_name"], r["retention_policy"]) for r in found.collect()) == [
        (1, 3, 1, False, "d", "p"),
        (2, 2, 0, False, "d", "p"),
        (3, 4, 1, False, "d", "p"),
        (4, 2, 0, True, "d", "p"),
        (5, 2, 1, False, "unknown", None),
    ]


class Captured:
    """Stands in for a table of pages and gives back the function that tasks run."""

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("html", T.StringType())])

    def mapInArrow(self, run, schema):
        return run


def test_pages_are_read_a_few_at_a_time():
    pages = pa.RecordBatch.from_pydict({"id": list(range(250)), "html": ["<p>x</p>"] * 250})
    parts = list(extract.extract_records(Captured())(iter([pages])))
    assert max(part.num_rows for part in parts) <= extract.PAGES_AT_ONCE < 250
    assert [i for part in parts for i in part.column(0).to_pylist()] == list(range(250))
