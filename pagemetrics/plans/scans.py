"""Reads of the store as typed rows: a whole measurement, a time range, shard
slices, one page's series, and an export table.

The store's contents are the replayed write log (``plans.store``). Database,
measurement, page and time bounds are applied to the log rows before the
overwrite step, so they reach the Parquet scan; field values are then pivoted
into typed columns per point.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemetrics.functions.columns import ns_to_timestamp, utc_date, utc_date_of_ns, utc_time
from pagemetrics.plans.snapshot import read_snapshot
from pagemetrics.plans.store import stored_points
from pagemetrics.session import job_dir

TAGS = ("type", "day", "duration", "page")


def _to_ns(ts: str | None):
    return None if ts is None else F.unix_micros(utc_time(ts)) * 1000


def measurement_points(
    spark: SparkSession,
    tables_dir: str,
    db: str,
    measurement: str,
    policy: str | None = None,
    start: str | None = None,
    end: str | None = None,
    page: str | None = None,
    fields=("price", "seats_left"),
    snapshot: str | None = None,
) -> DataFrame:
    """One row per stored point (policy, series_key, time_ns) of a measurement,
    with its shard, tag columns and the given fields as typed columns.

    ``start`` and ``end`` are inclusive UTC timestamps; either may be omitted. With
    ``snapshot``, the folder of saved points, only its days in that range are read
    instead of the write log.
    """
    where = (F.col("db_name") == db) & (F.col("measurement") == measurement)
    if page is not None:
        where = where & (F.col("tags")["page"] == page)
    point_where = F.lit(True)
    if policy is not None:
        point_where = point_where & (F.col("retention_policy") == policy)
    if start is not None:
        point_where = point_where & (F.col("time_ns") >= _to_ns(start))
    if end is not None:
        point_where = point_where & (F.col("time_ns") <= _to_ns(end))
    if snapshot is not None:
        days = [F.col("day") >= utc_date(utc_time(start))] if start else []
        days += [F.col("day") <= utc_date(utc_time(end))] if end else []
        stored = read_snapshot(spark, snapshot, reduce(and_, days, F.lit(True)))
        page_tag = F.map_from_entries("tag_entries")["page"]
        where = (F.col("db_name") == db) & (F.col("measurement") == measurement) & (F.lit(page is None) | (page_tag == F.lit(page)))
        stored = stored.where(where & point_where)
    else:
        stored = stored_points(spark, tables_dir, where=where, point_where=point_where, tags=True)
    tags = F.map_from_entries(F.first("tag_entries"))
    aggs = [F.first("shard_id").alias("shard_id"), tags.alias("tags")]
    aggs += [F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in fields]
    points = stored.groupBy("retention_policy", "series_key", "time_ns").agg(*aggs)
    return points.select(
        "shard_id",
        "retention_policy",
        "series_key",
        "time_ns",
        *[F.col("tags")[t].alias(t) for t in TAGS],
        *fields,
    )


def scan_measurement(
    spark: SparkSession,
    tables_dir: str,
    db: str = "ticket_metrics",
    measurement: str = "ticket_price",
    policy: str = "autogen",
) -> DataFrame:
    """A whole measurement of one database and policy as typed rows."""
    pts = measurement_points(spark, tables_dir, db, measurement, policy)
    return pts.select("series_key", "time_ns", *TAGS, "price", "seats_left")


def scan_time_range(
    spark: SparkSession,
    tables_dir: str,
    db: str = "ticket_metrics",
    measurement: str = "ticket_price",
    policy: str = "autogen",
    start: str | None = "2025-03-10 00:00:00",
    end: str | None = "2025-03-24 00:00:00",
    snapshot: str | None = None,
) -> DataFrame:
    """Points of a measurement between two optional times, both inclusive."""
    pts = measurement_points(spark, tables_dir, db, measurement, policy, start, end, snapshot=snapshot)
    return pts.select("series_key", "time_ns", *TAGS, "price", "seats_left")


def scan_sharded(
    spark: SparkSession,
    tables_dir: str,
    db: str = "ticket_metrics",
    measurement: str = "ticket_price",
    policy: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """A measurement read one slice per shard, across all or one policy; a
    point on a shard boundary belongs to the later shard only."""
    pts = measurement_points(spark, tables_dir, db, measurement, policy, start, end, fields=("price",))
    return pts.repartition("shard_id").select("shard_id", "retention_policy", "series_key", "time_ns", "price")


def scan_page_series(
    spark: SparkSession,
    tables_dir: str,
    db: str = "ticket_metrics",
    measurement: str = "ticket_price",
    page: str = "spring-fair",
) -> DataFrame:
    """All stored price points of one page tag across its series and policies."""
    pts = measurement_points(spark, tables_dir, db, measurement, page=page, fields=("price",))
    return pts.select("retention_policy", "series_key", "time_ns", "type", "day", "duration", "price")


def export_measurement_to_table(
    spark: SparkSession,
    tables_dir: str,
    db: str = "ticket_metrics",
    measurement: str = "ticket_price",
    table_path: str | None = None,
) -> DataFrame:
    """Export every point of a measurement to a table partitioned by day."""
    pts = measurement_points(spark, tables_dir, db, measurement, fields=("price",))
    rows = pts.select(
        "retention_policy",
        "series_key",
        "time_ns",
        ns_to_timestamp("time_ns").alias("time"),
        utc_date_of_ns("time_ns").alias("point_day"),
        *TAGS,
        "price",
    )
    path = table_path or job_dir(spark, f"export_{measurement}")
    rows.repartition("point_day").write.mode("overwrite").partitionBy("point_day").parquet(path)
    return spark.read.parquet(path).select(
        "retention_policy", "series_key", "time_ns", "time", "point_day", *TAGS, "price"
    )
