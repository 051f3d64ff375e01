"""A saved copy of the store's points, kept up to date from the write log.

Points lie in one folder per UTC day. A refresh replays only the writes since the
last one, and writes anew only the days that they change. Nothing is overwritten:
each refresh adds folders, then one row per day to the table ``days`` that says where
the day's points are now. A refresh that was stopped has added no such rows, so it
can be repeated. A reader opens only the days that it needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemetrics.functions.columns import utc_date_of_ns, utc_time
from pagemetrics.plans.store import APPLIED_COLUMNS, STORED, stored_points
from pagemetrics.session import job_dir, spark_path_exists
from pagemetrics.sources.tables import read_table

COLUMNS = [*APPLIED_COLUMNS, "tag_entries"]
# Types of the points; text unless said.
SCHEMA = dict.fromkeys(COLUMNS, "string") | {"time_ns": "long", "value": "double", "shard_id": "long", "tag_entries": "array<struct<key:string,value:string>>"}
CHANGES = [*STORED, "change", "old_value", "new_value"]


def snapshot_days(spark: SparkSession, path: str) -> DataFrame | None:
    """``day``, ``folder`` and ``until`` (the last write it knows) of every day; null if there is no snapshot."""
    if not spark_path_exists(spark, f"{path}/days"):
        return None
    # Folders of one refresh share their number, which rises with each refresh.
    newest = F.max_by("folder", "number").alias("folder")
    return spark.read.parquet(f"{path}/days").groupBy("day").agg(newest, F.max("until").alias("until"), F.max("number").alias("number"))


def read_snapshot(spark: SparkSession, path: str, wanted: Column | None = None) -> DataFrame:
    """The stored points, of those days only for which ``wanted`` (of ``day``) holds."""
    days = snapshot_days(spark, path)
    # One row per day of points: a short list, whatever the number of points.
    rows = (days if wanted is None else days.where(wanted)).where("day is not null and folder is not null").collect()
    kinds = ", ".join(f"{c} {kind}" for c, kind in SCHEMA.items())
    if not rows:
        return spark.createDataFrame([], kinds)
    return spark.read.schema(kinds).parquet(*[f"{path}/{r['folder']}/point_day={r['day']}" for r in rows])


def _add(points: DataFrame, path: str, number: int, until) -> None:
    """Write whole days, and only then say that they are there. ``until`` is kept even
    if no day has changed."""
    spark, folder = points.sparkSession, f"points-{uuid.uuid4().hex}"
    # Large days are split over several tasks and files, small ones are put together.
    points.select(*COLUMNS, utc_date_of_ns("time_ns").alias("point_day")).hint("rebalance", "point_day").write.partitionBy("point_day").parquet(f"{path}/{folder}")
    days = points.select(utc_date_of_ns("time_ns").alias("day")).distinct().select("day", F.lit(folder).alias("folder"))
    mark = spark.createDataFrame([(None, None)], "day date, folder string")
    days.unionAll(mark).select("*", F.lit(until).alias("until"), F.lit(number).alias("number")).coalesce(1).write.mode("append").parquet(f"{path}/days")


def refresh(spark: SparkSession, tables_dir: str, path: str, until: str | None = None) -> DataFrame:
    """Bring the snapshot in ``path`` up to the writes received by ``until`` (all if none),
    starting it if there is none, and return what that added or changed.

    Later writes win over all earlier ones, so the writes since the last refresh are
    replayed alone and compared with the stored points of the days they touch.
    """
    days = snapshot_days(spark, path)
    since, number = days.agg(F.max("until"), F.max("number")).first() if days is not None else (None, 0)
    received = F.lit(True) if until is None else F.col("written_at") <= utc_time(until)
    if since is not None:
        received = received & (F.col("written_at") > F.lit(since))
    last = read_table(spark, tables_dir, "ts_points", "written_at").where(received).agg(F.max("written_at")).first()[0]
    new = stored_points(spark, tables_dir, where=received, tags=True).select(*COLUMNS)
    work = f"{path}/changes-{uuid.uuid4().hex}"
    if days is None:
        _add(new, path, 1, last)
        new.select(*STORED, F.lit("added").alias("change"), F.lit(None).cast("double").alias("old_value"), F.col("value").alias("new_value")).write.parquet(work)
        return spark.read.parquet(work)
    new.withColumn("day", utc_date_of_ns("time_ns")).write.parquet(f"{work}/writes")
    new = spark.read.parquet(f"{work}/writes")

    def touched(rows: DataFrame) -> Column:
        return F.col("day").isin([r["day"] for r in rows.select("day").distinct().collect()])

    old = read_snapshot(spark, path, touched(new)).select(*STORED, F.col("value").alias("old_value"), F.lit("changed").alias("change"))
    compared = new.join(old, STORED, "left").where(F.col("change").isNull() | ~F.col("value").eqNullSafe(F.col("old_value")))
    compared.withColumn("change", F.coalesce("change", F.lit("added"))).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    kept = read_snapshot(spark, path, touched(changes)).join(changes, STORED, "left_anti")
    _add(kept.select(*COLUMNS).unionByName(changes.select(*COLUMNS)), path, number + 1, last or since)
    return changes.withColumnRenamed("value", "new_value").select(*CHANGES)


def refresh_store_snapshot(spark: SparkSession, tables_dir: str, since: str = "2025-05-12 00:00:00", path: str | None = None) -> DataFrame:
    """What the writes after ``since`` add to or change in the stored points. The snapshot
    in ``path`` is brought up to date; without one, it is first made as of ``since``."""
    path = path or job_dir(spark, "store_snapshot")
    if snapshot_days(spark, path) is None:
        refresh(spark, tables_dir, path, until=since)
    return refresh(spark, tables_dir, path)
