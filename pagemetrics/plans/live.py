"""Reading a measurement out of a live store, one request per shard.

The store answers each request in chunks. A scan of a database is whole only if every
shard gave a good reply; anything else gives no rows and a reason, so a partial read
is never taken for a whole one. ``sources.timeseries`` sends the requests; recorded
replies have the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemetrics.functions.columns import timestamp_ns
from pagemetrics.plans.responses import cell_text, decode_bodies
from pagemetrics.session import job_dir, sized_broadcast
from pagemetrics.sources.tables import read_table, spread
from pagemetrics.sources.timeseries import register

SCAN = ["scan_id", "db_name", "measurement"]
TAGS = ("type", "day", "duration", "page")
REPLY_COLUMNS = [*SCAN, "shard_id", "chunk", "http_status", "body"]


def rfc3339_ns(text: Column) -> Column:
    """Nanoseconds since the epoch of a time with up to nine fraction digits."""
    parts = r"^([^.]{19})(?:\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:[0-9]{2})$"
    second = F.concat(F.regexp_extract(text, parts, 1), F.regexp_extract(text, parts, 3)).try_cast("timestamp")
    return F.unix_seconds(second) * 1_000_000_000 + F.rpad(F.regexp_extract(text, parts, 2), 9, "0").cast("long")


def reply_problems(chunks: DataFrame) -> DataFrame:
    """One row per shard's reply, with the ``reason`` why it can't be used, if any."""
    last = F.max("chunk")
    ended = F.max_by("partial", "chunk")
    numbers = F.min("chunk"), F.count(F.lit(1)), F.countDistinct("chunk")
    reason = (
        F.when(F.max("problem").isNotNull(), F.max("problem"))
        .when((numbers[0] != 0) | (numbers[1] != last + 1) | (numbers[2] != last + 1), F.lit("missing or repeated chunk"))
        .when(ended, F.lit("last chunk never came"))
        .when(F.count(F.when(~F.col("partial"), 1)) != 1, F.lit("ended before its last chunk"))
    )
    return chunks.groupBy(*SCAN, "shard_id").agg(reason.alias("reason"))


def whole_scans(replies: DataFrame, shards: DataFrame, databases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The points of every whole scan, and a table of why others have none.

    A point counts in the reply of the shard whose time range holds it, its end
    excluded. If a reply repeats a point, its last row counts.
    """
    decoded = decode_bodies(replies.select(*REPLY_COLUMNS))
    problem = F.when(~F.col("http_status").eqNullSafe(F.lit(200)), F.concat(F.lit("status "), F.coalesce(F.col("http_status").cast("string"), F.lit("unknown"))))
    partial = F.coalesce(F.exists("results", lambda r: F.coalesce(r["partial"], F.lit(False))), F.lit(False))
    chunks = decoded.withColumn("problem", F.coalesce(problem, "reject_reason")).withColumn("partial", partial)

    # Scans and shards are few beside the points; what is wrong is found without the bodies.
    asked = replies.select(*SCAN).distinct()
    known = databases.select("db_name").distinct().withColumn("known", F.lit(True))
    expected = asked.join(known, "db_name", "left").join(shards.select("db_name", "shard_id"), "db_name", "left")
    replied = reply_problems(chunks.select(*SCAN, "shard_id", "chunk", "problem", "partial")).withColumn("replied", F.lit(True))
    reason = (
        F.when(F.col("known").isNull(), F.lit("database not found"))
        .when(F.col("shard_id").isNull(), F.lit(None))
        .when(F.col("replied").isNull(), F.lit("no reply"))
        .otherwise(F.col("reason"))
    )
    checked = expected.join(replied, [*SCAN, "shard_id"], "left").select(*SCAN, "shard_id", reason.alias("reason")).checkpoint()
    failed = checked.where("reason is not null")
    good = checked.join(failed.select(*SCAN).distinct(), SCAN, "left_anti").where("shard_id is not null")
    bounds = shards.select("db_name", "shard_id", "retention_policy", timestamp_ns("start_time").alias("_from"), timestamp_ns("end_time").alias("_to"))
    good = sized_broadcast(good.drop("reason").join(bounds, ["db_name", "shard_id"]))

    kept = chunks.join(good, [*SCAN, "shard_id"])
    carried = [*SCAN, "retention_policy", "shard_id", "chunk", "_from", "_to"]
    series = kept.select(*carried, F.posexplode("results").alias("_r", "result")).select(*carried, "_r", F.posexplode("result.series").alias("_s", "series"))
    rows = series.select(*carried, "_r", "_s", F.col("series.columns").alias("names"), F.posexplode("series.values").alias("_v", "cells"))

    def cell(name: str) -> Column:
        return F.get("cells", F.array_position("names", name).cast("int") - 1)

    points = rows.select(
        *carried, "_r", "_s", "_v", rfc3339_ns(cell_text(cell("time"))).alias("time_ns"),
        *[cell_text(cell(tag)).alias(tag) for tag in TAGS],
        *[F.try_variant_get(cell(field), "$", "double").alias(field) for field in ("price", "seats_left")],
    ).where((F.col("time_ns") >= F.col("_from")) & (F.col("time_ns") < F.col("_to")))
    newest = F.max_by(F.struct("price", "seats_left"), F.struct("chunk", "_r", "_s", "_v"))
    key = [*SCAN, "retention_policy", "shard_id", "time_ns", *TAGS]
    return points.groupBy(*key).agg(newest.alias("point")).select(*key, "point.price", "point.seats_left"), failed


def read_live_measurement(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The points of every recorded scan that is whole; the others are written to
    ``failed_scans`` with the shard and the reason."""
    replies = spread(read_table(spark, tables_dir, "ts_shard_reads", *REPLY_COLUMNS))
    points, failed = whole_scans(replies, read_table(spark, tables_dir, "ts_shards"), read_table(spark, tables_dir, "ts_databases"))
    failed.write.mode("overwrite").parquet(f"{out_dir or job_dir(spark, 'read_live_measurement')}/failed_scans")
    return points


def read_store(spark: SparkSession, options: dict, shards: DataFrame, databases: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Read a measurement from the store that ``options`` of the ``timeseries`` source
    name. The replies are kept first, so each shard is asked once."""
    register(spark)
    path = f"{out_dir or job_dir(spark, 'read_store')}"
    spark.read.format("timeseries").options(**options).load().write.parquet(f"{path}/replies")
    points, failed = whole_scans(spark.read.parquet(f"{path}/replies"), shards, databases)
    failed.write.parquet(f"{path}/failed_scans")
    return points
