"""The time-series store rebuilt from its write log, and the analytics over it.

``ts_points`` logs every point write the store received. Replaying it gives the
points the store holds: a write's time defaults to its arrival, its policy to
the database's default; it is kept only when its database exists and a shard
of that database and policy covers its time; and for each series, time and
field the latest write wins.

Shards are small metadata. They are expanded to one row per covered UTC day,
so the range match becomes an equi-join on (database, policy, day) plus the
exact bounds; the expanded table is broadcast only after its size is checked,
and otherwise joined by shuffle on those keys, which spreads a busy policy
over its days instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemetrics.functions.columns import (
    US_PER_DAY,
    US_PER_HOUR,
    floor_div,
    is_finite,
    ns_to_timestamp,
    series_key,
    timestamp_ns,
    utc_date,
    utc_date_of_ns,
)
from pagemetrics.operators.ordered import sequence_with_previous
from pagemetrics.session import job_dir, sized_broadcast
from pagemetrics.sources.tables import read_table

NS_PER_DAY = US_PER_DAY * 1000
NS_PER_HOUR = US_PER_HOUR * 1000
POINT = ["db_name", "retention_policy", "series_key", "time_ns"]

# DuckDB SQL stating what late_writes returns, over the tables as views.
LATE_WRITES_SQL = """
SELECT measurement,
       DATE '1970-01-01' + CAST(floor(time_ns / 86400000000000) AS INTEGER) AS point_day,
       count(*) AS writes,
       count(*) FILTER (WHERE epoch_us(written_at) * 1000 - time_ns > 86400000000000) AS late,
       max(epoch_us(written_at) * 1000 - time_ns) / 1e9 AS max_delay_seconds
FROM ts_points WHERE time_ns IS NOT NULL
GROUP BY 1, 2
"""
STORED = [*POINT, "field"]
# Logged writes that one task replays, which bounds its memory.
WRITES_PER_TASK = 200_000


def resolved_writes(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    """Every logged write with its time and policy resolved, its series key and
    tag entries, whether its database exists, and the covering shard (null
    when none). ``where`` filters the log rows at the scan."""
    pts = read_table(spark, tables_dir, "ts_points")
    if where is not None:
        pts = pts.where(where)
    dbs = sized_broadcast(
        read_table(spark, tables_dir, "ts_databases", "db_name", "default_policy").withColumn(
            "_known", F.lit(True)
        )
    )
    w = (
        pts.join(dbs, "db_name", "left")
        .withColumn("written_policy", F.col("retention_policy"))
        .withColumn("logged_time_ns", F.col("time_ns"))
        .withColumn("retention_policy", F.coalesce("retention_policy", "default_policy"))
        .withColumn("time_ns", F.coalesce("time_ns", timestamp_ns("written_at")))
        .withColumn("series_key", series_key("measurement", "tags"))
        .withColumn("tag_entries", F.array_sort(F.map_entries("tags")))
        .withColumn("known_db", F.coalesce("_known", F.lit(False)))
        .withColumn("_day", floor_div(F.col("time_ns"), NS_PER_DAY))
        .drop("default_policy", "_known")
    )
    shards = shard_days(spark, tables_dir)
    joined = w.join(
        shards,
        (w.db_name == shards.s_db)
        & (w.retention_policy == shards.s_policy)
        & (w._day == shards.s_day)
        & (w.time_ns >= shards.s_start)
        & (w.time_ns < shards.s_end),
        "left",
    )
    return joined.drop("s_db", "s_policy", "s_day", "s_start", "s_end", "_day")


def shard_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per shard and UTC day it covers, bounds in nanoseconds; broadcast
    when its size allows."""
    sh = read_table(spark, tables_dir, "ts_shards", "shard_id", "db_name", "retention_policy", "start_time", "end_time")
    start = timestamp_ns("start_time")
    end = timestamp_ns("end_time")
    days = F.sequence(floor_div(start, NS_PER_DAY), floor_div(end - 1, NS_PER_DAY))
    expanded = sh.where(F.col("end_time") > F.col("start_time")).select(
        "shard_id",
        F.col("db_name").alias("s_db"),
        F.col("retention_policy").alias("s_policy"),
        start.alias("s_start"),
        end.alias("s_end"),
        F.explode(days).alias("s_day"),
    )
    return sized_broadcast(expanded)


def accepted_writes(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    """The logged writes that the store keeps: a known database, and a shard that covers the time."""
    return resolved_writes(spark, tables_dir, where).where(F.col("known_db") & F.col("shard_id").isNotNull())


def replay_tasks(spark: SparkSession, tables_dir: str) -> int:
    """Over how many tasks the write log is replayed: a longer log takes more tasks, not larger ones."""
    return tasks_for(read_table(spark, tables_dir, "ts_points"))


def tasks_for(writes: DataFrame) -> int:
    """How many tasks merge ``writes``, so that each holds a bounded number of them."""
    return max(writes.sparkSession.sparkContext.defaultParallelism, -(-writes.count() // WRITES_PER_TASK))


def stored_points(
    spark: SparkSession, tables_dir: str, where=None, point_where=None, tags: bool = False, together=("series_key", "time_ns")
) -> DataFrame:
    """One row per stored (db_name, retention_policy, series_key, time_ns, field):
    the value of the latest write (ties to the larger value).

    ``where`` filters log rows at the scan; ``point_where`` filters resolved
    writes before the overwrite step (on point columns only). ``tags`` adds the
    series' ``tag_entries``, which then take part in the shuffle. Rows that are equal
    in the ``together`` columns share a task, so steps that group by them need no
    further shuffle; these may be key columns and ``hour``, which is then added.
    """
    w = accepted_writes(spark, tables_dir, where)
    if point_where is not None:
        w = w.where(point_where)
    carried = ["tag_entries"] if tags else []
    held = [F.max(c).alias(c) for c in carried]
    hour = ["hour"] if "hour" in together else []
    if hour:
        w = w.withColumn("hour", ns_to_timestamp(F.col("time_ns") - F.pmod(F.col("time_ns"), F.lit(NS_PER_HOUR))))
    key = [*STORED, "measurement", "shard_id", *hour]
    fields = w.select(*POINT, "measurement", "shard_id", *hour, *carried, "written_at", F.explode("fields").alias("field", "value"))
    # One shuffle serves the overwrite step and later steps per point; time in
    # its key spreads a busy series.
    fields = fields.repartition(replay_tasks(spark, tables_dir), *together)
    # Two sums over plain numbers need no sort, unlike one over pairs.
    largest = fields.groupBy(*key, "written_at").agg(F.max("value").alias("value"), *held)
    newest = largest.groupBy(*key).agg(F.max_by("value", "written_at").alias("value"), *held)
    return newest.select("db_name", "retention_policy", "series_key", "measurement", "time_ns", "field", "value", "shard_id", *hour, *carried)


APPLIED_COLUMNS = ["db_name", "retention_policy", "series_key", "measurement", "time_ns", "field", "value", "shard_id"]


def apply_point_writes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the write log into the stored points and write them as a table
    partitioned by database and policy."""
    path = out_dir or job_dir(spark, "stored_points")
    stored_points(spark, tables_dir).select(*APPLIED_COLUMNS).write.mode("overwrite").partitionBy(
        "db_name", "retention_policy"
    ).parquet(path)
    return spark.read.parquet(path).select(*APPLIED_COLUMNS)


def rejected_point_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points the store could not keep: unknown database, or no shard of the
    policy covering the time."""
    w = resolved_writes(spark, tables_dir).where(~F.col("known_db") | F.col("shard_id").isNull())
    return w.groupBy(*POINT).agg(
        F.when(F.max(F.col("known_db").cast("int")) == 0, F.lit("unknown database"))
        .otherwise(F.lit("no shard"))
        .alias("reason"),
        F.count(F.lit(1)).alias("rows"),
    )


def duplicate_point_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points written two or more times: how many writes, how many were exact
    repeats, and whether a rewrite changed a field's value."""
    w = resolved_writes(spark, tables_dir)
    # A whole row is its point with these; the policy and time it was written with are those of the point, or null.
    rest = [
        "write_batch",
        "written_at",
        F.isnull("written_policy").alias("no_policy"),
        "measurement",
        "tag_entries",
        F.isnull("logged_time_ns").alias("no_time"),
        F.array_sort(F.map_entries("fields")).alias("entries"),
    ]
    distinct_rows = w.groupBy(*POINT, *rest).agg(F.count(F.lit(1)).alias("copies"))
    # The first field of a row stands for the row in the counts; so does the null of a row without fields.
    fields = distinct_rows.select(*POINT, "copies", F.posexplode_outer("entries").alias("at", "entry"))
    counted = F.coalesce("at", F.lit(0)) == 0
    per_field = fields.groupBy(*POINT, F.col("entry.key").alias("field")).agg(
        F.sum(F.when(counted, F.col("copies")).otherwise(0)).alias("writes"),
        F.count_if(counted).alias("distinct_rows"),
        (F.min("entry.value") < F.max("entry.value")).alias("changed"),
    )
    per_point = per_field.groupBy(*POINT).agg(
        F.sum("writes").alias("writes"),
        (F.sum("writes") - F.sum("distinct_rows")).alias("exact_repeats"),
        F.coalesce(F.max("changed"), F.lit(False)).alias("changed"),
    )
    return per_point.where("writes >= 2")


def list_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored series with its point count and time extent."""
    return stored_points(spark, tables_dir).groupBy("db_name", "retention_policy", "series_key").agg(
        F.first("measurement").alias("measurement"),
        F.countDistinct("time_ns").alias("points"),
        F.min("time_ns").alias("first_time_ns"),
        F.max("time_ns").alias("last_time_ns"),
    )


def last_point_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored value of each field of each series."""
    return stored_points(spark, tables_dir).groupBy("db_name", "retention_policy", "series_key", "field").agg(
        F.max("time_ns").alias("last_time_ns"), F.max_by("value", "time_ns").alias("last_value")
    )


def list_tag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of each tag key per database and measurement, with how
    many series carry each."""
    series = stored_points(spark, tables_dir, tags=True).groupBy("db_name", "retention_policy", "series_key").agg(
        F.first("measurement").alias("measurement"), F.first("tag_entries").alias("tag_entries")
    )
    tags = series.select(
        "db_name", "measurement", "retention_policy", "series_key", F.explode("tag_entries").alias("t")
    )
    return tags.groupBy("db_name", "measurement", F.col("t.key").alias("tag_key"), F.col("t.value").alias("tag_value")).agg(
        F.countDistinct("retention_policy", "series_key").alias("series")
    )


def points_per_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points, series and values each shard holds; empty shards give zeros."""
    # Counted up from points to series to shards, so no step holds the distinct points of a shard.
    points = stored_points(spark, tables_dir).groupBy("shard_id", "series_key", "time_ns").agg(F.count(F.lit(1)).alias("values"))
    held = points.groupBy("shard_id", "series_key").agg(F.count(F.lit(1)).alias("points"), F.sum("values").alias("values"))
    per_shard = held.groupBy("shard_id").agg(
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("series"), F.sum("values").alias("values")
    )
    shards = read_table(spark, tables_dir, "ts_shards", "shard_id", "db_name", "retention_policy")
    return shards.join(per_shard, "shard_id", "left").select(
        "shard_id",
        "db_name",
        "retention_policy",
        F.coalesce("points", F.lit(0)).alias("points"),
        F.coalesce("series", F.lit(0)).alias("series"),
        F.coalesce("values", F.lit(0)).alias("values"),
    )


def downsample_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price series downsampled to hourly count, min, max, mean and last."""
    prices = stored_points(spark, tables_dir, together=("series_key", "hour")).where(
        (F.col("field") == "price") & is_finite("value")
    )
    return (
        prices.groupBy("db_name", "retention_policy", "series_key", "hour")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("value").alias("min_price"),
            F.max("value").alias("max_price"),
            F.avg("value").alias("mean_price"),
            F.max_by("value", "time_ns").alias("last_price"),
        )
    )


def _ticket_prices(spark: SparkSession, tables_dir: str, measurement: str = "ticket_price") -> DataFrame:
    return stored_points(spark, tables_dir, where=F.col("measurement") == measurement, tags=True).where(
        F.col("field") == "price"
    ).withColumn("type", F.map_from_entries("tag_entries")["type"])


def price_stats_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price statistics per ticket type tag across all pages."""
    return (
        _ticket_prices(spark, tables_dir)
        .withColumn("day", utc_date_of_ns("time_ns"))
        .groupBy("db_name", "type", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.countDistinct("series_key").alias("series"),
            F.avg("value").alias("mean_price"),
            F.min("value").alias("min_price"),
            F.max("value").alias("max_price"),
        )
    )


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of finite prices per ticket type (values
    from the data, rank error at most n/accuracy); n is exact."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        _ticket_prices(spark, tables_dir)
        .where(is_finite("value"))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def series_gaps(spark: SparkSession, tables_dir: str, threshold_seconds: int = 6 * 3600) -> DataFrame:
    """Gaps longer than the threshold between consecutive points of a series."""
    points = stored_points(spark, tables_dir).select(*POINT).distinct()
    points = points.withColumn("_ts", ns_to_timestamp("time_ns"))
    seq = sequence_with_previous(
        points, ["db_name", "retention_policy", "series_key"], ["_ts", "time_ns"], ["time_ns"]
    )
    gap = F.col("time_ns") - F.col("prev_time_ns")
    return seq.where(gap > F.lit(threshold_seconds * 1_000_000_000)).select(
        "db_name",
        "retention_policy",
        "series_key",
        F.col("prev_time_ns").alias("gap_start_ns"),
        F.col("time_ns").alias("gap_end_ns"),
        (gap / 1e9).alias("gap_seconds"),
    )


def late_writes(spark: SparkSession, tables_dir: str, late_seconds: int = 86_400) -> DataFrame:
    """How late timed points reach the store, per measurement and point day."""
    pts = read_table(spark, tables_dir, "ts_points", "measurement", "time_ns", "written_at").where(
        F.col("time_ns").isNotNull()
    )
    delay = timestamp_ns("written_at") - F.col("time_ns")
    return (
        pts.withColumn("delay", delay)
        .withColumn("point_day", utc_date_of_ns("time_ns"))
        .groupBy("measurement", "point_day")
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.count(F.when(F.col("delay") > late_seconds * 1_000_000_000, 1)).alias("late"),
            (F.max("delay") / 1e9).alias("max_delay_seconds"),
        )
    )


def store_write_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the store receives per database, measurement and day of arrival."""
    pts = read_table(
        spark, tables_dir, "ts_points", "db_name", "measurement", "written_at", "write_batch", "retention_policy", "tags", "time_ns"
    )
    return (
        pts.withColumn("day", utc_date("written_at"))
        .groupBy("db_name", "measurement", "day")
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.countDistinct("write_batch").alias("batches"),
            F.countDistinct(F.struct("retention_policy", F.array_sort(F.map_entries("tags")))).alias("series"),
            F.count(F.when(F.col("time_ns").isNull(), 1)).alias("untimed"),
        )
    )


def approx_distinct_series(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Cheap estimate of distinct series per measurement and point day."""
    pts = read_table(spark, tables_dir, "ts_points", "db_name", "retention_policy", "measurement", "tags", "time_ns").where(
        F.col("time_ns").isNotNull()
    )
    ident = F.xxhash64("db_name", "retention_policy", "measurement", F.array_sort(F.map_entries("tags")))
    return (
        pts.withColumn("point_day", utc_date_of_ns("time_ns"))
        .groupBy("measurement", "point_day")
        .agg(F.approx_count_distinct(ident, rsd).alias("series_estimate"))
    )
