"""How prices and series develop from week to week and day to day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemetrics.functions.columns import is_finite, utc_date, utc_date_of_ns
from pagemetrics.plans.history import price_changes
from pagemetrics.plans.store import accepted_writes, stored_points

SERIES = ["db_name", "retention_policy", "series_key"]


def week_of(date: Column) -> Column:
    """The Monday of a date's week."""
    return F.trunc(date, "week")


def weekly_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How ticket prices move from week to week, whichever items are on sale.

    Only series with prices in both weeks are compared, each with the same weight
    whatever its level: the change is the geometric mean of their price ratios, and
    the index, 100 in the first week, is the product of all changes so far. Weeks
    without prices are skipped; where no series matches, the index stays.
    """
    prices = stored_points(spark, tables_dir, where=F.col("measurement") == "ticket_price")
    prices = prices.where((F.col("field") == "price") & is_finite("value") & (F.col("value") > 0))
    return chained_index(prices.select(*SERIES, utc_date_of_ns("time_ns").alias("date"), "value"))


def chained_index(prices: DataFrame) -> DataFrame:
    """``weekly_price_index`` of any prices above zero, by series and ``date``."""
    weekly = prices.groupBy(*SERIES, week_of(F.col("date")).alias("week")).agg(F.avg(F.ln("value")).alias("level"))
    # One row per week, series and database is left; the windows are over weeks.
    by_series = Window.partitionBy(*SERIES).orderBy("week")
    weekly = weekly.select("*", F.lag("week").over(by_series).alias("earlier"), (F.col("level") - F.lag("level").over(by_series)).alias("ratio"))
    pairs = weekly.groupBy("db_name", "week", "earlier").agg(F.count(F.lit(1)).alias("matched"), F.avg("ratio").alias("ratio"))
    weeks = pairs.groupBy("db_name", "week").agg(F.collect_list(F.struct("earlier", "matched", "ratio")).alias("pairs"))
    by_week = Window.partitionBy("db_name").orderBy("week")
    weeks = weeks.withColumn("before", F.lag("week").over(by_week))
    match = F.get(F.filter("pairs", lambda p: p["earlier"] == F.col("before")), F.lit(0))
    weeks = weeks.select("db_name", "week", F.coalesce(match["matched"], F.lit(0)).cast("long").alias("matched"), match["ratio"].alias("ratio"))
    index = F.lit(100.0) * F.exp(F.sum(F.coalesce("ratio", F.lit(0.0))).over(by_week.rowsBetween(Window.unboundedPreceding, 0)))
    return weeks.select("db_name", "week", "matched", F.exp("ratio").alias("change"), index.alias("price_index"))


def price_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page and week: how many ticket items changed price, how often, and by how much."""
    return summarize_changes(price_changes(spark, tables_dir))


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Changes from or to no price, NaN or infinity count, but have no amount."""
    amount = F.when(is_finite("old_price") & is_finite("new_price"), F.col("new_price") - F.col("old_price"))
    return (
        changes.withColumn("amount", amount)
        .groupBy("url", week_of(utc_date("changed_at")).alias("week"))
        .agg(
            F.countDistinct(F.struct("type", "day", "duration")).alias("items_changed"),
            F.count(F.lit(1)).alias("changes"),
            F.count(F.when(F.col("amount") > 0, 1)).alias("raised"),
            F.count(F.when(F.col("amount") < 0, 1)).alias("lowered"),
            F.avg(F.abs("amount")).alias("mean_change"),
            F.max(F.when(F.col("amount") > 0, F.col("amount"))).alias("max_raise"),
            F.max(F.when(F.col("amount") < 0, -F.col("amount"))).alias("max_cut"),
        )
    )


def first_sightings(writes: DataFrame) -> DataFrame:
    """One row per series: when its first point was written and its longest tag value."""
    longest = F.coalesce(F.array_max(F.transform("tag_entries", lambda tag: F.length(tag["value"]))), F.lit(0))
    return writes.where(F.size("fields") > 0).groupBy(*SERIES, "measurement").agg(
        F.min("written_at").alias("first_written"), F.max(longest).alias("longest_tag")
    )


def merge_sightings(known: DataFrame, new: DataFrame) -> DataFrame:
    """Both tables of first sightings as one, whatever their order or overlap."""
    both = known.unionByName(new)
    return both.groupBy(*SERIES, "measurement").agg(F.min("first_written").alias("first_written"), F.max("longest_tag").alias("longest_tag"))


def growth(sightings: DataFrame) -> DataFrame:
    """New series per database, measurement and day, and how many there are by then."""
    daily = sightings.groupBy("db_name", "measurement", utc_date("first_written").alias("day")).agg(
        F.count(F.lit(1)).alias("new_series"), F.max("longest_tag").cast("int").alias("longest_tag")
    )
    so_far = Window.partitionBy("db_name", "measurement").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("db_name", "measurement", "day", "new_series", F.sum("new_series").over(so_far).alias("total_series"), "longest_tag")


def series_cardinality_growth(spark: SparkSession, tables_dir: str, known: DataFrame | None = None) -> DataFrame:
    """New series per day and measurement, to catch tags that take ever new values.

    ``known`` are first sightings of earlier writes, which then needn't be in the log."""
    sightings = first_sightings(accepted_writes(spark, tables_dir))
    return growth(sightings if known is None else merge_sightings(known, sightings))
