"""When to fetch again: after a failure, and after a success."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemetrics.functions.columns import floor_div, url_host
from pagemetrics.operators.ordered import sequence_with_previous
from pagemetrics.plans.fetches import distinct_fetch_meta
from pagemetrics.plans.history import item_fetches
from pagemetrics.plans.pages import price_record_rows

US = 1_000_000
BUCKET_US = US  # waits of one second are ranked together

# DuckDB SQL stating what fetch_retry_backoff returns, over the tables as views.
FETCH_RETRY_BACKOFF_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM page_fetches WHERE request_id IS NOT NULL),
a AS (
  SELECT request_id, attempt, min(fetched_at) AS began, max(fetched_at) AS ended,
         arg_min(url, (fetched_at, fetch_id)) AS url, arg_max(html IS NOT NULL, (fetched_at, fetch_id)) AS ok
  FROM f GROUP BY ALL
),
w AS (
  SELECT CASE WHEN instr(trim(a.url), '://') > 0 THEN lower(regexp_extract(trim(a.url), '://([^/?#:]*)', 1)) END AS host,
         a.attempt, a.ok, (epoch_us(a.began) - epoch_us(b.ended)) / 1e6 AS wait
  FROM a JOIN a b ON a.request_id = b.request_id AND a.attempt = b.attempt + 1
)
SELECT host, attempt, count(*) AS retries, count(*) FILTER (WHERE ok) AS recovered,
       min(wait) AS min_wait, median(wait) AS median_wait, max(wait) AS max_wait
FROM w GROUP BY host, attempt
"""


def retry_waits(fetches: DataFrame) -> DataFrame:
    """One row per retry: ``host``, ``attempt``, ``wait`` in microseconds since the attempt
    before it ended, and whether it ``recovered`` the page."""
    row = F.struct("fetched_at", "fetch_id", "url", "has_html")
    attempts = fetches.where("request_id is not null").groupBy("request_id", "attempt").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    # A request has few attempts, each of them one row by now.
    order = Window.partitionBy("request_id").orderBy("attempt")
    before = F.lag(F.struct("attempt", "last.fetched_at")).over(order)
    wait = F.unix_micros("first.fetched_at") - F.unix_micros("before.fetched_at")
    retries = attempts.withColumn("before", before).where(F.col("before.attempt") == F.col("attempt") - 1)
    return retries.select(url_host("first.url").alias("host"), "attempt", wait.alias("wait"), F.col("last.has_html").alias("recovered"))


def exact_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``median`` of a column of whole numbers, exact for groups of any size.

    Equal values are counted first. Counts per second of values tell which second
    holds the middle ranks, and only the values of that second are put in order.
    """
    key = F.struct(*keys).alias("key")
    counts = values.groupBy(key, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", floor_div(F.col("v"), BUCKET_US))
    buckets = counts.groupBy("key", "bucket").agg(F.sum("n").alias("held"))
    upto = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.select("*", F.sum("held").over(upto).alias("reached"), F.sum("held").over(Window.partitionBy("key")).alias("total"))
    low, high = floor_div(F.col("total") + 1, 2), floor_div(F.col("total"), 2) + 1
    start = F.col("reached") - F.col("held")
    middle = buckets.where((start < high) & (F.col("reached") >= low)).select("key", "bucket", start.alias("start"), low.alias("low"), high.alias("high"))
    within = Window.partitionBy("key", "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(middle, ["key", "bucket"]).withColumn("rank", F.col("start") + F.sum("n").over(within))
    found = ranked.groupBy("key").agg(*[F.min(F.when(F.col("rank") >= F.col(r), F.col("v"))).alias(f"at_{r}") for r in ("low", "high")])
    return found.select("key.*", ((F.col("at_low") + F.col("at_high")) / 2).alias("median"))


def fetch_retry_backoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and attempt: how long the crawler waited before retrying, and how often it helped."""
    waits = retry_waits(distinct_fetch_meta(spark, tables_dir))
    summary = waits.groupBy("host", "attempt").agg(
        F.count(F.lit(1)).alias("retries"), F.count(F.when(F.col("recovered"), 1)).alias("recovered"),
        (F.min("wait") / US).alias("min_wait"), (F.max("wait") / US).alias("max_wait"),
    )
    medians = exact_medians(waits, ["host", "attempt"], "wait").select(F.col("host").alias("h"), F.col("attempt").alias("a"), (F.col("median") / US).alias("median_wait"))
    same = F.col("host").eqNullSafe(F.col("h")) & (F.col("attempt") == F.col("a"))
    return summary.join(medians, same).select("host", "attempt", "retries", "recovered", "min_wait", "median_wait", "max_wait")


def price_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch that gave prices, with the days since the one before it and whether
    any price of the page changed in between."""
    items = item_fetches(price_record_rows(spark, tables_dir))
    signature = F.sum(F.xxhash64("type", "day", "duration", "price").cast("decimal(20,0)"))
    fetches = items.groupBy("url", "fetch_id").agg(F.first("fetched_at").alias("fetched_at"), signature.alias("prices"))
    seen = sequence_with_previous(fetches.withColumn("at", F.col("fetched_at")), ["url"], ["fetched_at", "fetch_id"], ["at", "prices"])
    days = (F.unix_micros("fetched_at") - F.unix_micros("prev_at")) / (86_400 * US)
    return seen.select("url", "fetched_at", days.alias("days"), (F.col("prices") != F.col("prev_prices")).alias("changed"))


def change_rates(visits: DataFrame, prior_days: float = 7.0) -> DataFrame:
    """``rate``, the changes per day of each URL, from visits at irregular times.

    A visit only tells whether there was any change, so a long gap hides some. The
    rate is the likeliest one under which changes happen independently. It solves
    sum(w / (exp(rate w) - 1)) over gaps with a change = sum(w) over the others,
    found by halving. Gaps are grouped by length in steps of a tenth, so a URL with
    many visits needs no more memory than others. Half a change in ``prior_days``
    is added, and as many days without, so that few visits don't give extremes.
    """
    gaps = visits.where("days > 0").groupBy("url", F.round(F.log("days") * 10).alias("step"), "changed").agg(F.count(F.lit(1)).alias("n"), F.sum("days").alias("days"))
    changed = F.collect_list(F.when(F.col("changed"), F.struct((F.col("days") / F.col("n")).alias("w"), F.col("n").cast("double").alias("n"))))
    per_url = gaps.groupBy("url").agg(changed.alias("gaps"), F.coalesce(F.sum(F.when(~F.col("changed"), F.col("days"))), F.lit(0.0)).alias("quiet"))
    prior = F.array(F.struct(F.lit(prior_days).alias("w"), F.lit(0.5).alias("n")))
    per_url = per_url.select("url", F.concat("gaps", prior).alias("gaps"), (F.col("quiet") + prior_days / 2).alias("quiet"))

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        expected = F.aggregate("gaps", F.lit(0.0), lambda s, g: s + g["n"] * g["w"] / F.expm1(F.exp(middle) * g["w"]))
        too_low = expected > F.col("quiet")
        return F.struct(F.when(too_low, middle).otherwise(range_["low"]).alias("low"), F.when(too_low, range_["high"]).otherwise(middle).alias("high"))

    # Between one change in 3,000 years and 3,000 a second, on a logarithmic scale.
    start = F.struct(F.lit(-14.0).alias("low"), F.lit(19.0).alias("high"))
    rate = F.aggregate(F.sequence(F.lit(1), F.lit(40)), start, halve, lambda r: F.exp((r["low"] + r["high"]) / 2))
    return per_url.select("url", rate.alias("rate"))


def schedule(visits: DataFrame) -> DataFrame:
    """The time between fetches of each URL that catches most changes with as many
    fetches per host as now.

    A fetch every t days catches (1 - exp(-rate t)) / t changes a day. Over the URLs of
    a host the sum is largest where all have the same rate t, so each is fetched in
    proportion to its rate. The first ``next_fetch`` may lie in the past: it is due.
    """
    past = visits.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"), F.count(F.when(F.col("changed"), 1)).alias("changes"),
        F.coalesce(F.sum("days"), F.lit(0.0)).alias("days"), F.max("fetched_at").alias("last_fetch"),
    )
    known = past.join(change_rates(visits), "url").withColumn("host", url_host("url")).withColumn("per_day", F.try_divide(F.col("fetches") - 1, F.col("days")))
    hosts = known.groupBy("host").agg(F.sum("per_day").alias("budget"), F.sum("rate").alias("all_rates"))
    known = known.join(hosts.withColumnRenamed("host", "h"), F.col("host").eqNullSafe(F.col("h")))
    every = F.try_divide(F.col("all_rates"), F.col("budget") * F.col("rate"))
    seconds = F.least(F.round(every * 86_400), F.lit(3650 * 86_400.0)).cast("long")
    due = F.timestamp_micros(F.unix_micros("last_fetch") + seconds * US)
    return known.select("url", "host", "fetches", "changes", F.col("rate").alias("changes_per_day"), every.alias("interval_days"), "last_fetch", due.alias("next_fetch"))


def recrawl_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each URL with prices should next be fetched, from how often they changed.
    URLs seen only once have no rate yet and aren't listed."""
    return schedule(price_visits(spark, tables_dir))
