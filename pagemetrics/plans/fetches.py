"""Request and fetch jobs: the request collection, URL checks, replayed fetches,
failure routing, redirects, retries and fetch reports.

Fetches are replayed from the crawler's recorded responses in
``page_fetches``. Pages are parsed where they lie; what crosses the shuffle to
meet its request is the small extraction result, never the page body (except
in ``fetch_pages``, whose output is the body).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemetrics.functions.columns import is_finite, java_double, strip_currency, url_host, utc_time
from pagemetrics.operators.extract import extract_records
from pagemetrics.session import job_dir
from pagemetrics.sources.tables import read_table, spread

REDIRECT_STATUSES = (301, 302, 307, 308)

# DuckDB SQL stating the results of some jobs below, over the tables as views.
URL_REQUESTS_SQL = "SELECT request_id, url FROM scrape_requests WHERE url IS NOT NULL"

HOST_FETCH_SUMMARY_SQL = """
WITH f AS (SELECT * FROM page_fetches QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1)
SELECT CASE WHEN strpos(trim(url, ' '), '://') > 0
            THEN lower(regexp_extract(trim(url, ' '), '://([^/?#:]*)', 1)) END AS host,
       count(*) AS fetches,
       count(*) FILTER (WHERE html IS NOT NULL) AS ok,
       count(*) FILTER (WHERE status IN (301, 302, 308)) AS redirects,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       coalesce(sum(body_bytes), 0)::BIGINT AS bytes,
       max(elapsed_ms) AS max_elapsed_ms,
       min(fetched_at) AS first_fetch,
       max(fetched_at) AS last_fetch
FROM f GROUP BY 1
"""

RETRY_FAILED_REQUESTS_SQL = """
WITH f AS (SELECT * FROM page_fetches WHERE request_id IS NOT NULL AND attempt <= 3
           QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1),
a AS (SELECT request_id, attempt, fetch_id, html IS NOT NULL AS ok FROM f
      QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY fetched_at DESC, fetch_id DESC) = 1),
r AS (SELECT request_id, min(attempt) FILTER (WHERE ok) AS first_ok, max(attempt) AS last FROM a GROUP BY 1)
SELECT r.request_id, CAST(coalesce(first_ok, last) AS INTEGER) AS attempts_used, a.fetch_id,
       first_ok IS NOT NULL AS succeeded
FROM r JOIN a ON a.request_id = r.request_id AND a.attempt = coalesce(first_ok, last)
"""

FETCH_PAGES_SQL = """
WITH o AS (SELECT * FROM page_fetches WHERE request_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT r.request_id, o.fetch_id, o.url AS final_url, o.status, o.html,
       CASE WHEN o.request_id IS NULL THEN 'no response' ELSE o.error END AS error
FROM scrape_requests r LEFT JOIN o ON o.request_id = r.request_id
WHERE r.url IS NOT NULL
"""
LATEST = ("fetched_at", "fetch_id")


def url_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One URL request per request row with a URL, passed on unchanged."""
    return read_table(spark, tables_dir, "scrape_requests", "request_id", "url").where(
        F.col("url").isNotNull()
    )


def validate_request_urls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every requested URL before fetching; invalid requests are written
    to their own quarantine table."""
    req = read_table(spark, tables_dir, "scrape_requests", "request_id", "url")
    clean = F.regexp_replace(F.col("url"), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    checked = req.select("request_id", clean.alias("clean_url"))
    valid = F.coalesce(F.col("clean_url").rlike(r"^(?i:https?)://[^\s/?#:][^\s/?#]*([/?#][\s\S]*)?$"), F.lit(False))
    reason = (
        F.when(valid, F.lit(None).cast("string"))
        .when(F.col("clean_url").isNull() | (F.col("clean_url") == ""), F.lit("missing"))
        .otherwise(F.lit("malformed"))
    )
    out = checked.select("request_id", "clean_url", valid.alias("valid"), reason.alias("reason"))
    path = out_dir or job_dir(spark, "validate_request_urls")
    out.write.mode("overwrite").parquet(f"{path}/checked")
    out = spark.read.parquet(f"{path}/checked")
    out.where(~F.col("valid")).write.mode("overwrite").parquet(f"{path}/quarantine")
    return out


def _latest(cols) -> F.Column:
    return F.max_by(F.struct(*cols), F.struct(*LATEST))


def fetch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's final recorded response: body, status and error.

    A request's outcome is its response with the latest ``fetched_at`` (ties to
    the larger ``fetch_id``); with none, the error is 'no response'.
    """
    req = url_requests(spark, tables_dir)
    fetched = read_table(
        spark, tables_dir, "page_fetches", "fetch_id", "request_id", "url", "fetched_at", "status", "html", "error"
    ).where(F.col("request_id").isNotNull())
    outcome = fetched.groupBy("request_id").agg(
        _latest(["fetch_id", F.col("url").alias("final_url"), "status", "html", "error"]).alias("o")
    )
    return req.join(outcome, "request_id", "left").select(
        "request_id",
        "o.fetch_id",
        "o.final_url",
        "o.status",
        "o.html",
        F.when(F.col("o").isNull(), F.lit("no response")).otherwise(F.col("o.error")).alias("error"),
    )


def request_results(spark: SparkSession, tables_dir: str, spec: dict | None = None) -> DataFrame:
    """One row per request row: its outcome, failure stage and records.

    ``stage`` is 'request' for a null URL, 'fetch' when the outcome has no body,
    'extract' when the page cannot be read, and null on success.
    """
    req = read_table(spark, tables_dir, "scrape_requests", "request_id", "run_name", "url", "requested_at")
    fetched = read_table(
        spark, tables_dir, "page_fetches", "fetch_id", "request_id", "url", "fetched_at", "status", "html", "error"
    ).where(F.col("request_id").isNotNull())
    parsed = extract_records(spread(fetched), spec)
    outcome = parsed.groupBy("request_id").agg(
        _latest(
            [
                "fetch_id",
                F.col("url").alias("final_url"),
                "fetched_at",
                "status",
                "error",
                "records",
                "extract_error",
            ]
        ).alias("o")
    )
    joined = req.join(outcome, "request_id", "left")
    has_page = F.col("o.records").isNotNull()
    stage = (
        F.when(F.col("url").isNull(), F.lit("request"))
        .when(~has_page, F.lit("fetch"))
        .when(F.col("o.extract_error").isNotNull(), F.lit("extract"))
    )
    error = (
        F.when(F.col("url").isNull(), F.lit(None).cast("string"))
        .when(F.col("o").isNull(), F.lit("no response"))
        .when(F.col("o.extract_error").isNotNull(), F.col("o.extract_error"))
        .otherwise(F.col("o.error"))
    )
    return joined.select(
        "request_id",
        "run_name",
        "url",
        "requested_at",
        F.when(F.col("url").isNotNull(), F.col("o.fetch_id")).alias("fetch_id"),
        F.when(F.col("url").isNotNull(), F.col("o.final_url")).alias("final_url"),
        F.when(F.col("url").isNotNull(), F.col("o.fetched_at")).alias("fetched_at"),
        F.when(F.col("url").isNotNull(), F.col("o.status")).alias("status"),
        stage.alias("stage"),
        error.alias("error"),
        F.when(F.col("url").isNotNull() & F.col("o.extract_error").isNull(), F.col("o.records")).alias("records"),
    )


def split_outputs(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Successes and failures of one materialized result table."""
    return results.where(F.col("stage").isNull()), results.where(F.col("stage").isNotNull())


def split_failures(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route each request to success or failure with the stage it failed at.

    The routed results are written once; the success and failure outputs are
    both read from that one copy.
    """
    path = out_dir or job_dir(spark, "split_failures")
    request_results(spark, tables_dir).write.mode("overwrite").parquet(f"{path}/results")
    results = spark.read.parquet(f"{path}/results")
    ok, failed = split_outputs(results)
    ok.select("request_id", "fetch_id", "url").write.mode("overwrite").parquet(f"{path}/succeeded")
    failed.select("request_id", "url", "stage", "status", "error").write.mode("overwrite").parquet(
        f"{path}/failures"
    )
    return results.select("request_id", "stage", "status", "error")


def fetch_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests by host, stage, status and error."""
    failed = request_results(spark, tables_dir).where(F.col("stage").isNotNull())
    return (
        failed.withColumn("host", url_host("url"))
        .groupBy("host", "stage", "status", "error")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("url").alias("urls"))
    )


def top_failing_hosts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k hosts with the most failed requests (ties by host, null last)."""
    per_host = fetch_failure_report(spark, tables_dir).groupBy("host").agg(
        F.sum("requests").alias("requests")
    )
    top = per_host.orderBy(F.desc("requests"), F.asc_nulls_last("host")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("requests"), F.asc_nulls_last("host")))
    return top.select(rank.cast("int").alias("rank"), "host", "requests")


def distinct_fetch_meta(spark: SparkSession, tables_dir: str, *extra) -> DataFrame:
    """Fetch metadata without bodies, one row per ``fetch_id``; ``has_html``
    tells whether the fetch returned a page."""
    cols = ["fetch_id", "request_id", "url", "attempt", "fetched_at", "status", "error", "location", *extra]
    pf = read_table(spark, tables_dir, "page_fetches", *dict.fromkeys(cols + ["html"]))
    return pf.select(*dict.fromkeys(cols), F.col("html").isNotNull().alias("has_html")).dropDuplicates(
        ["fetch_id"]
    )


def host_fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch volume, success, redirects, failures, bytes and latency per host."""
    meta = distinct_fetch_meta(spark, tables_dir, "body_bytes", "elapsed_ms")
    return (
        meta.withColumn("host", url_host("url"))
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count(F.when(F.col("has_html"), 1)).alias("ok"),
            F.count(F.when(F.col("status").isin(301, 302, 308), 1)).alias("redirects"),
            F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed"),
            F.coalesce(F.sum("body_bytes"), F.lit(0)).cast("long").alias("bytes"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
    )


def fetch_latency_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate per-host p50 and p95 response times (values taken from the
    data, rank error at most n/accuracy); n is exact."""
    meta = distinct_fetch_meta(spark, tables_dir, "elapsed_ms").where(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy)
    return (
        meta.withColumn("host", url_host("url"))
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("host", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"))
    )


def stale_urls(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = "2025-05-26 00:00:00",
    max_age: str = "7 days",
) -> DataFrame:
    """URLs whose last successful page is older than ``as_of - max_age``."""
    meta = distinct_fetch_meta(spark, tables_dir)
    cutoff = utc_time(as_of) - F.expr(f"INTERVAL {max_age}")
    per_url = meta.groupBy("url").agg(
        F.max(F.when(F.col("has_html"), F.col("fetched_at"))).alias("last_ok_at"),
        F.max("fetched_at").alias("last_attempt_at"),
        F.max_by("error", F.struct(*LATEST)).alias("last_error"),
    )
    return per_url.where(F.col("last_ok_at").isNull() | (F.col("last_ok_at") < cutoff))


def retry_failed_requests(spark: SparkSession, tables_dir: str, max_attempts: int = 3) -> DataFrame:
    """Replay retries in rounds: round r uses attempt r of requests not yet
    successful. Reports each request's attempts used, final fetch and outcome."""
    meta = distinct_fetch_meta(spark, tables_dir).where(F.col("request_id").isNotNull())
    attempts = (
        meta.where(F.col("attempt") <= max_attempts)
        .groupBy("request_id", "attempt")
        .agg(F.max_by(F.struct("fetch_id", "has_html"), F.struct(*LATEST)).alias("a"))
        .select("request_id", "attempt", "a.fetch_id", F.col("a.has_html").alias("ok"))
    )
    ok_attempt = F.when(F.col("ok"), F.col("attempt"))
    per_request = attempts.groupBy("request_id").agg(
        F.min(ok_attempt).alias("first_ok"),
        F.min_by("fetch_id", ok_attempt).alias("ok_fetch"),
        F.max("attempt").alias("last"),
        F.max_by("fetch_id", "attempt").alias("last_fetch"),
    )
    succeeded = F.col("first_ok").isNotNull()
    return per_request.select(
        "request_id",
        F.when(succeeded, F.col("first_ok")).otherwise(F.col("last")).cast("int").alias("attempts_used"),
        F.when(succeeded, F.col("ok_fetch")).otherwise(F.col("last_fetch")).alias("fetch_id"),
        succeeded.alias("succeeded"),
    )


def resolve_redirects(spark: SparkSession, tables_dir: str, max_hops: int = 20) -> DataFrame:
    """Follow recorded redirects from each fetched URL to its final page.

    Each round joins the unfinished chains with the per-URL latest responses;
    a chain ends with 'ok', 'failed', 'unresolved' (a location with no
    response), 'loop' (a URL would be revisited) or 'too_many' (more than
    ``max_hops`` redirects). Rounds stop when no chain is left open.
    """
    meta = distinct_fetch_meta(spark, tables_dir)
    responses = meta.groupBy("url").agg(
        F.max_by(F.struct("status", "location", "has_html"), F.struct(*LATEST)).alias("r")
    )
    path = job_dir(spark, "resolve_redirects")
    responses.write.mode("overwrite").parquet(f"{path}/responses")
    responses = spark.read.parquet(f"{path}/responses")

    chains = responses.select(
        "url",
        F.col("url").alias("cur"),
        F.lit(0).alias("hops"),
        F.array("url").alias("seen"),
        F.col("r").alias("r"),
        F.lit(None).cast("string").alias("outcome"),
    )
    done_parts = []
    for step in range(max_hops + 2):
        is_redirect = F.col("r.status").isin(*REDIRECT_STATUSES) & F.col("r.location").isNotNull()
        outcome = (
            F.when(F.col("r").isNull(), F.lit("unresolved"))
            .when(is_redirect & (F.col("hops") >= max_hops), F.lit("too_many"))
            .when(is_redirect & F.array_contains("seen", F.col("r.location")), F.lit("loop"))
            .when(is_redirect, F.lit(None).cast("string"))
            .when(F.col("r.has_html"), F.lit("ok"))
            .otherwise(F.lit("failed"))
        )
        chains = chains.withColumn("outcome", outcome)
        chains.write.mode("overwrite").parquet(f"{path}/step-{step}")
        chains = spark.read.parquet(f"{path}/step-{step}")
        done_parts.append(chains.where(F.col("outcome").isNotNull()).select("url", "cur", "hops", "outcome"))
        open_chains = chains.where(F.col("outcome").isNull())
        if open_chains.limit(1).count() == 0:
            break
        chains = (
            open_chains.select(
                "url",
                F.col("r.location").alias("cur"),
                (F.col("hops") + 1).alias("hops"),
                F.array_append("seen", F.col("r.location")).alias("seen"),
            )
            .join(responses.withColumnRenamed("url", "cur"), "cur", "left")
            .withColumn("outcome", F.lit(None).cast("string"))
        )
    result = done_parts[0]
    for part in done_parts[1:]:
        result = result.unionByName(part)
    return result.select("url", F.col("cur").alias("final_url"), F.col("hops").cast("int").alias("hops"), "outcome")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scheduler run: requests, successes, failures by stage and lines."""
    results = request_results(spark, tables_dir)
    finite = F.filter("records", lambda r: is_finite(java_double(strip_currency(r["price_text"]))))
    lines = F.coalesce(F.size(finite), F.lit(0))
    return results.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("stage").isNull(), 1)).alias("ok"),
        F.count(F.when(F.col("stage") == "request", 1)).alias("request_failed"),
        F.count(F.when(F.col("stage") == "fetch", 1)).alias("fetch_failed"),
        F.count(F.when(F.col("stage") == "extract", 1)).alias("extract_failed"),
        F.sum(F.when(F.col("stage").isNull(), lines).otherwise(0)).cast("long").alias("lines"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
    )
