"""The whole scrape job: requested URLs to price points written to the store,
with failures, unparsed prices and unstorable lines set aside.

Stages: check the target database; replay each request's fetch; parse each
page once; route failures; explode records; audit them; parse prices; format
lines; write storable lines in batches. The per-request results are written
once and every output is read from that copy, so pages are parsed once.

With a fixed ``state_dir`` the job is resumable: the results, failures and
rejects are kept from the first attempt, and a restart sends only lines that
have no receipt yet, so the store ends with the lines of one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemetrics.operators.extract import explode_records, extract_records
from pagemetrics.operators.records import (
    line_rejects,
    normalize_tags,
    parse_prices,
    storable_lines,
    tap,
    to_lines,
)
from pagemetrics.plans.fetches import request_results
from pagemetrics.plans.outbox import read_receipts, require_database, send_lines
from pagemetrics.plans.pages import AUDIT_PREFIX
from pagemetrics.session import job_dir, write_once
from pagemetrics.sources.tables import read_table
from pagemetrics.sources.timeseries import DEFAULT_BATCH_SIZE

DEFAULT_URL = "https://www.gardenfair-tickets.example/shows/spring-fair/ticket-options"
RECORD_COLUMNS = ("request_id", "fetch_id", "url", "pos", "type", "day", "duration", "price_text")


def scrape_price_points(
    spark: SparkSession,
    tables_dir: str,
    db: str = "ticket_metrics",
    batch_size: int = DEFAULT_BATCH_SIZE,
    state_dir: str | None = None,
    sink_options: dict | None = None,
) -> DataFrame:
    """Run the scrape for every request row; returns the lines the store
    received, one row per (request_id, pos)."""
    require_database(spark, tables_dir, db)
    state = state_dir or job_dir(spark, "scrape_price_points")
    results = write_once(request_results(spark, tables_dir), f"{state}/results")
    write_once(
        results.where(F.col("stage").isNotNull()).select("request_id", "url", "stage", "status", "error"),
        f"{state}/failures",
    )
    ok = results.where(F.col("stage").isNull()).select("request_id", "fetch_id", "url", "records")
    records = explode_records(ok).select(*RECORD_COLUMNS)
    _, audit, _ = tap(records, AUDIT_PREFIX, RECORD_COLUMNS, name="scraped_records")
    write_once(audit.select("request_id", "pos", "audit"), f"{state}/audit")
    lines = to_lines(normalize_tags(parse_prices(records)))
    write_once(lines.where(F.col("price").isNull()).select("request_id", "pos", "price_text", "stripped"), f"{state}/unparsed_prices")
    write_once(line_rejects(lines).select("request_id", "pos", "line", "reason"), f"{state}/line_rejects")
    storable = write_once(storable_lines(lines).select("request_id", "pos", "line"), f"{state}/lines")
    sent = read_receipts(spark, f"{state}/receipts", ("request_id", "pos")).select(
        F.col("request_id").cast("long").alias("request_id"), F.col("pos").cast("int").alias("pos")
    )
    todo = storable.join(sent, ["request_id", "pos"], "left_anti")
    send_lines(
        spark,
        todo.withColumn("db_name", F.lit(db)),
        state,
        key_columns=("request_id", "pos"),
        batch_size=batch_size,
        sink_options=sink_options,
    )
    received = read_receipts(spark, f"{state}/receipts", ("request_id", "pos"))
    return received.select(
        F.col("request_id").cast("long").alias("request_id"), F.col("pos").cast("int").alias("pos"), "line"
    ).dropDuplicates(["request_id", "pos"])


def resume_scrape_after_stop(
    spark: SparkSession,
    tables_dir: str,
    db: str = "ticket_metrics",
    batch_size: int = DEFAULT_BATCH_SIZE,
    state_dir: str | None = None,
    sink_options: dict | None = None,
) -> DataFrame:
    """Start or restart a scrape kept in ``state_dir``: completed requests are
    skipped and no line is written twice across restarts."""
    return scrape_price_points(spark, tables_dir, db, batch_size, state_dir, sink_options)


def scrape_single_url(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = DEFAULT_URL,
    db: str = "ticket_metrics",
    state_dir: str | None = None,
    sink_options: dict | None = None,
) -> DataFrame:
    """Scrape one URL, as the command-line entry point does: its latest
    recorded page gives the lines written; a missing page is one failure."""
    if not url:
        raise ValueError("the url option is required")
    require_database(spark, tables_dir, db)
    state = state_dir or job_dir(spark, "scrape_single_url")
    pf = read_table(spark, tables_dir, "page_fetches", "fetch_id", "url", "fetched_at", "status", "html", "error")
    page = (
        pf.where(F.col("url") == url)
        .groupBy("url")
        .agg(F.max_by(F.struct("fetch_id", "status", "html", "error"), F.struct("fetched_at", "fetch_id")).alias("p"))
        .select("url", "p.*")
    )
    page = spark.createDataFrame([(url,)], "url string").join(page, "url", "left")
    parsed = write_once(extract_records(page), f"{state}/page")
    failure = parsed.where(F.col("records").isNull() | F.col("extract_error").isNotNull()).select(
        "url",
        F.when(F.col("records").isNull(), F.lit("fetch")).otherwise(F.lit("extract")).alias("stage"),
        "status",
        F.coalesce("extract_error", "error", F.lit("no response")).alias("error"),
    )
    write_once(failure, f"{state}/failures")
    records = explode_records(parsed.where(F.col("extract_error").isNull()).select("url", "fetch_id", "records"))
    lines = storable_lines(to_lines(normalize_tags(parse_prices(records))))
    send_lines(
        spark,
        lines.select("pos", "line", F.lit(db).alias("db_name")),
        state,
        key_columns=("pos",),
        sink_options=sink_options,
    )
    got = read_receipts(spark, f"{state}/receipts", ("pos",))
    return got.select(F.col("pos").cast("int").alias("pos"), "line").dropDuplicates(["pos"])
