"""Jobs over stored page fetches: extraction, prices, lines and their side tables.

Every job here reads ``page_fetches`` from a tables folder and re-derives
records from the stored pages without fetching again. Repeated deliveries of a
fetch (rows sharing ``fetch_id``) count once: pages are parsed where they lie,
and only the small per-fetch extraction result is deduplicated by shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemetrics.functions.columns import timestamp_ns, utc_date
from pagemetrics.operators.extract import (
    explode_records,
    extract_records,
    select_elements as _select_elements,
    select_first_text as _select_first_text,
    select_text as _select_text,
)
from pagemetrics.operators.records import (
    line_rejects as _line_rejects,
    normalize_tags as _normalize_tags,
    parse_prices as _parse_prices,
    storable_lines,
    tap,
    to_lines as _to_lines,
)
from pagemetrics.session import job_dir
from pagemetrics.sources.tables import read_table, spread

log = logging.getLogger(__name__)

FETCH_META = ("fetch_id", "request_id", "url", "fetched_at", "ingested_at", "status")


def stored_pages(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    """Fetches with a page body, spread over the cluster for parsing. ``where``
    filters the fetches at the scan."""
    pages = read_table(spark, tables_dir, "page_fetches", *FETCH_META, "html").where(
        F.col("html").isNotNull()
    )
    if where is not None:
        pages = pages.where(where)
    return spread(pages)


def extracted_fetches(
    spark: SparkSession, tables_dir: str, spec: dict | None = None, where=None
) -> DataFrame:
    """One row per distinct fetch with a page: its records array and, when an
    item has no label, ``extract_error``."""
    return extract_records(stored_pages(spark, tables_dir, where), spec).dropDuplicates(["fetch_id"])


def price_records(
    spark: SparkSession, tables_dir: str, spec: dict | None = None, where=None
) -> DataFrame:
    """Every record of every distinct fetch with stripped text, price, tags and
    line (null line when unpriced)."""
    recs = explode_records(extracted_fetches(spark, tables_dir, spec, where).drop("extract_error"))
    return _to_lines(_normalize_tags(_parse_prices(recs)))


def extract_price_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket record of each stored page, one row per record."""
    return explode_records(extracted_fetches(spark, tables_dir).drop("extract_error")).select(
        "fetch_id", "url", "pos", "type", "day", "duration", "price_text"
    )


def extraction_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches whose ticket markup cannot be read because an item has no label
    element; such a page yields no records at all."""
    return failures_of(extracted_fetches(spark, tables_dir))


def failures_of(extracted: DataFrame) -> DataFrame:
    return extracted.where(F.col("extract_error").isNotNull()).select(
        "fetch_id",
        "url",
        F.lit("extract").alias("stage"),
        "status",
        F.col("extract_error").alias("error"),
    )


def parse_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's price text as a number, the way the job reads it."""
    return price_records(spark, tables_dir).select("fetch_id", "pos", "price_text", "stripped", "price")


def unparsed_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records whose price text does not parse, written as a rejects table."""
    rejects = (
        price_records(spark, tables_dir)
        .where(F.col("price").isNull())
        .select("fetch_id", "pos", "price_text", "stripped")
    )
    path = out_dir or job_dir(spark, "unparsed_prices")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unparsed_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct failing price texts with how many records, fetches and URLs."""
    return (
        price_records(spark, tables_dir)
        .where(F.col("price").isNull())
        .groupBy("stripped")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("fetch_id").alias("fetches"),
            F.countDistinct("url").alias("urls"),
        )
    )


def currency_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticket type, how priced records mix currencies the price drops."""
    recs = price_records(spark, tables_dir).where(F.col("price").isNotNull())
    signs = F.array_compact(
        F.array(
            *[F.when(F.instr("price_text", s) > 0, F.lit(s)) for s in ("£", "$", "€")]
        )
    )
    currency = (
        F.when(F.size(signs) == 0, F.lit("none"))
        .when(F.size(signs) == 1, signs[0])
        .otherwise(F.lit("mixed"))
    )
    finite = F.when(~F.isnan("price") & (F.abs("price") != F.lit(float("inf"))), F.col("price"))
    return (
        recs.withColumn("currency", currency)
        .withColumn("finite_price", finite)
        .groupBy("type", "currency")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("finite_price").alias("min_price"),
            F.max("finite_price").alias("max_price"),
        )
    )


def normalize_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three labels of each record made fit for use as tags."""
    return price_records(spark, tables_dir).select("fetch_id", "pos", "type_tag", "day_tag", "duration_tag")


def to_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line-protocol point per priced record, in the fixed format."""
    return price_records(spark, tables_dir).where(F.col("line").isNotNull()).select("fetch_id", "pos", "line")


def to_lines_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced records as points stamped with their fetch time in nanoseconds."""
    return (
        price_records(spark, tables_dir)
        .where(F.col("line").isNotNull())
        .select(
            "fetch_id",
            "pos",
            F.concat("line", F.lit(" "), timestamp_ns("fetched_at").cast("string")).alias("line"),
        )
    )


def line_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines the store would refuse (non-finite price), written as a rejects
    table so one bad price does not fail a write."""
    rejects = _line_rejects(price_records(spark, tables_dir)).select("fetch_id", "pos", "line", "reason")
    path = out_dir or job_dir(spark, "line_rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def price_lines_from_fetches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored pages to storable price lines, without fetching again.

    The extraction result is written once; the lines, the extraction failures
    and the unparsed prices are all read from it.
    """
    base = out_dir or job_dir(spark, "price_lines_from_fetches")
    extracted = extracted_fetches(spark, tables_dir)
    extracted.write.mode("overwrite").parquet(f"{base}/extracted")
    extracted = spark.read.parquet(f"{base}/extracted")
    failures_of(extracted).write.mode("overwrite").parquet(f"{base}/extraction_failures")
    recs = _to_lines(_normalize_tags(_parse_prices(explode_records(extracted.drop("extract_error")))))
    recs.where(F.col("price").isNull()).select("fetch_id", "url", "pos", "price_text", "stripped").write.mode(
        "overwrite"
    ).parquet(f"{base}/unparsed_prices")
    return storable_lines(recs).select("fetch_id", "url", "pos", "line")


def series_overwrite_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag sets held by two or more storable lines of one fetch: without a
    timestamp those points overwrite one another."""
    lines = storable_lines(price_records(spark, tables_dir))
    return (
        lines.withColumn("tag_set", F.substring_index("line", " ", 1))
        .groupBy("fetch_id", "tag_set")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("price").alias("prices"))
        .where(F.col("lines") >= 2)
        .withColumn("lost", F.col("lines") - 1)
    )


# Prefix of each audit line, then the record as JSON.
AUDIT_PREFIX = "Output from calling: "
AUDIT_COLUMNS = ("fetch_id", "url", "pos", "type", "day", "duration", "price_text")


def record_audit_log(
    spark: SparkSession, tables_dir: str, prefix: str = AUDIT_PREFIX, out_dir: str | None = None
) -> DataFrame:
    """Each extracted record logged as prefix plus JSON, written as the audit
    table; the record count is observed while the table is written."""
    recs = explode_records(extracted_fetches(spark, tables_dir).drop("extract_error"))
    _, audit, obs = tap(recs.select(*AUDIT_COLUMNS), prefix, AUDIT_COLUMNS, name="audited_records")
    path = out_dir or job_dir(spark, "record_audit_log")
    audit.select("fetch_id", "pos", "audit").write.mode("overwrite").parquet(path)
    log.info("audited %s records into %s", obs.get.get("rows"), path)
    return spark.read.parquet(path)


def price_record_rows(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    """Rows of the partitioned records table: every record with its fetch's
    url, time and day, price and line."""
    return price_records(spark, tables_dir, where=where).select(
        "fetch_id",
        "pos",
        "url",
        "fetched_at",
        utc_date("fetched_at").alias("fetch_day"),
        "type",
        "day",
        "duration",
        "price_text",
        "price",
        "line",
    )


def write_price_records(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write every record to a table partitioned by fetch day, replacing only
    the days present in this run; rerunning gives the same table."""
    path = table_path or job_dir(spark, "price_records")
    rows = price_record_rows(spark, tables_dir)
    save_by_day(rows, path)
    return spark.read.parquet(path).select(*rows.columns)


def save_by_day(rows: DataFrame, path: str) -> None:
    """Dynamic partition overwrite: only the ``fetch_day`` partitions present in
    ``rows`` are replaced."""
    (
        rows.repartition("fetch_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fetch_day")
        .parquet(path)
    )


def select_elements(spark: SparkSession, tables_dir: str, selector: str = "li") -> DataFrame:
    """One row per element matching a tag or class selector in each page."""
    pages = stored_pages(spark, tables_dir).select("fetch_id", "html")
    return _select_elements(pages, selector).dropDuplicates(["fetch_id", "pos"]).select("fetch_id", "pos", "tag", "text")


def select_text(spark: SparkSession, tables_dir: str, selector: str = "h2") -> DataFrame:
    """The combined text of all matches of a selector in each page."""
    pages = stored_pages(spark, tables_dir).select("fetch_id", "html")
    return _select_text(pages, selector).dropDuplicates(["fetch_id"])


def select_first_text(spark: SparkSession, tables_dir: str, selector: str = ".date") -> DataFrame:
    """The text of the first match of a selector in each page, or null."""
    pages = stored_pages(spark, tables_dir).select("fetch_id", "html")
    return _select_first_text(pages, selector).dropDuplicates(["fetch_id"])
