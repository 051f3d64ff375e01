"""A content-addressed archive of web captures (WARC records).

Payload bytes are stored once, under their SHA-256 digest. The exact header of
every record is kept apart from them, so thousands of captures of one page cost
one payload. Records are put together again by a join on the digest, which is
verified on every payload that is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemetrics.session import job_dir
from pagemetrics.sources.tables import read_table

LINE = "\r\n"
HTTP_HEAD = LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers hold it. Five hex
    digits are four base-32 digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def header_field(name: str) -> Column:
    """A field of the record header, null where it is missing."""
    found = F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def write_archive(df: DataFrame, path: str, id_col: str, uri_col: str, payload_col: str, date: str, least_bytes: int = 0) -> None:
    """Write a record for every row to a new archive in ``path``.

    Of rows with equal payloads, the one with the largest id is a response and
    the others are revisits that refer to it; payloads under ``least_bytes`` are
    always responses. A null payload is empty, a null address is left out of the
    header, and a null id is only ever a response if no equal payload has an id.
    Repeated rows give repeated records. ``headers`` has a row per record and
    ``payloads`` a row per distinct payload.
    """
    payload = F.coalesce(F.col(f"`{payload_col}`"), F.lit(""))
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.regexp_replace(F.col(f"`{uri_col}`"), r"\s", "%20").alias("uri"), payload.alias("payload"))
    rows = rows.withColumn("address", F.sha2("payload", 256))
    rows.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{path}/payloads")

    records = rows.select("id", "uri", "address", F.octet_length("payload").alias("size"), base32_sha1(F.col("payload")).alias("digest"))
    owners = records.groupBy("address").agg(F.max("id").alias("owner"))
    records = records.join(owners, "address")
    revisit = (F.col("size") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("owner"))
    length = F.when(revisit, F.lit(0)).otherwise(F.col("size")) + len(HTTP_HEAD)
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:capture:"), F.coalesce(F.col("id").cast("string"), F.lit("none")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("uri")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:capture:"), F.col("owner").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    header = F.concat(F.concat_ws(LINE, *fields), F.lit(LINE + LINE + HTTP_HEAD))
    records.select("id", "address", header.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: ``id``, exact ``header``, and ``payload``. Fails if a
    payload is missing or doesn't have the digest it is stored under."""
    payloads = spark.read.parquet(f"{path}/payloads")
    joined = spark.read.parquet(f"{path}/headers").join(payloads, "address", "left")
    sound = F.sha2("payload", 256).eqNullSafe(F.col("address"))
    fault = F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))
    return joined.select("id", "header", F.when(sound, F.col("payload")).otherwise(fault).alias("payload"))


def export_warc(records: DataFrame, path: str) -> None:
    """Write records as standard WARC files, where a revisit has no payload."""
    block = F.when(header_field("WARC-Type") == "revisit", F.lit("")).otherwise(F.col("payload"))
    text = records.select(F.concat("header", block).alias("value"))
    text.write.option("lineSep", LINE + LINE).text(path)


def archive_pages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Archive every page, read the archive back, and describe each record."""
    path = path or job_dir(spark, "archive")
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    write_archive(pages, path, "page_id", "url", "html", date="2025-01-01T00:00:00Z")
    referred = F.regexp_extract(header_field("WARC-Refers-To"), r"(-?\d+)>$", 1)
    return read_archive(spark, path).select(
        F.col("id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        referred.cast("long").alias("refers_to"),
    )
