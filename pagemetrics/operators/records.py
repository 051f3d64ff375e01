"""Price and line operators on record tables: built-in column expressions only,
so each stays inside one code-generated stage with no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemetrics.functions.columns import (
    is_finite,
    java_double,
    java_double_text,
    normalize_tag,
    strip_currency,
    timestamp_ns,
)

TAG_COLUMNS = ("type", "day", "duration")

# Measurement name carried by every price line.
DEFAULT_MEASUREMENT = "RHS"


def parse_prices(df: DataFrame, text_col: str = "price_text") -> DataFrame:
    """Add ``stripped`` (currency signs removed) and ``price`` (the stripped text
    read as a Java double, null when it does not parse)."""
    return df.withColumn("stripped", strip_currency(text_col)).withColumn(
        "price", java_double("stripped")
    )


def unparsed_prices(df: DataFrame) -> DataFrame:
    """Rows whose price text did not parse. NaN and Infinity parsed, so they
    are not here."""
    return df.where(F.col("price").isNull())


def drop_unpriced(df: DataFrame) -> DataFrame:
    """Rows with a price; zero, negative, NaN and Infinity stay."""
    return df.where(F.col("price").isNotNull())


def normalize_tags(df: DataFrame, cols=TAG_COLUMNS, suffix: str = "_tag") -> DataFrame:
    """Add ``<col>_tag`` for each label: spaces become '-', U+2019 is deleted."""
    for c in cols:
        df = df.withColumn(f"{c}{suffix}", normalize_tag(c))
    return df


def line_text(
    measurement: str = DEFAULT_MEASUREMENT,
    tags=(("type", "type_tag"), ("day", "day_tag"), ("duration", "duration_tag")),
    field: str = "price",
    value_col: str = "price",
):
    """The fixed line format: measurement, tags in the given order without
    escaping, one field printed as Java prints a double, no timestamp."""
    parts = [F.lit(measurement)]
    for key, c in tags:
        parts += [F.lit(f",{key}="), F.col(c)]
    parts += [F.lit(f" {field}="), java_double_text(value_col)]
    return F.concat(*parts)


def to_lines(df: DataFrame, measurement: str = DEFAULT_MEASUREMENT, time_col: str | None = None) -> DataFrame:
    """Add ``line`` for each priced row (null where the price is null). With
    ``time_col`` the line ends with that time in nanoseconds, so rewriting
    a page's points overwrites them instead of adding new ones."""
    line = line_text(measurement)
    if time_col is not None:
        line = F.concat(line, F.lit(" "), timestamp_ns(time_col).cast("string"))
    return df.withColumn("line", F.when(F.col("price").isNotNull(), line))


def line_rejects(df: DataFrame) -> DataFrame:
    """Lines the store refuses: the price is NaN or infinite."""
    return df.where(F.col("line").isNotNull() & ~is_finite("price")).withColumn(
        "reason", F.lit("non-finite price")
    )


def storable_lines(df: DataFrame) -> DataFrame:
    """Lines with a finite price."""
    return df.where(F.col("line").isNotNull() & is_finite("price"))


def tap(df: DataFrame, prefix: str, columns=None, name: str = "tap"):
    """Pass rows on unchanged and return ``(rows, audit, observation)``.

    ``audit`` holds ``prefix`` followed by each row as JSON; ``observation``
    collects the row count when the rows are first computed.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    rows = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    cols = list(columns) if columns else df.columns
    audit = rows.select(
        *cols, F.concat(F.lit(prefix), F.to_json(F.struct(*cols))).alias("audit")
    )
    return rows, audit, obs
