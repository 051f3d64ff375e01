"""Column expressions shared by the operators. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency signs removed from price text before parsing: pound, dollar, euro.
CURRENCY_SIGNS = "£$€"

# Text accepted by Java's Double.parseDouble before Spark's cast is applied:
# optional control/space padding, optional sign, then NaN, Infinity or
# something starting like a decimal or hexadecimal number. Spark's cast also
# accepts 'nan', 'inf' and 'infinity' in any case, which Java rejects.
JAVA_DOUBLE_GUARD = r"^[\x00-\x20]*[+-]?(NaN|Infinity|[0-9.].*)[\x00-\x20]*$"

US_PER_DAY = 86_400_000_000
US_PER_HOUR = 3_600_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_currency(c) -> Column:
    """Delete every pound, dollar and euro sign, nothing else."""
    return F.translate(col(c), CURRENCY_SIGNS, "")


def java_double(c) -> Column:
    """Read text as a Java double literal; null when Java would refuse it.

    Decimal and hexadecimal forms, d/D/f/F suffixes, NaN and Infinity parse;
    values too large become Infinity.
    """
    c = col(c)
    return F.when(c.rlike(JAVA_DOUBLE_GUARD), c.try_cast("double"))


def java_double_text(c) -> Column:
    """A double as Java's Double.toString prints it (1.0E7, 1.0E-4, NaN)."""
    return col(c).cast("string")


def normalize_tag(c) -> Column:
    """Spaces become '-', right single quotation marks are deleted."""
    return F.translate(col(c), " ’", "-")


def is_finite(c) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def url_host(c) -> Column:
    """Lower-cased text between '://' and the next '/', '?', '#' or ':' of the
    trimmed URL; null when there is no '://'."""
    t = F.trim(col(c))
    host = F.regexp_extract(t, r"://([^/?#:]*)", 1)
    return F.when(F.instr(t, "://") > 0, F.lower(host))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / US_PER_DAY).cast("int"))


def floor_div(number: Column, divisor: int) -> Column:
    """Whole-number division that rounds down and never passes through a double."""
    by = F.lit(divisor).cast("long")
    return F.call_function("div", number - F.pmod(number, by), by)


def utc_time(text: str) -> Column:
    """A time given as text; without an offset it is UTC, whatever the session's zone."""
    time = datetime.fromisoformat(text)
    return F.lit(time if time.tzinfo else time.replace(tzinfo=timezone.utc))


def utc_date_of_ns(ns) -> Column:
    """UTC calendar date of integer nanoseconds since the epoch."""
    return F.date_from_unix_date(floor_div(col(ns), US_PER_DAY * 1000).cast("int"))


def floor_hour(ts) -> Column:
    """Timestamp floored to the UTC hour."""
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_HOUR)))


def ns_to_timestamp(ns) -> Column:
    """Nanoseconds since the epoch as a timestamp, truncated to microseconds."""
    return F.timestamp_micros(floor_div(col(ns), 1000))


def timestamp_ns(ts) -> Column:
    """A timestamp as integer nanoseconds since the epoch."""
    return F.unix_micros(col(ts)) * 1000


def series_key(measurement, tags) -> Column:
    """Measurement followed by ',key=value' for each tag in byte order of keys.
    Equal tag sets give equal keys whatever the map's order."""
    entries = F.sort_array(F.map_entries(col(tags)))
    pairs = F.transform(entries, lambda e: F.concat(F.lit(","), e["key"], F.lit("="), e["value"]))
    return F.concat(col(measurement), F.array_join(pairs, ""))


def escape_tag_value(c) -> Column:
    """Backslash-escape ',', '=' and space, as line protocol needs in tag values."""
    return F.regexp_replace(col(c), r"([,= ])", r"\\$1")
