"""Extraction jobs over a table of pages.

Each page is parsed once, inside an Arrow-batched ``mapInArrow`` task; every
other column of the input passes through untouched, so no join is needed to
get page metadata back. The parsed tree never becomes a column.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemetrics.functions.html import DEFAULT_SPEC, MissingLabel, page_matches, page_records
from pagemetrics.session import ship_code

RECORD = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("price_text", T.StringType()),
    ]
)
MATCH = T.StructType([T.StructField("tag", T.StringType()), T.StructField("text", T.StringType())])

_RECORD_ARROW = pa.list_(
    pa.struct([(n, pa.string()) for n in ("type", "day", "duration", "price_text")])
)
_MATCH_ARROW = pa.list_(pa.struct([("tag", pa.string()), ("text", pa.string())]))

# Pages that a worker holds as Python objects at a time, whatever the size of a batch.
PAGES_AT_ONCE = 100


def _per_page(df: DataFrame, html_col: str, fields, page_fn) -> DataFrame:
    """Apply ``page_fn(html) -> {name: value}`` to each page, adding ``fields``
    and dropping the html column; all other columns pass through."""
    keep = [f for f in df.schema.fields if f.name != html_col]
    names = [f.name for f in keep]
    out_schema = T.StructType(keep + [f for f, _ in fields])
    arrow_types = [a for _, a in fields]
    added = [f.name for f, _ in fields]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                values = [[] for _ in added]
                for html in part.column(part.schema.get_field_index(html_col)):
                    got = page_fn(html.as_py())
                    for i, name in enumerate(added):
                        values[i].append(got.get(name))
                cols = [part.column(part.schema.get_field_index(n)) for n in names]
                cols += [pa.array(v, type=t) for v, t in zip(values, arrow_types)]
                yield pa.RecordBatch.from_arrays(cols, names=names + added)

    ship_code()
    return df.mapInArrow(run, out_schema)


def extract_records(df: DataFrame, spec: dict | None = None, html_col: str = "html") -> DataFrame:
    """Add ``records ARRAY<STRUCT<type, day, duration, price_text>>`` and
    ``extract_error`` to a table of pages.

    A page whose ticket item lacks a label gets no records and an error (the
    page is all-or-nothing). Rows with a null page keep null records.
    """
    s = dict(DEFAULT_SPEC, **(spec or {}))

    def one(html):
        if html is None:
            return {}
        try:
            recs = page_records(html, s)
        except MissingLabel as err:
            return {"records": [], "extract_error": str(err)}
        return {
            "records": [
                {"type": a, "day": b, "duration": c, "price_text": d} for a, b, c, d in recs
            ]
        }

    fields = [
        (T.StructField("records", T.ArrayType(RECORD)), _RECORD_ARROW),
        (T.StructField("extract_error", T.StringType()), pa.string()),
    ]
    return _per_page(df, html_col, fields, one)


def explode_records(df: DataFrame, records_col: str = "records") -> DataFrame:
    """One row per record with its position ``pos``; pages with no records give
    no rows."""
    others = [c for c in df.columns if c != records_col]
    return df.select(*others, F.posexplode(records_col).alias("pos", "_r")).select(
        *others, "pos", "_r.type", "_r.day", "_r.duration", "_r.price_text"
    )


def element_matches(df: DataFrame, selector: str, html_col: str = "html") -> DataFrame:
    """Add ``matches ARRAY<STRUCT<tag, text>>``: every element matching a tag or
    ``.class`` selector, in document order."""

    def one(html):
        if html is None:
            return {}
        return {"matches": [{"tag": t, "text": x} for t, x in page_matches(html, selector)]}

    fields = [(T.StructField("matches", T.ArrayType(MATCH)), _MATCH_ARROW)]
    return _per_page(df, html_col, fields, one)


def select_elements(df: DataFrame, selector: str, html_col: str = "html") -> DataFrame:
    """One row per matching element with ``pos``, ``tag`` and ``text``."""
    m = element_matches(df, selector, html_col)
    others = [c for c in m.columns if c != "matches"]
    return m.select(*others, F.posexplode("matches").alias("pos", "_m")).select(
        *others, "pos", "_m.tag", "_m.text"
    )


def select_text(df: DataFrame, selector: str, html_col: str = "html", out: str = "text") -> DataFrame:
    """The texts of all matches joined by a space; '' when nothing matches."""
    m = element_matches(df, selector, html_col)
    return m.withColumn(out, F.array_join(F.col("matches.text"), " ")).drop("matches")


def select_first_text(
    df: DataFrame, selector: str, html_col: str = "html", out: str = "text"
) -> DataFrame:
    """The text of the first match; null when nothing matches."""
    m = element_matches(df, selector, html_col)
    return m.withColumn(out, F.try_element_at(F.col("matches.text"), F.lit(1))).drop("matches")
