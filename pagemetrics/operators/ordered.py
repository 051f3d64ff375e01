"""Order-dependent operators that stay balanced when one key holds a large share
of the rows.

A plain window over a key puts all of that key's rows in one task. Here rows
are first split by (key, time bucket): row numbers and previous rows are taken
inside each bucket, and each bucket learns its offset and the last row of the
buckets before it from a per-bucket summary that has one row per key and
bucket. The summary stays small (keys times buckets), while the rows
themselves are spread over (key, bucket) partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemetrics.functions.columns import US_PER_DAY


def sequence_with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    bucket_us: int = US_PER_DAY,
) -> DataFrame:
    """Add ``seq`` (1.. per key in ``order``) and ``prev_<c>`` for each ``carry``
    column (null on a key's first row).

    ``order[0]`` must be a timestamp; the remaining order columns break ties.
    """
    ts = order[0]
    b = "_bucket"
    rows = df.withColumn(b, F.floor(F.unix_micros(ts) / bucket_us))
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    rows = rows.withColumn("_rn", F.row_number().over(inner))
    for c in carry:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(inner))

    last = F.max_by(F.struct(*carry), F.struct(*order))
    summary = rows.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    outer = Window.partitionBy(*keys).orderBy(b)
    summary = summary.select(
        *keys,
        b,
        F.coalesce(
            F.sum("_n").over(outer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(outer).alias("_before"),
    )
    joined = rows.join(summary, on=[*keys, b], how="inner")
    out = joined.withColumn("seq", (F.col("_offset") + F.col("_rn")).cast("int"))
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_rn") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")),
        )
    return out.drop(b, "_rn", "_offset", "_before", *[f"_lag_{c}" for c in carry])
