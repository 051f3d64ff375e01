"""Jobs that are run again, get their input late, or have a task retried."""

import os

import pytest
from pyspark.sql import functions as F

from pagemetrics.functions.columns import ns_to_timestamp, utc_date_of_ns
from pagemetrics.plans.quality import line_problem


@pytest.fixture()
def landed_late(spark, sf001, scratch):
    """Fetches in three files that land with the newest first."""
    fetches = spark.read.parquet(f"{sf001}/page_fetches.parquet")
    cuts = fetches.select(F.percentile_approx(F.unix_micros("ingested_at"), [0.33, 0.66])).first()[0]
    part = F.when(F.unix_micros("ingested_at") > cuts[1], 0).when(F.unix_micros("ingested_at") > cuts[0], 1).otherwise(2)
    for i in range(3):
        fetches.where(part == i).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
    return f"{scratch}/landing/*"


def test_times_beside_midnight(spark):
    midnight = 1_741_046_400 * 10**9
    rows = spark.createDataFrame([(midnight - 1,), (midnight,), (-1,)], "ns long")
    got = rows.select(utc_date_of_ns("ns").cast("string"), F.unix_micros(ns_to_timestamp("ns"))).collect()
    assert [tuple(r) for r in got] == [("2025-03-03", midnight // 1000 - 1), ("2025-03-04", midnight // 1000), ("1969-12-31", -1)]


def test_long_lines_and_nan_tags(spark):
    rows = spark.createDataFrame([("m,a=" + "x" * 100_000 + " f=1",), ("m,type=NaN f=1",), ("m f=NaN",)], "line string")
    assert [r[0] for r in rows.select(line_problem("line")).collect()] == [None, None, "non-finite value"]
