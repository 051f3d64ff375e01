"""Running a function over Arrow batches of an id column and text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemetrics.session import ship_code

# Rows a worker handles at a time. Texts can be long, so the slices are small.
SLICE_ROWS = 500


def map_rows(df: DataFrame, columns: list[str], outputs: str, work: Callable) -> DataFrame:
    """``work()`` is called once per task and returns a function from a batch of
    ``columns`` (renamed c0, c1, ...) to a list of output arrays. The first
    column is passed through under its own name, followed by ``outputs``."""
    ship_code()
    key = df.schema[columns[0]]
    arguments = df.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = work()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                arrays = [part.column(0), *handle(part)]
                yield pa.RecordBatch.from_arrays(arrays, [f"o{i}" for i in range(len(arrays))])

    fields = outputs.split(", ")
    schema = ", ".join([f"o0 {key.dataType.simpleString()}"] + [f"o{i} {f.split(' ', 1)[1]}" for i, f in enumerate(fields, 1)])
    return arguments.mapInArrow(run, schema).toDF(columns[0], *[f.split(" ", 1)[0] for f in fields])


def share(spark: SparkSession, thing: Any) -> Callable[[], Any]:
    """Send an object of bounded size to every worker once. The result returns it
    inside a task, the same object for all tasks of one worker process."""
    ship_code()
    held = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(thing)})

    def get() -> Any:
        box = held.value
        if "thing" not in box:
            box["thing"] = cloudpickle.loads(box["packed"])
        return box["thing"]

    return get


def texts_of(array: pa.Array) -> list[str]:
    """The texts of a column, null as the empty text."""
    return [text or "" for text in array.to_pylist()]


def bounded_sample(labels: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by the hash of their id."""
    share_kept = min(1.0, 0.95 * most / max(labels.count(), 1))
    return labels.where(F.pmod(F.xxhash64(f"`{id_col}`"), F.lit(1_000_000)) < F.lit(int(share_kept * 1_000_000)))


def most_frequent(counts: DataFrame, least: int, numbered: int) -> tuple[DataFrame, bool]:
    """At most ``numbered`` rows, those with the largest ``f``, and whether that is all."""
    floor = least
    while (held := counts.where(F.col("f") >= floor)).count() > numbered:
        floor += floor // 4 + 1
    return held, floor == least
