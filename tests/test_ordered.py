"""The bucketed sequence operator agrees with a plain window, hot key included."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from pagemetrics.operators.ordered import sequence_with_previous


def test_matches_plain_window(spark):
    rnd = random.Random(7)
    start = datetime(2025, 3, 3)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 40)}"
        ts = start + timedelta(minutes=rnd.randint(0, 60 * 24 * 30))
        rows.append((key, ts, i, rnd.choice([None, 1.0, 2.0])))
    # a tie on time, broken by id
    rows.append(("hot", start, 10_000, 5.0))
    rows.append(("hot", start, 10_001, 6.0))
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long, v double")
    got = sequence_with_previous(df, ["k"], ["ts", "id"], ["id", "v"])
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select(
        "k", "id", F.row_number().over(w).alias("seq"), F.lag("id").over(w).alias("prev_id"), F.lag("v").over(w).alias("prev_v")
    )
    a = sorted(tuple(r) for r in got.select("k", "id", "seq", "prev_id", "prev_v").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b
