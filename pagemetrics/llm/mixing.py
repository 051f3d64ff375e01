"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
the repetition rate of its source. The numbers come from hashes of the document
id and text, so a run is repeatable and every document is decided on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemetrics.session import sized_broadcast
from pagemetrics.sources.tables import read_table

# A larger mean is drawn as a sum of several Poisson numbers of at most this
# mean, for which 100 steps of the distribution reach probability 1.
MEAN_AT_ONCE = 16
STEPS = 100
# Rates of up to this many sources are broadcast (10 MB); more are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) from the hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def tempered_weights(sizes: DataFrame, temperature: float) -> DataFrame:
    """Weights that follow the source sizes to the power 1 / ``temperature``: 1
    keeps the natural mix, and larger values favour small sources."""
    return sizes.select("source", F.pow(F.col("size"), F.lit(1 / temperature)).alias("weight"))


def repetition_rates(df: DataFrame, source_col: str, text_col: str, weights: DataFrame | None, temperature: float) -> DataFrame:
    """``source`` and ``rate``: the mean number of copies of each document, which
    gives every source its share of the characters while their total stays."""
    size = F.sum(F.coalesce(F.length(F.col(f"`{text_col}`")), F.lit(0)) + 1).cast("double")
    sizes = df.groupBy(F.col(f"`{source_col}`").alias("source")).agg(size.alias("size"))
    weights = tempered_weights(sizes, temperature) if weights is None else weights
    joined = sizes.join(weights.withColumnRenamed("source", "target"), F.col("source").eqNullSafe(F.col("target")), "left")
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    joined = joined.select("source", "size", weight.cast("double").alias("weight")).checkpoint()
    all_size, all_weight = joined.agg(F.sum("size"), F.sum("weight")).first()
    scale = all_size / all_weight if all_weight else 0.0
    return joined.select("source", (F.col("weight") * F.lit(scale) / F.col("size")).alias("rate"))


def cumulative(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ..."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("reached"))

    def step(state: Column, k: Column) -> Column:
        p = state.p * mean / k
        return F.struct(p.alias("p"), F.concat(state.reached, F.array(F.element_at(state.reached, -1) + p)).alias("reached"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step, lambda state: state.reached)


def mix_sources(
    df: DataFrame,
    weights: DataFrame | None = None,
    temperature: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    copy_col: str = "copy_no",
) -> DataFrame:
    """The columns of ``df`` and ``copy_col`` (from 1), with each row repeated at
    the rate of its source and all rows in a random order over all partitions.

    ``weights`` has ``source`` and ``weight``; a source without a weight is left
    out, and without ``weights`` they are tempered source sizes. A null source
    is a source of its own. Rows of a source with equal ids and texts are repeated
    equally often; a null id is an id like others. Texts are shuffled once, by a
    random key of the row, so nothing in the data decides where rows go; source
    rates are joined to the rows. ``copy_col`` must be a new name.
    """
    rates = repetition_rates(df, source_col, text_col, weights, temperature)
    draws = F.greatest(F.ceil(F.col("rate") / MEAN_AT_ONCE), F.lit(1)).cast("int")
    rates = rates.select("source", draws.alias("draws"), (F.col("rate") / draws).alias("mean"))
    rates = rates.select("source", "draws", cumulative(F.col("mean")).alias("reached"))
    # The columns of the input stay in one value, so that their names can't clash with others.
    key = F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("key")
    rows = df.select(F.struct("*").alias("row"), F.col(f"`{source_col}`").alias("from_source"), key, F.monotonically_increasing_id().alias("number"))
    joined = rows.join(sized_broadcast(rates, BROADCAST_SOURCES), F.col("from_source").eqNullSafe(F.col("source")))

    def drawn(total: Column, draw: Column) -> Column:
        at = uniform(seed, F.col("key"), draw)
        return total + F.size(F.filter("reached", lambda reached: reached <= at))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), drawn)
    counted = joined.select("row", "number", copies.alias("copies")).where("copies > 0")
    repeated = counted.select("row", "number", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), F.col("number"), F.col("copy"))
    return repeated.repartition(place).sortWithinPartitions(place).select("row.*", F.col("copy").alias(copy_col))


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """Documents repeated so that each source has its tempered share."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
