"""Readers for the scrape and store tables, stored as Parquet in one folder.

Library functions take the folder as an argument; each table is
``<folder>/<name>.parquet``. Only the needed columns are selected, so the
Parquet scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def spread(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Round-robin the rows over more tasks when the scan yields fewer tasks
    than the cluster has cores (a file with one large row group is read by one
    task). Large inputs already split into many tasks are left as they are."""
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism * per_core
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
