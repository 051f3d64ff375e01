"""From raw documents to token ids for training a language model.

    run(spark, tables_dir)

reads ``documents`` and ``labels`` from ``tables_dir`` and returns the token ids of
what is left after every stage of ``STAGES``. Each stage takes the documents that
the one before it kept, and its result is written to the shared checkpoint
folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemetrics.llm.mixing import mix_sources
from pagemetrics.llm.near_duplicates import near_duplicates
from pagemetrics.llm.quality_model import fit_quality, score_quality
from pagemetrics.llm.quality_rules import passing, rule_ledger
from pagemetrics.llm.tokenizer import encode, tokenizer_file
from pagemetrics.session import job_dir, sized_broadcast
from pagemetrics.sources.tables import read_table


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one value that operators carry along as its id, so that rows
    with repeated or null ids stay apart and no join is needed."""
    return docs.withColumn("row", F.struct("*"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the standard policy."""
    return passing(rule_ledger(_whole_rows(docs), id_col="row"), "standard").select("row.*")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier finds more likely poor than good."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels", "doc_id", "quality"))
    return score_quality(_whole_rows(docs), model, id_col="row").where("score >= 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose 5-word shingles
    are at least 80 % alike. Repeated rows count as copies. Different texts with one
    id are documents of their own. Documents without an id aren't compared and stay."""
    text = F.xxhash64("text")
    shared = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high"))
    shared = sized_broadcast(shared.where("low <> high").select(F.col("doc_id").alias("shared")).checkpoint())
    # Keys beyond all ids, so that a document with an id of its own stays before them.
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(2**62)
    key = F.when(F.col("shared").isNull(), F.col("doc_id")).otherwise(own)
    named = docs.where("doc_id is not null").select(F.struct("*").alias("row"), "doc_id", "text").join(shared, F.col("doc_id") == F.col("shared"), "left")
    named = named.select("row", "text", key.alias("key"))
    groups = near_duplicates(named, id_col="key", words_each=5, similarity=Fraction(4, 5))
    kept = named.join(groups.where("kept").select("key"), "key", "left_semi").dropDuplicates(["key"])
    return kept.select("row.*").unionByName(docs.where("doc_id is null"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source towards tempered shares."""
    return mix_sources(docs, copy_col="copy_no").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, with its id, language and source."""
    rows = docs.select(F.struct("doc_id", "lang", "source").alias("row"), "text")
    return encode(rows, tokenizer_file(), id_col="row").select("row.*", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the documents in ``tables_dir``."""
    folder = job_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
