"""Token counts of whole texts without keeping any token ids.

The tokens of each frequent pre-token are counted once. These make up nearly all of any
text; their counts are sent to every task, which adds them up where it reads the text.
The others are encoded where they are met, so only the numbers of pre-tokens and one row
per text are ever shuffled. No token id leaves the task that counted it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemetrics.llm.batches import SLICE_ROWS, map_rows, most_frequent, share, texts_of
from pagemetrics.llm.tokenizer import load_tokenizer, tokenizer_file
from pagemetrics.session import job_dir, ship_code
from pagemetrics.sources.tables import read_table

# Distinct pre-tokens that a task gathers before it sends their numbers on.
GATHERED = 500_000
# Pre-tokens whose token counts every task holds.
HELD = 600_000


def count_tokens(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", held: int = HELD) -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every document.

    Ids are integers. Rows with the same id (null is one id of its own) are
    parts of one document and are added up. A null or empty text has no bytes
    and no tokens. ``held`` bounds the memory of tasks and changes no result.
    """
    ship_code()
    spark = df.sparkSession
    model = share(spark, load_tokenizer(tokenizer_path))
    texts = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(found.values(), pa.int64())], ["piece", "f"])

        found: Counter = Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                for text in texts_of(batch.column(0).slice(at, SLICE_ROWS)):
                    found.update(model().pieces(text))
                if len(found) > GATHERED:
                    yield rows()
                    found = Counter()
        yield rows()

    def counter():
        def handle(batch: pa.RecordBatch) -> list[pa.Array]:
            names = batch.column(0).to_pylist()
            found = model().encode_pieces(set(names))
            return [pa.array([len(found[p]) // 4 for p in names], pa.int64())]

        return handle

    # What occurs once is encoded once either way, so it needs no count.
    distinct = texts.select("text").mapInArrow(pieces, "piece string, f long").groupBy("piece").agg(F.sum("f").alias("f")).where("f > 1")
    path = f"{job_dir(spark, 'token_counts')}/pieces"
    distinct.write.parquet(path)
    frequent, _ = most_frequent(spark.read.parquet(path), 2, held)
    counted = map_rows(frequent, ["piece"], "n long", counter).toArrow()
    sizes = share(spark, dict(zip(counted["piece"].to_pylist(), counted["n"].to_pylist())))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes and tokens of each text."""
        known = sizes()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                tokens, missing = [], []
                for text in texts_of(part.column(1)):
                    found = list(map(known.get, cut := model().pieces(text)))
                    missing.append([piece for piece, n in zip(cut, found) if n is None] if None in found else [])
                    tokens.append(sum(filter(None, found)))
                rare = {piece: len(ids) // 4 for piece, ids in model().encode_pieces(set().union(*missing)).items()}
                tokens = [n + sum(map(rare.__getitem__, others)) for n, others in zip(tokens, missing)]
                n_bytes = pc.binary_length(part.column(1)).cast(pa.int64()).fill_null(0)
                yield pa.RecordBatch.from_arrays([part.column(0), n_bytes, pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    return (
        texts.mapInArrow(add_up, "id long, n_bytes long, n_tokens long")
        .groupBy("id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
        .withColumnRenamed("id", id_col)
    )


def document_token_counts(spark, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    counts = count_tokens(documents, tokenizer_file(tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
