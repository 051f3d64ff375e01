"""A quality classifier by co-training.

Two classifiers look at different views of a document: its text, and what is
known about the page (source, language, length, layout). In every round each
labels the unlabelled documents that it is sure about for the other one to learn
from. Their chances are then calibrated together on labels kept aside.

Only labelled documents, of which a bounded number is used, are held in memory.
All others stay with Spark, which adds up what the classifiers learn from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemetrics.llm.batches import bounded_sample, map_rows, share, texts_of
from pagemetrics.llm.logistic import fit, fit_by_sums, loss_sums, probability
from pagemetrics.session import job_dir, ship_code
from pagemetrics.sources.tables import read_table

LABELLED = 20_000  # labelled documents that the model is fitted on, at most
ROUNDS = 4
SURE = 0.97  # the chance from which a classifier's label is handed to the other
BUCKETS = 16  # for the hashes of sources and of languages
MARKS = b".,!?;:'\"()-|#*$%&<>/@=_"


def text_view(text: str) -> list[float]:
    """What the characters and words of a text are like, whatever its length."""
    data, words = text.encode(), text.split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(len(data), 1)
    marks = np.sqrt(counts[list(MARKS)])
    kinds = [counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[128:].sum(), counts[9:14].sum() + counts[32]]
    n = max(len(words), 1)
    again = sum(a == b for a, b in zip(words, words[1:]))
    long = len(text) / n
    return [*marks, *kinds, marks[MARKS.index(b"#") :].sum(), len(set(words)) / n, again / n, min(long, 50) / 10, float(len(words) < 20)]


def page_view(text: str, source: str | None, lang: str | None) -> list[float]:
    """Where a text is from, how long it is, and how it is laid out."""
    row = [0.0] * (2 * BUCKETS)
    row[xxhash.xxh32_intdigest(source or "") % BUCKETS] = 1.0
    row[BUCKETS + xxhash.xxh32_intdigest(lang or "") % BUCKETS] = 1.0
    lines = text.split("\n")
    size = np.log1p(len(text))
    return [*row, size, size * size / 10, np.log1p(len(lines)), np.log1p(len(text) / len(lines)), len(set(lines)) / len(lines)]


WIDTHS = [len(text_view("")), len(page_view("", None, None))]


class CoTrainedModel:
    """Two scaled logistic classifiers and the weights that combine them."""

    def __init__(self, scales: list[tuple[np.ndarray, np.ndarray]]):
        """``scales`` has the mean and the spread of each view's columns."""
        self.scales = scales
        self.weights = [np.zeros(width + 1) for width in WIDTHS]
        self.combined = np.zeros(len(WIDTHS) + 1)

    def scaled(self, i: int, view: np.ndarray) -> np.ndarray:
        mean, spread = self.scales[i]
        return np.clip((view - mean) / spread, -8, 8)

    def odds(self, i: int, scaled: np.ndarray) -> np.ndarray:
        return np.clip(scaled @ self.weights[i][:-1] + self.weights[i][-1], -12, 12)

    def lessons(self, views: list[np.ndarray], learners: list[np.ndarray]) -> np.ndarray:
        """What unlabelled rows add to the loss of each of the ``learners`` (weights
        by view), if they learn the labels that this model's other classifier is
        sure about."""
        scaled = [self.scaled(i, v) for i, v in enumerate(views)]
        sums = []
        for i, weights in enumerate(learners):
            p = probability(scaled[1 - i], self.weights[1 - i])
            sure = (p >= SURE) | (p <= 1 - SURE)
            sums.append(loss_sums(scaled[i][sure], (p[sure] >= SURE).astype(float), weights))
        return np.concatenate(sums)

    def score(self, views: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The chances by text, by page and combined."""
        odds = [self.odds(i, self.scaled(i, v)) for i, v in enumerate(views)]
        return 1 / (1 + np.exp(-odds[0])), 1 / (1 + np.exp(-odds[1])), probability(np.column_stack(odds), self.combined)


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    texts, sources, langs = texts_of(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist()
    return [np.array([text_view(t) for t in texts]), np.array([page_view(*row) for row in zip(texts, sources, langs)])]


def _measured():
    def handle(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(list(v.astype(np.float32)), pa.list_(pa.float32())) for v in _views(batch)]

    return handle


def _added_up(measured: DataFrame, part: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """The sum of ``part(views)`` over all rows. Each task sends one small array."""
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = part([np.zeros((0, width)) for width in WIDTHS])
        for batch in batches:
            total = total + part([c.flatten().to_numpy().astype(float).reshape(-1, width) for c, width in zip(batch.columns, WIDTHS)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    rows = measured.select("text", "page").mapInArrow(run, "sums binary").collect()
    return sum((np.frombuffer(r["sums"]) for r in rows), part([np.zeros((0, width)) for width in WIDTHS]))


def _scales(measured: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    sums = _added_up(measured, lambda views: np.concatenate([[len(views[0])], *[s for v in views for s in (v.sum(axis=0), (v * v).sum(axis=0))]]))
    n, scales, at = max(sums[0], 1), [], 1
    for width in WIDTHS:
        mean, square = sums[at : at + width] / n, sums[at + width : at + 2 * width] / n
        scales.append((mean.round(9), np.sqrt(np.maximum(square - mean * mean, 0)).round(6) + 1e-3))
        at += 2 * width
    return scales


def fit_quality(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> CoTrainedModel:
    """Fit on a bounded number of labelled documents, and on all others without
    using their labels. Null labels count as missing. Without any labels, every
    document has an even chance.

    Both views of every document are measured once and written to the shared
    checkpoint folder. Each step of a fit reads them and adds up small sums.
    """
    labels = labels.where(F.col(f"`{label_col}`").isNotNull()).groupBy(F.col(f"`{id_col}`").alias("_id")).agg(F.max(f"`{label_col}`").cast("double").alias("_label"))
    rows = df.select(id_col, "text", "source", "lang").join(F.broadcast(bounded_sample(labels, "_id", LABELLED)), F.col(f"`{id_col}`") == F.col("_id"), "left")
    rows = rows.select(F.struct(F.col("_id").alias("id"), F.col("_label").alias("label")).alias("row"), "text", "source", "lang")
    path = job_dir(df.sparkSession, "quality_views")
    map_rows(rows, ["row", "text", "source", "lang"], "text array<float>, page array<float>", _measured).select("row.*", "text", "page").write.parquet(path)
    measured = df.sparkSession.read.parquet(path)
    others = measured.where("label is null")
    sample = measured.where("label is not null").orderBy("id", "label", "text", "page").toPandas()

    model = CoTrainedModel(_scales(measured))
    views = [model.scaled(i, np.array(sample[c].tolist(), float).reshape(-1, WIDTHS[i])) for i, c in enumerate(("text", "page"))]
    given = sample["label"].to_numpy(float)
    aside = np.array([xxhash.xxh32_intdigest(str(i)) % 4 == 0 for i in sample["id"]], bool)
    model.weights = [fit(v[~aside], given[~aside]) for v in views]
    for _ in range(ROUNDS - 1):

        def total(learners: list[np.ndarray]) -> list[np.ndarray]:
            known = [loss_sums(v[~aside], given[~aside], w) for v, w in zip(views, learners)]
            taught = _added_up(others, lambda rows: model.lessons(rows, learners))
            return [k + t for k, t in zip(known, np.split(taught, [len(known[0])]))]

        # Rounded, as the last digits depend on the order in which tasks are added up.
        model.weights = [w.round(6) for w in fit_by_sums(total, model.weights)]
    model.combined = fit(np.column_stack([model.odds(i, v) for i, v in enumerate(views)])[aside], given[aside])
    return model


def score_quality(df: DataFrame, model: CoTrainedModel, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``text_score``, ``page_score`` and ``score``: the chance that a
    document is good by each view and by both.

    Null texts are empty; a null source or language is a value of its own. Rows
    are scored one by one, repeated rows included, without a shuffle.
    """
    get = share(df.sparkSession, model)

    def work():
        def handle(batch: pa.RecordBatch) -> list[pa.Array]:
            return [pa.array(s) for s in get().score(_views(batch))]

        return handle

    return map_rows(df, [id_col, "text", "source", "lang"], "text_score double, page_score double, score double", work)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Score every document and keep those that are more likely good than not."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text", "source", "lang")
    model = fit_quality(documents, read_table(spark, tables_dir, "labels", "doc_id", "quality"))
    return score_quality(documents, model).withColumn("kept", F.col("score") >= 0.5)
