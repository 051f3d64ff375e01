"""Toxicity of whole texts by maximum-scoring segments.

Every word, or short piece of a text without spaces, has the log-odds of its stem between toxic and clean documents, with
a Dirichlet prior that follows the words of both. Words that don't speak for
toxicity cost a little. A linear scan then finds all segments of a text whose
sum can't be made larger, which are its toxic passages. How high the best
segment of a clean text of the same length gets by chance follows an
extreme-value distribution, which turns sums into evidence that is comparable
between short and long texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemetrics.llm.batches import bounded_sample, map_rows, share, texts_of
from pagemetrics.llm.logistic import fit, probability
from pagemetrics.sources.tables import read_table

# Letters with their marks. Scripts that put no spaces between words come first.
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
WORD = regex.compile(rf"[{UNSPACED}]+|[\p{{L}}\p{{M}}--[{UNSPACED}]]+", regex.V1)
PLAIN = regex.compile(rf"[^{UNSPACED}]*")
STEM = 5  # letters of a piece; what is left of a word after its last piece is its ending
PRIOR = 0.05  # weight of the prior, as a share of what was counted
COST = 0.5  # of a word that isn't in the lexicon
LABELLED = 20_000  # labelled documents that the model is fitted on, at most
CHANCE = 0.01  # of a passage as strong in a clean text, for it to be reported


def stems_of(text: str) -> list[str]:
    """The pieces of a text that have scores, in order.

    A word gives its first letters, which join its inflections, and a long one also
    those that follow. Text without spaces between words gives every pair of letters.
    """
    words, stems = WORD.findall(text.lower()), []
    if PLAIN.fullmatch(text):
        for word in words:
            stems.append(word[:STEM])
            if len(word) >= 2 * STEM:
                stems += [word[i : i + STEM] for i in range(STEM, len(word) - STEM + 1, STEM)]
        return stems
    for word in words:
        if PLAIN.fullmatch(word):
            stems += stems_of(word)
        else:
            stems += [word[i : i + 2] for i in range(max(len(word) - 1, 1))]
    return stems


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, end, sum), in linear time.

    A segment is merged with an earlier one if the sum before that one is lower
    and the sum at its end isn't higher than here; the search then goes on from
    the merged segment.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # first, end, sum before, sum at end
    lower: list[int] = []  # for each segment, the nearest earlier one that starts lower
    for i in np.flatnonzero(scores > 0).tolist():
        first, before, end = i, float(sums[i]), float(sums[i + 1])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = lower[j]
            if j < 0 or found[j][3] >= end:
                break
            first, before = found[j][0], found[j][2]
            del found[j:], lower[j:]
        found.append((first, i + 1, before, end))
        lower.append(j)
    return [(first, end, high - low) for first, end, low, high in found]


class ToxicityModel:
    """Scores of stems, and the calibration of segment sums."""

    def __init__(self, scores: dict[str, float], decay: float):
        self.scores, self.decay = scores, decay
        self.rate = 1.0
        self.weights = np.array([0.0, 0.0])

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words and the maximal segments."""
        stems = stems_of(text)
        known = self.scores
        if known.keys().isdisjoint(stems):
            return len(stems), []
        return len(stems), best_segments(np.array([known.get(s, -COST) for s in stems]))

    def evidence(self, words: int, total: float) -> float:
        """Minus the log of the chance that a clean text of this length has a
        segment with at least this sum."""
        expected = self.rate * max(words, 1) * np.exp(-self.decay * total)
        return float(-np.log(max(-np.expm1(-expected), 1e-300)))

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The evidence of the best segment, and all segments that aren't chance."""
        words, found = self.segments(text)
        judged = [(first, end, self.evidence(words, total)) for first, end, total in found]
        return max((e for _, _, e in judged), default=0.0), [s for s in judged if s[2] > -np.log(CHANCE)]


def decay_of(scores: np.ndarray, chances: np.ndarray) -> float:
    """The exponent at which chance sums fall off: the positive solution of
    sum(chance * exp(decay * score)) = 1 over the words of clean texts."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        total = chances @ np.exp(np.minimum(middle * scores, 600)) + (1 - chances.sum()) * np.exp(-middle * COST)
        low, high = (middle, high) if total < 1 else (low, middle)
    return low


def _stems():
    def handle(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([sorted(set(stems_of(t))) for t in texts_of(batch.column(1))], pa.list_(pa.string()))]

    return handle


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on a sample of labelled texts of bounded size. Equal texts count once.
    Without labels of both kinds, no text has evidence of toxicity."""
    sample = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{label_col}`").cast("double").alias("label"))
    sample = sample.where("label is not null").groupBy("text").agg(F.max("label").alias("label")).checkpoint()
    stems = map_rows(sample, ["label", "text"], "stems array<string>", _stems)
    counts = stems.select("label", F.explode("stems").alias("stem")).groupBy("stem").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    ).checkpoint()
    n_toxic, n_clean = (x or 0.0 for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    weight = PRIOR * (n_toxic + n_clean)
    prior = (F.col("toxic") + F.col("clean")) * PRIOR

    def odds(count: str, all_counts: float) -> Column:
        return F.log((F.col(count) + prior) / (F.lit(all_counts + weight) - F.col(count) - prior))

    # Two standard errors are taken off, so a rare word needs clearer odds.
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    score = odds("toxic", n_toxic) - odds("clean", n_clean) - 2 * spread
    scored = counts.select("stem", score.alias("score"), ((F.col("clean") + prior) / F.lit(n_clean + weight)).alias("chance"))
    lexicon = scored.where("score > 0.5").toPandas()
    scores = lexicon["score"].to_numpy(float)
    model = ToxicityModel(dict(zip(lexicon["stem"], scores)), decay_of(scores, lexicon["chance"].to_numpy(float)))

    # The sums of clean texts set the rate; all labels set the final scale.
    get = share(labelled.sparkSession, model)

    def best():
        def handle(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [get().segments(t) for t in texts_of(batch.column(1))]
            sums = [max((s for _, _, s in segments), default=0.0) for _, segments in found]
            return [pa.array([n for n, _ in found], pa.int32()), pa.array(sums, pa.float64())]

        return handle

    seen = map_rows(sample, ["label", "text"], "words int, best double", best).toPandas()
    clean = seen[(seen["label"] == 0) & (seen["words"] > 0)]
    expected = (clean["words"] * np.exp(-model.decay * clean["best"])).sum()
    model.rate = float(len(clean) / expected) if len(clean) else 1.0
    evidence = np.array([model.evidence(n, s) if s > 0 else 0.0 for n, s in zip(seen["words"], seen["best"])])
    model.weights = fit(np.log1p(evidence)[:, None], seen["label"].to_numpy(float))
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher where a toxic label is likelier) and
    ``passages``: first word, end, and evidence of every significant segment.

    Null and empty texts have no evidence and get the lowest score. Rows are
    scored one by one without a shuffle, in time linear in their length.
    """
    get = share(df.sparkSession, model)
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("evidence", pa.float64())]))

    def work():
        def handle(batch: pa.RecordBatch) -> list[pa.Array]:
            judged = [get().judge(t) for t in texts_of(batch.column(1))]
            evidence = np.array([e for e, _ in judged], float)
            passages = [[dict(zip(("first_word", "end_word", "evidence"), s)) for s in found] for _, found in judged]
            return [pa.array(probability(np.log1p(evidence)[:, None], get().weights)), pa.array(passages, kind)]

        return handle

    outputs = "score double, passages array<struct<first_word:int,end_word:int,evidence:double>>"
    return map_rows(df, [id_col, text_col], outputs, work)


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Score every document, with a model that never sees the labels of the fifth
    of all documents that is held out."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic").where(~held_out & F.col("toxic").isNotNull())
    labelled = documents.join(F.broadcast(bounded_sample(labels, "doc_id", LABELLED)), "doc_id")
    scored = score_toxicity(documents, fit_toxicity(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
