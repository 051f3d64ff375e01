"""Phrases whose words keep company: counts of word sequences by direct address.

Words get numbers in the order of their frequency, so that most pairs of neighbours
have two small numbers. Tasks count pairs in square tiles of the pair table: a tile
with many pairs is an array of counters, the few pairs of other tiles are sorted.
Frequent pairs are numbered by frequency in turn and take the place of words, which
gives sequences of three words, and then of four. Spark adds up the counts.

Tasks hold the numbers of a bounded count of phrases. Where more are frequent,
sequences with a phrase beyond that bound are counted as text, so no size of corpus
changes the result. A bitmap of all frequent phrases tells them from rare ones, which
are far more and need no count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemetrics.llm.batches import SLICE_ROWS, most_frequent, share
from pagemetrics.session import ship_code
from pagemetrics.sources.tables import read_table

LONGEST = 4  # words of a phrase
NUMBERED = 400_000  # phrases of each length that tasks hold as numbers
SIDE = 1024  # numbers that a tile spans in each direction
GATHERED = 2_000_000  # pairs that a task counts at once
SLOTS = 2**26  # bits of a bitmap of frequent phrases
RARE, UNKNOWN = -1, -2  # instead of a number: can't be frequent; might be, but isn't held

# Lower-case A-Z, a line break at the end of a piece, and a space between words.
_ENDS, _UPPER = b".,;:!?\n\x0b\x0c\r", bytes(range(65, 91))
LETTERS = bytes.maketrans(_ENDS + _UPPER + b"\t", b"\n" * len(_ENDS) + _UPPER.lower() + b" ")


def tokens(texts: Iterable[bytes | None]) -> list[bytes]:
    """The words of the texts, with a line break wherever a piece ends."""
    joined = b"\n".join(text or b"" for text in texts).translate(LETTERS)
    return list(filter(None, joined.replace(b"\n", b" \n ").split(b" ")))


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The tokens of some rows at a time, for each language among them."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            texts: dict[str, list] = {}
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()):
                texts.setdefault(lang, []).append(text)
            yield from ((lang, tokens(held)) for lang, held in texts.items())


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of numbers, as ``first * 2**32 + second``, and how often each occurs."""
    across = int(second.max(initial=0)) // SIDE + 1
    tile = first // SIDE * across + second // SIDE
    many = SIDE * SIDE // 8
    rest, codes, counts = np.ones(len(tile), bool), [], []
    for t in np.flatnonzero(np.bincount(tile) >= many).tolist() if len(tile) >= many else []:
        inside = tile == t
        rest &= ~inside
        cells = np.bincount(first[inside] % SIDE * SIDE + second[inside] % SIDE)
        held = np.flatnonzero(cells)
        codes.append((t // across * SIDE + held // SIDE << 32) + t % across * SIDE + held % SIDE)
        counts.append(cells[held])
    sparse, times = np.unique((first[rest] << 32) + second[rest], return_counts=True)
    return np.concatenate([*codes, sparse]), np.concatenate([*counts, times])


def slot(first, last):
    """The bit of a pair of numbers, for arrays and for columns."""
    return (first * 2_654_435_761 + last) % SLOTS


def bitmap(slots: DataFrame) -> np.ndarray:
    """Bits set for every ``slot``, 64 in a number."""
    mask = F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))")
    cells = slots.groupBy(F.shiftright("slot", 6).alias("cell")).agg(mask.alias("mask")).toArrow()
    bits = np.zeros(SLOTS // 64, np.int64)
    bits[cells["cell"].to_numpy()] = cells["mask"].to_numpy()
    return bits


def unheld(bits: np.ndarray | None, slots: np.ndarray) -> np.ndarray:
    """What stands for phrases without a number: rare ones are only sometimes taken for
    unknown, frequent ones always."""
    if bits is None:
        return np.full(len(slots), RARE)
    return np.where(bits[slots >> 6] >> (slots & 63) & 1, UNKNOWN, RARE)


class Numbers:
    """The numbers of frequent words and phrases, held by every task."""

    def __init__(self, words: dict[str, dict[bytes, int]], frequent: np.ndarray | None):
        """``frequent`` is the bitmap of all frequent words, if not all have numbers."""
        self.words, self.frequent = words, frequent
        self.phrases: list[tuple[np.ndarray, np.ndarray, np.ndarray | None]] = []  # for 2, 3, ... words

    def add_phrases(self, codes: np.ndarray, frequent: np.ndarray | None) -> None:
        """Pairs of numbers, the most frequent first, and the bitmap of all frequent ones."""
        order = np.argsort(codes)
        self.phrases.append((codes[order], order, frequent))

    def pairs(self, lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each place: the number of the longest phrase held so far that starts
        there, and that of the word after it. That word counts as rare if the phrase
        which it ends is: what holds a rare phrase can't be frequent."""
        known = self.words.get(lang, {})
        ids = np.fromiter(map(known.get, words, repeat(RARE)), np.int64, len(words))
        if self.frequent is not None:
            rest = [i for i in np.flatnonzero(ids == RARE).tolist() if words[i] != b"\n"]
            ids[rest] = unheld(self.frequent, np.fromiter((crc32(words[i]) % SLOTS for i in rest), np.int64, len(rest)))
        start = ids
        for size, (codes, ranks, frequent) in enumerate(self.phrases, 2):
            first, last = start[:-1], ids[size - 1 :]
            both = (first >= 0) & (last >= 0)
            code = (first[both] << 32) + last[both]
            place = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
            start = np.where((first == RARE) | (last == RARE), RARE, UNKNOWN)
            other = unheld(frequent, slot(first[both], last[both]))
            start[both] = np.where(codes[place] == code, ranks[place], other) if len(codes) else other
        return start[:-1], np.where(start[1:] == RARE, RARE, ids[len(self.phrases) + 1 :])


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of every single word."""

    def rows(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in found.items():
            counts.pop(b"\n", None)
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), words, pa.array(counts.values(), pa.int64())], ["lang", "phrase", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for lang, words in by_language(batches):
            found.setdefault(lang, Counter()).update(words)
            if sum(map(len, found.values())) > GATHERED // 8:
                yield from rows(found)
                found = {}
        yield from rows(found)

    return texts.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def phrase_counts(texts: DataFrame, numbers: Numbers) -> DataFrame:
    """``code`` and ``f`` of every phrase one word longer than those in ``numbers``, or
    ``lang``, ``phrase`` and ``f`` if part of it isn't held there."""
    get = share(texts.sparkSession, numbers)

    def rows(pairs: list[tuple[np.ndarray, np.ndarray]], spelt: Counter) -> list[pa.RecordBatch]:
        codes, counts = count_pairs(*map(np.concatenate, zip(*pairs))) if pairs else (np.zeros(0, np.int64),) * 2
        langs, phrases = zip(*spelt) if spelt else ((), ())
        none, blank = [None] * len(codes), pa.nulls(len(spelt), pa.int64())
        columns = [
            pa.chunked_array([pa.array(codes), blank]), pa.array([*none, *langs], pa.string()),
            pa.array([*none, *phrases], pa.binary()).cast(pa.string()), pa.array([*counts.tolist(), *spelt.values()], pa.int64()),
        ]
        return pa.table(columns, names=["code", "lang", "phrase", "f"]).combine_chunks().to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(get().phrases) + 2
        pairs, spelt, held = [], Counter(), 0
        for lang, words in by_language(batches):
            first, last = get().pairs(lang, words)
            both = (first >= 0) & (last >= 0)
            pairs.append((first[both], last[both]))
            maybe = np.flatnonzero(~both & (first != RARE) & (last != RARE)).tolist()
            spelt.update((lang, b" ".join(words[i : i + size])) for i in maybe)
            held += len(pairs[-1][0])
            if held > GATHERED or len(spelt) > GATHERED // 8:
                yield from rows(pairs, spelt)
                pairs, spelt, held = [], Counter(), 0
        yield from rows(pairs, spelt)

    return texts.mapInArrow(count, "code long, lang string, phrase string, f long").groupBy("code", "lang", "phrase").agg(F.sum("f").alias("f"))


def ranked(rows: pa.Table) -> pa.Table:
    """The rows in the order of their frequency, with that order as ``rank``."""
    rows = rows.sort_by([("f", "descending")])
    return rows.append_column("rank", pa.array(np.arange(len(rows)))).drop_columns("f")


def frequent_phrases(texts: DataFrame, least: int, numbered: int = NUMBERED) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``size`` and ``f`` of every phrase of up to four words that
    occurs at least ``least`` times, and the number ``n`` of all words of each ``lang``."""
    spark = texts.sparkSession
    counted = word_counts(texts).checkpoint()
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = counted.where(F.col("f") >= least)
    most, complete = most_frequent(frequent, least, numbered)
    table = ranked(most.toArrow())
    words: dict[str, dict[bytes, int]] = {}
    for lang, phrase, rank in zip(*[c.to_pylist() for c in table.columns]):
        words.setdefault(lang, {})[phrase.encode()] = rank
    numbers = Numbers(words, None if complete else bitmap(frequent.select((F.crc32("phrase") % SLOTS).alias("slot"))))
    word_table = spark.createDataFrame(table)
    held, found = word_table, [frequent.withColumn("size", F.lit(1))]
    for size in range(2, LONGEST + 1):
        counts = phrase_counts(texts, numbers).where(F.col("f") >= least).checkpoint()
        start = held.select(F.col("rank").alias("start"), F.col("lang").alias("start_lang"), F.col("phrase").alias("start_phrase"))
        last = word_table.select(F.col("rank").alias("last"), F.col("phrase").alias("last_phrase"))
        joined = counts.join(start, F.shiftright("code", 32) == F.col("start"), "left").join(last, F.col("code").bitwiseAND(F.lit(2**32 - 1)) == F.col("last"), "left")
        phrase = F.coalesce("phrase", F.concat_ws(" ", "start_phrase", "last_phrase"))
        named = joined.select("code", F.coalesce("lang", "start_lang").alias("lang"), phrase.alias("phrase"), "f").checkpoint()
        found.append(named.drop("code").withColumn("size", F.lit(size)))
        if size < LONGEST:
            most, complete = most_frequent(named.where("code is not null"), least, numbered)
            table = ranked(most.select("code", "f").toArrow())
            pair = slot(F.shiftright("code", 32), F.col("code").bitwiseAND(F.lit(2**32 - 1)))
            numbers.add_phrases(table["code"].to_numpy(), None if complete else bitmap(named.where("code is not null").select(pair.alias("slot"))))
            held = most.join(spark.createDataFrame(table), "code")
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every, totals


def _exact(name: str) -> Column:
    """A count as a decimal, whose products don't overflow."""
    return F.col(name).cast("decimal(20,0)")


def _part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(
    df: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 30, top: int = 2000, numbered: int = NUMBERED
) -> DataFrame:
    """The ``top`` phrases of two to four words of every language that hold together best.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times,
    has the score 2,000,000 a / (l + r), rounded down; its worst cut counts. Phrases
    occur within pieces, which end at punctuation or a line break. Phrases with less
    than ``least`` occurrences are left out, and so are those found inside a longer
    phrase in at least 80 % of its cases. Null texts are empty, repeated rows count
    each time, and rows without a language share ``und``.
    """
    ship_code()
    texts = df.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").alias("text"))
    every, totals = frequent_phrases(texts, least, numbered)
    phrases = every.where("size > 1").withColumn("words", F.split("phrase", " "))

    cuts = phrases.select("lang", "phrase", "words", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side in ("left", "right"):
        counts = every.select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0]))
        cuts = cuts.join(counts, ["lang", side])
    cuts = cuts.withColumns({"a": _exact("a"), "both": _exact("l") + _exact("r")})
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * F.col("a"), F.col("both")).cast("long")
    worst = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.first("a").cast("long").alias("a"))

    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))"
    )
    inside = phrases.where("size > 2").select("lang", "f", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = worst.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * _exact("longer") < 80 * _exact("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark, tables_dir: str) -> DataFrame:
    """The phrases of each language's documents that hold together best."""
    return collocations(read_table(spark, tables_dir, "documents", "lang", "text"))
